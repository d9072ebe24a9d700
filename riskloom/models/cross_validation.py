"""Cross-validation and its outputs: out-of-fold predictions, AUC, learning curves and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    stddev_samp,
)

from riskloom.concurrency import map_concurrently
from riskloom.features.applications import is_default
from riskloom.models.boosting import (
    FoldFit,
    auc_by_round,
    fit_model,
    cache_training_blocks,
)
from riskloom.models.scoring import probabilities
from riskloom.models.settings import BoostingSettings, FoldSettings
from riskloom.models.training_set import TrainingSet
from riskloom.operators.auc import exact_auc
from riskloom.operators.folds import FOLD
from riskloom.operators.frames import create_small_df, union_all, fill_missing_groups
from riskloom.sources.schemas import APPLICANT, TARGET

POOLED_FOLD = 0
NUM_TOP_FEATURES = 40


def cross_validate(training: TrainingSet, settings: BoostingSettings) -> list[FoldFit]:
    """Fit one model per fold, each with distributed training."""
    return cross_validate_each(training, [settings])[0]


def cross_validate_each(
    training: TrainingSet, candidates: Sequence[BoostingSettings]
) -> list[list[FoldFit]]:
    """Run :func:`cross_validate` for each candidate on the same folds, decoding each fold's training rows only once."""
    spark = training.spark
    parallelism = training.fits_at_once

    def fit_fold(fold: int) -> list[FoldFit]:
        with (
            cache_training_blocks(training, fold)
            if len(candidates) > 1
            else nullcontext()
        ) as cached_blocks:
            return map_concurrently(
                spark,
                partial(fit_model, training, fold, shared=cached_blocks),
                candidates,
                parallelism,
            )

    fits_by_fold = map_concurrently(
        spark,
        fit_fold,
        training.folds.numbers,
        parallelism // max(1, len(candidates)) or 1,
    )
    return [list(fits) for fits in zip(*fits_by_fold)]


def predict_out_of_fold(training: TrainingSet, fits: Sequence[FoldFit]) -> DataFrame:
    """Return each model's default probabilities for its held-out fold as ``sk_id_curr, target, fold, score``."""

    def score_fold(fit: FoldFit) -> DataFrame:
        model = fit.model
        score = probabilities([model], training.values(model.columns))[0]
        return training.held_out(fit.fold).select(
            APPLICANT, TARGET, FOLD, score.alias("score")
        )

    return union_all(map(score_fold, fits))


def compute_auc_per_fold(scores: DataFrame, folds: FoldSettings) -> DataFrame:
    """Compute the exact AUC of :func:`predict_out_of_fold` scores per fold, reporting the pooled AUC as fold 0."""
    scores_with_pooled = scores.withColumn(
        FOLD, explode(array(col(FOLD), lit(POOLED_FOLD)))
    )
    auc_df = exact_auc(
        scores_with_pooled, "score", is_default(), [FOLD]
    ).withColumnRenamed("positive_count", "default_count")
    return fill_missing_groups(
        auc_df, FOLD, [POOLED_FOLD, *folds.numbers], zero=["row_count", "default_count"]
    )


def compute_learning_curves(
    training: TrainingSet, fits: Sequence[FoldFit]
) -> DataFrame:
    """Return the training and validation AUC for every round of every fit, flagging the best round."""
    train_aucs = map_concurrently(
        training.spark,
        lambda fit: auc_by_round(training, fit.fold, fit.grown, held_out=False),
        fits,
    )
    points = [
        (fit.fold, round_no, train, valid, round_no == fit.best_round)
        for fit, train_auc in zip(fits, train_aucs)
        for round_no, (train, valid) in enumerate(
            zip(train_auc, fit.valid_auc), start=1
        )
    ]
    schema = (
        "fold int, round_no int, train_auc double, valid_auc double, is_best boolean"
    )
    return create_small_df(training.spark, points, schema)


def compute_importance_per_fold(
    spark: SparkSession, fits: Sequence[FoldFit]
) -> DataFrame:
    """Return each feature's split count in each fold's best model, or 0 if the feature is unused."""
    rows = [
        (feature.name, fit.fold, n_splits, fit.best_round)
        for fit in fits
        for feature, n_splits in fit.ranked_features()
    ]
    return create_small_df(
        spark, rows, "feature string, fold int, importance bigint, best_round int"
    )


def select_top_features(
    importance: DataFrame, limit: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the per-fold rows of the top ``limit`` features by mean importance, sorted by descending importance.

    Each row also includes the feature's rank and the mean, max, min and standard deviation of its importance across folds.
    """
    sort_order = [desc("mean_importance"), col("feature")]
    aggregations = {"mean": avg, "max": F.max, "min": F.min, "stddev": stddev_samp}
    top_features = (
        importance.groupBy("feature")
        .agg(
            *[
                agg_func("importance").alias(f"{name}_importance")
                for name, agg_func in aggregations.items()
            ]
        )
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("feature_rank", row_number().over(Window.orderBy(*sort_order)))
    )
    return (
        importance.join(broadcast(top_features), "feature")
        .select(
            "feature_rank",
            FOLD,
            "feature",
            "importance",
            *[f"{name}_importance" for name in aggregations],
        )
        .orderBy(desc("importance"), "feature_rank", FOLD)
    )
