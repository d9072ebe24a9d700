"""Tests for gradient-boosted trees using Spark ML predictions, brute-force AUC and held-out accuracy."""

import inspect
import logging
import re
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, udf
from pytest import approx

from riskloom.cli import find_jobs
from riskloom.models import boosting
from riskloom.models.boosting import find_early_stop, fit_model, read_trees
from riskloom.models.cross_validation import (
    compute_auc_per_fold,
    cross_validate,
    predict_out_of_fold,
    select_top_features,
)
from riskloom.models.explanations import compute_permutation_auc
from riskloom.models.inputs import build_tree_input
from riskloom.models.settings import BoostingSettings, FoldSettings
from riskloom.models.training_set import open_training_set
from riskloom.models.trees import Ensemble
from riskloom.operators.frames import create_small_df
from tests.support import collect_by_key, pairwise_auc

SETTINGS = BoostingSettings(
    max_rounds=4, max_depth=3, learning_rate=0.1, min_leaf_rows=100
)
THREE_FOLDS = FoldSettings(count=3)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a feature matrix in which only a high ``signal`` and a missing ``gap`` predict loan default."""
    rng = np.random.default_rng(0)
    signal = rng.normal(size=3000)
    is_missing = rng.random(3000) < 0.2
    columns = {
        "sk_id_curr": np.arange(3000),
        "target": (rng.logistic(size=3000) < 1.5 * signal + 2 * is_missing - 3).astype(
            "int32"
        ),
        "signal": np.where(signal > 2, inf, signal),
        "gap": np.where(is_missing, nan, rng.random(3000)),
        "noise.`x`": rng.random(3000),
        "flat": 1,
    }
    return spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "empty", lit(None).cast("double")
    )


@pytest.fixture(scope="module")
def training(matrix):
    with open_training_set(matrix, THREE_FOLDS) as training_set:
        yield training_set


@pytest.fixture(scope="module")
def fits(training):
    return cross_validate(training, SETTINGS)


def labels_and_values(training, df, columns):
    labels, values = zip(*df.select("target", training.values(columns)).collect())
    return labels, np.array(values)


@pytest.mark.parametrize(
    ("curve", "best_and_last"),
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], (2, 4)),
        ([0.6, 0.5, 0.7, 0.8], (4, 4)),
        ([None] * 5, (1, 3)),
        ([0.5], (1, 1)),
    ],
)
def test_early_stop_with_a_patience_of_two(curve, best_and_last):
    assert find_early_stop(curve, 2) == best_and_last


def test_jobs_default_to_production_settings():
    parameters = [
        inspect.signature(job).parameters.get("settings")
        for job in find_jobs().values()
    ]
    assert {parameter.default for parameter in parameters if parameter} == {
        BoostingSettings()
    }


def test_tree_depth_is_derived_from_settings():
    settings = BoostingSettings()
    assert (
        settings.depth,
        replace(settings, max_depth=3).depth,
        replace(settings, max_leaves=256).depth,
    ) == (5, 3, 8)
    with pytest.raises(ValueError):
        BoostingSettings(max_rounds=0)


def test_large_training_sets_limit_concurrent_fits_to_two(training):
    assert training.fits_at_once > 5
    assert replace(training, sizes={1: (10**10, 1), 2: (10**10, 1)}).fits_at_once == 2


def test_tree_input_is_finite_and_preserves_order(spark):
    df = create_small_df(
        spark,
        [(None, nan, -inf, -1e30, 1e30, inf)],
        ", ".join(f"{name} double" for name in "abcdef"),
    )
    values = df.select(build_tree_input(df.columns)).first()[0]
    assert (
        np.isfinite(values).all()
        and values[0] == values[1]
        and (np.diff(values[1:]) > 0).all()
    )


def test_read_trees_matches_spark_predictions_and_splits(spark, training):
    estimator = RandomForestRegressor(labelCol="target", numTrees=3, maxDepth=4, seed=1)
    spark_model = estimator.fit(training.rows)
    model = Ensemble(
        training.columns, 0.0, read_trees(spark, spark_model, 1 / 3)
    ).first(3)
    predictions_df = spark_model.transform(training.rows).select(
        training.values(model.columns), "prediction"
    )
    values, expected = map(np.array, zip(*predictions_df.collect()))

    assert Ensemble.from_dict(model.to_dict()).log_odds(values) == approx(
        expected, abs=1e-12
    )
    feature_indices = re.findall(r"If \(feature (\d+)", spark_model.toDebugString)
    assert model.split_counts() == Counter(
        training.columns[int(index)] for index in feature_indices
    )


def test_validation_curves_match_exact_auc_per_round(training, fits):
    for fit in fits:
        labels, values = labels_and_values(
            training, training.held_out(fit.fold), fit.grown.columns
        )
        assert fit.valid_auc == approx(
            [
                pairwise_auc(labels, log_odds)
                for log_odds in fit.grown.staged_log_odds(values)
            ]
        )
        assert len(fit.model.trees) == fit.best_round == np.argmax(fit.valid_auc) + 1
        assert not {"flat", "empty"} & set(fit.grown.columns)


def test_out_of_fold_scores_have_high_auc_and_match_default_rate(training, fits):
    scores_df = predict_out_of_fold(training, fits)
    scores_pdf = scores_df.toPandas()
    fold_metrics = collect_by_key(compute_auc_per_fold(scores_df, THREE_FOLDS), "fold")
    assert sorted(scores_pdf.sk_id_curr) == list(range(3000))
    assert (
        fold_metrics[0]["auc"]
        == approx(pairwise_auc(scores_pdf.target, scores_pdf.score))
        and fold_metrics[0]["auc"] > 0.8
    )
    assert [fold_metrics[fit.fold]["auc"] for fit in fits] == approx(
        [fit.best_auc for fit in fits]
    )
    assert scores_pdf.score.mean() == approx(scores_pdf.target.mean(), rel=0.1)


STUMPS = BoostingSettings(
    max_depth=1, learning_rate=0.3, patience=2, trees_per_step=1, chunk_rounds=3
)


@pytest.fixture
def work(monkeypatch):
    """Count the trees trained and the boosting rounds evaluated."""
    counts = Counter()

    def spy_on(name):
        def wrapper(*args):
            result = original(*args)
            counts[name] += len(result)
            return result

        original = getattr(boosting, name)
        monkeypatch.setattr(boosting, name, wrapper)

    spy_on("read_trees")
    spy_on("auc_by_round")
    return counts


def test_leaves_match_newton_step_and_meet_min_rows_across_partitions(training):
    repartitioned = replace(
        training, rows=training.rows.repartition(4), fewest_rows_per_task=100
    )
    settings = replace(
        SETTINGS,
        max_rounds=3,
        row_fraction=1.0,
        trees_per_step=1,
        chunk_rounds=2,
        min_leaf_rows=300,
    )
    model = fit_model(repartitioned, 1, settings).grown
    assert repartitioned.without(1).rdd.getNumPartitions() > 1

    labels, values = labels_and_values(training, training.without(1), model.columns)
    for tree, prev_log_odds in zip(
        model.trees, [np.full(len(values), model.bias), *model.staged_log_odds(values)]
    ):
        probs = 1 / (1 + np.exp(-prev_log_odds))
        leaf_values, leaf_ids, leaf_sizes = np.unique(
            tree.predict(values), return_inverse=True, return_counts=True
        )
        assert leaf_values == approx(
            0.1
            * np.bincount(leaf_ids, labels - probs)
            / np.bincount(leaf_ids, probs * (1 - probs))
        )
        assert len(leaf_sizes) > 1 and leaf_sizes.min() >= 300


def test_chunk_reads_training_rows_once_without_changing_model(
    spark, training, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_reads(target, fold):
        rows_read.add(int(fold != 1))
        return target

    instrumented = replace(
        training, rows=training.rows.withColumn("target", count_reads("target", "fold"))
    )
    instrumented = replace(instrumented, fewest_rows_per_task=500)
    settings = replace(SETTINGS, trees_per_step=2)
    model = fit_model(instrumented, 1, settings, training.features[:3]).grown
    assert rows_read.value == training.size_without(1)[0]

    monkeypatch.setattr(boosting, "_decoded", nullcontext)
    baseline = fit_model(instrumented, 1, settings, training.features[:3]).grown
    _, values = labels_and_values(training, training.rows, model.columns)
    assert model.columns == baseline.columns and model.log_odds(values) == approx(
        baseline.log_odds(values), abs=1e-12
    )


def test_random_labels_give_chance_level_auc(matrix):
    random_labels_df = matrix.withColumn(
        "target", (pmod(F.hash("sk_id_curr"), 4) == 0).cast("int")
    )
    with open_training_set(random_labels_df, THREE_FOLDS) as training:
        scores_pdf = predict_out_of_fold(
            training, cross_validate(training, SETTINGS)
        ).toPandas()
    assert 0.44 < pairwise_auc(scores_pdf.target, scores_pdf.score) < 0.57


def test_permutation_reduces_auc_only_for_informative_features(training, fits):
    auc = compute_permutation_auc(training, fits[0], training.columns, seed=7)
    baseline_auc = fits[0].best_auc
    assert auc["signal"] < baseline_auc - 0.1 and auc["gap"] < baseline_auc - 0.02
    assert (
        auc["noise.`x`"] == approx(baseline_auc, abs=0.01)
        and auc["flat"] == baseline_auc
    )


def test_contributions_sum_to_log_odds_minus_base_value(training, fits):
    model = fits[0].model
    _, values = labels_and_values(training, training.rows, model.columns)
    *_, log_odds = model.staged_log_odds(values)
    base_value = model.bias + sum(tree.value[0] for tree in model.trees)
    assert model.contributions(values).sum(axis=1) == approx(log_odds - base_value)


def test_top_features_rank_by_mean_and_then_name(spark):
    splits = {"a": (10, 0), "b": (6, 6), "c": (1, 1), "B": (5, 5)}
    rows = [
        (name, fold, count)
        for name in splits
        for fold, count in enumerate(splits[name], start=1)
    ]
    report_df = select_top_features(
        create_small_df(spark, rows, "feature string, fold int, importance long"),
        limit=3,
    )
    assert report_df.collect() == [
        (3, 1, "a", 10, 5.0, 10, 0, approx(50**0.5)),
        (1, 1, "b", 6, 6.0, 6, 6, 0.0),
        (1, 2, "b", 6, 6.0, 6, 6, 0.0),
        (2, 1, "B", 5, 5.0, 5, 5, 0.0),
        (2, 2, "B", 5, 5.0, 5, 5, 0.0),
        (3, 2, "a", 0, 5.0, 10, 0, approx(50**0.5)),
    ]
