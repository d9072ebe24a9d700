"""Fit a gradient-boosted model with early stopping on the AUC of a held-out fold."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    transform,
    zip_with,
)

from riskloom.features.matrix import CatalogEntry
from riskloom.functions.arrays import to_matrix
from riskloom.models.binning import apply_bins, find_bins
from riskloom.models.forest import grow_forest
from riskloom.models.row_blocks import (
    EncodedFeatures,
    select_features,
    numbers,
    to_blocks,
)
from riskloom.models.scans import RowBatch
from riskloom.models.settings import BoostingSettings
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import LEAF, Ensemble, Tree
from riskloom.operators.auc import auc_from_counts
from riskloom.sources.workspace import scratch_folder

logger = logging.getLogger(__name__)

# Each row's log-odds of default, as predicted by the trees fitted so far.
_MARGIN_COLUMN = "margin"


@dataclass(frozen=True)
class FoldFit:
    """The result of training with ``fold`` held out: all trees up to the stopping round and the per-round validation AUC.

    ``trees_grown`` also counts trees in the final chunk that were grown after the stopping round.
    """

    fold: int
    features: Sequence[CatalogEntry]
    grown: Ensemble
    valid_auc: Sequence[float | None]
    best_round: int
    trees_grown: int

    @property
    def model(self) -> Ensemble:
        """The ensemble truncated at the best round."""
        return self.grown.first(self.best_round)

    @property
    def best_auc(self) -> float | None:
        return self.valid_auc[self.best_round - 1]

    def ranked_features(self) -> list[tuple[CatalogEntry, int]]:
        """Return each feature with its split count in the best model, sorted by descending count and then by name."""
        split_counts = self.model.split_counts()
        importances = [
            (feature, split_counts[feature.column]) for feature in self.features
        ]
        return sorted(importances, key=lambda pair: (-pair[1], pair[0].name))


def fit_model(
    training: TrainingSet,
    fold: int,
    settings: BoostingSettings,
    features: Sequence[CatalogEntry] | None = None,
    begun: FoldFit | None = None,
    save: Callable[[FoldFit], None] = lambda _: None,
    shared: DataFrame | None = None,
) -> FoldFit:
    """Fit a model on all folds except ``fold``, which is used only for early stopping.

    Trees are added in chunks, each resuming from the row margins in shared storage. Every tree is therefore grown and
    evaluated once, and training ends within one chunk of the stopping round. ``save`` is called with a checkpoint after
    each non-final chunk; pass one as ``begun`` to resume. ``shared`` takes the fold's cached blocks from
    :func:`cache_training_blocks`.
    """
    features = training.features if features is None else features
    columns = [feature.column for feature in features]
    n_rows = training.size_without(fold)[0]
    bias = _initial_log_odds(training, fold)
    trees, auc_history = (
        (begun.grown.over(columns).trees, list(begun.valid_auc)) if begun else ([], [])
    )
    state = replace(
        training,
        rows=training.rows.withColumn(
            _MARGIN_COLUMN, _margin_column(training, Ensemble(columns, bias, trees))
        ),
    )
    logger.info(
        "fold %d: growing trees of depth %d from round %d",
        fold,
        settings.depth,
        len(trees) + 1,
    )

    with ExitStack() as scratch_stack:
        while True:
            if trees:
                state = _stored(state, scratch_stack)
            n_rounds = min(settings.chunk_rounds, settings.max_rounds - len(trees))
            source, base_margin = (state, _MARGIN_COLUMN) if trees else (training, bias)
            chunk_settings = replace(settings, seed=settings.seed + len(trees))
            if trees or shared is None:
                blocks_context = _decoded(
                    to_blocks(source.scan(fold, columns, base_margin))
                )
            else:
                selected_features = select_features(
                    [*map(training.columns.index, columns)]
                )
                blocks_context = nullcontext(
                    shared.withColumn("features", selected_features)
                )
            with blocks_context as blocks:
                new_trees, next_state = _grow_trees(
                    state, blocks, n_rows, columns, chunk_settings, n_rounds
                )
            auc_history += auc_by_round(
                source,
                fold,
                Ensemble(columns, 0.0, new_trees).first(n_rounds),
                base_margin,
            )
            trees, state = [*trees, *new_trees], next_state

            best_round, last_round = find_early_stop(auc_history, settings.patience)
            fit = FoldFit(
                fold,
                features,
                Ensemble(columns, bias, trees).first(last_round),
                auc_history[:last_round],
                best_round,
                len(trees),
            )
            logger.info(
                "fold %d, round %d: held-out AUC %s, best at round %d",
                fold,
                last_round,
                auc_history[last_round - 1],
                best_round,
            )
            if (
                last_round - best_round == settings.patience
                or last_round == settings.max_rounds
            ):
                return fit
            save(fit)


def cache_training_blocks(
    training: TrainingSet, fold: int
) -> AbstractContextManager[DataFrame]:
    """Decode and cache the rows outside ``fold``. Fits with any features and settings can reuse them for the first chunk."""
    return _decoded(
        to_blocks(
            training.scan(fold, training.columns, _initial_log_odds(training, fold))
        )
    )


def find_early_stop(
    auc_history: Sequence[float | None], patience: int
) -> tuple[int, int]:
    """Return the 1-based best and last rounds, stopping after ``patience`` rounds without a strict improvement."""
    best_round = 1
    for round_no, auc in enumerate(auc_history, start=1):
        if auc is not None and auc > auc_history[best_round - 1]:
            best_round = round_no
        if round_no - best_round == patience:
            return best_round, round_no
    return best_round, len(auc_history)


def auc_by_round(
    training: TrainingSet,
    fold: int,
    model: Ensemble,
    start: str | float = 0.0,
    held_out: bool = True,
    first: int = 1,
) -> list[float | None]:
    """Compute the exact AUC for each round from ``first`` onward in a single pass.

    Evaluates on ``fold`` if ``held_out`` is true, and on the other folds otherwise. Tree predictions are added to the
    base log-odds in ``start``, which is either a constant or a column name.
    """

    def count_scores(rows: RowBatch) -> Iterator[pa.RecordBatch]:
        defaulted = rows.defaulted == 1
        staged_predictions = enumerate(
            model.staged_log_odds(rows.by_feature.T), start=1
        )
        for round_no, log_odds in islice(staged_predictions, first - 1, None):
            scores, score_indices = np.unique(
                rows.margin + log_odds, return_inverse=True
            )
            yield pa.record_batch(
                {
                    "round_no": np.full(len(scores), round_no),
                    "score": scores,
                    "positives": np.bincount(
                        score_indices[defaulted], minlength=len(scores)
                    ),
                    "negatives": np.bincount(
                        score_indices[~defaulted], minlength=len(scores)
                    ),
                }
            )

    counts = (
        training.scan(fold, model.columns, start, held_out)
        .map(
            count_scores,
            "round_no bigint, score double, positives bigint, negatives bigint",
        )
        .groupBy("round_no", "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    auc = {
        row["round_no"]: row["auc"]
        for row in auc_from_counts(counts, ["round_no"]).collect()
    }
    return [auc.get(round_no) for round_no in range(first, len(model.trees) + 1)]


def compute_training_auc(
    training: TrainingSet, fold: int, model: Ensemble
) -> float | None:
    """Compute the exact AUC of the full model on all folds except ``fold``."""
    return auc_by_round(training, fold, model, held_out=False, first=len(model.trees))[
        0
    ]


def _initial_log_odds(training: TrainingSet, fold: int) -> float:
    n_rows, n_defaults = training.size_without(fold)
    return math.log((n_defaults + 0.5) / (n_rows - n_defaults + 0.5))


def _margin_column(training: TrainingSet, model: Ensemble) -> Column:
    if not model.trees:
        return lit(model.bias)
    compact_model = model.first(len(model.trees))

    def predict_log_odds(values: pa.Array) -> pa.Array:
        return pa.array(
            compact_model.log_odds(to_matrix(values, len(compact_model.columns)))
        )

    return arrow_udf(predict_log_odds, "double")(training.values(compact_model.columns))


def _stored(state: TrainingSet, scratch_stack: ExitStack) -> TrainingSet:
    """Checkpoint the rows and their margins to a new scratch folder, replacing the previous one in ``scratch_stack``."""
    with scratch_stack.pop_all():
        return state.stored_in(
            scratch_stack.enter_context(scratch_folder(state.spark, "margins"))
        )


def _grow_trees(
    state: TrainingSet,
    blocks: DataFrame,
    size: int,
    columns: list[str],
    settings: BoostingSettings,
    n_rounds: int,
) -> tuple[list[Tree], TrainingSet]:
    """Fit more trees on the ``size`` rows in ``blocks``. Return them and the training set with updated margins.

    Each step is a Newton step on the log loss: regression trees are fitted to the residuals divided by the Hessian,
    weighted by the Hessian. Spark ML's gradient boosting is not used because it cannot start from existing margins.
    """
    trees: list[Tree] = []
    steps = _BoostingSteps(Ensemble(columns, 0.0, []), settings)
    while n_trees := min(settings.trees_per_step, n_rounds - len(trees)):
        step_settings = replace(settings, seed=settings.seed + len(trees))
        residuals = _compute_residuals(blocks, steps)
        bins = find_bins(residuals, size, step_settings)
        with _cache_rows(
            apply_bins(residuals, bins, n_trees, step_settings),
            StorageLevel.MEMORY_AND_DISK_DESER,
        ) as binned_blocks:
            forest = grow_forest(binned_blocks, size, bins, n_trees, step_settings)
        trees += read_trees(state.spark, forest, settings.learning_rate)
        steps = _BoostingSteps(
            Ensemble(columns, 0.0, [*steps.fitted.trees, *forest]), settings
        )
    return trees, replace(
        state, rows=state.rows.withColumn(_MARGIN_COLUMN, steps.row_margin(state))
    )


@dataclass(frozen=True)
class _BoostingSteps:
    """Holds the unscaled trees fitted so far in a chunk and applies them to the chunk's initial margins."""

    fitted: Ensemble
    settings: BoostingSettings

    @cached_property
    def _used(self) -> Ensemble:
        return self.fitted.first(len(self.fitted.trees))

    def row_margin(self, state: TrainingSet) -> Column:
        def update_margins(margins: pa.Array, values: pa.Array) -> pa.Array:
            return pa.array(
                self._moved(
                    margins.to_numpy(), to_matrix(values, len(self._used.columns))
                )
            )

        return arrow_udf(update_margins, "double")(
            _MARGIN_COLUMN, state.values(self._used.columns)
        )

    def block_margins(self) -> Column:
        split_features = select_features(
            [self.fitted.columns.index(column) for column in self._used.columns] or [0]
        )

        def update_margins(margins: pa.Array, features: pa.Array) -> pa.Array:
            values = (EncodedFeatures.of(block).values() for block in features)
            return pa.array(
                map(self._moved, map(numbers, margins), values), pa.list_(pa.float64())
            )

        return (
            arrow_udf(update_margins, "array<double>")(_MARGIN_COLUMN, split_features)
            if self.fitted.trees
            else col(_MARGIN_COLUMN)
        )

    def _moved(self, margins: np.ndarray, values: np.ndarray) -> np.ndarray:
        for start in range(0, len(self._used.trees), self.settings.trees_per_step):
            forest = self._used.trees[start : start + self.settings.trees_per_step]
            mean_prediction = sum(tree.predict(values) for tree in forest) / len(forest)
            margins = (
                margins + self.settings.learning_rate * len(forest) * mean_prediction
            )
        return margins


def _compute_residuals(blocks: DataFrame, steps: _BoostingSteps) -> DataFrame:
    """Return the blocks with each row's Hessian as ``weight`` and its residual divided by the Hessian as ``label``."""

    def hessian(prob: Column) -> Column:
        return greatest(prob * (1 - prob), lit(1e-6))

    probabilities = transform(
        steps.block_margins(), lambda margin: 1 / (1 + exp(-margin))
    )
    label = zip_with(
        "defaulted",
        "chance",
        lambda defaulted, prob: (defaulted - prob) / hessian(prob),
    )
    weight = transform("chance", hessian)
    return blocks.withColumn("chance", probabilities).select(
        "features", label.alias("label"), weight.alias("weight")
    )


def _decoded(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Persist a chunk's rows to executor disk, leaving memory free for each step's binned copy."""
    return _cache_rows(rows, StorageLevel.DISK_ONLY)


@contextmanager
def _cache_rows(rows: DataFrame, level: StorageLevel) -> Iterator[DataFrame]:
    """Cache rows for the duration of the context, preserving the partitioning and row order that sampling depends on."""
    # Spark shares one cache entry between identical plans. A unique literal stops one fit from unpersisting another's rows.
    cached_df = rows.withColumn("_owner", lit(uuid.uuid4().hex)).persist(level)
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def read_trees(
    spark: SparkSession,
    model: Sequence[Tree] | RandomForestRegressionModel,
    weight: float,
) -> list[Tree]:
    """Return a forest's trees with their predictions scaled by ``weight``.

    Spark ML models are saved and read back, since that is the only way to access their nodes from PySpark.
    """
    if not isinstance(model, RandomForestRegressionModel):
        return [replace(tree, value=weight * tree.value) for tree in model]
    with scratch_folder(spark, "trees") as folder:
        model.write().save(folder.path)
        nodes_df = (folder / "data").read_table().select("treeID", "nodeData.*")
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            f"IF(leftChild < 0, {LEAF}, split.featureIndex) AS feature",
            "IF(leftChild < 0, 0D, split.leftCategoriesOrThreshold[0]) AS threshold",
            "IF(leftChild < 0, id, leftChild) AS left",
            "IF(leftChild < 0, id, rightChild) AS right",
            "prediction",
        ).toArrow()
    nodes_by_tree = nodes.to_pandas().sort_values("id").groupby("treeID")
    return [
        Tree(
            *[
                tree[name].to_numpy()
                for name in ("feature", "threshold", "left", "right")
            ],
            value=weight * tree["prediction"].to_numpy(),
        )
        for _, tree in nodes_by_tree
    ]
