"""Tests for the tree learner: parity with Spark ML random forests and bounds on the number of rows aggregated."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, exp, lit
from pytest import approx

from riskloom.models import forest
from riskloom.models.binning import Bins
from riskloom.models.boosting import fit_model, read_trees
from riskloom.models.row_blocks import to_single_row_batch, iter_rows
from riskloom.models.settings import BoostingSettings, FoldSettings
from riskloom.models.training_set import open_training_set

SETTINGS = BoostingSettings(
    max_rounds=7, max_depth=3, learning_rate=0.1, feature_fraction=0.7, min_leaf_rows=60
)


def make_synthetic_training_set(spark, num_rows):
    """Build a synthetic training set with continuous, tied, sparse, partly missing and constant features."""
    rng = np.random.default_rng(num_rows)
    features = {
        "smooth": rng.normal(size=num_rows),
        "tied": rng.integers(-40, 200, num_rows) / 4,
        "rare": rng.exponential(size=num_rows).round(2) * (rng.random(num_rows) < 0.4),
        "gaps": np.where(
            rng.random(num_rows) < 0.3, np.nan, rng.random(num_rows).round(3)
        ),
        "flag": rng.integers(0, 2, num_rows),
    }
    risk = sum(
        np.nan_to_num((values - np.nanmean(values)) / np.nanstd(values))
        for values in features.values()
    )
    target = (rng.logistic(size=num_rows) < 0.4 * risk - 0.5).astype("int32")
    matrix = pd.DataFrame(
        {"sk_id_curr": np.arange(num_rows), "target": target, "flat": 1, **features}
    )
    return open_training_set(spark.createDataFrame(matrix), FoldSettings(count=3))


def fit_spark_ml_trees(training_set, bias):
    prob = 1 / (1 + exp(-col("margin")))
    residuals = {
        "label": (col("target") - prob) / (prob * (1 - prob)),
        "weight": prob * (1 - prob),
    }
    train_df = training_set.without(1).withColumn("margin", lit(bias))
    trees = []
    for num_trees in (5, 2):
        rf_model = RandomForestRegressor(
            weightCol="weight",
            numTrees=num_trees,
            bootstrap=False,
            maxDepth=SETTINGS.depth,
            minInstancesPerNode=SETTINGS.min_leaf_rows,
            featureSubsetStrategy=str(SETTINGS.feature_fraction),
            subsamplingRate=SETTINGS.row_fraction,
            seed=SETTINGS.seed + len(trees),
        ).fit(train_df.withColumns(residuals))
        trees += read_trees(training_set.spark, rf_model, SETTINGS.learning_rate)
        updated_margin = col("margin") + SETTINGS.learning_rate * num_trees * col(
            "prediction"
        )
        train_df = (
            rf_model.transform(train_df)
            .withColumn("margin", updated_margin)
            .drop("prediction")
        )
    return trees


@pytest.mark.parametrize("rows", [1_560, 18_000, 42_000])
def test_trees_match_spark_ml_with_same_seed(spark, rows):
    with make_synthetic_training_set(spark, rows) as training_set:
        model = fit_model(training_set, 1, SETTINGS).grown.over(training_set.columns)
        expected_trees = fit_spark_ml_trees(training_set, model.bias)
    for tree, expected_tree in zip(model.trees, expected_trees, strict=True):
        for attr in ("feature", "threshold", "left", "right"):
            assert getattr(tree, attr).tolist() == getattr(expected_tree, attr).tolist()
        assert tree.value == approx(expected_tree.value, abs=1e-12)


def test_overlapping_samples_share_one_aggregation_pass(monkeypatch):
    rng, size = np.random.default_rng(0), 1_000
    columns = {
        "label": rng.normal(size=size),
        "weight": rng.random(size),
        "drawn": rng.random((size, 5)) < 0.87,
    }
    batch = to_single_row_batch(
        cells=rng.integers(1, 8, size, np.uint8),
        ends=np.arange(size + 1),
        bins=[bytes(size)],
        **columns,
    )
    block = forest._BinnedBlock(
        next(iter_rows([batch])), Bins([np.arange(7.0)], np.array([0]))
    )
    expected_sums, actual_sums = np.zeros((2, 5, 2, 9), np.complex128)
    for sample_mask, sums in zip(block.drawn, expected_sums):
        block.add(np.flatnonzero(sample_mask), sums, in_full=False)

    seen_indices, original_add = [], block.add
    monkeypatch.setattr(
        block,
        "add",
        lambda idx, sums, in_full: seen_indices.extend(idx)
        or original_add(idx, sums, in_full),
    )
    block.add_samples(range(5), actual_sums)
    assert (
        block.samples_overlap
        and len(seen_indices) < 2 * size
        and actual_sums == approx(expected_sums)
    )


def test_non_root_levels_aggregate_at_most_half_of_rows(spark, monkeypatch):
    row_counts = []
    original_cell_sums = forest._cell_sums

    def spy_cell_sums(*args):
        sums = original_cell_sums(*args)
        row_counts.append(sum(node[-1, -1] for node in sums))
        return sums

    monkeypatch.setattr(forest, "_cell_sums", spy_cell_sums)
    with make_synthetic_training_set(spark, 30_000) as training_set:
        fit_model(training_set, 1, replace(SETTINGS, max_rounds=1, row_fraction=1.0))
        num_rows, _ = training_set.size_without(1)
    assert (
        len(row_counts) == SETTINGS.depth
        and row_counts[0] == num_rows
        and max(row_counts[1:]) <= num_rows / 2
    )
