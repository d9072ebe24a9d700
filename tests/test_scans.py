"""Tests that direct scans of training files match the rows read through Spark."""

from dataclasses import replace

import pyarrow as pa
import pytest

from riskloom.functions.arrays import to_lists
from riskloom.models import training_set
from riskloom.models.cross_validation import cross_validate, compute_learning_curves
from riskloom.models.scans import Scan
from tests.test_forest import SETTINGS, make_synthetic_training_set


def collect_with_partition_ids(scan):
    def to_record_batches(batch):
        yield pa.record_batch(
            [to_lists(batch.by_feature.T.copy()), batch.defaulted, batch.margin],
            ["a", "b", "c"],
        )

    return (
        scan.map(to_record_batches, "a array<double>, b double, c double")
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )


@pytest.fixture(scope="module")
def training(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(training_set, "_MOST_VALUES_PER_FILE", 6 * 4_000)
        with make_synthetic_training_set(spark, 18_000) as dataset:
            yield replace(dataset, fewest_rows_per_task=20_000)


def test_file_size_is_bounded_and_file_scan_matches_table_scan(training):
    table_backed = replace(training, stored=None)
    columns = training.columns[::-2]
    file_rows = collect_with_partition_ids(training.scan(1, columns, -0.5))
    assert len(file_rows) == 12_000 and file_rows == collect_with_partition_ids(
        table_backed.scan(1, columns, -0.5)
    )
    assert len(training.rows.inputFiles()) >= 6


def test_cross_validation_and_learning_curves_bypass_table_scan(training, monkeypatch):
    monkeypatch.delattr(Scan, "of_table")
    points = compute_learning_curves(
        training, cross_validate(training, replace(SETTINGS, max_rounds=2, max_depth=1))
    ).collect()
    assert len(points) == 6 and all(point.train_auc > 0.5 for point in points)
