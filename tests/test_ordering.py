"""Tests for row ordering, running totals and fold assignment, using reference windows and invariants."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.operators.folds import with_folds
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.ordering import (
    SLICE,
    first_rows,
    split_by_range,
    with_running_totals,
    with_slices,
)
from riskloom.plans.applicants import kfold_assignment, stratified_fold_assignment
from tests.support import assert_same_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows share one key and some keys are null."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 41 END"
    return spark.range(4000).selectExpr(
        "id", f"{group_expr} AS team", "nullif(hash(id) % 5, 0) AS amount"
    )


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_running_totals_match_window_functions(skewed, group_by):
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*group_by)
    expected_columns = {
        "so_far": F.sum("amount").over(window.orderBy(*order_by)),
        "so_far_total": F.sum("amount").over(window),
    }
    actual_df = with_running_totals(
        skewed, order_by, {"so_far": col("amount")}, group_by
    )
    assert_same_table(actual_df, skewed.withColumns(expected_columns))


def test_skewed_key_is_distributed_across_slices(skewed):
    sizes = [
        row["count"]
        for row in with_slices(skewed, ["team", "id"]).groupBy(SLICE).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 4000 / 5


@pytest.mark.parametrize("most_keys", [0, 100])
def test_filter_by_keys_with_salted_or_broadcast_join(spark, skewed, most_keys):
    keys_df = spark.createDataFrame([(0,), (3,), (99,)], "team long")
    filtered_df = filter_by_keys(skewed, keys_df, "id", most_keys)
    assert_same_table(
        filtered_df.select(*skewed.columns), skewed.where("team IN (0, 3)")
    )


def test_first_rows_sorts_nulls_first_and_nan_last(spark):
    rows = [
        (2, 1.0),
        (1, float("nan")),
        (1, float("inf")),
        (1, None),
        (None, 9.0),
        (1, None),
    ]
    actual_df = first_rows(spark.createDataFrame(rows, "a int, b double"), 4)
    assert actual_df.collect() == [(None, 9.0), (1, None), (1, None), (1, float("inf"))]


@pytest.mark.parametrize(
    ("rows", "parts", "sizes"),
    [(10, 2, [5, 5]), (11, 3, [4, 4, 3]), (1, 2, [1]), (0, 2, [])],
)
def test_split_by_range_covers_all_rows_in_order(spark, rows, parts, sizes):
    batches = [
        [row.id for row in batch_df.collect()]
        for batch_df in split_by_range(spark.range(rows), "id", parts).values()
    ]
    assert list(map(len, batches)) == sizes
    assert sum(batches, []) == list(range(rows))


def test_remainder_rows_are_assigned_to_first_folds(spark):
    sizes = Counter(
        row.fold for row in with_folds(spark.range(12), "id", 5, 1).collect()
    )
    assert sizes == {1: 3, 2: 3, 3: 2, 4: 2, 5: 2}


def test_fold_assignment_depends_on_seed_not_partitioning(skewed):
    def get_folds_by_id(df, seed):
        return {
            row.id: row.fold
            for row in with_folds(df, "id", 5, seed, stratify_by="amount").collect()
        }

    assert (
        get_folds_by_id(skewed, 1)
        == get_folds_by_id(skewed.repartition(3).sortWithinPartitions(desc("id")), 1)
        != get_folds_by_id(skewed, 2)
    )


def test_with_folds_rejects_single_fold(skewed):
    with pytest.raises(ValueError, match="at least 2 folds"):
        with_folds(skewed, "id", 1, 1)


@pytest.mark.parametrize("job", [kfold_assignment, stratified_fold_assignment])
def test_fold_assignment_is_balanced_complete_and_randomised(spark, odd_dir, job):
    folds_pdf = job(spark, odd_dir).orderBy("sk_id_curr").toPandas()
    labelled_df = spark.read.parquet(f"{odd_dir}/application_train.parquet").where(
        "target IS NOT NULL"
    )
    assert list(zip(folds_pdf.sk_id_curr, folds_pdf.target)) == sorted(
        labelled_df.select("sk_id_curr", "target").collect()
    )
    assert 0.14 < (folds_pdf.fold == folds_pdf.fold.shift()).mean() < 0.26

    groups = (
        [folds_pdf, *(group for _, group in folds_pdf.groupby("target"))]
        if job is stratified_fold_assignment
        else [folds_pdf]
    )
    for group in groups:
        sizes = group.fold.value_counts().reindex(range(1, 6), fill_value=0)
        assert sizes.sum() == len(group) and sizes.max() - sizes.min() <= 1


def test_first_rows_returns_same_rows_with_distributed_sort(spark):
    df = spark.range(300).selectExpr("id * 7 % 50 AS value", "id").repartition(5)
    assert (
        sorted(first_rows(df, 40, most_to_merge=100).collect())
        == first_rows(df, 40).collect()
    )
