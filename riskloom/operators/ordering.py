"""Row numbering and running totals that scale to groups of any size.

A window partitioned only by group sorts each group in a single task. Here rows are first range-partitioned
into slices of the sort order, one per Spark partition. Windows run within a slice, and only one row of
subtotals per slice is needed to compute the offsets between slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from riskloom.functions.columns import quoted
from riskloom.sources.workspace import checkpointed

SLICE = "_slice"

_MIN_SCAN_TASKS = 100

Order = Sequence[Column | str]


def with_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows into similarly sized slices and add a slice id that is non-decreasing in sort order.

    Range boundaries are sampled, so evaluate the result only once or checkpoint it first.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice id for per-slice windows. Hash partitioning would assign several slices to some tasks."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), SLICE
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add ``<name>`` (the inclusive running sum) and ``<name>_total`` (the group total).

    ``order_by`` must be unique within a group for the result to be deterministic.
    """
    sliced = checkpointed(
        with_slices(df.withColumns(dict(measures)), [*group_by, *order_by])
    )

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced.groupBy(*group_by, SLICE).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    slice_offsets = slice_totals.select(
        *group_by,
        SLICE,
        lit(True).alias("_opening"),
        *[F.sum(name).over(preceding_window).alias(name) for name in measures],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )

    # Each slice starts with an offset row that holds the sum of all preceding slices.
    running_window = (
        Window.partitionBy(*group_by, SLICE)
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_columns = [column for name in measures for column in (name, f"{name}_total")]
    return (
        repartition_by_slice(
            sliced.unionByName(slice_offsets, allowMissingColumns=True)
        )
        .withColumns(
            {column: F.sum(column).over(running_window) for column in sum_columns}
        )
        .filter(col("_opening").isNull())
        .drop("_opening", SLICE)
    )


def with_positions(
    df: DataFrame, order_by: Order, name: str = "position", group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based position in its group as ``<name>``, and the group's size as ``<name>_total``."""
    return with_running_totals(df, order_by, {name: lit(1)}, group_by).withColumn(
        name, col(name) - 1
    )


def first_rows(
    df: DataFrame, limit: int, order_by: Order | None = None, most_to_merge: int = 10**7
) -> DataFrame:
    """Return the first ``limit`` rows, ordered by all columns by default so that the result is deterministic.

    For a small limit, one task merges the top rows of each partition, and the input is coalesced so that it merges
    at most ``most_to_merge`` rows. A large limit uses a distributed sort instead.
    """
    order_by = order_by or [quoted(column) for column in df.columns]
    max_partitions = most_to_merge // max(1, limit)
    if max_partitions >= _MIN_SCAN_TASKS:
        return df.coalesce(max_partitions).orderBy(*order_by).limit(limit)
    return (
        with_positions(df, order_by, "_row")
        .filter(col("_row") < limit)
        .drop("_row", "_row_total")
    )


def first_rows_per_group(
    df: DataFrame, limit: int, group_by: Sequence[str], order_by: Order, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 0-based position as ``<name>``.

    For small limits Spark applies a window group limit before the shuffle, so a plain window is safe for
    groups of any size. Above that threshold, rows are numbered in range-partitioned slices.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            with_positions(df, order_by, name, group_by)
            .filter(col(name) < limit)
            .drop(f"{name}_total")
        )
    numbered = df.withColumn(
        name, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return numbered.filter(col(name) <= limit).withColumn(
        name, col(name).cast("bigint") - 1
    )


def split_by_range(df: DataFrame, column: str, parts: int) -> dict[str, DataFrame]:
    """Split all rows into ascending, equal-width ranges of a non-null ingestion sequence number.

    Parts are keyed by their range, so the same rows get the same key and rows ingested later get a new one.
    """
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return {}
    width = (max_value - min_value) // parts + 1
    ranges = [
        (low, min(low + width - 1, max_value))
        for low in range(min_value, max_value + 1, width)
    ]
    return {
        f"{column}_{low}_to_{high}": df.filter(col(column).between(low, high))
        for low, high in ranges
    }
