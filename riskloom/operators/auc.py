"""Exact ROC analysis. Rows are pre-aggregated by score, so neither ties nor large groups cause task skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnan,
    lit,
    monotonically_increasing_id,
    try_divide,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions.numeric import as_column
from riskloom.operators.ordering import SLICE, with_running_totals


def score_counts(
    df: DataFrame,
    score: Column | str,
    is_positive: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, excluding null and NaN scores."""
    scored = df.select(
        *group_by,
        as_column(score).cast("double").alias("score"),
        is_positive.alias("is_positive"),
    )
    return (
        scored.filter(
            col("score").isNotNull() & ~isnan("score") & col("is_positive").isNotNull()
        )
        .groupBy(*group_by, "score")
        .agg(
            count_if("is_positive").alias("positives"),
            count_if(~col("is_positive")).alias("negatives"),
        )
    )


def exact_auc(
    df: DataFrame,
    score: Column | str,
    is_positive: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``positive_count`` and the exact ``auc`` per group.

    The AUC is the fraction of positive-negative pairs in which the positive row scores higher,
    with ties counted as 0.5. It is null for a group that lacks either class.
    """
    return auc_from_counts(score_counts(df, score, is_positive, group_by), group_by)


def auc_from_counts(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`exact_auc` from the output of :func:`score_counts`.

    After one distributed sort, each task aggregates its partition locally into a few score ranges.
    """

    def aggregate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_group_start = np.arange(len(batch)) == 0
            for column in group_by:
                is_group_start[1:] |= (
                    np.diff(
                        batch[column].dictionary_encode("encode").indices.to_numpy()
                    )
                    != 0
                )
            starts = np.flatnonzero(is_group_start)
            positives, negatives = (
                batch["positives"].to_numpy(),
                batch["negatives"].to_numpy(),
            )
            neg_below = np.cumsum(negatives) - negatives
            wins = positives * (
                neg_below
                - neg_below[starts][np.cumsum(is_group_start) - 1]
                + negatives / 2
            )
            sums = [
                np.add.reduceat(values, starts)
                for values in (positives, negatives, wins)
            ]
            keys = batch.select([*group_by, SLICE]).take(starts)
            yield pa.record_batch(
                [*keys.columns, *sums],
                names=[*keys.column_names, "positives", "negatives", "wins"],
            )

    sorted_counts = counts.repartitionByRange(*group_by, "score").sortWithinPartitions(
        *group_by, "score"
    )
    indexed = sorted_counts.select(
        *group_by, monotonically_increasing_id().alias(SLICE), "positives", "negatives"
    )
    ranges = indexed.mapInArrow(
        aggregate_ranges,
        StructType([*indexed.schema, StructField("wins", DoubleType())]),
    )
    return auc_from_ranges(ranges, group_by, SLICE)


def tied_pair_wins() -> Column:
    """Return ``wins`` for ``positives`` and ``negatives`` with the same score, counting each pair as 0.5."""
    return col("positives") / 2 * col("negatives")


def merge_score_ranges(
    ranges: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each group's disjoint score ranges into one. ``order_by`` must sort them by ascending score.

    Each range has ``positives``, ``negatives`` and ``wins``, the Mann-Whitney U statistic within the range.
    Its positives also outrank all negatives in lower ranges, so those pairs are added to ``wins``.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    neg_below = coalesce(F.sum("negatives").over(preceding_window), lit(0)).cast(
        "double"
    )
    return (
        ranges.withColumn("wins", col("wins") + col("positives") * neg_below)
        .groupBy(*group_by)
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("positives", "negatives", "wins")
            ]
        )
    )


def auc_from_ranges(
    ranges: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Compute :func:`exact_auc` from a modest number of score ranges per group (see :func:`merge_score_ranges`)."""
    positives = col("positives")
    negatives = col("negatives")
    return merge_score_ranges(ranges, group_by, order_by).select(
        *group_by,
        (positives + negatives).alias("row_count"),
        positives.alias("positive_count"),
        try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def roc_points(df: DataFrame, score: Column | str, is_positive: Column) -> DataFrame:
    """Return one ROC point per distinct score, highest first, with class counts at or above that threshold."""
    increments = {
        "point_no": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    return with_running_totals(
        score_counts(df, score, is_positive), [desc("score")], increments
    ).select(
        "point_no",
        col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "true_positives_total").alias("tpr"),
        try_divide("false_positives", "false_positives_total").alias("fpr"),
    )
