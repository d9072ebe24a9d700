"""Pairwise Pearson correlations for wide tables, using the rows in which both columns are finite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt

from riskloom.functions.arrays import double_array, string_array, to_matrix

# Relative tolerance below which a sum of squared deviations is rounding error and the column counts as constant.
_VARIANCE_TOLERANCE = 1e-12

_MOMENTS_SCHEMA = (
    "a bigint, b bigint, rows bigint, product double, "
    "mean_a double, spread_a double, noise_a double, mean_b double, spread_b double, noise_b double"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a, feature_b, row_count, correlation`` for every column pair, with the earlier column first.

    Pairs in which either column is constant are excluded. Spark's built-in correlation matrix cannot skip
    missing values, and calling ``corr`` per pair would need tens of thousands of aggregates. Instead, each
    task computes its partition's moments with matrix products, and Spark merges them per pair.
    """
    num_columns = len(columns)
    moments = df.select(double_array(columns).alias("values")).mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_columns),
        _MOMENTS_SCHEMA,
    )

    row_count = col("rows")
    pair_window = Window.partitionBy("a", "b")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )

    def squared_deviations(side: str) -> Column:
        return col(f"spread_{side}") + row_count * col(f"offset_{side}") ** 2

    merged = (
        moments.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(col("product") + row_count * col("offset_a") * col("offset_b")).alias(
                "product"
            ),
            *[F.sum(squared_deviations(side)).alias(f"spread_{side}") for side in "ab"],
            *[F.sum(f"noise_{side}").alias(f"noise_{side}") for side in "ab"],
        )
    )
    names = string_array(columns)
    correlation = col("product") / sqrt("spread_a") / sqrt("spread_b")
    return merged.filter("spread_a > noise_a AND spread_b > noise_b").select(
        names[col("a")].alias("feature_a"),
        names[col("b")].alias("feature_b"),
        "row_count",
        least(greatest(correlation, lit(-1.0)), lit(1.0)).alias("correlation"),
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments per column pair. Entry ``[a, b]`` sums column a where both are finite."""
    center = None
    counts, sums, squares, products = np.zeros((4, num_columns, num_columns))
    for batch in batches:
        values = np.ma.masked_invalid(to_matrix(batch["values"], num_columns))
        if center is None:
            # Center on the first batch's median to avoid catastrophic cancellation in the subtractions below.
            center = np.ma.median(values, axis=0).filled(0.0)
        finite_mask = 1.0 - np.ma.getmaskarray(values)
        centered = (values - center).filled(0.0)
        counts += finite_mask.T @ finite_mask
        sums += centered.T @ finite_mask
        squares += (centered**2).T @ finite_mask
        products += centered.T @ centered
    if center is None:
        return

    a, b = np.nonzero(np.triu(counts, k=1))
    count = counts[a, b]
    comoment = products[a, b] - sums[a, b] * sums[b, a] / count
    moments = {"a": a, "b": b, "rows": count.astype(np.int64), "product": comoment}
    for side, i, j in (("a", a, b), ("b", b, a)):
        mean = center[i] + sums[i, j] / count
        moments[f"mean_{side}"] = mean
        moments[f"spread_{side}"] = squares[i, j] - sums[i, j] ** 2 / count
        moments[f"noise_{side}"] = (
            _VARIANCE_TOLERANCE * squares[i, j]
            + count * (_VARIANCE_TOLERANCE * mean) ** 2
        )
    yield pa.record_batch(moments)
