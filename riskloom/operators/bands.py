"""Equal-frequency binning of scored rows into risk bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, try_divide

from riskloom.operators.ordering import with_positions


def with_bands(
    df: DataFrame, num_bands: int, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``band`` column, where band 1 has the highest ``score`` values. Ties are broken by ``key``."""
    ranked = with_positions(df, [desc("score"), key], "_rank", group_by)
    band = expr(f"CAST({num_bands:d} * _rank DIV _rank_total + 1 AS int)")
    return ranked.withColumn("band", band).drop("_rank", "_rank_total")


def gains_table(
    banded: DataFrame, is_default: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each band's score statistics, default rate, lift and cumulative share of defaults."""
    band_stats = banded.groupBy(*group_by, "band").agg(
        count("*").alias("row_count"),
        count_if(is_default).alias("default_count"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        avg("score").alias("mean_score"),
    )
    group_window = Window.partitionBy(*group_by)
    total_defaults = F.sum("default_count").over(group_window)
    rate = col("default_count") / col("row_count")
    return band_stats.withColumns(
        {
            "default_rate": rate,
            "lift": try_divide(
                rate, total_defaults / F.sum("row_count").over(group_window)
            ),
            "captured_share": try_divide(
                F.sum("default_count").over(group_window.orderBy("band")),
                total_defaults,
            ),
        }
    )
