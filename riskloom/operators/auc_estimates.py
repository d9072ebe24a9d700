"""AUC uncertainty estimates: guaranteed bounds from a cheap histogram, and sampling error from a bootstrap."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    signum,
    stddev_samp,
    try_divide,
    when,
)

from riskloom.functions.numeric import as_column, is_finite
from riskloom.operators.auc import (
    auc_from_ranges,
    exact_auc,
    score_counts,
    tied_pair_wins,
)
from riskloom.operators.ordering import with_positions
from riskloom.sources.workspace import checkpointed

_BINS_PER_DOUBLING = 512
# Keeps the shifted log2 positive: every positive double is greater than 2 ** -1075.
_EXPONENT_OFFSET = 1075

_SCORES_PER_CHUNK = 8192


def bounded_auc(
    df: DataFrame,
    score: Column | str,
    is_positive: Column,
    group_col: str,
    width: float,
) -> DataFrame:
    """Estimate the AUC of the finite scores per group, with guaranteed bounds ``auc_low`` and ``auc_high``.

    Rows are counted into fixed logarithmic bins in one pass, without a sort. The only error comes from
    pairs within a bin that holds distinct scores. Groups whose bounds would be more than ``width`` apart
    fall back to the exact AUC.
    """
    scored = df.select(
        group_col,
        as_column(score).cast("double").alias("score"),
        is_positive.alias("is_positive"),
    )
    scored = scored.filter(is_finite("score") & col("is_positive").isNotNull())
    magnitude = floor((log2(F.abs("score")) + _EXPONENT_OFFSET) * _BINS_PER_DOUBLING)
    bins = checkpointed(
        scored.groupBy(
            group_col, coalesce(signum("score") * magnitude, lit(0.0)).alias("bin")
        )
        .agg(
            count_if("is_positive").alias("positives"),
            count_if(~col("is_positive")).alias("negatives"),
            (F.min("score") < F.max("score")).alias("mixed"),
        )
        .withColumn("wins", tied_pair_wins())
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    uncertain_wins = F.sum(col("wins") * col("mixed").cast("int"))
    errors = bins.groupBy(group_col).agg(
        try_divide(uncertain_wins, pair_count).alias("error")
    )
    estimates = auc_from_ranges(bins, [group_col], "bin").join(errors, group_col)

    fallback_keys = errors.filter(2 * col("error") > width).select(group_col)
    if not fallback_keys.isEmpty():
        exact = exact_auc(
            scored.join(fallback_keys, group_col, "left_semi"),
            "score",
            col("is_positive"),
            [group_col],
        )
        estimates = estimates.join(fallback_keys, group_col, "left_anti").unionByName(
            exact.withColumn("error", lit(0.0))
        )

    auc, error = col("auc"), col("error")
    low = greatest(auc - error, lit(0.0))
    high = least(auc + error, lit(1.0))
    has_auc = auc.isNotNull()
    return estimates.withColumns(
        {"auc_low": when(has_auc, low), "auc_high": when(has_auc, high)}
    ).drop("error")


def bootstrap_auc(
    df: DataFrame,
    score: Column | str,
    is_positive: Column,
    group_col: str,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the exact AUC, ``std_error`` and 95% confidence interval per value of the string column ``group_col``.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so rows with the same
    score can be sampled together without replicating them. Scores are sampled in chunks of consecutive
    ranks, each with its own seeded generator, which makes the result independent of the partitioning.
    """

    def resample_chunk(key: tuple[pa.Scalar, ...], counts: pa.Table) -> pa.Table:
        group_value, chunk_id = (part.as_py() for part in key)
        rng = np.random.default_rng(
            [seed, zlib.crc32(str(group_value).encode()), chunk_id]
        )
        counts = counts.sort_by("rank")
        # Resample 0 holds the observed counts.
        positives, negatives = (
            np.vstack([observed, rng.poisson(observed, (num_resamples, len(observed)))])
            for observed in (
                counts["positives"].to_numpy(),
                counts["negatives"].to_numpy(),
            )
        )
        return pa.table(
            {
                group_col: pa.array([group_value] * (num_resamples + 1), pa.string()),
                "chunk": np.full(num_resamples + 1, chunk_id),
                "resample": np.arange(num_resamples + 1),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "wins": (positives * (negatives.cumsum(axis=1) - negatives / 2)).sum(
                    axis=1
                ),
            }
        )

    schema = f"{group_col} string, chunk bigint, resample bigint, positives bigint, negatives bigint, wins double"
    chunks = (
        with_positions(
            score_counts(df, score, is_positive, [group_col]),
            ["score"],
            "rank",
            [group_col],
        )
        .withColumn("chunk", floor(col("rank") / _SCORES_PER_CHUNK))
        .groupBy(group_col, "chunk")
        .applyInArrow(resample_chunk, schema)
    )
    is_observed = col("resample") == 0
    resampled_auc = when(~is_observed, col("auc"))
    return (
        auc_from_ranges(chunks, [group_col, "resample"], "chunk")
        .groupBy(group_col)
        .agg(
            F.max(when(is_observed, col("row_count"))).alias("row_count"),
            F.max(when(is_observed, col("auc"))).alias("auc"),
            stddev_samp(resampled_auc).alias("std_error"),
            percentile(resampled_auc, 0.025).alias("auc_low"),
            percentile(resampled_auc, 0.975).alias("auc_high"),
        )
    )
