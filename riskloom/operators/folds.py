"""Seeded cross-validation folds that depend only on keys and labels, not on row order or file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.operators.ordering import with_positions

FOLD = "fold"


def shuffled_order(key: str, seed: int) -> list[Column]:
    """Return sort expressions that put unique keys in a deterministic pseudo-random order."""
    return [xxhash64(lit(seed).cast("bigint"), key), col(key)]


def with_folds(
    df: DataFrame, key: str, num_folds: int, seed: int, stratify_by: str | None = None
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin in pseudo-random order. Fold sizes differ by at most 1.

    With ``stratify_by``, rows are sorted by class first, so the same guarantee holds within every class.
    The sort shuffles all columns, so pass only the key and label of a wide table.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    stratify_cols = [stratify_by] if stratify_by else []
    ranked = with_positions(df, [*stratify_cols, *shuffled_order(key, seed)], "_turn")
    return ranked.withColumn(FOLD, (col("_turn") % num_folds + 1).cast("int")).drop(
        "_turn", "_turn_total"
    )
