"""Feature clipping and imputation, needed because Spark ML rejects missing and infinite values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnan,
    least,
    lit,
    transform,
    when,
)

from riskloom.functions.arrays import double_array
from riskloom.functions.numeric import is_finite, nan_to_null
from riskloom.operators.frames import melt

_MAX_MAGNITUDE = 1e300
_MISSING_SENTINEL = -1e301


def build_tree_input(columns: Sequence[str]) -> Column:
    """Assemble the columns into an array of finite doubles for tree models.

    Trees depend only on value order, so infinities are clipped to extreme finite values. Missing values get a
    sentinel below that range, where a split can isolate them. The transform is stateless, so there is no data leakage.
    """

    def make_finite(value: Column) -> Column:
        clipped = least(greatest(value, lit(-_MAX_MAGNITUDE)), lit(_MAX_MAGNITUDE))
        return when(value.isNull() | isnan(value), _MISSING_SENTINEL).otherwise(clipped)

    return transform(double_array(columns), make_finite)


def fit_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's finite range as ``feature, low, high``, omitting columns with no finite values."""
    finite_df = melt(df, [], columns, "feature", "value", "double").filter(
        is_finite("value")
    )
    return finite_df.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )


def clip_and_impute(
    df: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str],
    bounds: DataFrame,
) -> DataFrame:
    """Return finite values in long format, preserving each feature's scale for scale-sensitive models.

    Infinities are 'clipped' to the bounds, and missing values are 'filled' with one less than the lower
    bound. Features without bounds are dropped. ``bounds`` has at most one row per column, so it is broadcast.
    """
    value = nan_to_null("value")
    bounded = (
        when(value.isNull(), col("low") - 1)
        .when(value == math.inf, col("high"))
        .when(value == -math.inf, col("low"))
        .otherwise(value)
    )
    treatment = (
        when(value.isNull(), "filled")
        .when(is_finite(value), "kept")
        .otherwise("clipped")
    )
    return (
        melt(df, keep_columns, columns, "feature", "value", "double")
        .join(broadcast(bounds), "feature")
        .select(
            *keep_columns,
            "feature",
            bounded.alias("feature_value"),
            treatment.alias("treatment"),
        )
    )
