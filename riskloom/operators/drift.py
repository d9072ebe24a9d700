"""Population stability index (PSI) between training and non-training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from riskloom.functions.columns import numeric_columns
from riskloom.functions.numeric import fast_round
from riskloom.operators.frames import (
    melt_by_index,
    fill_missing_groups,
    map_indices_to_names,
    nan_to_null,
)
from riskloom.operators.ordering import with_running_totals

# Lower bound on bin shares, which keeps the logarithm finite when a bin is empty in one split.
_MIN_BIN_SHARE = 0.0001


def population_stability(
    df: DataFrame,
    is_train: Column,
    columns: Sequence[str],
    num_bins: int = 10,
    computed: bool = False,
) -> DataFrame:
    """Return ``column_name, bin_count, psi, train_missing, test_missing``, treating non-training rows as test rows.

    Numeric columns are binned at the exact quantiles of their training values, and other columns get one bin
    per value. Null and NaN share an additional bin. If a split is empty, its missing share and ``psi`` are null.

    Set ``computed`` for derived values, whose floating-point error varies with row order and would split ties
    at bin edges. They are rounded to nine decimals and cast to single precision before binning.
    """
    labeled = nan_to_null(df.withColumn("_is_train", is_train))
    splits = {"train": count_if("_is_train"), "test": count_if(~col("_is_train"))}
    row_counts = [count.alias(split) for split, count in splits.items()]
    numeric_cols = [column for column in numeric_columns(df) if column in columns]
    categorical_cols = [column for column in columns if column not in numeric_cols]

    def count_values(names: Sequence[str], value_type: str) -> DataFrame:
        melted = melt_by_index(
            labeled, ["_is_train"], names, "column_name", "value", value_type
        )
        if computed and value_type == "double":
            melted = melted.withColumn("value", fast_round("value", 9).cast("float"))
        return melted.groupBy("column_name", "value").agg(*row_counts)

    by_value = count_values(categorical_cols, "string").withColumnRenamed(
        "value", "bin"
    )
    by_quantile = _quantile_bins(count_values(numeric_cols, "double"), num_bins)
    binned = map_indices_to_names(
        by_value, "column_name", categorical_cols
    ).unionByName(map_indices_to_names(by_quantile, "column_name", numeric_cols))

    totals = labeled.agg(*row_counts).first()
    share = {split: try_divide(split, lit(totals[split])) for split in splits}
    expected, actual = (
        when(share[split] < _MIN_BIN_SHARE, _MIN_BIN_SHARE).otherwise(share[split])
        for split in splits
    )
    is_missing = col("bin").isNull().cast("int")
    report = binned.groupBy("column_name").agg(
        F.count("*").cast("int").alias("bin_count"),
        F.sum((actual - expected) * log(actual / expected)).alias("psi"),
        *[
            F.sum(share[split] * is_missing).alias(f"{split}_missing")
            for split in splits
        ],
    )
    return fill_missing_groups(report, "column_name", columns, zero=["bin_count"])


def _quantile_bins(counts: DataFrame, num_bins: int) -> DataFrame:
    """Aggregate per-value counts into quantile bins of the training data.

    A bin edge is below a value exactly when the number of smaller training values reaches the edge's
    rank. A cumulative count therefore assigns every value to a bin without computing the edges.
    """
    has_value = col("value").isNotNull()
    train_count = when(has_value, col("train")).otherwise(0)
    cumulative = with_running_totals(
        counts, ["value"], {"seen": train_count}, ["column_name"]
    )
    count_below = col("seen") - col("train")
    total = col("seen_total")
    bin_index = when(
        total > 0, least(floor(count_below * num_bins / total), lit(num_bins - 1))
    ).otherwise(0)
    return cumulative.groupBy(
        "column_name", when(has_value, bin_index).cast("string").alias("bin")
    ).agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
