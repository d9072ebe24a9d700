"""Data quality jobs that validate the input tables before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from riskloom.features.applications import ORIGIN, is_default
from riskloom.features.matrix import get_all_applicants
from riskloom.functions.columns import floating_columns, numeric_columns, quoted
from riskloom.functions.numeric import finite, sentinel_to_null
from riskloom.operators.drift import population_stability
from riskloom.operators.frames import melt, create_small_df, union_all, nan_to_null
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATION_TABLES,
    CREDIT,
    HISTORY_TABLES,
    KEYS,
    LOAN,
    MISSING_DAY_SENTINEL,
    TARGET,
)
from riskloom.sources.tables import read_tables

_LOAN_HISTORIES = ("pos_cash_bal", "installments_payments", "credit_card_bal")

# The parent tables of each key, and the foreign keys as (child table, key column).
_PARENT_TABLES = {
    APPLICANT: APPLICATION_TABLES,
    CREDIT: ("bureau",),
    LOAN: ("previous_application",),
}
_FOREIGN_KEYS = (
    *[
        (child, APPLICANT)
        for child in ("bureau", "previous_application", *_LOAN_HISTORIES)
    ],
    ("bureau_balance", CREDIT),
    *[(child, LOAN) for child in _LOAN_HISTORIES],
)

_COVERAGE_FLAGS = {
    "has_previous": "previous_application",
    "has_pos": "pos_cash_bal",
    "has_installments": "installments_payments",
    "has_card": "credit_card_bal",
}


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphans, childless parents, duplicate rows and key skew for each foreign key."""
    tables = read_tables(spark, data_dir)
    child_dfs = [_child_keys(tables[name], name) for name in HISTORY_TABLES]
    parent_dfs = [
        tables[parent].select(
            lit(fk_index).alias("link"),
            col(key).alias("key"),
            lit(True).alias("is_parent"),
        )
        for fk_index, (_, key) in enumerate(_FOREIGN_KEYS)
        for parent in _PARENT_TABLES[key]
    ]
    row_count = col("rows")
    has_key = col("key").isNotNull()
    is_orphan = has_key & col("is_parent").isNull()
    report = (
        union_all([*child_dfs, *parent_dfs])
        .groupBy("link", "key")
        .agg(
            F.sum(row_count).alias("rows"),
            count(row_count).alias("distinct_rows"),
            F.max("is_parent").alias("is_parent"),
        )
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_key, row_count)).alias("null_key_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            count_if(has_key & row_count.isNull()).alias("childless_parents"),
            F.max(when(has_key, row_count)).alias("max_rows_per_key"),
            F.sum(row_count - col("distinct_rows")).alias("repeated_rows"),
        )
    )
    fk_rows = [
        (fk_index, *foreign_key) for fk_index, foreign_key in enumerate(_FOREIGN_KEYS)
    ]
    fk_df = create_small_df(
        spark, fk_rows, "link int, child_table string, key_column string"
    )
    return fk_df.join(report, "link", "left").drop("link").fillna(0)


def _child_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per foreign key and distinct child table row, with that row's occurrence count."""
    key_structs = [
        f"struct({fk_index} AS link, {key} AS key)"
        for fk_index, (child, key) in enumerate(_FOREIGN_KEYS)
        if child == table_name
    ]
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("rows"))
    return row_counts.selectExpr(f"inline(array({', '.join(key_structs)}))", "rows")


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric non-key input column: missing, sentinel, zero and distinct counts, min, max and mean."""
    tables = read_tables(spark, data_dir)
    group_keys = ["table_name", "column_name"]
    row_count = col("rows")
    value = coalesce("fraction", col("whole").cast("double"))
    valid_value = finite(sentinel_to_null(value, MISSING_DAY_SENTINEL))
    profile = (
        union_all(_cells(df, name) for name, df in tables.items())
        .groupBy(*group_keys, "whole", "fraction")
        .agg(count("*").alias("rows"))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("missing_count"),
            F.sum(when(value == MISSING_DAY_SENTINEL, row_count)).alias(
                "sentinel_count"
            ),
            F.sum(when(value == 0, row_count)).alias("zero_count"),
            count(value).alias("distinct_count"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
            (
                F.sum(valid_value * row_count)
                / F.sum(when(valid_value.isNotNull(), row_count))
            ).alias("mean_value"),
        )
    )
    expected_columns = [
        (name, column)
        for name, df in tables.items()
        for column in numeric_columns(df, exclude=KEYS)
    ]
    count_columns = [name for name in profile.columns if name.endswith("_count")]
    expected_df = create_small_df(
        spark, expected_columns, "table_name string, column_name string"
    )
    return expected_df.join(profile, group_keys, "left").fillna(0, subset=count_columns)


def _cells(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot to one row per numeric value. Integers get their own column, as large ones lose precision as doubles."""
    float_columns = floating_columns(df, exclude=KEYS)
    integer_columns = numeric_columns(df, exclude=[*KEYS, *float_columns])
    column_groups = [
        (integer_columns, "whole", "bigint"),
        (float_columns, "fraction", "double"),
    ]
    cleaned_df = nan_to_null(df)
    melted_df = union_all(
        melt(cleaned_df, [], columns, "column_name", value_name, dtype)
        for columns, value_name, dtype in column_groups
    )
    return melted_df.withColumn("table_name", lit(table_name))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants and defaults by combination of available history sources, to size the thin-file population."""
    tables = read_tables(spark, data_dir)
    balance_flags = (
        tables["bureau_balance"]
        .select(CREDIT)
        .distinct()
        .withColumn("has_balance", lit(True))
    )
    credits = tables["bureau"].join(balance_flags, CREDIT, "left")
    applications = get_all_applicants(tables).select(
        APPLICANT, TARGET, lit(True).alias("is_application")
    )
    coverage_dfs = [
        credits.select(APPLICANT, lit(True).alias("has_bureau"), "has_balance"),
        *(
            tables[name].select(APPLICANT, lit(True).alias(flag))
            for flag, name in _COVERAGE_FLAGS.items()
        ),
    ]
    flags = ["has_bureau", "has_balance", *_COVERAGE_FLAGS]
    count_exprs = {
        "applicant_count": count("is_application"),
        "labelled_count": count(TARGET),
        "default_count": count_if(is_default()),
    }
    # Unioning the sources needs one shuffle on the applicant key; joining them would need one per source.
    return (
        union_all([applications, *coverage_dfs])
        .groupBy(APPLICANT)
        .agg(
            *[(count(flag) > 0).alias(flag) for flag in flags],
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .filter(col("applicant_count") > 0)
        .groupBy(*flags)
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
        .withColumn("default_rate", try_divide("default_count", "labelled_count"))
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each application column between the train and test sets."""
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    columns = [
        column for column in tables["application_test"].columns if column != APPLICANT
    ]
    return population_stability(
        get_all_applicants(tables), col(ORIGIN) == "train", columns
    )
