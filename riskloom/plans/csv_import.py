"""One-time conversion of CSV inputs to typed Parquet tables, so downstream jobs read splittable, columnar files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from riskloom.concurrency import map_concurrently
from riskloom.functions.columns import quoted, require_columns, string_columns
from riskloom.functions.numeric import finite
from riskloom.operators.frames import union_all
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import COLUMN_TYPES, INPUT_TABLES
from riskloom.sources.tables import CSV_SUFFIXES, find_table
from riskloom.sources.workspace import resolve_output_folder


def import_csv_tables(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eight input tables as ``<name>.parquet``, overwriting existing ones, and return their ``control_totals``.

    Quoted fields may span lines, so each file is read by one task: supply large tables as a directory of files. Missing
    columns and unclosed quotes are detected before any write. Extra fields fail the job with an error naming the file.
    """
    output = resolve_output_folder(spark, output_dir, "csv_import")

    def read_and_validate(name: str) -> DataFrame:
        path = find_table(spark, csv_dir, name, CSV_SUFFIXES).path
        df = read_csv(spark, path, COLUMN_TYPES[name], multi_line=True)
        require_columns(df, COLUMN_TYPES[name], name)
        return df

    def write_and_audit(name: str) -> DataFrame:
        totals = control_totals((output / f"{name}.parquet").write_table(tables[name]))
        return totals.select(lit(name).alias("table_name"), "*")

    tables = dict(
        zip(INPUT_TABLES, map_concurrently(spark, read_and_validate, INPUT_TABLES))
    )
    return (output / "control_totals").write_table(
        union_all(map_concurrently(spark, write_and_audit, INPUT_TABLES))
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute one row of control totals per column in a single pass, for reconciliation against the source.

    All columns get row and null counts. String columns also get counts of multiline values and code points, and
    numeric columns get the sum of their finite values.
    """
    text_columns = string_columns(df)

    def build_totals(name: str) -> Column:
        value, null = col(quoted(name)), lit(None)
        if name in text_columns:
            multiline_count = count_if(value.contains("\n"))
            char_count = zeroifnull(F.sum(length(value)))
            total = null
        else:
            multiline_count = null
            char_count = null
            total = zeroifnull(F.sum(finite(value.cast("double"))))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            multiline_count.cast("bigint").alias("multiline_count"),
            char_count.cast("bigint").alias("char_count"),
            total.cast("double").alias("value_sum"),
        )

    return df.agg(array(*map(build_totals, df.columns)).alias("totals")).select(
        inline("totals")
    )
