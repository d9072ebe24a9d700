"""Parse delivered CSV files stored as a table of raw lines: ``file_name, line_no, line_text``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, posexplode, size, when

from riskloom.functions.columns import require_columns
from riskloom.functions.csv_fields import (
    NUMBER_PATTERNS,
    inferred_type,
    is_number,
    missing_to_null,
    split_fields,
)
from riskloom.operators.ordering import first_rows_per_group
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, DELIVERED_FIELDS

OK = "ok"
PARSE_STATUSES = (OK, "bad_shape", "bad_number", "no_id")

_LINE_COLUMNS = ("file_name", "line_no", "line_text")


def parse_lines(
    lines: DataFrame,
    field_types: Mapping[str, str] = DELIVERED_FIELDS,
    key: str = APPLICANT,
) -> DataFrame:
    """Parse each non-header line into the columns in ``field_types``, with a parse status in ``verdict``.

    The status is the first that applies: 'bad_shape' for malformed quoting or too many fields,
    'bad_number', 'no_id', otherwise 'ok'. Short lines are padded with nulls. Only 'ok' lines get parsed values.
    """
    require_columns(lines, _LINE_COLUMNS, "application_lines")
    split_df = lines.filter(col("line_no") > 0).withColumn(
        "_fields", split_fields(col("line_text"))
    )
    string_df = split_df.withColumns(
        {
            name: missing_to_null(get("_fields", index))
            for index, name in enumerate(field_types)
        }
    )

    has_valid_numbers = lit(True)
    for name, type_name in field_types.items():
        if type_name in NUMBER_PATTERNS:
            has_valid_numbers &= col(name).isNull() | is_number(col(name), type_name)
    parse_status = (
        when(
            col("_fields").isNull() | (size("_fields") > len(field_types)), "bad_shape"
        )
        .when(~has_valid_numbers, "bad_number")
        .when(col(key).isNull(), "no_id")
        .otherwise(OK)
    )
    typed_columns = {
        name: when(col("verdict") == OK, col(name).try_cast(dtype))
        for name, dtype in field_types.items()
    }
    return (
        string_df.withColumn("verdict", parse_status)
        .withColumns(typed_columns)
        .drop("_fields")
    )


def write_accepted_and_quarantined(
    lines: DataFrame, accepted: Location, quarantine: Location
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once, write valid ones as typed rows, and quarantine the rest with their raw text and status."""
    parsed_df = parse_lines(lines).persist()
    try:
        is_valid = col("verdict") == OK
        return (
            accepted.write_table(parsed_df.filter(is_valid).drop("line_text")),
            quarantine.write_table(parsed_df.filter(~is_valid).drop(*DELIVERED_FIELDS)),
        )
    finally:
        parsed_df.unpersist()


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the type of each header field in each file from all of the file's parseable lines.

    Empty lines, lines with malformed quoting and lines with more fields than the header are skipped. Counts are
    pre-aggregated by line width before the join to the headers, so a large file is never joined row by row.
    """
    require_columns(lines, _LINE_COLUMNS, "application_lines")

    def explode_fields(df: DataFrame) -> DataFrame:
        split_df = df.filter(col("line_text") != "").withColumn(
            "fields", split_fields(col("line_text"))
        )
        return split_df.select(
            "file_name",
            size("fields").alias("width"),
            posexplode("fields").alias("at", "text"),
        )

    headers = explode_fields(lines.filter(col("line_no") == 0))
    value = missing_to_null(col("text"))
    count_exprs = {
        "rows": count("*"),
        "values": count(value),
        "integers": count_if(is_number(value, "bigint")),
        "numbers": count_if(is_number(value, "double")),
    }
    field_stats = (
        explode_fields(lines.filter(col("line_no") > 0))
        .groupBy("file_name", col("width").alias("line_width"), "at")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .join(headers.select("file_name", "at", "width"), ["file_name", "at"])
        .filter(col("line_width") <= col("width"))
        .groupBy("file_name", "at")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    # Every line has a first field, so that field's row count equals the file's line count.
    line_counts = field_stats.filter(col("at") == 0).select(
        "file_name", col("rows").alias("lines")
    )
    return (
        headers.join(field_stats, ["file_name", "at"], "left")
        .join(line_counts, "file_name", "left")
        .fillna(0, subset=["lines", *count_exprs])
        .select(
            "file_name",
            (col("at") + 1).alias("field_no"),
            col("text").alias("column_name"),
            inferred_type(*map(col, ("lines", "values", "integers", "numbers"))).alias(
                "inferred_type"
            ),
            col("values").alias("value_count"),
            (col("lines") - col("values")).alias("missing_count"),
        )
    )


def first_records(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` records of each file, indexed from 0, excluding headers and empty lines."""
    require_columns(lines, _LINE_COLUMNS, "application_lines")
    records = lines.filter((col("line_no") > 0) & (col("line_text") != "")).select(
        *_LINE_COLUMNS
    )
    head_df = first_rows_per_group(
        records, limit, ["file_name"], ["line_no"], "record_index"
    )
    return head_df.select("file_name", "record_index", "line_no", "line_text")
