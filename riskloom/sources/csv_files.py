"""Read CSV inputs with headers into typed DataFrames, and read and write the score file."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.columns import quoted
from riskloom.functions.csv_fields import (
    inferred_type,
    is_number,
    missing_to_null,
    split_fields,
)
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, TARGET

MULTI_LINE_SETTING = "spark.riskloom.csv.multiLine"

_NO_SEPARATOR = "\x1f\x1e\x1d"
_CORRUPT_RECORD = "_misfit"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of such files, and lowercase the column names.

    Missing-value tokens are converted to null before casting, because Spark's reader supports only one token and
    would infer a numeric column containing ``NA`` as string. Columns listed in ``types`` are cast to that type, and
    an invalid value fails the job. The remaining types are inferred, which requires an extra pass.

    Short records are padded with nulls. A record with too many fields or malformed quoting fails the job with an
    error naming its file, regardless of which columns are selected. ``multi_line`` allows line breaks inside
    quoted fields, but makes files non-splittable.
    """
    column_names, records = (
        _read_multi_line_records if multi_line else _read_single_line_records
    )(spark, path)
    hint = (
        ""
        if multi_line
        else f" (for line breaks inside quotes, set {MULTI_LINE_SETTING} or --multi-line)"
    )
    error_reason = lit(
        f": a record has broken quoting or more than {len(column_names)} fields{hint}: "
    )
    error_message = concat("file", error_reason, left("record", lit(200)))
    validated_fields = when(
        array_size("fields") <= len(column_names), col("fields")
    ).otherwise(raise_error(error_message))
    # Wrap the validation in explode so that it survives column pruning and runs once per record.
    validated_df = records.select(explode(array(validated_fields)).alias("fields"))
    string_df = validated_df.select(
        *[
            missing_to_null(get("fields", index)).alias(name.lower())
            for index, name in enumerate(column_names)
        ]
    )
    column_types = dict(types or {})
    column_types |= infer_types(
        string_df, [name for name in string_df.columns if name not in column_types]
    )
    return string_df.select(
        *[_parse_column(name, column_types[name], path) for name in string_df.columns]
    )


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Read one record per line. Spark's reader only strips and checks headers, as it silently repairs bad lines."""
    lines = spark.read.csv(
        path, header=True, sep=_NO_SEPARATOR, quote="", enforceSchema=False
    )
    (header,) = lines.columns
    record = col(quoted(header))
    column_names = [
        name or f"_c{index}" for index, name in enumerate(next(csv.reader([header])))
    ]
    return column_names, lines.select(
        _file_path_column(),
        record.alias("record"),
        split_fields(record).alias("fields"),
    )


def _read_multi_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Parse multi-line records with Spark's reader, keeping the raw text of those that do not match the header."""
    _require_closed_quotes(spark, path)
    options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    schema = spark.read.csv(path, **options).schema
    read_schema = StructType([*schema, StructField(_CORRUPT_RECORD, StringType())])
    raw_df = spark.read.csv(
        path,
        read_schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
        **options,
    )
    corrupt_record = btrim(_CORRUPT_RECORD, lit("\r\n"))
    fields = when(corrupt_record.isNull(), array(*map(quoted, schema.names))).otherwise(
        split_fields(corrupt_record)
    )
    return schema.names, raw_df.select(
        _file_path_column(), corrupt_record.alias("record"), fields.alias("fields")
    )


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise if any file has an unclosed quote.

    An unclosed quote in the last column would consume the rest of the file and still match the schema.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    quotes_per_file = (
        spark.read.text(path)
        .groupBy(_file_path_column())
        .agg(F.sum(quote_count).alias("quotes"))
    )
    if malformed_file := quotes_per_file.filter(col("quotes") % 2 == 1).first():
        raise ValueError(
            f"{malformed_file['file']}: a record has broken quoting, with a quote that is never closed"
        )


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the type of each given string column from all of its rows."""
    if not columns:
        return {}

    def infer_column_type(name: str) -> Column:
        value = col(quoted(name))
        integer_count = count_if(is_number(value, "bigint"))
        numeric_count = count_if(is_number(value, "double"))
        return inferred_type(count("*"), count(value), integer_count, numeric_count)

    return dict(zip(columns, df.agg(*map(infer_column_type, columns)).first()))


def _parse_column(name: str, type_name: str, path: str) -> Column:
    raw_value = col(quoted(name))
    if type_name == "string":
        return raw_value
    normalized_value = raw_value
    if type_name in ("int", "bigint"):
        # Exports write integers as "12.0" whenever the column contains a missing value.
        normalized_value = when(
            raw_value.endswith(".0"), left(raw_value, length(raw_value) - 2)
        ).otherwise(raw_value)
    error_message = concat(
        lit(f"{path}: column {name} should hold {type_name} values, but has "),
        raw_value,
    )
    return when(
        raw_value.isNotNull(),
        coalesce(normalized_value.try_cast(type_name), raise_error(error_message)),
    ).alias(name)


def write_score_file(
    scores: DataFrame, location: Location, single_file: bool = False
) -> DataFrame:
    """Publish ``SK_ID_CURR,TARGET`` as headed CSV, replacing earlier output, and read it back.

    Every task writes a file of its own unless ``single_file`` is set, which suits small outputs only.
    """
    output_df = scores.select(
        col(APPLICANT).alias(APPLICANT.upper()), col(TARGET).alias(TARGET.upper())
    )
    (output_df.repartition(1) if single_file else output_df).write.csv(
        location.path, mode="overwrite", header=True
    )
    return read_score_file(location)


def read_score_file(location: Location) -> DataFrame:
    """Read the applicant IDs and scores from a score file."""
    return location.spark.read.csv(
        location.path, schema=f"{APPLICANT} bigint, {TARGET} double", header=True
    )
