"""Locate and read the input tables in a data folder, each stored as Parquet or as CSV with a header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.columns import require_columns
from riskloom.sources.csv_files import MULTI_LINE_SETTING, read_csv
from riskloom.sources.location import Location
from riskloom.sources.schemas import COLUMN_TYPES, INPUT_TABLES

Tables = Mapping[str, DataFrame]

CSV_SUFFIXES = (".csv", ".csv.gz")
_SUFFIXES = (".parquet", *CSV_SUFFIXES)


def find_table(
    spark: SparkSession, data_dir: str, name: str, suffixes: Sequence[str] = _SUFFIXES
) -> Location:
    """Find the file or folder ``<name>.parquet``, ``<name>.csv`` or ``<name>.csv.gz``, ignoring file name case."""
    folder = Location(spark, data_dir)
    default_location = folder / (name + suffixes[0])
    if default_location.exists():
        return default_location
    entries = {entry.lower(): entry for entry in folder.names()}
    for suffix in suffixes:
        if name + suffix in entries:
            return folder / entries[name + suffix]
    raise FileNotFoundError(f"{data_dir} holds no table {name} ({', '.join(suffixes)})")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, lowercasing the column names and leaving the values as stored.

    CSV files may have line breaks inside quotes if the session sets ``spark.riskloom.csv.multiLine`` to true.
    """
    location = find_table(spark, data_dir, name)
    if not location.path.lower().endswith(".parquet"):
        multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
        return read_csv(spark, location.path, COLUMN_TYPES.get(name), multi_line)
    df = location.read_table()
    lowercase_columns = [column.lower() for column in df.columns]
    return df if lowercase_columns == df.columns else df.toDF(*lowercase_columns)


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Read input tables concurrently, keyed by name. Defaults to the eight tables used by the scoring job."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def read_feature_inputs(
    spark: SparkSession, data_dir: str, names: Sequence[str] = INPUT_TABLES
) -> dict[str, DataFrame]:
    """Call :func:`read_tables` and validate required columns, since a missing one would silently drop features.

    Credit card statements have no required columns.
    """
    tables = read_tables(spark, data_dir, names)
    for name, df in tables.items():
        require_columns(
            df, [] if name == "credit_card_bal" else COLUMN_TYPES[name], name
        )
    return tables


def table_versions(
    spark: SparkSession, data_dir: str, names: Sequence[str] = INPUT_TABLES
) -> dict[str, list]:
    """Return a fingerprint per table that changes when the table is rewritten or read from a different folder."""
    locations = {name: find_table(spark, data_dir, name) for name in names}
    return {
        name: [location.path, *location.signature()]
        for name, location in locations.items()
    }
