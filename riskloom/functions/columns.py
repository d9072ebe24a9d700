"""Helpers for selecting, validating and quoting columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast if required columns are missing, reporting the table name and every missing column."""
    present = set(df.columns)
    missing = [column for column in dict.fromkeys(columns) if column not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks the column(s) {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name for ``F.col`` and SQL expressions, so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, all of which are treated as categorical."""
    return _columns_of_type(df, (StringType,), exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_of_type(df, (NumericType,), exclude)


def floating_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinity."""
    return _columns_of_type(df, (DoubleType, FloatType), exclude)


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]
