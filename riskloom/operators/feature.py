"""Feature definitions, and the column metadata that makes a stored feature table self-describing.

Features are SQL expression strings rather than ``Column`` objects: a feature matrix has hundreds of them,
and building each from nested ``Column`` calls takes about twenty times as long.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from riskloom.functions.columns import quoted


@dataclass(frozen=True)
class Feature:
    """An output column and the SQL expression that computes it.

    A categorical feature also stores its ``level`` and its ``exact_name``, as the column name may be sanitized.
    """

    column: str
    sql: str
    level: str | None = None
    exact_name: str | None = None

    def to_column(self) -> Column:
        """Return the aliased expression, storing any level and exact name in the column metadata.

        The metadata survives joins and Parquet round trips. Its values are percent-encoded, because
        schemas pass through the Hadoop configuration, which expands ``${...}``.
        """
        if self.level is None:
            return expr(f"{self.sql} AS {quoted(self.column)}")
        metadata = {"feature": quote(self.exact_name), "level": quote(self.level)}
        return expr(self.sql).alias(self.column, metadata=metadata)


def feature_name(field: StructField) -> str:
    """Return the exact feature name from the column metadata, falling back to the column name."""
    return (
        unquote(field.metadata["feature"])
        if "feature" in field.metadata
        else field.name
    )


def feature_level(field: StructField) -> str | None:
    """Return the categorical level from the column metadata, if any."""
    return unquote(field.metadata["level"]) if "level" in field.metadata else None
