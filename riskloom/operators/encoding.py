"""Categorical encoding, split into a fit step (one aggregation job) and a transform step (column expressions).

Levels are matched exactly, including case, whitespace and Unicode form. A fitted encoding fixes the output
schema, so new rows can be encoded later without the training data.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
)

from riskloom.functions.arrays import string_array
from riskloom.functions.columns import quoted, string_columns
from riskloom.functions.numeric import as_column
from riskloom.operators.feature import Feature
from riskloom.operators.frames import collect_bounded, melt, create_small_df, union_all
from riskloom.operators.ordering import with_positions

MISSING_LEVEL = "nan"

# Every level becomes a column. Higher cardinality suggests that free text or an ID was treated as categorical.
MAX_LEVELS = 10_000
MAX_LEVELS_SETTING = "spark.riskloom.maxLevels"

LEVEL_COLUMNS = ("column_name", "level_name")
_LEVEL_KEY = ("table_name", *LEVEL_COLUMNS)


def level_name(value: Column | str) -> Column:
    """Return the categorical value, replacing null with the missing level."""
    return coalesce(as_column(value), lit(MISSING_LEVEL))


def melt_levels(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    missing_level: bool = True,
) -> DataFrame:
    """Unpivot categorical columns into ``column_name`` and ``level_name``, one row per input row and column.

    Nulls map to the missing level, or are dropped if ``missing_level`` is false.
    """
    melted = melt(df, id_cols, columns, *LEVEL_COLUMNS, "string")
    if missing_level:
        return melted.withColumn("level_name", level_name("level_name"))
    return melted.filter(col("level_name").isNotNull())


@dataclass(frozen=True)
class Level:
    """One level of a categorical column. ``label`` is the form of its text used in column names."""

    column: str
    index: int
    text: str
    label: str

    @property
    def test(self) -> str:
        """SQL predicate that matches this level's rows in the output of :meth:`Vocabulary.indexed`."""
        return f"{quoted(self.column)} = {self.index}"

    def column_name(self, prefix: str = "", suffix: str = "") -> str:
        return f"{prefix}{self.column}_{self.label}{suffix}"

    def feature(self, sql: str, prefix: str = "", suffix: str = "") -> Feature:
        """Build a feature named ``<prefix><column>_<level><suffix>``."""
        return Feature(
            self.column_name(prefix, suffix),
            sql,
            self.text,
            f"{prefix}{self.column}_{self.text}{suffix}",
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ordered levels of each categorical column of a table.

    If ``missing_level`` is true, each column's last level is ``nan`` and nulls map to it.
    """

    texts: Mapping[str, Sequence[str]]
    missing_level: bool = True

    @cached_property
    def levels(self) -> list[Level]:
        """All levels, in column order."""
        return [
            Level(column, index, text, label)
            for column, texts in self.texts.items()
            for index, (text, label) in enumerate(
                zip(texts, _make_column_labels(texts))
            )
        ]

    def find(self, column: str, text: str) -> Level | None:
        return next(
            (
                level
                for level in self.levels
                if (level.column, level.text) == (column, text)
            ),
            None,
        )

    def indexed(self, df: DataFrame) -> DataFrame:
        """Replace each categorical value with its level index, or -1 if it is not in the vocabulary."""
        return df.withColumns({column: self._index(column) for column in self.texts})

    def indicators(self) -> list[Feature]:
        """Return a 0/1 indicator feature per level, to be evaluated on the output of :meth:`indexed`."""
        return [level.feature(f"CAST({level.test} AS int)") for level in self.levels]

    def _index(self, column: str) -> Column:
        value = col(quoted(column)).cast("string")
        position = array_position(
            string_array(self.texts[column]),
            level_name(value) if self.missing_level else value,
        )
        return (coalesce(position, lit(0)) - 1).cast("int")


def _make_column_labels(texts: Sequence[str]) -> list[str]:
    """Return level labels that are safe in column names, leaving the text unchanged where possible.

    Spark resolves names case-insensitively and expands ``${...}`` in SQL. Levels affected by either
    get a checksum suffix. Every level in a collision is suffixed, so that no name resolves to the wrong
    level. The exception is the missing level, which always keeps its name.
    """
    folded_counts = Counter(map(_fold_case, texts))

    def make_label(text: str) -> str:
        if text == MISSING_LEVEL or (
            folded_counts[_fold_case(text)] == 1 and "${" not in text
        ):
            return text
        return f"{text.replace('$', '')}~{zlib.crc32(text.encode()):08x}"

    return [make_label(text) for text in texts]


def _fold_case(text: str) -> str:
    # When ignoring case, the JVM also treats the Turkish dotted and dotless i as equal to the ASCII i.
    return text.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def level_counts(
    tables: Mapping[str, DataFrame], missing_level: bool = True
) -> DataFrame:
    """Count rows per level of every string column, as ``table_name, column_name, level_name, row_count``."""
    melted = union_all(
        melt_levels(table, [], string_columns(table), missing_level).withColumn(
            "table_name", lit(name)
        )
        for name, table in tables.items()
    )
    return melted.groupBy(*_LEVEL_KEY).agg(count("*").alias("row_count"))


def vocabulary_table(
    tables: Mapping[str, DataFrame], missing_level: bool = True
) -> DataFrame:
    """Return :func:`level_counts` for storage, adding ``level_index`` and zero counts for unused missing levels."""
    counts = level_counts(tables, missing_level)
    order_by = ["level_name"]
    if missing_level:
        zero_counts = [
            (name, column, MISSING_LEVEL, 0)
            for name in tables
            for column in string_columns(tables[name])
        ]
        padded = counts.unionByName(
            create_small_df(counts.sparkSession, zero_counts, counts.schema.toDDL())
        )
        counts = padded.groupBy(*_LEVEL_KEY).agg(F.sum("row_count").alias("row_count"))
        order_by = [col("level_name") == MISSING_LEVEL, *order_by]
    indexed = with_positions(
        counts, order_by, "level_index", ["table_name", "column_name"]
    )
    return indexed.select(*_LEVEL_KEY, col("level_index").cast("int"), "row_count")


def collect_vocabularies(
    levels: DataFrame,
    columns_by_table: Mapping[str, Sequence[str]],
    missing_level: bool = True,
) -> dict[str, Vocabulary]:
    """Collect each table's vocabulary for the given columns from computed or stored :func:`level_counts`."""
    observed_levels = defaultdict(set)
    for table, column, text in _collect_levels(
        levels.select(*_LEVEL_KEY), "category levels"
    ):
        observed_levels[table, column].add(text)

    def sort_levels(texts: set[str]) -> list[str]:
        return (
            [*sorted(texts - {MISSING_LEVEL}), MISSING_LEVEL]
            if missing_level
            else sorted(texts)
        )

    return {
        table: Vocabulary(
            {column: sort_levels(observed_levels[table, column]) for column in columns},
            missing_level,
        )
        for table, columns in columns_by_table.items()
    }


def _collect_levels(levels: DataFrame, description: str) -> list[Row]:
    limit = int(levels.sparkSession.conf.get(MAX_LEVELS_SETTING, str(MAX_LEVELS)))
    return collect_bounded(
        levels, limit, f"{description}; {MAX_LEVELS_SETTING} raises the limit"
    )


def fit_vocabularies(
    tables: Mapping[str, DataFrame], missing_level: bool = True
) -> dict[str, Vocabulary]:
    """Fit vocabularies on the string columns of all tables in one job. Levels are sorted by code point."""
    columns_by_table = {name: string_columns(table) for name, table in tables.items()}
    return collect_vocabularies(
        level_counts(tables, missing_level), columns_by_table, missing_level
    )


def fit_vocabulary(df: DataFrame, missing_level: bool = True) -> Vocabulary:
    """Fit a vocabulary on the string columns of a single DataFrame."""
    return fit_vocabularies({"table": df}, missing_level)["table"]


def fit_first_seen_codes(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> Vocabulary:
    """Fit levels in order of first appearance. :meth:`Vocabulary.indexed` encodes them from 0, and null as -1."""
    melted = melt(
        df.withColumn("_order", struct(*order_by)),
        ["_order"],
        columns,
        "column",
        "text",
        "string",
    )
    first_seen = (
        melted.filter(col("text").isNotNull())
        .groupBy("column", "text")
        .agg(F.min("_order").alias("first"))
    )
    rows = sorted(
        _collect_levels(first_seen, "values to code"),
        key=lambda row: tuple(row["first"]),
    )
    texts = {
        column: [row["text"] for row in rows if row["column"] == column]
        for column in columns
    }
    return Vocabulary(texts, missing_level=False)


def one_hot(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each categorical column with one 0/1 column per level. Unseen values encode as all zeros."""
    passthrough = [
        quoted(column) for column in df.columns if column not in vocabulary.texts
    ]
    return vocabulary.indexed(df).select(
        *passthrough, *[indicator.to_column() for indicator in vocabulary.indicators()]
    )


def indicator_array(vocabulary: Vocabulary) -> Column:
    """Return all indicators as one array column, to be evaluated on the output of :meth:`Vocabulary.indexed`."""
    return expr(
        f"CAST(array({', '.join(indicator.sql for indicator in vocabulary.indicators())}) AS array<int>)"
    )
