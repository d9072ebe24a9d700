"""The card feature block as a stored table, updated incrementally each month without rereading old statements."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    map_zip_with,
    transform,
    try_element_at,
)
from pyspark.sql.types import MapType

from riskloom.functions.arrays import string_array
from riskloom.functions.columns import numeric_columns, quoted, require_columns
from riskloom.operators.encoding import Vocabulary, fit_vocabularies, fit_vocabulary
from riskloom.operators.feature import Feature
from riskloom.operators.frames import cast_booleans_to_int
from riskloom.operators.profiles import merge_profiles, mergeable_profile
from riskloom.operators.rollup import (
    indicator_statistics,
    level_rows,
    roll_up,
    row_count,
)
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, KEYS
from riskloom.sources.stored_table import StoredTable

_ROW_COUNT_COLUMN = "cc_count"


class CardHistory:
    """Per-applicant card features, stored with the counts needed for incremental merges.

    Each categorical column is stored as a map from level to row count, so later months can introduce new levels.
    """

    def __init__(self, folder: Location) -> None:
        self._table = StoredTable(folder, [APPLICANT])

    def add(self, load_id: str, statements: DataFrame) -> None:
        """Merge a batch of statements into the per-applicant features. Idempotent per ``load_id``."""
        if self._table.has_load(load_id):
            return
        require_columns(statements, [APPLICANT], "credit_card_bal")
        statements = cast_booleans_to_int(statements)
        measure_columns = numeric_columns(statements, exclude=KEYS)
        vocabulary = fit_vocabulary(statements)
        profile = _aggregate_statements(statements, measure_columns, vocabulary)
        if self._table.exists():
            merged_counts = [
                _add_null_safe(
                    col(f"old.{_ROW_COUNT_COLUMN}"), col(f"new.{_ROW_COUNT_COLUMN}")
                ).alias(_ROW_COUNT_COLUMN),
                *[
                    _merge_level_counts(column).alias(column)
                    for column in vocabulary.texts
                ],
            ]
            profile = merge_profiles(
                self._table.read(),
                profile,
                APPLICANT,
                measure_columns,
                "cc_",
                merged_counts,
            )
        self._table.upsert(load_id, profile)

    def numeric_features(self) -> DataFrame:
        """Return the five summary statistics for each numeric column, and the statement count."""
        stored = self._table.read()
        return stored.select(
            APPLICANT, *_get_statistic_columns(stored), _ROW_COUNT_COLUMN
        )

    def block(self) -> DataFrame:
        """Return the complete card block, matching a full rebuild from all statements loaded so far."""
        stored = self._table.read()
        categorical_columns = [
            field.name for field in stored.schema if isinstance(field.dataType, MapType)
        ]
        if not categorical_columns:
            return self.numeric_features()
        observed_levels = {
            column: stored.select(explode(map_keys(column)).alias(column))
            for column in categorical_columns
        }
        vocabulary = Vocabulary(
            {
                column: fitted.texts[column]
                for column, fitted in fit_vocabularies(observed_levels).items()
            }
        )
        count_arrays = {
            column: _get_level_counts(column, vocabulary)
            for column in categorical_columns
        }
        features = [
            feature.to_column()
            for level in vocabulary.levels
            for feature in indicator_statistics(
                level,
                f"{quoted(level.column)}[{level.index}]",
                _ROW_COUNT_COLUMN,
                "cc_",
            )
        ]
        return stored.withColumns(count_arrays).select(
            APPLICANT, *_get_statistic_columns(stored), *features, _ROW_COUNT_COLUMN
        )


def _aggregate_statements(
    statements: DataFrame, measure_columns: list[str], vocabulary: Vocabulary
) -> DataFrame:
    level_counts = [
        Feature(column, f"array({', '.join(map(level_rows, levels))})")
        for column, levels in groupby(vocabulary.levels, key=lambda level: level.column)
    ]
    features = [
        *mergeable_profile(measure_columns, "cc_"),
        row_count(_ROW_COUNT_COLUMN),
        *level_counts,
    ]
    count_maps = {
        column: map_from_arrays(string_array(level_values), column)
        for column, level_values in vocabulary.texts.items()
    }
    return roll_up(vocabulary.indexed(statements), APPLICANT, features).withColumns(
        count_maps
    )


def _add_null_safe(old: Column, new: Column) -> Column:
    return coalesce(old, lit(0)) + coalesce(new, lit(0))


def _merge_level_counts(column: str) -> Column:
    old = col(f"old.{quoted(column)}")
    new = col(f"new.{quoted(column)}")
    return coalesce(
        map_zip_with(
            old,
            new,
            lambda _, old_count, new_count: _add_null_safe(old_count, new_count),
        ),
        new,
    )


def _get_level_counts(column: str, vocabulary: Vocabulary) -> Column:
    level_values = string_array(vocabulary.texts[column])
    return transform(
        level_values, lambda key: coalesce(try_element_at(column, key), lit(0))
    )


def _get_statistic_columns(df: DataFrame) -> list[str]:
    return [
        quoted(name)
        for name in numeric_columns(df, exclude=[APPLICANT])
        if not name.endswith("_count")
    ]
