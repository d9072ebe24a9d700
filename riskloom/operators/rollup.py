"""Aggregation of many rows into one wide row per key.

A roll-up is a list of features, built from the functions below and computed by :func:`roll_up` in a
single aggregation. Overall statistics, segments, category shares and counts therefore share one scan
and one shuffle, and partial aggregation reduces a hot key to one row per task before that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import quoted
from riskloom.operators.encoding import Level, Vocabulary
from riskloom.operators.feature import Feature
from riskloom.operators.frames import union_all, map_indices_to_names, nan_to_null

AggregationSpec = Mapping[str, Sequence[str]]

PROFILE_STATISTICS = ("min", "max", "mean", "sum", "var")

_STATISTICS = {
    "min": "min({value}){only}",
    "max": "max({value}){only}",
    "mean": "avg({value}){only}",
    "sum": "coalesce(sum({value}){only}, 0)",
    "var": "var_samp({value}){only}",
    "size": "count(*){only}",
    "count": "count({value}){only}",
    "nunique": "count(DISTINCT {value}){only}",
}
_ZERO_DEFAULT_STATISTICS = ("sum", "size", "count", "nunique")

# All statistics of a 0/1 indicator derive from its count of ones, so each level needs only one counter.
_INDICATOR_STATISTICS = {
    "min": "CAST({ones} = {rows} AS int)",
    "max": "CAST({ones} > 0 AS int)",
    "mean": "{ones} / {rows}",
    "sum": "{ones}",
    "var": "try_divide({ones} / {rows} * ({rows} - {ones}), {rows} - 1)",
}


def statistics(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> list[Feature]:
    """Build features named ``<prefix><column>_<statistic>`` from a ``{column: statistics}`` spec.

    Statistics ignore nulls. With no values, ``sum``, ``count`` and ``nunique`` are 0 and the others null;
    ``var`` is the sample variance, and ``size`` counts rows. ``where`` is a SQL predicate that restricts
    them to a segment. A key with no rows in the segment gets null for every statistic, including sums.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    features = []
    for column, stats in spec.items():
        for stat in stats:
            if stat not in _STATISTICS:
                raise ValueError(
                    f"unknown statistic {stat!r}; choose from {', '.join(_STATISTICS)}"
                )
            sql = _STATISTICS[stat].format(value=quoted(column), only=filter_clause)
            if where and stat in _ZERO_DEFAULT_STATISTICS:
                sql = f"IF(count(*){filter_clause} > 0, {sql}, NULL)"
            features.append(Feature(f"{prefix}{column}_{stat}", sql))
    return features


def row_count(column: str) -> Feature:
    """Build a feature that counts the rows per key."""
    return Feature(column, "count(*)")


def level_rows(level: Level) -> str:
    """Return the SQL aggregate that counts a level's rows. The input must be indexed by its vocabulary."""
    return f"count(IF({level.test}, 1, NULL))"


def indicator_statistics(
    level: Level,
    ones_sql: str,
    row_count_sql: str,
    prefix: str = "",
    stats: Sequence[str] = PROFILE_STATISTICS,
) -> list[Feature]:
    """Build statistics for a level's indicator from SQL expressions for its count of ones and the row count."""
    formulas = {
        stat: _INDICATOR_STATISTICS[stat].format(ones=ones_sql, rows=row_count_sql)
        for stat in stats
    }
    return [level.feature(sql, prefix, f"_{stat}") for stat, sql in formulas.items()]


def level_statistics(
    vocabulary: Vocabulary, prefix: str = "", stats: Sequence[str] = PROFILE_STATISTICS
) -> list[Feature]:
    """Build statistics for every level's indicator. The input must be indexed by the vocabulary."""
    return [
        feature
        for level in vocabulary.levels
        for feature in indicator_statistics(
            level, level_rows(level), "count(*)", prefix, stats
        )
    ]


def level_shares(vocabulary: Vocabulary, prefix: str = "") -> list[Feature]:
    """Build features for each level's share of a key's rows. The input must be indexed by the vocabulary."""
    return level_statistics(vocabulary, prefix, ["mean"])


def mean_level_shares(vocabulary: Vocabulary, prefix: str = "") -> list[Feature]:
    """Build features that average the :func:`level_shares` of child records, weighting each child equally."""
    return [
        level.feature(
            f"avg({quoted(level.column_name(suffix='_mean'))})", prefix, "_mean_mean"
        )
        for level in vocabulary.levels
    ]


def roll_up(
    df: DataFrame, key: str | Sequence[str], features: Sequence[Feature]
) -> DataFrame:
    """Aggregate to one row of features per non-null key.

    NaN inputs are treated as null. Infinities propagate, and undefined results, such as a variance over
    infinity, are null.
    """
    keys = [key] if isinstance(key, str) else list(key)
    filtered = nan_to_null(df).filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in keys)
    )
    aggregated = filtered.groupBy(*keys).agg(
        *[feature.to_column() for feature in features]
    )
    return nan_to_null(
        aggregated,
        skip={feature.column for feature in features if feature.level is not None},
    )


def get_level_share(
    vocabulary: Vocabulary, column: str, level_name: str, prefix: str = ""
) -> Column:
    """Return a level's :func:`level_shares` column, or a literal 0 if the level is not in the vocabulary."""
    level = vocabulary.find(column, level_name)
    return (
        lit(0.0) if level is None else col(quoted(level.column_name(prefix, "_mean")))
    )


def unpivot_segments(
    block: DataFrame,
    key: str,
    segments: Sequence[str],
    spec: AggregationSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the ``<segment>_<column>_<statistic>`` columns of a stored block into one row per segment.

    Each segment scans only its own columns, so together they read the block once.
    """
    names = [feature.column for feature in statistics(spec)]
    return union_all(
        block.withColumn("segment", lit(segment)).selectExpr(
            key,
            "segment",
            *keep,
            *[f"{quoted(f'{segment}_{name}')} AS {quoted(name)}" for name in names],
        )
        for segment in segments
    )


def unpivot_levels(
    block: DataFrame,
    key: str,
    levels: Sequence[Level],
    get_columns: Callable[[Level], Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per key, ``column_name`` and ``level_name``.

    ``get_columns`` returns a level's mapping from output names to source columns.
    """

    def to_struct(i: int, level: Level) -> str:
        values = ", ".join(
            f"{quoted(source)} AS {name}" for name, source in get_columns(level).items()
        )
        return f"struct({i} AS column_name, {i} AS level_name, {values})"

    rows = block.selectExpr(
        key,
        f"inline(array({', '.join(to_struct(i, level) for i, level in enumerate(levels))}))",
    )
    rows = map_indices_to_names(rows, "column_name", [level.column for level in levels])
    return map_indices_to_names(rows, "level_name", [level.text for level in levels])
