"""Profiles (min, max, mean, sum, variance) that can be updated incrementally without rereading old rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.columns import quoted
from riskloom.operators.feature import Feature
from riskloom.operators.frames import nan_to_null
from riskloom.operators.rollup import PROFILE_STATISTICS, statistics

_MERGEABLE_STATISTICS = (*PROFILE_STATISTICS, "count")

# An undefined sum or variance is stored as null, which propagates through all later merges.
# The variance follows Chan, Golub and LeVeque (1979), avoiding the catastrophic cancellation of a sum of squares.
_MERGE_EXPRESSIONS = {
    "min": "least(old.{min}, new.{min})",
    "max": "greatest(old.{max}, new.{max})",
    "mean": "IF(old.{count} > 0, (old.{sum} + new.{sum}) / (old.{count} + new.{count}), new.{mean})",
    "sum": "IF(old.{count} > 0, old.{sum} + new.{sum}, new.{sum})",
    "var": """CASE
        WHEN coalesce(old.{count}, 0) = 0 THEN new.{var}
        WHEN new.{count} = 0 THEN old.{var}
        WHEN NOT abs(new.{mean} - old.{mean}) < double('inf') THEN NULL
        WHEN least(old.{min}, new.{min}) = greatest(old.{max}, new.{max}) THEN 0
        ELSE (IF(old.{count} > 1, old.{var} * (old.{count} - 1), 0)
            + IF(new.{count} > 1, new.{var} * (new.{count} - 1), 0)
            + pow(new.{mean} - old.{mean}, 2) * old.{count} * new.{count} / (old.{count} + new.{count})
        ) / (old.{count} + new.{count} - 1)
    END""",
    "count": "coalesce(old.{count}, 0) + new.{count}",
}


def mergeable_profile(columns: Sequence[str], prefix: str = "") -> list[Feature]:
    """Build features for each column's five profile statistics, plus the non-null count needed for merging."""
    return statistics(dict.fromkeys(columns, _MERGEABLE_STATISTICS), prefix)


def merge_profiles(
    old: DataFrame,
    new: DataFrame,
    key: str,
    columns: Sequence[str],
    prefix: str = "",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Merge the old and new profiles for every key in ``new``.

    ``extra`` lists additional output columns, which can reference the two sides by the aliases ``old`` and ``new``.
    """
    merged = []
    for column in columns:
        names = {
            statistic: quoted(f"{prefix}{column}_{statistic}")
            for statistic in _MERGEABLE_STATISTICS
        }
        merged += [
            expr(f"{_MERGE_EXPRESSIONS[statistic].format(**names)} AS {name}")
            for statistic, name in names.items()
        ]
    return nan_to_null(
        new.alias("new")
        .join(old.alias("old"), key, "left")
        .select(key, *merged, *extra)
    )
