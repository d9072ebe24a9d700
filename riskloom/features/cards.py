"""Features from monthly card statements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.columns import numeric_columns, require_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.frames import cast_booleans_to_int
from riskloom.operators.rollup import (
    PROFILE_STATISTICS,
    level_statistics,
    roll_up,
    row_count,
    statistics,
)
from riskloom.sources.schemas import APPLICANT, KEYS


def card_block(statements: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate statements per applicant: five summary statistics for each non-key column, and the row count.

    For categorical columns, the statistics are computed for each one-hot indicator.
    """
    require_columns(statements, [APPLICANT, *vocabulary.texts], "credit_card_bal")
    statements = cast_booleans_to_int(statements)
    agg_spec = dict.fromkeys(
        numeric_columns(statements, exclude=KEYS), PROFILE_STATISTICS
    )
    features = [
        *statistics(agg_spec, "cc_"),
        *level_statistics(vocabulary, "cc_"),
        row_count("cc_count"),
    ]
    return roll_up(vocabulary.indexed(statements), APPLICANT, features)
