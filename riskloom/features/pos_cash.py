"""Features from the monthly statements of point-of-sale (POS) and cash loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.columns import require_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import level_shares, roll_up, row_count, statistics
from riskloom.sources.schemas import APPLICANT

# Aggregations over each applicant's statements.
STATEMENT_AGG_SPEC = {
    "mos_bal": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}


def pos_cash_block(statements: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate to one row per applicant: recency, days past due, status shares and statement count."""
    require_columns(
        statements,
        [APPLICANT, "name_k_stat", *STATEMENT_AGG_SPEC, *vocabulary.texts],
        "pos_cash_bal",
    )
    features = [
        *statistics(STATEMENT_AGG_SPEC, "pos_"),
        *level_shares(vocabulary, "pos_"),
        row_count("pos_count"),
    ]
    return roll_up(vocabulary.indexed(statements), APPLICANT, features)
