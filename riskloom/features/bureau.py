"""Features from credits at other lenders, as reported by the credit bureau."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.columns import require_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.feature import Feature
from riskloom.operators.rollup import (
    level_shares,
    mean_level_shares,
    roll_up,
    statistics,
)
from riskloom.sources.schemas import APPLICANT, CREDIT

ACTIVE = "Active"
CLOSED = "Closed"

# Column prefixes for all, active and closed credits.
SEGMENTS = ("buro", "act", "cls")

_CREDITS_PER_TASK = 50_000

# Per-credit aggregations of the monthly balance history.
BALANCE_AGG_SPEC = {"mos_bal": ("min", "max", "size")}

# Per-applicant aggregations of credits: the reported columns, followed by the monthly aggregates above.
_REPORTED_AGG_SPEC = {
    "day_cred": ("min", "max", "mean", "var"),
    "day_cred_overdue": ("max", "mean"),
    "day_cred_enddate": ("min", "max", "mean"),
    "amt_cred_max_overdue": ("mean",),
    "cnt_cred_prolong": ("sum",),
    "amt_cred_sum": ("max", "mean", "sum"),
    "amt_cred_sum_debt": ("max", "mean", "sum"),
    "amt_cred_sum_overdue": ("mean",),
    "amt_cred_sum_limit": ("mean", "sum"),
    "day_cred_update": ("min", "max", "mean"),
    "amt_ann": ("max", "mean"),
}
CREDIT_AGG_SPEC = {
    **_REPORTED_AGG_SPEC,
    "mos_bal_min": ("min",),
    "mos_bal_max": ("max",),
    "mos_bal_size": ("mean", "sum"),
}


def build_balance_block(balances: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate monthly balances per credit: the month range, the row count and the share of each status."""
    require_columns(
        balances,
        [CREDIT, "status", *BALANCE_AGG_SPEC, *vocabulary.texts],
        "bureau_balance",
    )
    return roll_up(
        vocabulary.indexed(balances),
        CREDIT,
        [*statistics(BALANCE_AGG_SPEC), *level_shares(vocabulary)],
    )


def bureau_block(
    credits: DataFrame,
    balances: DataFrame,
    credit_vocabulary: Vocabulary,
    balance_vocabulary: Vocabulary,
) -> DataFrame:
    """Compute per-applicant statistics for all, active and closed credits, plus category shares.

    Monthly balances are aggregated per credit first, so credits are weighted equally regardless of history length.
    """
    return aggregate_credits(
        credits,
        build_balance_block(balances, balance_vocabulary),
        credit_vocabulary,
        balance_vocabulary,
    )


def aggregate_credits(
    credits: DataFrame,
    balance_block: DataFrame,
    credit_vocabulary: Vocabulary,
    balance_vocabulary: Vocabulary,
    credit_shares: Sequence[Feature] | None = None,
) -> DataFrame:
    """Compute :func:`bureau_block` from the precomputed output of :func:`build_balance_block`.

    ``credit_shares`` overrides the default of one share column per level of ``credit_vocabulary``.
    """
    require_columns(
        credits,
        [
            CREDIT,
            APPLICANT,
            "cred_active",
            *_REPORTED_AGG_SPEC,
            *credit_vocabulary.texts,
        ],
        "bureau",
    )
    status = col("cred_active")
    flagged = credits.withColumns(
        {"is_active": status == ACTIVE, "is_closed": status == CLOSED}
    )
    joined = _join_monthly_balances(credit_vocabulary.indexed(flagged), balance_block)
    features = [
        *statistics(CREDIT_AGG_SPEC, "buro_"),
        *(credit_shares or level_shares(credit_vocabulary, "buro_")),
        *mean_level_shares(balance_vocabulary, "buro_"),
        *statistics(CREDIT_AGG_SPEC, "act_", where="is_active"),
        *statistics(CREDIT_AGG_SPEC, "cls_", where="is_closed"),
    ]
    return roll_up(joined, APPLICANT, features)


def _join_monthly_balances(credits: DataFrame, balance_block: DataFrame) -> DataFrame:
    """Left join credits to their balance aggregates, bounding the number of credits per partition.

    Spark would size partitions by the bytes of these narrow rows. But the join spreads an applicant's credits across
    partitions, so nearly every credit then allocates a partial aggregation buffer with hundreds of fields.
    """
    num_partitions = math.ceil(credits.count() / _CREDITS_PER_TASK)
    if num_partitions > credits.sparkSession.sparkContext.defaultParallelism:
        # Repartition both sides, otherwise Spark would reuse the balance block's existing partitioning.
        credits = credits.repartition(num_partitions, CREDIT)
        balance_block = balance_block.repartition(num_partitions, CREDIT)
    return credits.join(balance_block, CREDIT, "left")
