"""Jobs that analyse the monthly arrears history of loans.

Each job first deduplicates its input to one row per loan and month. Subsequent window partitions are
therefore bounded by a loan's lifetime, regardless of how many duplicate statements there are.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, lag, lead, when

from riskloom.operators.frames import collect_bounded, create_small_df
from riskloom.sources.schemas import CREDIT, LOAN
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import checkpointed

WORST_STATUS = "5"


def count_status_transitions(balances: DataFrame) -> DataFrame:
    """Count each credit's month-to-month status transitions as ``moves``.

    Rows with a null are ignored, months with conflicting statuses are treated as missing, and transitions never span
    gaps. ``to_status`` is null when the next month is missing, and ``last_month`` is the credit's latest month.
    """
    month = col("mos_bal")
    window = Window.partitionBy(CREDIT).orderBy("mos_bal")
    next_month = lead(month).over(window)
    return (
        balances.select(CREDIT, "mos_bal", col("status").alias("from_status"))
        .filter(
            col(CREDIT).isNotNull() & month.isNotNull() & col("from_status").isNotNull()
        )
        .distinct()
        .withColumn(
            "disputed",
            month.eqNullSafe(next_month) | month.eqNullSafe(lag(month).over(window)),
        )
        .filter(~col("disputed"))
        .withColumns(
            {
                "to_status": when(
                    next_month == month + 1, lead("from_status").over(window)
                ),
                "last_month": when(next_month.isNull(), month),
            }
        )
        .groupBy(CREDIT, "from_status", "to_status")
        .agg(F.count("*").alias("moves"), F.max("last_month").alias("last_month"))
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Compute status transition rates across all credits from the output of :func:`count_status_transitions`."""
    count = col("transition_count")
    return (
        transitions.filter(col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(
            F.sum("moves").alias("transition_count"), F.count("*").alias("credit_count")
        )
        .withColumn(
            "roll_rate", count / F.sum(count).over(Window.partitionBy("from_status"))
        )
    )


def hitting_probability(
    transitions: DataFrame,
    target: str = WORST_STATUS,
    horizon: int = 12,
    max_status_pairs: int = 100_000,
) -> DataFrame:
    """Return each credit's latest status and its probability of reaching ``target`` within ``horizon`` months.

    The observed roll rates define a Markov chain with one state per status, so it is solved once and joined to the
    credits. Chains with more than ``max_status_pairs`` transitions are rejected; the bureau uses eight statuses.
    """
    transitions = checkpointed(transitions)
    rates = (
        roll_rates(transitions)
        .filter(col("from_status") != target)
        .select("from_status", "to_status", "roll_rate")
    )
    chain = sorted(collect_bounded(rates, max_status_pairs, "kinds of status change"))
    probs = {target: 1.0}
    for _ in range(horizon):
        updated_probs = defaultdict(float, {target: 1.0})
        for from_status, to_status, rate in chain:
            updated_probs[from_status] += rate * probs.get(to_status, 0.0)
        probs = updated_probs

    lookup = create_small_df(
        transitions.sparkSession,
        probs.items(),
        "last_status string, severe_probability double",
    )
    return (
        transitions.filter(col("last_month").isNotNull())
        .withColumnRenamed("from_status", "last_status")
        .join(broadcast(lookup), "last_status", "left")
        .fillna(0.0, subset=["severe_probability"])
        .select(CREDIT, "last_month", "last_status", "severe_probability")
    )


def arrears_spells(statements: DataFrame) -> DataFrame:
    """Return each loan's spells of consecutive past-due months. A missing month ends a spell without curing it."""
    month = col("mos_bal")
    dpd = col("dpd")
    window = Window.partitionBy(LOAN).orderBy("mos_bal")
    continues_spell = (lag(month).over(window) == month - 1) & (
        lag(dpd).over(window) > 0
    )
    cured_next_month = (lead(month).over(window) == month + 1) & (
        lead(dpd).over(window) <= 0
    )
    return (
        statements.filter(month.isNotNull() & col("sk_dpd").isNotNull())
        .groupBy(LOAN, month)
        .agg(F.max("sk_dpd").alias("dpd"))
        .withColumns(
            {
                "starts": ~continues_spell.eqNullSafe(True),
                "cured": cured_next_month.eqNullSafe(True),
            }
        )
        .filter(dpd > 0)
        .withColumn("spell_no", count_if("starts").over(window).cast("int"))
        .groupBy(LOAN, "spell_no")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count("*").alias("month_count"),
            F.max(dpd).alias("dpd_max"),
            bool_or("cured").alias("cured"),
        )
    )


def bureau_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between arrears statuses for bureau credits."""
    return roll_rates(
        count_status_transitions(read_table(spark, data_dir, "bureau_balance"))
    )


def severe_arrears_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau credit's probability of reaching the worst arrears status within twelve months."""
    return hitting_probability(
        count_status_transitions(read_table(spark, data_dir, "bureau_balance"))
    )


def pos_arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrears spells of POS and cash loans, and whether each was cured."""
    return arrears_spells(read_table(spark, data_dir, "pos_cash_bal"))
