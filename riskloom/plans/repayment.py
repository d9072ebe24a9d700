"""Jobs that aggregate installment payments by period, loan and installment, and at past points in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    struct,
    when,
)

from riskloom.features.installments import (
    CANCELLATION_TOLERANCE,
    days_past_due,
    with_payment_measures,
)
from riskloom.functions.numeric import finite, positive_part, snap_to_zero
from riskloom.operators.feature import Feature
from riskloom.operators.rollup import roll_up, row_count, statistics
from riskloom.sources.schemas import APPLICANT, LOAN
from riskloom.sources.tables import read_table

_PAYMENTS_TABLE = "installments_payments"

# An installment counts as paid in full when at most half a cent is outstanding.
_HALF_CENT = 0.005

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def recent_repayment(
    payments: DataFrame, lookback_days: Sequence[int] = (90, 365, 730)
) -> DataFrame:
    """Aggregate delinquency and amounts per applicant over the installments due in each lookback window."""
    due_day = col("day_inst")
    windowed_payments = (
        with_payment_measures(payments.filter(due_day.between(-max(lookback_days), 0)))
        .withColumn("window_days", explode(lit(list(lookback_days))))
        .filter(due_day >= -col("window_days"))
    )
    features = [
        row_count("row_count"),
        Feature("late_count", "count_if(dpd > 0)"),
        *statistics(
            {"dpd": ("max", "mean"), "amt_pmnt": ("sum",), "pmnt_diff": ("sum",)}
        ),
    ]
    snapped_sums = {
        name: snap_to_zero(name, CANCELLATION_TOLERANCE)
        for name in ("amt_pmnt_sum", "pmnt_diff_sum")
    }
    return roll_up(windowed_payments, [APPLICANT, "window_days"], features).withColumns(
        snapped_sums
    )


def repayment_by_loan(payments: DataFrame) -> DataFrame:
    """Aggregate delinquency per loan and then per applicant, so loans are weighted equally regardless of length."""
    loans = (
        payments.filter(col(APPLICANT).isNotNull())
        .groupBy(APPLICANT, LOAN)
        .agg(
            avg((days_past_due() > 0).cast("int")).alias("late_share"),
            F.max(days_past_due()).alias("worst_dpd"),
            F.max("day_inst").alias("last_due"),
        )
    )
    latest_loan = F.max(struct("last_due", LOAN, "late_share"))
    return loans.groupBy(APPLICANT).agg(
        count("*").alias("loan_count"),
        count_if(col("worst_dpd") > 0).alias("late_loan_count"),
        avg("late_share").alias("late_share_mean"),
        F.max("late_share").alias("late_share_max"),
        avg("worst_dpd").alias("worst_dpd_mean"),
        latest_loan[LOAN].alias("latest_loan"),
        latest_loan["late_share"].alias("latest_late_share"),
    )


def settlements(payments: DataFrame) -> DataFrame:
    """Compute each installment's amount due, amount paid and first day paid in full, using end-of-day totals.

    Duplicate rows are dropped. Payments are pre-aggregated by day, so the running total sorts one row per day.
    """
    installment_keys = [LOAN, "num_inst_number"]
    paid_amount = when(col("day_entry_pmnt").isNotNull(), col("amt_pmnt"))
    daily_payments = (
        payments.withColumns(
            {"amt_inst": finite("amt_inst"), "amt_pmnt": finite("amt_pmnt")}
        )
        .distinct()
        .groupBy(*installment_keys, col("day_entry_pmnt").alias("day"))
        .agg(
            F.max("amt_inst").alias("amt_due"),
            F.min("day_inst").alias("due_day"),
            count(paid_amount).alias("payment_count"),
            F.sum(paid_amount).alias("amt_paid"),
        )
    )
    installment_window = Window.partitionBy(*installment_keys)
    is_fully_paid = (
        F.sum("amt_paid").over(installment_window.orderBy("day"))
        >= F.max("amt_due").over(installment_window) - _HALF_CENT
    )
    delay_days = col("settled_day") - col("due_day")
    return (
        daily_payments.withColumn(
            "is_settled", is_fully_paid & (col("payment_count") > 0)
        )
        .groupBy(*installment_keys)
        .agg(
            F.max("amt_due").alias("amt_due"),
            F.min("due_day").alias("due_day"),
            F.sum("payment_count").alias("payment_count"),
            coalesce(F.sum("amt_paid"), lit(0.0)).alias("amt_paid"),
            F.min(when(col("is_settled"), col("day"))).alias("settled_day"),
        )
        .withColumn(
            "days_late", when(delay_days.isNotNull(), positive_part(delay_days))
        )
    )


def history_at_decisions(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate the applicant's payments made strictly before each previous application's decision day.

    Joining decisions to payments would be quadratic for high-volume accounts. Instead, both are unioned into a
    timeline with one row per applicant and day, so the cumulative window is bounded by the number of days.
    """
    decisions = applications.select(LOAN, APPLICANT, "day_decision").distinct()
    payment_events = payments.select(
        APPLICANT, col("day_entry_pmnt").alias("day"), days_past_due().alias("dpd")
    )
    decision_events = applications.select(
        APPLICANT, col("day_decision").alias("day"), lit(True).alias("decided")
    )
    timeline = (
        payment_events.unionByName(decision_events, allowMissingColumns=True)
        .filter(col(APPLICANT).isNotNull() & col("day").isNotNull())
        .groupBy(APPLICANT, "day")
        .agg(
            count("dpd").alias("payments"),
            count_if(col("dpd") > 0).alias("late"),
            F.max("dpd").alias("dpd"),
            F.max("decided").alias("decided"),
        )
    )
    prior_window = (
        Window.partitionBy(APPLICANT)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_payment_day = F.max(when(col("payments") > 0, col("day"))).over(prior_window)
    prior_stats = timeline.select(
        APPLICANT,
        col("day").alias("day_decision"),
        "decided",
        F.sum("payments").over(prior_window).alias("prior_count"),
        F.sum("late").over(prior_window).alias("prior_late_count"),
        F.max("dpd").over(prior_window).alias("prior_dpd_max"),
        (col("day") - last_payment_day).alias("days_since_payment"),
    ).filter("decided")
    return (
        decisions.join(prior_stats, [APPLICANT, "day_decision"], "left")
        .fillna(0, subset=["prior_count", "prior_late_count"])
        .select(
            *decisions.columns,
            "prior_count",
            "prior_late_count",
            "prior_dpd_max",
            "days_since_payment",
        )
    )


def monthly_reach(payments: DataFrame) -> DataFrame:
    """Estimate distinct applicants and loans per 30-day due month, and distinct applicants over the trailing year.

    The trailing year is a union of twelve monthly HyperLogLog sketches, so the payments are scanned only once.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # A merged sketch is estimated from its registers alone, so the self-union removes any dependence on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    monthly_sketches = (
        payments.filter(col("day_inst").isNotNull())
        .groupBy(floor(col("day_inst") / 30).alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(APPLICANT, _SKETCH_BITS).alias("applicants"),
            estimate_cardinality(hll_sketch_agg(LOAN, _SKETCH_BITS)).alias("loans"),
        )
    )
    is_due_month = col("month") == col("due_month")
    return (
        monthly_sketches.withColumn(
            "due_month", explode(sequence("month", col("month") + 11))
        )
        .groupBy("due_month")
        .agg(
            F.max(when(is_due_month, col("rows"))).alias("row_count"),
            F.max(when(is_due_month, estimate_cardinality(col("applicants")))).alias(
                "applicant_estimate"
            ),
            F.max(when(is_due_month, col("loans"))).alias("loan_estimate"),
            estimate_cardinality(hll_union_agg("applicants")).alias(
                "year_applicant_estimate"
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def recent_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's repayment features over the last 90, 365 and 730 days."""
    return recent_repayment(read_table(spark, data_dir, _PAYMENTS_TABLE))


def loan_level_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's delinquency across equally weighted loans and for their latest loan."""
    return repayment_by_loan(read_table(spark, data_dir, _PAYMENTS_TABLE))


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day each installment was first paid in full, accounting for partial payments and reversals."""
    return settlements(read_table(spark, data_dir, _PAYMENTS_TABLE))


def repayment_history_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant's point-in-time repayment history as of each previous application's decision day."""
    applications = read_table(spark, data_dir, "previous_application")
    return history_at_decisions(
        applications, read_table(spark, data_dir, _PAYMENTS_TABLE)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct borrowers and loans with installments due each month, and borrowers over the trailing year."""
    return monthly_reach(read_table(spark, data_dir, _PAYMENTS_TABLE))
