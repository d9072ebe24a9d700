"""Features from installment payments: late payments, early payments and underpayments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from riskloom.functions.columns import floating_columns, require_columns
from riskloom.functions.numeric import positive_part, ratio, snap_to_zero
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.frames import nan_to_null
from riskloom.operators.rollup import level_shares, roll_up, row_count, statistics
from riskloom.sources.schemas import APPLICANT

# Per-applicant aggregations of payments.
PAYMENT_AGG_SPEC = {
    "num_inst_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "pmnt_pct": ("max", "mean", "sum", "var"),
    "pmnt_diff": ("max", "mean", "sum", "var"),
    "amt_inst": ("max", "mean", "sum"),
    "amt_pmnt": ("min", "max", "mean", "sum"),
    "day_entry_pmnt": ("max", "mean", "sum"),
}

# When payments and reversals cancel out, residuals below this threshold are floating-point error.
CANCELLATION_TOLERANCE = 1e-6


def days_past_due() -> Column:
    """Return the number of days a payment was late, or 0 if it was on time or has not been made."""
    return positive_part(col("day_entry_pmnt") - col("day_inst"))


def with_payment_measures(payments: DataFrame) -> DataFrame:
    """Add the share paid (``pmnt_pct``), the shortfall (``pmnt_diff``) and days late and early (``dpd``, ``dbd``)."""
    required_columns = [
        APPLICANT,
        "num_inst_version",
        "day_inst",
        "day_entry_pmnt",
        "amt_inst",
        "amt_pmnt",
    ]
    require_columns(payments, required_columns, "installments_payments")
    return nan_to_null(payments).withColumns(
        {
            "pmnt_pct": ratio("amt_pmnt", "amt_inst"),
            "pmnt_diff": col("amt_inst") - col("amt_pmnt"),
            "dpd": days_past_due(),
            "dbd": positive_part(col("day_inst") - col("day_entry_pmnt")),
        }
    )


def remove_cancellation_noise(block: DataFrame) -> DataFrame:
    """Set floating-point sums and means within ``CANCELLATION_TOLERANCE`` of zero to exactly 0."""
    sum_and_mean_columns = {
        feature.column
        for feature in statistics(
            dict.fromkeys(PAYMENT_AGG_SPEC, ("mean", "sum")), "ins_"
        )
    }
    columns_to_clean = [
        column for column in floating_columns(block) if column in sum_and_mean_columns
    ]
    return block.withColumns(
        {
            column: snap_to_zero(column, CANCELLATION_TOLERANCE)
            for column in columns_to_clean
        }
    )


def installment_block(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate payments per applicant: days past due, shortfall, amounts, schedule versions and payment count."""
    features = [
        *statistics(PAYMENT_AGG_SPEC, "ins_"),
        *level_shares(vocabulary, "ins_"),
        row_count("ins_count"),
    ]
    indexed_payments = vocabulary.indexed(with_payment_measures(payments))
    return remove_cancellation_noise(roll_up(indexed_payments, APPLICANT, features))
