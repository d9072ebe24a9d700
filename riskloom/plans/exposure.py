"""Jobs that measure credit exposure per applicant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    regr_slope,
    struct,
)

from riskloom.features.applications import ORIGIN
from riskloom.features.bureau import ACTIVE
from riskloom.features.matrix import get_all_applicants
from riskloom.functions.numeric import finite, is_finite, ratio, snap_to_zero
from riskloom.operators.encoding import level_name
from riskloom.operators.frames import union_all
from riskloom.sources.schemas import APPLICANT, APPLICATION_TABLES, LOAN
from riskloom.sources.tables import Tables, read_table, read_tables

_LATEST_MONTH = -1

# Slopes below this magnitude are floating-point noise and are treated as zero.
_SLOPE_TOLERANCE = 1e-9


def credits_by_type(credits: DataFrame) -> DataFrame:
    """Aggregate bureau credits by applicant and type: counts, recency, amount, debt and share of their total credit."""
    credit_amount = col("amt_cred_sum_sum")
    debt = col("amt_cred_sum_debt_sum")
    return (
        credits.filter(col(APPLICANT).isNotNull())
        .groupBy(APPLICANT, level_name("cred_type").alias("cred_type"))
        .agg(
            count("*").alias("credit_count"),
            count_if(col("cred_active") == ACTIVE).alias("active_count"),
            F.max("day_cred").alias("day_cred_max"),
            _total(finite("amt_cred_sum")).alias("amt_cred_sum_sum"),
            _total(finite("amt_cred_sum_debt")).alias("amt_cred_sum_debt_sum"),
        )
        .withColumn("debt_ratio", ratio(debt, credit_amount))
        .withColumn(
            "type_share",
            ratio(
                credit_amount, F.sum(credit_amount).over(Window.partitionBy(APPLICANT))
            ),
        )
    )


def utilization_trend(statements: DataFrame) -> DataFrame:
    """Compute each applicant's card utilization (balance / limit) statistics and monthly slope.

    Statements are deduplicated per card and month, keeping the one with the highest balance.
    """
    is_valid = (
        is_finite("amt_bal") & is_finite("amt_cred_limit") & (col("amt_cred_limit") > 0)
    )
    return (
        statements.filter(
            col(APPLICANT).isNotNull() & col("mos_bal").isNotNull() & is_valid
        )
        .groupBy(APPLICANT, "mos_bal", LOAN)
        .agg(F.max(struct("amt_bal", "amt_cred_limit")).alias("kept"))
        .groupBy(APPLICANT, "mos_bal")
        .agg(
            (F.sum("kept.amt_bal") / F.sum("kept.amt_cred_limit")).alias("utilization")
        )
        .groupBy(APPLICANT)
        .agg(
            count("*").alias("month_count"),
            avg("utilization").alias("util_mean"),
            F.max("utilization").alias("util_max"),
            max_by("utilization", "mos_bal").alias("util_latest"),
            snap_to_zero(regr_slope("utilization", "mos_bal"), _SLOPE_TOLERANCE).alias(
                "util_slope"
            ),
        )
    )


def current_debts(tables: Tables) -> DataFrame:
    """Sum ``bureau_debt`` on active credits and last month's ``card_debt`` and ``loan_debt`` per applicant with any.

    A loan's debt is its remaining installment count times its annuity. Each card and loan is counted once.
    """

    def get_latest_month_max(table_name: str, value: Column, alias: str) -> DataFrame:
        statements = tables[table_name].filter(col("mos_bal") == _LATEST_MONTH)
        return statements.groupBy(APPLICANT, LOAN).agg(F.max(value).alias(alias))

    active_credits = tables["bureau"].filter(col("cred_active") == ACTIVE)
    annuities = (
        tables["previous_application"]
        .groupBy(LOAN)
        .agg(F.max(finite("amt_ann")).alias("annuity"))
    )
    loans = get_latest_month_max("pos_cash_bal", col("cnt_inst_future"), "open").join(
        annuities, LOAN
    )
    debt_dfs = [
        active_credits.select(
            APPLICANT, finite("amt_cred_sum_debt").alias("bureau_debt")
        ),
        get_latest_month_max("credit_card_bal", finite("amt_bal"), "card_debt").drop(
            LOAN
        ),
        loans.select(APPLICANT, (col("open") * col("annuity")).alias("loan_debt")),
    ]
    debts = union_all(debt_dfs).filter(col(APPLICANT).isNotNull())
    return debts.groupBy(APPLICANT).agg(
        *[F.sum(column).alias(column) for column in debts.columns[1:]]
    )


def bureau_features_by_credit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's bureau credits by credit type."""
    return credits_by_type(read_table(spark, data_dir, "bureau"))


def card_utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's credit card utilization and its monthly trend."""
    return utilization_trend(read_table(spark, data_dir, "credit_card_bal"))


def applicant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's current bureau, card and loan debt, and their debt-to-income ratio."""
    table_names = [
        *APPLICATION_TABLES,
        "bureau",
        "previous_application",
        "pos_cash_bal",
        "credit_card_bal",
    ]
    tables = read_tables(spark, data_dir, table_names)
    debt_columns = ["bureau_debt", "card_debt", "loan_debt"]
    total_debt = col("bureau_debt") + col("card_debt") + col("loan_debt")
    debt_to_income = ratio(total_debt, finite("amt_income_total"))
    return (
        get_all_applicants(tables)
        .join(current_debts(tables), APPLICANT, "left")
        .fillna(0.0, subset=debt_columns)
        .select(
            ORIGIN,
            APPLICANT,
            *debt_columns,
            total_debt.alias("total_debt"),
            debt_to_income.alias("debt_to_income"),
        )
    )


def _total(amount: Column) -> Column:
    return coalesce(F.sum(amount), lit(0.0))
