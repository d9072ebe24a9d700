"""Jobs that each compute one feature block from its source tables.

With ``missing_level=False``, null categories get no indicator or share column in the stored block.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features import bureau, previous
from riskloom.features.applications import (
    ORIGIN,
    build_applicant_block,
    fit_label_encoding,
    select_one_hot_inputs,
)
from riskloom.features.cards import card_block
from riskloom.features.installments import installment_block
from riskloom.features.matrix import get_all_applicants
from riskloom.features.pos_cash import pos_cash_block
from riskloom.functions.columns import quoted
from riskloom.operators.encoding import (
    MISSING_LEVEL,
    Vocabulary,
    fit_vocabularies,
    fit_vocabulary,
)
from riskloom.operators.feature import feature_level
from riskloom.operators.rollup import (
    PROFILE_STATISTICS,
    unpivot_levels,
    unpivot_segments,
    get_level_share,
)
from riskloom.sources.schemas import APPLICANT, APPLICATION_TABLES, LOAN
from riskloom.sources.tables import read_feature_inputs, read_table
from riskloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

# Monthly bureau statuses: current, five delinquency buckets, closed, unknown and missing.
_BALANCE_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X", MISSING_LEVEL)


def application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write all applicants with label encodings, one-hot indicators and ratios.

    The returned DataFrame omits all indicators except those for missing values.
    """
    applicants = get_all_applicants(
        read_feature_inputs(spark, data_dir, APPLICATION_TABLES)
    )
    label_encoding, vocabulary, row_counts = run_concurrently(
        spark,
        lambda: fit_label_encoding(applicants),
        lambda: fit_vocabulary(select_one_hot_inputs(applicants), missing_level),
        lambda: dict(applicants.groupBy(ORIGIN).count().collect()),
    )
    logger.info(
        "%d train and %d test applicants",
        row_counts.get("train", 0),
        row_counts.get("test", 0),
    )
    block = _store(
        build_applicant_block(applicants, label_encoding, vocabulary),
        output_dir,
        "application_features",
    )
    return block.select(*_fixed_columns(block, MISSING_LEVEL))


def bureau_balance_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write a summary of each bureau credit's monthly history, and return it with the standard status shares."""
    (balances,) = read_feature_inputs(spark, data_dir, ["bureau_balance"]).values()
    vocabulary = fit_vocabulary(balances, missing_level)
    block = _store(
        bureau.build_balance_block(balances, vocabulary),
        output_dir,
        "bureau_balance_features",
    )
    shares = [
        get_level_share(vocabulary, "status", code).alias(f"status_{code.lower()}_mean")
        for code in _BALANCE_STATUSES
    ]
    return block.select(*_fixed_columns(block), *shares)


def bureau_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write the bureau block, and return its statistics unpivoted by segment (all, active and closed credits)."""
    block, _, _ = _build_bureau_block(spark, data_dir, missing_level)
    stored_block = _store(block, output_dir, "bureau_features")
    return unpivot_segments(
        stored_block, APPLICANT, bureau.SEGMENTS, bureau.CREDIT_AGG_SPEC
    )


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's share of credits per level, and share of months per status averaged over credits."""
    block, credit_vocab, balance_vocab = _build_bureau_block(spark, data_dir)
    suffixes = dict.fromkeys(credit_vocab.levels, "_mean") | dict.fromkeys(
        balance_vocab.levels, "_mean_mean"
    )
    return unpivot_levels(
        block,
        APPLICANT,
        list(suffixes),
        lambda level: {"level_share": level.column_name("buro_", suffixes[level])},
    )


def previous_application_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous applications with sentinel day values nulled and the ratio of requested to offered credit."""
    cleaned = previous.clean_previous(
        read_table(spark, data_dir, "previous_application")
    )
    return cleaned.select(
        LOAN, APPLICANT, *previous.SCHEDULE_DAY_COLUMNS, "app_cred_pct"
    )


def previous_application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write the previous application block, and return it unpivoted by segment (all, approved and refused)."""
    (applications,) = read_feature_inputs(
        spark, data_dir, ["previous_application"]
    ).values()
    block = previous.previous_block(
        applications, fit_vocabulary(applications, missing_level)
    )
    stored_block = _store(block, output_dir, "previous_application_features")
    return unpivot_segments(
        stored_block, APPLICANT, previous.SEGMENTS, previous.PREVIOUS_AGG_SPEC
    )


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's share of previous applications per category level."""
    (applications,) = read_feature_inputs(
        spark, data_dir, ["previous_application"]
    ).values()
    vocabulary = fit_vocabulary(applications)
    block = previous.previous_block(applications, vocabulary)
    return unpivot_levels(
        block,
        APPLICANT,
        vocabulary.levels,
        lambda level: {"level_share": level.column_name("prev_", "_mean")},
    )


def pos_cash_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write the POS and cash loan block, and return it with the active and missing status shares."""
    (statements,) = read_feature_inputs(spark, data_dir, ["pos_cash_bal"]).values()
    vocabulary = fit_vocabulary(statements, missing_level)
    block = _store(
        pos_cash_block(statements, vocabulary), output_dir, "pos_cash_features"
    )
    shares = [
        get_level_share(vocabulary, "name_k_stat", status, "pos_").alias(
            f"pos_name_k_stat_{status.lower()}_mean"
        )
        for status in ("Active", MISSING_LEVEL)
    ]
    return block.select(*_fixed_columns(block), *shares)


def installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write and return each applicant's late payment, early payment and underpayment features."""
    (payments,) = read_feature_inputs(
        spark, data_dir, ["installments_payments"]
    ).values()
    block = installment_block(payments, fit_vocabulary(payments, missing_level))
    return _store(block, output_dir, "installment_features")


def card_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = True,
) -> DataFrame:
    """Write the credit card block, and return the profile statistics of each numeric statement column."""
    (statements,) = read_feature_inputs(spark, data_dir, ["credit_card_bal"]).values()
    block = _store(
        card_block(statements, fit_vocabulary(statements, missing_level)),
        output_dir,
        "card_features",
    )
    return block.select(*_fixed_columns(block))


def card_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile statistics of each card status indicator, with one row per applicant and status."""
    statements = read_table(spark, data_dir, "credit_card_bal").select(
        APPLICANT, "name_k_stat"
    )
    vocabulary = fit_vocabulary(statements)
    return unpivot_levels(
        card_block(statements, vocabulary),
        APPLICANT,
        vocabulary.levels,
        lambda level: {
            f"level_{stat}": level.column_name("cc_", f"_{stat}")
            for stat in PROFILE_STATISTICS
        },
    ).drop("column_name")


def _build_bureau_block(
    spark: SparkSession, data_dir: str, missing_level: bool = True
) -> tuple[DataFrame, Vocabulary, Vocabulary]:
    tables = read_feature_inputs(spark, data_dir, ["bureau", "bureau_balance"])
    credit_vocab, balance_vocab = fit_vocabularies(tables, missing_level).values()
    return (
        bureau.bureau_block(*tables.values(), credit_vocab, balance_vocab),
        credit_vocab,
        balance_vocab,
    )


def _store(block: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return (
        resolve_output_folder(block.sparkSession, output_dir, name) / name
    ).write_table(block)


def _fixed_columns(block: DataFrame, *levels: str) -> list[str]:
    """Return a block's data-independent columns: those not tied to a category level, plus those for ``levels``."""
    return [
        quoted(field.name)
        for field in block.schema
        if feature_level(field) in (None, *levels)
    ]
