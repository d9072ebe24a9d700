"""Tests for jobs on small inputs with manually calculated expected results."""

import math
from math import inf

import pyarrow.parquet as pq
import pytest

from riskloom.plans import (
    arrears,
    blocks,
    data_quality,
    exposure,
    repayment,
    score_reports,
)
from riskloom.sources.schemas import INPUT_TABLES
from tests.support import assert_same_rows, make_input_table

PAYMENT_COLUMNS = (
    "sk_id_curr sk_id_prev num_inst_number day_inst day_entry_pmnt amt_inst amt_pmnt"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on tables given as (columns, *rows). Omitted tables are empty."""

    def run_job(job, **tables):
        for name in INPUT_TABLES:
            pq.write_table(
                make_input_table(spark, name, *tables.get(name, [""])).toArrow(),
                tmp_path / f"{name}.parquet",
            )
        return job(spark, str(tmp_path))

    return run_job


def test_previous_applications_are_aggregated_by_status(run):
    applications = [
        "sk_id_curr name_k_stat amt_appl amt_cred cnt_pmnt",
        (1, "Approved", 100.0, 50.0, 6),
        (1, "Approved", 100.0, 100.0, 12),
        (1, "Refused", 30.0, 0.0, None),
        (2, "approved", 0.0, 0.0, 24),
        (None, "Approved", 1.0, 1.0, 1),
    ]
    result = run(
        blocks.previous_application_features, previous_application=applications
    )
    columns = "sk_id_curr segment app_cred_pct_max app_cred_pct_var amt_cred_mean cnt_pmnt_sum".split()
    expected = [
        (1, "prev", inf, None, 50.0, 18),
        (1, "apr", 2.0, 0.5, 75.0, 18),
        (1, "ref", inf, None, 0.0, 0),
        (2, "prev", None, None, 0.0, 24),
        (2, "apr", None, None, None, None),
        (2, "ref", None, None, None, None),
    ]
    assert_same_rows(result.select(*columns).collect(), expected)


def test_pos_cash_features_count_all_rows_and_ignore_null_values(run):
    statements = [
        (1, -1, 0, "Active"),
        (1, -1, 0, "Active"),
        (1, -4, 9, None),
        (1, None, None, "Repaid"),
    ]
    result = run(
        blocks.pos_cash_features,
        pos_cash_bal=["sk_id_curr mos_bal sk_dpd name_k_stat", *statements],
    )
    assert_same_rows(
        result.collect(), [(1, -1, -2.0, 4, 9, 3.0, None, None, 4, 0.5, 0.25)]
    )


BALANCES = [
    "sk_id_bureau mos_bal status",
    *[(1, -3, "0"), (1, -3, "0"), (1, -2, "0"), (1, -1, "1"), (1, 0, "5")],
    *[(2, -5, "1"), (2, -4, "C"), (2, -2, "0")],
    *[(3, -3, "1"), (3, -2, "0"), (3, -2, "5"), (3, -1, None)],
]


def test_roll_rates_skip_gaps_and_conflicting_statuses(run):
    expected = [
        ("0", "0", 1, 1, 0.5),
        ("0", "1", 1, 1, 0.5),
        ("1", "5", 1, 1, 0.5),
        ("1", "C", 1, 1, 0.5),
    ]
    assert_same_rows(
        run(arrears.bureau_roll_rates, bureau_balance=BALANCES).collect(), expected
    )


def test_severe_arrears_from_current_status_require_delinquency_within_eleven_months(
    run,
):
    expected = [(1, 0, "5", 1.0), (2, -2, "0", (1 - 0.5**11) / 2), (3, -3, "1", 0.5)]
    assert_same_rows(
        run(arrears.severe_arrears_probability, bureau_balance=BALANCES).collect(),
        expected,
    )


def test_arrears_spell_is_cured_only_if_next_month_has_zero_dpd(run):
    monthly_dpd = [(-9, 5), (-8, 35), (-8, 0), (-7, 0), (-6, 3), (-4, 8), (-2, 0)]
    result = run(
        arrears.pos_arrears_spells,
        pos_cash_bal=["sk_id_prev mos_bal sk_dpd", *[(7, *row) for row in monthly_dpd]],
    )
    expected = [
        (7, 1, -9, -8, 2, 35, True),
        (7, 2, -6, -6, 1, 3, False),
        (7, 3, -4, -4, 1, 8, False),
    ]
    assert_same_rows(result.collect(), expected)


PAYMENTS = [
    PAYMENT_COLUMNS,
    *[(1, 10, 1, -90, -92, 100.0, 60.0)] * 2,
    (1, 10, 1, -90, -85, 100.0, 40.0),
    (1, 10, 2, -60, None, 100.0, None),
    (1, 11, 1, -30, -40, 50.0, 49.996),
]


def test_installment_is_settled_when_cumulative_payments_cover_amount_due(run):
    expected = [
        (10, 1, 100.0, -90, 2, 100.0, -85, 5),
        (10, 2, 100.0, -60, 0, 0.0, None, None),
        (11, 1, 50.0, -30, 1, 49.996, -40, 0),
    ]
    assert_same_rows(
        run(repayment.installment_settlement, installments_payments=PAYMENTS).collect(),
        expected,
    )


def test_loan_level_repayment_weights_loans_equally(run):
    result = run(repayment.loan_level_repayment, installments_payments=PAYMENTS)
    assert_same_rows(result.collect(), [(1, 2, 1, 0.125, 0.25, 2.5, 11, 0.0)])


def test_repayment_history_includes_only_payments_before_decision(run):
    applications = [
        "sk_id_prev sk_id_curr day_decision",
        (20, 1, -92),
        (21, 1, -85),
        (22, 1, -1),
        (22, 1, -1),
        (23, 2, -1),
    ]
    result = run(
        repayment.repayment_history_at_decision,
        installments_payments=PAYMENTS,
        previous_application=applications,
    )
    expected = [
        (20, 1, -92, 0, 0, None, None),
        (21, 1, -85, 2, 0, 0, 7),
        (22, 1, -1, 4, 1, 5, 39),
        (23, 2, -1, 0, 0, None, None),
    ]
    assert_same_rows(result.collect(), expected)


def test_card_utilization_aggregates_across_cards_by_month(run):
    statements = [
        "sk_id_curr sk_id_prev mos_bal amt_bal amt_cred_limit",
        *[(1, 1, -3, 10.0, 100.0), (1, 1, -3, 20.0, 100.0), (1, 1, -2, 99.0, 0.0)],
        *[(1, 1, -1, 100.0, 100.0), (1, 2, -1, 140.0, 300.0)],
    ]
    result = run(exposure.card_utilization_trend, credit_card_bal=statements)
    assert_same_rows(result.collect(), [(1, 2, 0.4, 0.6, 0.6, 0.2)])


APPLICANTS = [
    "sk_id_curr target amt_income_total",
    (1, 1, 1000.0),
    (2, 0, 0.0),
    (3, None, 5.0),
]
CREDITS = [
    "sk_id_bureau sk_id_curr cred_type cred_active day_cred amt_cred_sum amt_cred_sum_debt",
    (1, 1, "Car", "Active", -10, 200.0, 150.0),
    (2, 1, "Car", "Closed", -500, 100.0, 30.0),
    (3, 1, None, "Active", -20, 100.0, None),
]


def test_bureau_features_by_credit_type(run):
    expected = [
        (1, "Car", 2, 1, -10, 300.0, 180.0, 0.6, 0.75),
        (1, "nan", 1, 1, -20, 100.0, 0.0, 0.0, 0.25),
    ]
    assert_same_rows(
        run(exposure.bureau_features_by_credit_type, bureau=CREDITS).collect(), expected
    )


def test_exposure_sums_active_debt_and_previous_month_balances(run):
    result = run(
        exposure.applicant_exposure,
        application_train=APPLICANTS,
        bureau=CREDITS,
        credit_card_bal=[
            "sk_id_curr sk_id_prev mos_bal amt_bal",
            (1, 5, -1, 40.0),
            (1, 5, -1, 50.0),
            (1, 5, -2, 90.0),
        ],
        pos_cash_bal=[
            "sk_id_curr sk_id_prev mos_bal cnt_inst_future",
            (1, 6, -1, 3),
            (1, 6, -2, 4),
        ],
        previous_application=["sk_id_prev amt_ann", (6, 100.0), (6, 100.0)],
    )
    zero_exposure = (0.0, 0.0, 0.0, 0.0)
    expected = [
        ("train", 1, 150.0, 50.0, 300.0, 500.0, 0.5),
        ("train", 2, *zero_exposure, None),
        ("train", 3, *zero_exposure, 0.0),
    ]
    assert_same_rows(result.collect(), expected)


def test_key_integrity_counts_nulls_orphans_and_duplicates(run):
    balances = [
        "sk_id_bureau mos_bal",
        (1, -1),
        (1, -1),
        (1, -2),
        (8, -1),
        (8, -2),
        (None, -1),
    ]
    report = run(
        data_quality.key_integrity_report,
        application_train=APPLICANTS,
        bureau=CREDITS,
        bureau_balance=balances,
    )
    expected = [
        ("bureau", "sk_id_curr", 3, 0, 0, 0, 2, 3, 0),
        ("bureau_balance", "sk_id_bureau", 6, 1, 2, 1, 2, 3, 1),
    ]
    assert_same_rows(report.filter("row_count > 0").collect(), expected)


def test_history_coverage_groups_applicants_by_available_sources(run):
    result = run(
        data_quality.history_coverage,
        application_train=APPLICANTS,
        bureau=CREDITS,
        bureau_balance=BALANCES,
    )
    assert_same_rows(
        result.collect(),
        [(True, True, *[False] * 4, 1, 1, 1, 1.0), (*[False] * 6, 2, 1, 0, 0.0)],
    )


def test_weight_of_evidence_requires_both_classes(run):
    gender_target_pairs = [
        ("F", 0),
        ("F", 0),
        ("F", 1),
        ("M", 0),
        ("M", 1),
        (None, 0),
        ("M", None),
    ]
    applicants = [
        "sk_id_curr code_gender target",
        *[(applicant_id, *row) for applicant_id, row in enumerate(gender_target_pairs)],
    ]
    result = run(score_reports.default_rate_by_category, application_train=applicants)
    information_value = math.log(2) / 4
    expected = [
        ("F", 3, 1, 1 / 3, 0.0, information_value),
        ("M", 2, 1, 0.5, -math.log(2), information_value),
        ("nan", 1, 0, 0.0, None, information_value),
    ]
    assert_same_rows(
        result.filter("column_name = 'code_gender'").drop("column_name").collect(),
        expected,
    )
