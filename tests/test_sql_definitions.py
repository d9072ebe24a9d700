"""Tests that each job with a SQL definition matches that query's result on clean and corrupted tables."""

import pytest

from riskloom.plans import (
    applicants,
    arrears,
    blocks,
    data_quality,
    deliveries,
    exposure,
    feature_reports,
    matrix,
    neighbourhood,
    refresh,
    repayment,
    score_reports,
)
from riskloom.sql_definitions import sql_definition
from riskloom.streaming import bureau_debt, installments, intake, watchlist
from tests.support import assert_same_table, run_sql

JOBS_WITH_MATCHING_SQL_NAME = [
    applicants.applicant_one_hot,
    applicants.applicant_row_positions,
    applicants.category_vocabulary,
    applicants.finite_model_input,
    applicants.saved_vocabulary_one_hot,
    arrears.bureau_roll_rates,
    arrears.pos_arrears_spells,
    arrears.severe_arrears_probability,
    blocks.application_features,
    blocks.bureau_balance_features,
    blocks.bureau_category_shares,
    blocks.bureau_features,
    blocks.card_features,
    blocks.card_status_profile,
    blocks.installment_features,
    blocks.pos_cash_features,
    blocks.previous_application_cleaning,
    blocks.previous_application_features,
    blocks.previous_category_shares,
    data_quality.history_coverage,
    data_quality.input_column_profile,
    data_quality.key_integrity_report,
    data_quality.train_test_drift,
    deliveries.application_delivery_upsert,
    deliveries.capped_scan,
    deliveries.csv_schema_inference,
    deliveries.csv_typed_scan,
    exposure.applicant_exposure,
    exposure.bureau_features_by_credit_type,
    exposure.card_utilization_trend,
    feature_reports.correlated_feature_pairs,
    feature_reports.feature_matrix_profile,
    feature_reports.single_feature_auc,
    matrix.feature_matrix,
    matrix.stage_shapes,
    neighbourhood.neighbour_default_rate,
    refresh.bureau_features_refresh,
    refresh.bureau_update_merge,
    repayment.installment_settlement,
    repayment.loan_level_repayment,
    repayment.recent_installment_features,
    repayment.repayment_history_at_decision,
    score_reports.default_rate_by_category,
    score_reports.pooled_auc,
    score_reports.roc_curve,
    score_reports.score_file_export,
    score_reports.score_gains_table,
    score_reports.segment_auc,
]

DEFINITIONS = {
    **{job: job.__name__ for job in JOBS_WITH_MATCHING_SQL_NAME},
    refresh.card_features_monthly_refresh: "card_features",
    installments.stream_installment_features: "installment_features",
    intake.stream_application_intake: "daily_intake",
    bureau_debt.stream_bureau_debt: "bureau_debt",
    watchlist.stream_arrears_watchlist: "arrears_watchlist",
}

parametrize_jobs = pytest.mark.parametrize(
    "job", list(DEFINITIONS), ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql_on_clean_tables(spark, tiny_dir, job):
    assert_same_table(
        job(spark, tiny_dir), run_sql(tiny_dir, sql_definition(DEFINITIONS[job]))
    )


@parametrize_jobs
@pytest.mark.usefixtures("like_a_cluster")
def test_job_matches_sql_on_corrupted_tables(spark, odd_dir, job):
    assert_same_table(
        job(spark, odd_dir), run_sql(odd_dir, sql_definition(DEFINITIONS[job]))
    )
