"""Tests for correlations, quantiles, distinct counts and simple models against brute-force reference results."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pytest import approx

from riskloom.models.isotonic import with_isotonic_calibration
from riskloom.models.logistic import fit_logistic
from riskloom.operators.correlation import pairwise_correlations
from riskloom.plans.feature_reports import (
    PERCENTILES,
    approx_feature_quantiles,
    drift_of_features,
    feature_drift,
)
from riskloom.plans.repayment import approx_distinct_counts, monthly_reach
from riskloom.plans.score_reports import isotonic_score_calibration, logistic_baseline
from riskloom.sources.schemas import INPUT_TABLES
from riskloom.sources.tables import read_table
from riskloom.sql_definitions import sql_definition
from tests.support import assert_same_rows, assert_same_table, run_sql, make_input_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=600)
    is_early = np.arange(600) < 200
    columns = {
        "a": np.where(rng.random(600) < 0.3, np.nan, base),
        "far_from_zero": 1e6 - base,
        "outlier": np.where(np.arange(600) == 599, 1e15, base + rng.normal(size=600)),
        "early_only": np.where(is_early, base**3, np.inf),
        "flat_early": np.where(is_early, 0.1, base),
        "flat_early_too": np.where(is_early, 0.7, base**2),
        "never": np.full(600, np.nan),
    }
    expected = []
    for i, x_col in enumerate(columns):
        for y_col in list(columns)[i + 1 :]:
            both_finite = np.isfinite(columns[x_col]) & np.isfinite(columns[y_col])
            x = columns[x_col][both_finite]
            y = columns[y_col][both_finite]
            if len(set(x)) > 1 and len(set(y)) > 1:
                expected.append((x_col, y_col, len(x), float(np.corrcoef(x, y)[0, 1])))
    df = spark.createDataFrame(pd.DataFrame(columns))
    for partitioned_df in (df, df.repartition(1), df.repartition(7)):
        assert_same_rows(
            pairwise_correlations(partitioned_df, list(columns)).collect(), expected
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, odd_dir):
    values_pdf = run_sql(
        odd_dir, f"FROM ({sql_definition('feature_values')}) WHERE isfinite(value)"
    ).to_pandas()
    values = {
        feature: group.value.to_numpy()
        for feature, group in values_pdf.groupby("feature")
    }
    rows = approx_feature_quantiles(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (feature, pct) for feature in sorted(values) for pct in PERCENTILES
    ]
    for feature, percentile, count, estimate in rows:
        matches = np.isclose(values[feature], estimate, rtol=1e-6, atol=1e-9)
        num_below = ((values[feature] < estimate) & ~matches).sum()
        tolerance = 0.005 * count + 1
        assert count == len(values[feature]) and matches.any()
        assert (
            num_below + 1 - tolerance
            <= percentile * count / 100
            <= num_below + matches.sum() + tolerance
        )


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    sql = "SELECT floor(day_inst / 30)::BIGINT AS month, * FROM installments_payments WHERE day_inst IS NOT NULL"
    payments = run_sql(large_dir, sql).to_pandas()
    rows = approx_distinct_counts(spark, large_dir).collect()
    assert sorted(row.due_month for row in rows) == sorted(set(payments.month))
    for month, row_count, *estimates in rows:
        month_pdf = payments[payments.month == month]
        year_pdf = payments[payments.month.between(month - 11, month)]
        exact_counts = [
            month_pdf.sk_id_curr.nunique(),
            month_pdf.sk_id_prev.nunique(),
            year_pdf.sk_id_curr.nunique(),
        ]
        assert row_count == len(month_pdf) and estimates == approx(
            exact_counts, rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_dir):
    payments = read_table(spark, large_dir, "installments_payments")
    shuffled = payments.unionByName(payments).repartition(5)
    assert_same_table(
        monthly_reach(shuffled).drop("row_count"),
        monthly_reach(payments.coalesce(1)).drop("row_count"),
    )


def test_monthly_applicant_count_is_zero_when_all_ids_are_null(spark):
    payments = make_input_table(
        spark,
        "installments_payments",
        "sk_id_prev day_inst",
        (1, -30),
        (1, -1),
        (2, 0),
        (3, None),
    )
    assert sorted(monthly_reach(payments).collect()) == [
        (-1, 2, 0, 1, 0),
        (0, 1, 0, 1, 0),
    ]


def test_logistic_baseline_converges_to_optimum(spark, odd_dir):
    train_pdf = run_sql(
        odd_dir,
        """
        SELECT target, ext_score_1, ext_score_2, ext_score_3, day_birth, nullif(day_employed, 365243) AS day_employed,
            (SELECT avg(if(day_entry_pmnt > day_inst, 1, 0)) FROM installments_payments WHERE sk_id_curr = a.sk_id_curr)
                AS late_share
        FROM application_train AS a WHERE target IN (0, 1)
        """,
    ).to_pandas()
    features = train_pdf.drop(columns="target").replace([np.inf, -np.inf], np.nan)
    design = np.column_stack(
        [
            np.ones(len(train_pdf)),
            ((features - features.mean()) / features.std()).fillna(0),
        ]
    )
    ridge = np.diag([0] + [0.01] * 6)
    weights = np.zeros(7)
    for _ in range(25):
        prob = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (prob - train_pdf.target.to_numpy()) / len(train_pdf)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            (design.T * prob * (1 - prob)) @ design / len(train_pdf) + ridge, gradient
        )
    expected = dict(zip(["intercept", *features], weights))
    assert dict(logistic_baseline(spark, odd_dir).collect()) == approx(
        expected, abs=1e-10
    )


def test_fit_logistic_handles_degenerate_input(spark):
    df = spark.range(8).selectExpr(
        "id < 2 AS bad", "3D AS flat", "CAST(NULL AS double) AS empty"
    )
    coefficients = fit_logistic(df, ["flat", "empty"], col("bad"), 0.005)
    assert coefficients == approx({"intercept": np.log(2 / 6), "flat": 0, "empty": 0})
    assert fit_logistic(df.where("bad"), ["flat"], col("bad"), 0.005) == {
        "intercept": None,
        "flat": None,
    }


@pytest.mark.parametrize("data", ["odd_dir", "large_dir"])
def test_isotonic_calibration_matches_exact_pool_adjacent_violators(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sql = "SELECT *, ext_score_2 AS score FROM application_train WHERE target IN (0, 1) AND isfinite(score)"
    scores_pdf = run_sql(data_dir, sql).to_pandas()
    steps = []
    for score, defaults, size in (
        scores_pdf.groupby("score").target.agg(["sum", "size"]).itertuples()
    ):
        scores = [score]
        while steps and Fraction(*steps[-1][:2]) >= Fraction(defaults, size):
            prev_defaults, prev_size, prev_scores = steps.pop()
            defaults, size, scores = (
                defaults + prev_defaults,
                size + prev_size,
                prev_scores + scores,
            )
        steps.append((defaults, size, scores))
    fitted = {
        score: (defaults / size, step_number, size)
        for step_number, (defaults, size, scores) in enumerate(steps, start=1)
        for score in scores
    }
    expected = [
        (applicant, score, *fitted[score])
        for applicant, score in zip(scores_pdf.sk_id_curr, scores_pdf.score)
    ]
    assert_same_rows(isotonic_score_calibration(spark, data_dir).collect(), expected)


def test_feature_drift_matches_psi_over_training_deciles(spark, odd_dir):
    matrix = run_sql(odd_dir, sql_definition("numeric_matrix"))
    matrix_pdf = matrix.to_pandas()
    expected = []
    for feature in matrix.column_names[3:]:
        values = matrix_pdf[feature].to_numpy(float).round(9).astype("float32")
        is_train = matrix_pdf.target.notna()
        baseline = np.sort(values[is_train & ~np.isnan(values)])
        edges = (
            np.unique(
                baseline[[math.ceil(k * len(baseline) / 10) - 1 for k in range(1, 10)]]
            )
            if len(baseline)
            else []
        )
        bins = np.where(np.isnan(values), -1, np.searchsorted(edges, values))
        bin_freqs = pd.crosstab(bins, is_train, normalize="columns")
        train_freqs = bin_freqs[True].clip(1e-4)
        test_freqs = bin_freqs[False].clip(1e-4)
        psi = ((test_freqs - train_freqs) * np.log(test_freqs / train_freqs)).sum()
        expected.append(
            (
                feature,
                len(bin_freqs),
                psi,
                bin_freqs[True].get(-1, 0.0),
                bin_freqs[False].get(-1, 0.0),
            )
        )
    assert_same_rows(
        drift_of_features(spark.createDataFrame(matrix)).collect(), expected
    )


def test_feature_drift_does_not_depend_on_row_order(spark, small_dir, tmp_path):
    for name in INPUT_TABLES:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            tmp_path / f"{name}.parquet",
        )
    assert_same_table(
        feature_drift(spark, str(tmp_path)), feature_drift(spark, small_dir)
    )


def test_isotonic_calibration_shuffle_fallback_matches_broadcast(spark):
    df = spark.range(40).withColumn("score", col("id") / 40)
    is_positive = col("id") % 7 < col("id") / 8
    shuffle_df = with_isotonic_calibration(df, is_positive, most_steps=0)
    assert_same_table(shuffle_df, with_isotonic_calibration(df, is_positive))


def test_feature_drift_detects_credit_amount_shift_in_new_applicants(spark, large_dir):
    psi = dict(feature_drift(spark, large_dir).select("feature", "psi").collect())
    assert len(psi) == 279 and psi["amt_cred"] > 5 * psi["day_birth"]
