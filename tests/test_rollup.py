"""Tests for roll-up aggregations against manually calculated results."""

from math import inf, nan

import pytest
from pytest import approx

from riskloom.features.bureau import bureau_block
from riskloom.features.cards import card_block
from riskloom.features.installments import installment_block
from riskloom.operators.encoding import fit_vocabulary, one_hot
from riskloom.operators.frames import create_small_df
from riskloom.operators.rollup import (
    PROFILE_STATISTICS,
    level_statistics,
    roll_up,
    row_count,
    statistics,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_by_key,
    get_physical_plan,
    make_input_table,
)

ALL_STATISTICS = {"x": ("min", "max", "mean", "sum", "var", "size", "count", "nunique")}


def test_statistics_handle_missing_and_infinite_values(spark):
    values_by_key = {
        1: [1.0, 3.0, 3.0, None, nan],
        2: [None],
        3: [5.0],
        4: [inf, 1.0],
        5: [inf, -inf],
        None: [1.0],
    }
    df = create_small_df(
        spark,
        [(key, x) for key in values_by_key for x in values_by_key[key]],
        "key int, x double",
    )
    assert_same_rows(
        roll_up(df, "key", statistics(ALL_STATISTICS)).collect(),
        [
            (1, 1.0, 3.0, 7 / 3, 7.0, 4 / 3, 5, 3, 2),
            (2, None, None, None, 0.0, None, 1, 0, 0),
            (3, 5.0, 5.0, 5.0, 5.0, None, 1, 1, 1),
            (4, 1.0, inf, inf, inf, None, 2, 2, 2),
            (5, -inf, inf, None, None, None, 2, 2, 2),
        ],
    )


def test_conditional_aggregation_matches_filter_and_join(spark):
    df = spark.range(300).selectExpr(
        "id % 40 AS key", "IF(id % 3 = 0, NULL, id % 11) AS x", "id % 13 = 0 AS chosen"
    )
    expected_df = roll_up(df, "key", [row_count("n")]).join(
        roll_up(df.filter("chosen"), "key", statistics(ALL_STATISTICS)), "key", "left"
    )
    assert_same_table(
        roll_up(
            df, "key", [row_count("n"), *statistics(ALL_STATISTICS, where="chosen")]
        ),
        expected_df,
    )


def test_level_statistics_match_one_hot_aggregates(spark):
    df = spark.range(50).selectExpr(
        "int(sqrt(id)) AS key", "array('a', 'b', NULL)[id % 3] AS c"
    )
    vocabulary = fit_vocabulary(df)
    assert_same_table(
        roll_up(vocabulary.indexed(df), "key", level_statistics(vocabulary)),
        roll_up(
            one_hot(df, vocabulary),
            "key",
            statistics(dict.fromkeys(["c_a", "c_b", "c_nan"], PROFILE_STATISTICS)),
        ),
    )


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="unknown statistic 'median'"):
        statistics({"x": ["median"]})


def test_installment_block(spark):
    payments_df = make_input_table(
        spark,
        "installments_payments",
        "sk_id_curr num_inst_version day_inst day_entry_pmnt amt_inst amt_pmnt",
        (1, 1, -30, -25, 100, 100),
        (1, 2, -60, -70, 100, 50),
        (1, 2, -90, None, 100, None),
        (2, None, -10, None, 80, nan),
        (3, 1, -10, -10, 0, 20),
        (3, 1, -40, -40, 0, 0),
        (None, 1, -5, -5, 10, 10),
    )
    features_by_applicant = collect_by_key(
        installment_block(payments_df, fit_vocabulary(payments_df)), "sk_id_curr"
    )
    expected = {
        "ins_count": [3, 1, 2],
        "ins_num_inst_version_nunique": [2, 0, 1],
        "ins_dpd_mean": [5 / 3, 0, 0],
        "ins_dbd_sum": [10, 0, 0],
        "ins_pmnt_pct_mean": [0.75, None, inf],
        "ins_pmnt_pct_sum": [1.5, 0, inf],
        "ins_pmnt_pct_var": [0.125, None, None],
        "ins_pmnt_diff_var": [1250, None, 200],
        "ins_amt_pmnt_min": [50, None, 0],
        "ins_amt_pmnt_sum": [150, 0, 20],
    }
    assert sorted(features_by_applicant) == [1, 2, 3]
    for column, values in expected.items():
        assert [
            features_by_applicant[applicant_id][column] for applicant_id in (1, 2, 3)
        ] == approx(values), column


def test_reversed_payments_sum_to_exactly_zero(spark):
    payments_df = make_input_table(
        spark,
        "installments_payments",
        "sk_id_curr amt_pmnt",
        (1, 0.1),
        (1, 0.2),
        (1, -0.3),
    )
    row = installment_block(payments_df, fit_vocabulary(payments_df)).first()
    assert (row.ins_amt_pmnt_sum, row.ins_amt_pmnt_mean) == (0.0, 0.0)


def test_bureau_block_weights_by_credit_not_by_month(spark):
    credits_df = make_input_table(
        spark,
        "bureau",
        "sk_id_curr sk_id_bureau cred_active amt_cred_sum",
        (1, 10, "Active", 100),
        (1, 11, "Closed", 300),
        (1, 12, None, None),
        (2, 20, "Active", None),
    )
    balance_rows = [
        (10, 0, "C"),
        (10, -1, "C"),
        (10, -2, "X"),
        (11, -5, "X"),
        (99, 0, "C"),
    ]
    balances_df = make_input_table(
        spark, "bureau_balance", "sk_id_bureau mos_bal status", *balance_rows
    )
    features_by_applicant = collect_by_key(
        bureau_block(
            credits_df,
            balances_df,
            fit_vocabulary(credits_df),
            fit_vocabulary(balances_df),
        ),
        "sk_id_curr",
    )
    expected = {
        "buro_amt_cred_sum_sum": [400, 0],
        "buro_amt_cred_sum_mean": [200, None],
        "buro_cred_active_Active_mean": [1 / 3, 1],
        "buro_cred_active_nan_mean": [1 / 3, 0],
        "buro_status_C_mean_mean": [1 / 3, None],
        "buro_mos_bal_min_min": [-5, None],
        "buro_mos_bal_size_mean": [2, None],
        "buro_mos_bal_size_sum": [4, 0],
        "act_amt_cred_sum_sum": [100, 0],
        "cls_amt_cred_sum_sum": [300, None],
    }
    for column, values in expected.items():
        assert [
            features_by_applicant[applicant_id][column] for applicant_id in (1, 2)
        ] == approx(values), column


def test_card_block_aggregates_arbitrary_input_columns(spark):
    schema = (
        "sk_id_curr long, sk_id_prev long, fee double, blocked boolean, brand string"
    )
    statements_df = create_small_df(
        spark, [(1, 7, 2.0, True, "x"), (1, 8, 4.0, False, None)], schema
    )
    row = card_block(statements_df, fit_vocabulary(statements_df)).first().asDict()
    feature_names = [
        f"cc_{column}_{statistic}"
        for column in ("fee", "blocked", "brand_x", "brand_nan")
        for statistic in PROFILE_STATISTICS
    ]
    assert list(row) == ["sk_id_curr", *feature_names, "cc_count"]
    assert (row["cc_fee_var"], row["cc_blocked_mean"], row["cc_brand_x_var"]) == (
        2.0,
        0.5,
        0.5,
    )


def test_bureau_block_repartitions_large_input_without_changing_results(
    spark, monkeypatch, like_a_cluster
):
    num_partitions = spark.sparkContext.defaultParallelism + 9
    credits_df = make_input_table(
        spark,
        "bureau",
        "sk_id_curr sk_id_bureau day_cred",
        *[(i % 3, i, -i) for i in range(num_partitions)],
    )
    balances_df = make_input_table(
        spark,
        "bureau_balance",
        "sk_id_bureau mos_bal status",
        (0, -1, "C"),
        (1, -2, "0"),
    )
    inputs = (
        credits_df,
        balances_df,
        fit_vocabulary(credits_df),
        fit_vocabulary(balances_df),
    )
    expected = bureau_block(*inputs).collect()
    monkeypatch.setattr("riskloom.features.bureau._CREDITS_PER_TASK", 1)
    block_df = bureau_block(*inputs)
    assert (
        get_physical_plan(block_df).count(f", {num_partitions}), REPARTITION_BY_NUM")
        == 2
    )
    assert_same_rows(block_df.collect(), expected)
