"""Tests for the structure of Spark physical plans."""

import re

import pytest

from riskloom.features.matrix import (
    Encodings,
    get_all_applicants,
    assemble_matrix,
    build_history_blocks,
)
from riskloom.plans import (
    arrears,
    data_quality,
    deliveries,
    exposure,
    repayment,
    score_reports,
)
from riskloom.sources.tables import read_tables
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def steps(df, operator_name):
    return len(
        re.findall(
            rf"^\(\d+\) {operator_name}", get_physical_plan(df), flags=re.MULTILINE
        )
    )


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return read_tables(spark, tiny_dir)


@pytest.fixture(scope="module")
def encodings(tables):
    return Encodings.fit(tables)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("bureau", 2, 3),
        ("previous", 1, 1),
        ("pos", 1, 1),
        ("installments", 1, 2),
        ("card", 1, 1),
    ],
)
def test_block_scans_tables_once_without_python_udfs_or_json_parsing(
    tables, encodings, name, scans, shuffles
):
    block_df = build_history_blocks(tables, encodings)[name]
    assert (steps(block_df, "Scan"), steps(block_df, "Exchange")) == (scans, shuffles)
    assert not re.search("Python|from_json|JsonToStructs", get_physical_plan(block_df))


def test_unused_feature_columns_are_pruned(tables, encodings):
    matrix_df = assemble_matrix(
        get_all_applicants(tables), build_history_blocks(tables, encodings), encodings
    )
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(matrix_df.select("sk_id_curr", "cc_sk_dpd_max")),
    )
    assert sorted(read_schemas) == [
        "sk_id_curr:bigint",
        "sk_id_curr:bigint",
        "sk_id_curr:bigint,sk_dpd:bigint",
    ]


def test_exact_auc_shuffles_once_each_for_count_sort_and_sum(spark, tiny_dir):
    assert steps(score_reports.pooled_auc(spark, tiny_dir), "Exchange") == 3


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    assert "GreaterThanOrEqual(day_inst,-730)" in get_physical_plan(
        repayment.recent_installment_features(spark, tiny_dir)
    )
    assert (
        get_physical_plan(exposure.applicant_exposure(spark, tiny_dir)).count(
            "EqualTo(mos_bal,-1)"
        )
        == 2
    )


def test_per_file_row_limit_applies_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(deliveries.capped_scan(spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        arrears.bureau_roll_rates,
        arrears.pos_arrears_spells,
        data_quality.history_coverage,
        data_quality.input_column_profile,
        data_quality.key_integrity_report,
        deliveries.csv_schema_inference,
        exposure.applicant_exposure,
        repayment.approx_distinct_counts,
        repayment.installment_settlement,
        repayment.repayment_history_at_decision,
        score_reports.pooled_auc,
        score_reports.segment_auc,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, tiny_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(job(spark, tiny_dir)),
    )
