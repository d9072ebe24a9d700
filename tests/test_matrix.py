"""Tests for building the feature matrix, generating its catalog and resuming failed builds."""

import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from riskloom.features.build import FeatureFolder
from riskloom.features.matrix import (
    HISTORY_BLOCKS,
    Encodings,
    get_all_applicants,
    assemble_matrix,
    build_feature_catalog,
    build_history_blocks,
    prefilter_history,
)
from riskloom.functions.columns import MissingColumnError, quoted
from riskloom.operators.rollup import PROFILE_STATISTICS
from riskloom.plans import blocks
from riskloom.plans.matrix import build_features, feature_catalog, feature_matrix
from riskloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES, INPUT_TABLES
from riskloom.sources.tables import read_table, read_tables, table_versions
from riskloom.sql_definitions import sql_definition
from tests.support import assert_same_table, run_sql

# Maps each table to its feature block and the name patterns of the features derived from its category levels.
LEVEL_FEATURES = {
    "application": ("application", ["{}"]),
    "bureau": ("bureau", ["buro_{}_mean"]),
    "bureau_balance": ("bureau", ["buro_{}_mean_mean"]),
    "previous_application": ("previous", ["prev_{}_mean"]),
    "pos_cash_bal": ("pos", ["pos_{}_mean"]),
    "credit_card_bal": ("card", ["cc_{}_" + name for name in PROFILE_STATISTICS]),
}


@pytest.fixture(scope="module")
def unbroken(spark, tiny_dir):
    return build_features(spark, tiny_dir)


def test_catalog_lists_every_feature_in_stored_matrix(spark, odd_dir, folder):
    catalog_rows = feature_catalog(spark, odd_dir).collect()
    expected = set()
    for level in run_sql(odd_dir, sql_definition("category_vocabulary")).to_pylist():
        block, patterns = LEVEL_FEATURES[level["table_name"]]
        stem = f"{level['column_name']}_{level['level_name']}"
        expected |= {
            (pattern.format(stem), block, level["level_name"]) for pattern in patterns
        }
    assert {
        tuple(row) for row in catalog_rows if row.level_name is not None
    } == expected

    numeric_cols = run_sql(odd_dir, sql_definition("numeric_matrix")).column_names[3:]
    assert [
        row.feature for row in catalog_rows if row.level_name is None
    ] == numeric_cols

    build_features(spark, odd_dir, folder.path)
    stored_catalog = build_feature_catalog(FeatureFolder(folder).read_matrix())
    assert [(entry.name, entry.block, entry.level) for entry in stored_catalog] == [
        tuple(row) for row in catalog_rows
    ]


def test_features_can_be_excluded_by_name(unbroken):
    assert (
        len(build_feature_catalog(unbroken.matrix, exclude=["code_gender"]))
        == len(build_feature_catalog(unbroken.matrix)) - 1
    )
    with pytest.raises(ValueError, match="unknown feature"):
        build_feature_catalog(unbroken.matrix, exclude=["gender"])


@pytest.mark.parametrize(
    "stem",
    ["organization_type_", "buro_status_", "prev_channel_type_", "pos_name_k_stat_"],
)
def test_category_proportions_sum_to_one(unbroken, stem):
    level_cols = [
        quoted(entry.column)
        for entry in build_feature_catalog(unbroken.matrix)
        if entry.name.startswith(stem)
    ]
    totals = {
        row[0]
        for row in unbroken.matrix.selectExpr(
            f"round({' + '.join(level_cols)}, 9)"
        ).collect()
    }
    assert totals - {None} == {1}


def test_csv_build_matches_parquet_and_overwrites_previous_build(
    spark, csv_dir, small_dir, folder, unbroken, caplog
):
    build_features(spark, small_dir, folder.path)
    with caplog.at_level(logging.INFO, "riskloom"):
        rebuilt = build_features(spark, csv_dir, folder.path, resume=True)
    assert rebuilt.blocks.reused == []
    assert_same_table(FeatureFolder(folder).read_matrix(), unbroken.matrix)
    assert FeatureFolder(folder).read_encodings() == unbroken.encodings
    assert "stage train_input: 130 rows, 26 columns" in caplog.text


def test_disabling_missing_level_omits_nan_columns(spark, tiny_dir, unbroken):
    tables = read_tables(spark, tiny_dir)
    encodings = Encodings.fit(tables, missing_level=False)
    matrix = assemble_matrix(
        get_all_applicants(tables), build_history_blocks(tables, encodings), encodings
    )
    assert build_feature_catalog(matrix) == [
        entry
        for entry in build_feature_catalog(unbroken.matrix)
        if entry.level != "nan"
    ]


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("application_train", "target"),
        ("application_train", "amt_cred"),
        ("application_test", "day_birth"),
        ("bureau", "amt_ann"),
        ("bureau_balance", "mos_bal"),
        ("previous_application", "cnt_pmnt"),
        ("pos_cash_bal", "sk_dpd"),
        ("installments_payments", "amt_pmnt"),
        ("credit_card_bal", "sk_id_curr"),
    ],
)
def test_missing_column_is_reported_before_any_write(
    spark, tiny_dir, folder, table, column
):
    tables = read_tables(spark, tiny_dir)
    with pytest.raises(
        MissingColumnError, match=rf"{table} lacks the column\(s\) {column}"
    ):
        FeatureFolder(folder).build({**tables, table: tables[table].drop(column)})
    assert folder.names() == []


def write_modified_copy(data_dir, output_dir, tables_to_modify, transform):
    for name in INPUT_TABLES:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        pq.write_table(
            transform(table) if name in tables_to_modify else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "tables", "column"),
    [
        (blocks.application_features, APPLICATION_TABLES, "ext_score_2"),
        (blocks.bureau_features, ["bureau"], "cred_type"),
        (
            blocks.previous_application_features,
            ["previous_application"],
            "channel_type",
        ),
        (feature_matrix, APPLICATION_TABLES, "occupation_type"),
    ],
)
def test_jobs_reject_inputs_missing_required_column(
    spark, tiny_dir, tmp_path, job, tables, column
):
    data_dir = write_modified_copy(
        tiny_dir, tmp_path, tables, lambda table: table.drop_columns(column)
    )
    with pytest.raises(
        MissingColumnError, match=rf"{tables[0]} lacks the column\(s\) {column}"
    ):
        job(spark, data_dir)


def test_application_column_stays_in_application_block_regardless_of_prefix(
    spark, tiny_dir, tmp_path, folder
):
    write_modified_copy(
        tiny_dir,
        tmp_path,
        APPLICATION_TABLES,
        lambda table: table.append_column("ref_count", table[0]),
    )
    result_df = feature_matrix(spark, str(tmp_path), (folder / "out").path)
    assert (
        "ref_count" in result_df.columns
        and len(result_df.select("ref_values").first()[0]) == 30
    )
    stored_catalog = build_feature_catalog(FeatureFolder(folder / "out").read_matrix())
    assert [entry.block for entry in stored_catalog if entry.name == "ref_count"] == [
        "application"
    ]


def test_block_jobs_can_omit_missing_level(spark, tiny_dir, folder):
    for job in (
        blocks.application_features,
        blocks.bureau_features,
        blocks.pos_cash_features,
    ):
        job(spark, tiny_dir, folder.path, missing_level=False)
        levels = {
            entry.level
            for entry in build_feature_catalog((folder / job.__name__).read_table())
        }
        assert len(levels) > 2 and "nan" not in levels


def test_history_is_prefiltered_only_within_key_limit(spark, tiny_dir):
    history = read_tables(spark, tiny_dir, HISTORY_TABLES)
    applicants = read_table(spark, tiny_dir, "application_test")

    def get_filtered_tables(max_keys):
        filtered = prefilter_history(applicants, history, max_keys)
        return {name for name in history if filtered[name] is not history[name]}

    assert get_filtered_tables(10**6) - get_filtered_tables(applicants.count()) == {
        "bureau_balance"
    } and not get_filtered_tables(1)


def test_failed_build_resumes_from_completed_blocks(spark, tiny_dir, folder, unbroken):
    feature_folder = FeatureFolder(folder)
    tables = read_tables(spark, tiny_dir)
    failing_col = when(
        col("mos_bal") == -1, raise_error("unreadable statement")
    ).otherwise(col("sk_dpd"))
    failing_tables = {
        **tables,
        "pos_cash_bal": tables["pos_cash_bal"].withColumn("sk_dpd", failing_col),
    }
    with pytest.raises(Exception, match="unreadable statement"):
        feature_folder.build(failing_tables, table_versions(spark, tiny_dir))
    with pytest.raises(FileNotFoundError):
        feature_folder.read_matrix()

    bureau_files = feature_folder.block_location("bureau").names()
    resumed = build_features(spark, tiny_dir, folder.path, resume=True)
    assert resumed.blocks.reused == [
        block.name for block in HISTORY_BLOCKS if block.name != "pos"
    ]
    assert feature_folder.block_location("bureau").names() == bureau_files
    assert_same_table(resumed.matrix, unbroken.matrix)


def test_table_version_changes_when_input_is_overwritten(
    spark, tiny_dir, small_dir, tmp_path
):
    versions = []
    for source_dir in (tiny_dir, small_dir):
        shutil.copyfile(Path(source_dir, "bureau.parquet"), tmp_path / "bureau.parquet")
        versions += [table_versions(spark, str(tmp_path), ["bureau"]) for _ in range(2)]
    assert versions[0] == versions[1] != versions[2] == versions[3]
