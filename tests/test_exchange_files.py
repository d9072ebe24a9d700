"""Lossless round-trip tests for CSV import and feature matrix export."""

import json
from math import inf

import pandas as pd
import pytest

from riskloom.operators.feature import Feature
from riskloom.operators.frames import create_small_df
from riskloom.plans.csv_import import import_csv_tables
from riskloom.plans.matrix_export import export_matrix
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import COLUMN_TYPES, INPUT_TABLES
from riskloom.sources.sparse_files import read_sparse, write_sparse
from tests.support import assert_same_rows, get_physical_plan


def read_part_file_lines(directory):
    return [
        line
        for path in directory.glob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_import_preserves_newlines_and_reports_column_totals(spark, tmp_path):
    for name in INPUT_TABLES:
        (tmp_path / f"{name}.csv").write_text(",".join(COLUMN_TYPES[name]) + "\n")
    (tmp_path / "bureau_balance.csv").write_text(
        'SK_ID_BUREAU,MOS_BAL,STATUS\n1,-2,"\na,""é""\n\n"\n1,NA,"N/A"\n,,\n'
    )
    totals_df = import_csv_tables(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [
        ("sk_id_bureau", 3, 1, None, None, 2.0),
        ("mos_bal", 3, 2, None, None, -2.0),
        ("status", 3, 2, 1, 8, None),
    ]
    assert_same_rows(
        totals_df.where("table_name = 'bureau_balance'").drop("table_name").collect(),
        expected,
    )
    assert tuple(totals_df.where("column_name = 'cred_type'").first()) == (
        "bureau",
        "cred_type",
        0,
        0,
        0,
        0,
        None,
    )
    assert pd.read_parquet(
        tmp_path / "out" / "bureau_balance.parquet"
    ).status.dropna().tolist() == ['\na,"é"\n\n']


def test_unclosed_quote_in_last_column_raises_with_file_name(spark, tmp_path):
    # This CSV is intentionally malformed.
    (tmp_path / "open.csv").write_text('id,status\n1,"C\n2,X\n')
    with pytest.raises(ValueError, match="open.csv.*never closed"):
        read_csv(spark, str(tmp_path / "open.csv"), multi_line=True)


def test_sparse_export_omits_zeros_and_is_lossless(spark, folder, tmp_path):
    rows = [
        ("train", 1, 1, 0.1 + 0.2, -inf),
        ("train", 2, 0, 0.0, 0.0),
        ("test", 1, None, 0.0, None),
    ]
    missing_level_cols = [
        Feature(name, "0", "nan", name).to_column()
        for name in ("kind_nan", "pos_kind_nan_mean")
    ]
    matrix = create_small_df(
        spark, rows, "origin string, sk_id_curr bigint, target int, z double, a double"
    )
    exported_df = export_matrix(
        matrix.select("*", *missing_level_cols), folder, ["application"]
    )
    assert [
        json.loads(line)["feature"]
        for line in read_part_file_lines(tmp_path / "dictionary")
    ] == ["a", "kind_nan", "z"]
    assert sorted(read_part_file_lines(tmp_path / "labelled")) == [
        "0 # train 2",
        "1 1:-inf 3:0.30000000000000004 # train 1",
    ]
    assert read_part_file_lines(tmp_path / "unlabelled") == ["0 1:nan # test 1"]
    assert sorted(map(tuple, exported_df.collect())) == sorted(
        (*key, [a, 0.0, z]) for *key, z, a in rows
    )


def test_read_sparse_round_trips_without_higher_order_functions(spark, folder):
    rows = [
        (1, [5e-324, None, 0.0, -1.7976931348623157e308, inf, 1e-7 / 3], "a: # b"),
        (0, [0.0] * 6, "zeros"),
    ]
    write_sparse(
        create_small_df(
            spark, rows, "label int, values array<double>, comment string"
        ).coalesce(1),
        folder,
    )
    parsed_df = read_sparse(folder, 6)
    assert list(map(tuple, parsed_df.collect())) == rows
    assert "lambdafunction" not in get_physical_plan(parsed_df)
