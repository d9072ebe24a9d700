"""Tests for CSV file reading, line parsing and score file output. All test data is synthetic."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from riskloom.cli import main
from riskloom.functions.csv_fields import MISSING_TOKENS, split_fields
from riskloom.operators.frames import create_small_df
from riskloom.plans.deliveries import capped_scan, csv_typed_scan
from riskloom.plans.score_reports import score_file_export
from riskloom.sources.csv_files import MULTI_LINE_SETTING, read_csv, write_score_file
from riskloom.sources.csv_lines import parse_lines
from riskloom.sources.schemas import COLUMN_TYPES, INPUT_TABLES
from riskloom.sources.tables import read_table
from tests.support import assert_same_table, collect_by_key


def read_text(spark, tmp_path, text, **options):
    (tmp_path / "input.csv").write_text(text)
    return read_csv(spark, str(tmp_path / "input.csv"), **options)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\né'), min_size=1, max_size=6), min_size=20, max_size=40
    ),
    st.booleans(),
)
def test_split_fields_round_trips_csv_records(spark, records, quote_all):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_small_df(
        spark, [(to_csv_line(fields),) for fields in records], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_parse_lines_assigns_first_matching_verdict(spark):
    cases = {
        '7,"a,""b""",+1.5e2': ("ok", 7, 'a,"b"', 150.0),
        "7": ("ok", 7, None, None),
        '7,"NA",#N/A N/A': ("ok", 7, None, None),
        "7, NA,1": ("ok", 7, " NA", 1.0),
        "": ("no_id", None, None, None),
        "null,a,1": ("no_id", None, None, None),
        ",a,one": ("bad_number", None, None, None),
        "7.0,a,1": ("bad_number", None, None, None),
        'seven,a"b,1': ("bad_shape", None, None, None),
        "7,a,1,": ("bad_shape", None, None, None),
    }
    rows = [
        ("f", line_no, text) for line_no, text in enumerate(["ID,NAME,AMOUNT", *cases])
    ]
    lines_df = create_small_df(
        spark, rows, "file_name string, line_no long, line_text string"
    )
    parsed_df = parse_lines(
        lines_df, {"id": "bigint", "name": "string", "amount": "double"}, key="id"
    )
    assert {
        row[0]: row[1:]
        for row in parsed_df.select(
            "line_text", "verdict", "id", "name", "amount"
        ).collect()
    } == cases


def test_every_line_is_accepted_or_quarantined_with_raw_text(spark, odd_dir, folder):
    csv_typed_scan(spark, odd_dir, folder.path)
    lines = collect_by_key(
        read_table(spark, odd_dir, "application_lines").filter("line_no > 0"), "line_id"
    )
    accepted, rejected = (
        collect_by_key((folder / name).read_table(), "line_id")
        for name in ("accepted", "quarantine")
    )
    assert sorted([*accepted, *rejected]) == sorted(lines)
    assert {row["verdict"] for row in rejected.values()} == {
        "bad_shape",
        "bad_number",
        "no_id",
    }
    assert all(
        lines[line_id].items() <= row.items() for line_id, row in rejected.items()
    )


def test_capped_scan_with_smaller_limit_returns_prefix(spark, small_dir):
    full_df = capped_scan(spark, small_dir, limit=5000)
    assert_same_table(
        capped_scan(spark, small_dir, limit=7), full_df.filter("record_index < 7")
    )


def test_schema_is_inferred_after_missing_tokens_become_null(spark, tmp_path):
    df = read_text(
        spark,
        tmp_path,
        'Whole,GAPS,Real,Empty,A.Text\n1,2,1.5,,"x, ""y"""\n-2,NA,null,N/A,7\n',
    )
    assert (
        df.schema.simpleString()
        == "struct<whole:bigint,gaps:double,real:double,empty:double,a.text:string>"
    )
    assert df.collect() == [(1, 2.0, 1.5, None, 'x, "y"'), (-2, None, None, None, "7")]


def test_missing_tokens_are_read_as_null(spark, tmp_path):
    df = read_text(
        spark, tmp_path, "ID,X\n" + "".join(f"1,{token}\n" for token in MISSING_TOKENS)
    )
    assert [row.x for row in df.collect()] == [None] * len(MISSING_TOKENS)


def test_bigint_column_accepts_integers_with_decimal_point(spark, tmp_path):
    df = read_text(
        spark, tmp_path, "N\n12.0\n9007199254740993\n", types={"n": "bigint"}
    )
    assert [row.n for row in df.collect()] == [12, 9007199254740993]


def test_type_mismatch_error_includes_column_name(spark, tmp_path):
    with pytest.raises(
        PySparkException, match="column n should hold bigint values, but has 1.5"
    ):
        read_text(spark, tmp_path, "N\n1.5\n", types={"n": "bigint"}).collect()


def test_multi_line_option_reads_quoted_newlines(spark, tmp_path):
    assert read_text(spark, tmp_path, 'A,B\n"x\ny",1\n', multi_line=True).collect() == [
        ("x\ny", 1)
    ]


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_exported_tables_are_read_with_declared_schemas(spark, csv_dir, tiny_dir, name):
    csv_df = read_table(spark, csv_dir, name)
    assert csv_df.dtypes == list(COLUMN_TYPES[name].items())
    assert_same_table(
        csv_df, read_table(spark, tiny_dir, name).replace(float("nan"), None)
    )


STATEMENT_HEADER = "SK_ID_CURR,SK_ID_PREV,MOS_BAL,CNT_INST,CNT_INST_FUTURE,SK_DPD,SK_DPD_DEF,NAME_K_STAT\n"


def build_statement_features(spark, tmp_path, records, multi_line):
    (tmp_path / "pos_cash_bal.csv").write_text(
        f"{STATEMENT_HEADER}1,1,-1,5,4,0,0,Active\n{records}\n"
    )
    output_dir = tmp_path / "output"
    flags = ["--multi-line"] * multi_line
    try:
        main(
            [
                "job",
                "pos_cash_features",
                "--data",
                str(tmp_path),
                "--output",
                str(output_dir),
                *flags,
            ]
        )
    finally:
        spark.conf.unset(MULTI_LINE_SETTING)
    return collect_by_key(
        spark.read.parquet(str(output_dir / "pos_cash_features")), "sk_id_curr"
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "record",
    ["2,2,-1,5,4,1,200,3,Active", '2,2,-1,5,4,1,2,"Act"ive', '2,2,-1,5,"4,1,2,Active'],
)
def test_malformed_record_fails_job_with_file_name(spark, tmp_path, record, multi_line):
    with pytest.raises(Exception, match=r"pos_cash_bal\.csv"):
        build_statement_features(spark, tmp_path, record, multi_line)


@pytest.mark.parametrize("multi_line", [False, True])
def test_extra_fields_raise_even_when_all_columns_are_pruned(
    spark, tmp_path, multi_line
):
    df = read_text(
        spark,
        tmp_path,
        "A,B\n1,2,3\n",
        types={"a": "bigint", "b": "bigint"},
        multi_line=multi_line,
    )
    with pytest.raises(PySparkException, match="more than 2 fields"):
        df.count()


def test_job_pads_short_records_and_requires_multi_line_for_quoted_newlines(
    spark, tmp_path
):
    records = '2,2,-7\n3,3,-1,5,4,0,0,"On\nhold"'
    rows = build_statement_features(spark, tmp_path, records, multi_line=True)
    assert (rows[2]["pos_mos_bal_max"], rows[2]["pos_name_k_stat_nan_mean"]) == (
        -7,
        1.0,
    )
    assert rows[3]["pos_name_k_stat_On\nhold_mean"] == 1.0
    assert (
        build_statement_features(spark, tmp_path, "2,2,-7", multi_line=False)[2][
            "pos_sk_dpd_max"
        ]
        is None
    )
    with pytest.raises(PySparkException, match="--multi-line"):
        build_statement_features(spark, tmp_path, records, multi_line=False)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_score_files_have_headers_and_full_precision(spark, folder):
    scores_df = spark.createDataFrame(
        [(10_000_000_001, 1 / 3), (2, None), (3, 1e-12)],
        "sk_id_curr long, target double",
    )
    assert sorted(write_score_file(scores_df, folder / "many").collect()) == sorted(
        scores_df.collect()
    )
    files = [
        path.read_text().splitlines()
        for path in Path(folder.path, "many").glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {"SK_ID_CURR,TARGET"}
    assert {"10000000001,0.3333333333333333", "2,"} < {
        line for lines in files for line in lines
    }

    write_score_file(scores_df, folder / "one", single_file=True)
    assert len(list(Path(folder.path, "one").glob("*.csv"))) == 1


def test_export_overwrites_existing_score_file(spark, tiny_dir, small_dir, folder):
    score_file_export(spark, small_dir, folder.path)
    assert_same_table(
        score_file_export(spark, tiny_dir, folder.path),
        score_file_export(spark, tiny_dir),
    )
