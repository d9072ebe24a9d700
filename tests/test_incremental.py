"""Tests that incremental tables and streams match a full recompute regardless of batching, replays or failures."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from riskloom.features.bureau import bureau_block
from riskloom.features.bureau_history import BureauHistory
from riskloom.features.card_history import CardHistory
from riskloom.features.cards import card_block
from riskloom.features.credit_register import CreditRegister
from riskloom.operators.encoding import fit_vocabulary
from riskloom.operators.ordering import split_by_range
from riskloom.plans.deliveries import application_delivery_upsert
from riskloom.plans.refresh import (
    bureau_features_refresh,
    bureau_update_merge,
    card_features_monthly_refresh,
)
from riskloom.sources.location import Location
from riskloom.sources.schemas import COLUMN_TYPES
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import read_table, read_tables
from riskloom.sql_definitions import sql_definition
from riskloom.streaming.batches import backfill, foreach_batch_writer
from riskloom.streaming.bureau_debt import debt_per_applicant, stream_bureau_debt
from riskloom.streaming.installments import stream_installment_features
from riskloom.streaming.intake import ApplicationIntake, stream_application_intake
from riskloom.streaming.watchlist import stream_arrears_watchlist
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    make_input_table,
)

REPORT_COLUMNS = "update_id reported_at withdrawn sk_id_bureau sk_id_curr"


@pytest.fixture
def crashes(monkeypatch):
    """Inject one failure before a stream upserts its second micro-batch and one right after it upserts its third."""
    pending_failures = {("before", 1), ("after", 2)}
    original_upsert = StoredTable.upsert

    def maybe_fail(phase, load_id):
        failure_point = (
            phase,
            (
                int(load_id.removeprefix("batch-"))
                if load_id.startswith("batch-")
                else None
            ),
        )
        if failure_point in pending_failures:
            pending_failures.remove(failure_point)
            raise OSError("lost the storage")

    def flaky_upsert(table, load_id, *args, **kwargs):
        maybe_fail("before", load_id)
        original_upsert(table, load_id, *args, **kwargs)
        maybe_fail("after", load_id)

    monkeypatch.setattr(StoredTable, "upsert", flaky_upsert)
    return len(pending_failures)


def run_with_restarts(num_failures, run_job):
    for _ in range(num_failures):
        with pytest.raises(StreamingQueryException, match="lost the storage"):
            run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (stream_installment_features, "installment_features"),
        (stream_application_intake, "daily_intake"),
        (stream_bureau_debt, "bureau_debt"),
        (stream_arrears_watchlist, "arrears_watchlist"),
    ],
)
def test_streams_are_exactly_once_across_crashes(
    spark, small_dir, folder, crashes, job, definition
):
    result_df = run_with_restarts(crashes, lambda: job(spark, small_dir, folder.path))
    assert_same_table(result_df, run_sql(small_dir, sql_definition(definition)))
    assert_same_table(job(spark, small_dir, folder.path), result_df)


def test_late_file_backdates_applicant_without_rereading_accepted_lines(spark, folder):
    job = ApplicationIntake(folder)
    inbox = (folder / "inbox").path

    def ingest_file(day, *texts):
        rows = [
            (day * 10 + n, f"{day}.csv", n, datetime(2025, 3, day, 23, 59), text)
            for n, text in enumerate(texts)
        ]
        lines_df = make_input_table(
            spark,
            "application_lines",
            "line_id file_name line_no sent_at line_text",
            *rows,
        )
        lines_df.write.parquet(inbox, mode="append")
        stream_df = spark.readStream.schema(lines_df.schema).parquet(inbox)
        job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return sorted(job.read().collect())

    assert ingest_file(5, "header", "1", "1", "2", "x") == [
        (date(2025, 3, 5), 4, 3, 0, 1, 0, 2, 2)
    ]
    archive_dir = Path(folder.path, "accepted").rename(Path(folder.path, "archive"))
    assert ingest_file(3, "header", "1", "") == [
        (date(2025, 3, 3), 2, 1, 0, 0, 1, 1, 1),
        (date(2025, 3, 5), 4, 3, 0, 1, 0, 2, 1),
    ]
    shutil.copytree(archive_dir, Path(folder.path, "accepted"), dirs_exist_ok=True)
    assert [
        (folder / name).read_table().count() for name in ("accepted", "quarantine")
    ] == [4, 2]


@pytest.mark.parametrize("job", [bureau_update_merge, application_delivery_upsert])
def test_upsert_jobs_are_idempotent_and_independent_of_batching(
    spark, small_dir, folder, job
):
    expected = run_sql(small_dir, sql_definition(job.__name__))
    assert_same_table(job(spark, small_dir, folder.path, loads=4), expected)
    written_paths = sorted(Path(folder.path).rglob("*"))
    assert_same_table(job(spark, small_dir, folder.path, loads=4), expected)
    assert sorted(Path(folder.path).rglob("*")) == written_paths


def test_refresh_recomputes_only_affected_applicants(spark, folder):
    credits = make_input_table(
        spark, "bureau", "sk_id_bureau sk_id_curr", (10, 1), (20, 2), (30, 3), (40, 4)
    )
    register = CreditRegister(folder / "credits")
    debts = StoredTable(folder / "debts", ["sk_id_curr"])
    register.start(credits)
    debts.upsert("initial", debt_per_applicant(credits))

    def refresh(load_id, *reports):
        recomputed_ids = []

        def compute(affected_df):
            recomputed_ids.extend(row.sk_id_bureau for row in affected_df.collect())
            return debt_per_applicant(affected_df)

        register.merge_and_refresh(
            load_id,
            make_input_table(spark, "bureau_updates", REPORT_COLUMNS, *reports),
            debts,
            compute,
        )
        return sorted(recomputed_ids), dict(
            debts.read().select("sk_id_curr", "credit_count").collect()
        )

    reassigned = (1, datetime(2025, 3, 9), False, 10, 2)
    withdrawn = (2, datetime(2025, 3, 9), True, 30, 4)
    assert refresh("first", reassigned, withdrawn) == ([10, 20], {2: 2, 4: 1})
    assert refresh("stale", (3, datetime(2025, 3, 1), False, 30, 3)) == (
        [],
        {2: 2, 4: 1},
    )
    assert refresh("back", (4, datetime(2025, 3, 9), False, 30, 3)) == (
        [30],
        {2: 2, 3: 1, 4: 1},
    )


def test_incremental_card_loads_with_new_levels_match_full_rebuild(
    spark, odd_dir, folder
):
    statements = read_table(spark, odd_dir, "credit_card_bal")
    new_level_df = make_input_table(
        spark, "credit_card_bal", "sk_id_curr sk_id_prev name_k_stat", (1, 1, "Frozen")
    )
    for load_id, batch_df in zip(
        ["a", "b", "c"], [*statements.randomSplit([1.0, 1.0], seed=1), new_level_df]
    ):
        CardHistory(folder).add(load_id, batch_df)
    CardHistory(folder).add("b", statements)
    full_df = statements.unionByName(new_level_df)
    assert_same_table(
        CardHistory(folder).block(), card_block(full_df, fit_vocabulary(full_df))
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (application_delivery_upsert, "application_test"),
        (bureau_update_merge, "bureau"),
        (bureau_features_refresh, "bureau"),
        (card_features_monthly_refresh, "credit_card_bal"),
        (stream_application_intake, "application_lines"),
        (stream_arrears_watchlist, "previous_application"),
        (stream_bureau_debt, "bureau"),
        (stream_installment_features, "installments_payments"),
    ],
)
def test_restart_rejects_changed_inputs(
    spark, tiny_dir, tmp_path, monkeypatch, job, table
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir.mkdir()
    for name in COLUMN_TYPES:
        shutil.copyfile(Path(tiny_dir, f"{name}.parquet"), data_dir / f"{name}.parquet")
    monkeypatch.setattr(
        DataFrameWriter, "parquet", Mock(side_effect=OSError("lost the storage"))
    )
    with pytest.raises(OSError, match="lost the storage"):
        job(spark, str(data_dir), output_dir)

    original_table = pq.read_table(data_dir / f"{table}.parquet")
    pq.write_table(
        original_table.take([0] * len(original_table)), data_dir / f"{table}.parquet"
    )
    with pytest.raises(ValueError, match="started on other inputs"):
        job(spark, str(data_dir), output_dir)


def test_backfill_rejects_changed_input_with_same_row_count(spark, folder):
    def make_writer(stream_df):
        return foreach_batch_writer(stream_df, folder, lambda load_id, batch_df: None)

    backfill(spark.range(4), folder, make_writer, batches=1)
    with pytest.raises(ValueError, match="started on other inputs"):
        backfill(spark.range(1, 5), folder, make_writer, batches=1)


def test_bureau_batch_scans_stored_credits_twice_with_key_filter_pushdown(
    spark, folder, monkeypatch
):
    credits = make_input_table(
        spark, "bureau", "sk_id_bureau sk_id_curr", (10, 1), (20, 2)
    )
    register = CreditRegister(folder / "credits")
    debts = StoredTable(folder / "debts", ["sk_id_curr"])
    register.start(credits)
    debts.upsert("initial", debt_per_applicant(credits))
    scan_filters = []
    original_write_table = Location.write_table

    def spy_write_table(location, df):
        scan_filters.extend(
            re.findall(
                r"credits/00000000\S*\nPushedFilters: (.*)", get_physical_plan(df)
            )
        )
        return original_write_table(location, df)

    monkeypatch.setattr(Location, "write_table", spy_write_table)
    reports = make_input_table(
        spark, "bureau_updates", REPORT_COLUMNS, (1, datetime(2025, 3, 9), False, 10, 2)
    )
    register.merge_and_refresh("first", reports, debts, debt_per_applicant)
    assert (
        len(scan_filters) == 2
        and "EqualTo(sk_id_bureau,10)" in scan_filters[0]
        and "In(sk_id_curr" in scan_filters[1]
    )


def test_incremental_bureau_loads_with_new_levels_match_full_rebuild(
    spark, small_dir, folder
):
    credits, balances, reports = read_tables(
        spark, small_dir, ["bureau", "bureau_balance", "bureau_updates"]
    ).values()
    new_type = when(col("update_id") % 3 == 0, "Crowd loan").otherwise(col("cred_type"))
    BureauHistory(folder).start(credits, balances)
    for load_id, batch_df in reversed(
        split_by_range(
            reports.withColumn("cred_type", new_type), "update_id", 2
        ).items()
    ):
        BureauHistory(folder).refresh(load_id, batch_df)
    merged_df = spark.createDataFrame(
        run_sql(small_dir, sql_definition("bureau_update_merge"))
    )
    merged_df = merged_df.withColumn("cred_type", new_type)
    rebuilt_df = bureau_block(
        merged_df, balances, fit_vocabulary(merged_df), fit_vocabulary(balances)
    )
    assert "buro_cred_type_Crowd loan_mean" in rebuilt_df.columns
    assert_same_table(BureauHistory(folder).block().drop("load_id"), rebuilt_df)
