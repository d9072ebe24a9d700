"""Maintain external debt per applicant from bureau reports that may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from riskloom.concurrency import run_concurrently
from riskloom.features.bureau import ACTIVE
from riskloom.features.credit_register import CreditRegister
from riskloom.functions.numeric import finite
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.stored_table import INITIAL_LOAD, StoredTable
from riskloom.sources.tables import read_table, table_versions
from riskloom.sources.workspace import resolve_resumable_folder
from riskloom.streaming.batches import backfill, foreach_batch_writer


def debt_per_applicant(credits: DataFrame) -> DataFrame:
    """Aggregate total and active credit counts, active debt and maximum days overdue per applicant."""
    is_active = col("cred_active") == ACTIVE
    return (
        credits.filter(col(APPLICANT).isNotNull())
        .groupBy(APPLICANT)
        .agg(
            count("*").alias("credit_count"),
            count_if(is_active).alias("active_count"),
            coalesce(
                F.sum(when(is_active, finite("amt_cred_sum_debt"))), lit(0.0)
            ).alias("active_debt"),
            F.max("day_cred_overdue").alias("overdue_days_max"),
        )
    )


class BureauDebtStream:
    """Streaming job that incrementally updates a stored debt table from bureau reports.

    A report can lower a maximum or reassign a credit to another applicant, and running aggregates do not support
    retractions. Each batch is therefore merged into the stored credits, and affected applicants are recomputed.
    With ``drop_superseded``, the running stream deletes the superseded versions that it wrote of both tables.
    """

    def __init__(self, folder: Location, drop_superseded: bool = False) -> None:
        self._folder = folder
        self._register = CreditRegister(folder / "credits", drop_superseded)
        self._debts = StoredTable(
            folder / "debts", [APPLICANT], drop_superseded=drop_superseded
        )

    def start_from(self, credits: DataFrame) -> None:
        """Run the initial load of the credit and debt tables from ``credits``, unless already loaded."""
        run_concurrently(
            self._folder.spark,
            lambda: self._register.start(credits),
            lambda: self._debts.upsert(INITIAL_LOAD, debt_per_applicant(credits)),
        )

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each batch's affected applicants and deletes those left without credits."""
        return foreach_batch_writer(reports, self._folder, self._apply)

    def read(self) -> DataFrame:
        return self._debts.read()

    def _apply(self, load_id: str, reports: DataFrame) -> None:
        self._register.merge_and_refresh(
            load_id, reports, self._debts, debt_per_applicant
        )


def stream_bureau_debt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all bureau reports into the stored debt table, and return it."""
    input_versions = table_versions(spark, data_dir, ["bureau", "bureau_updates"])
    folder = resolve_resumable_folder(
        spark, output_dir, "bureau_debt_stream", input_versions
    )
    job = BureauDebtStream(folder)
    job.start_from(read_table(spark, data_dir, "bureau"))
    backfill(read_table(spark, data_dir, "bureau_updates"), folder, job.writer)
    return job.read()
