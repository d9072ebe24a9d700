"""Validate incoming application files and maintain daily ingestion and rejection metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.frames import union_all
from riskloom.sources.csv_lines import PARSE_STATUSES, write_accepted_and_quarantined
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import read_table, table_versions
from riskloom.sources.workspace import resolve_resumable_folder
from riskloom.streaming.batches import backfill, foreach_batch_writer

_DATE = "sent_date"
_METRIC_COLUMNS = (
    "line_count",
    *(f"{status}_count" for status in PARSE_STATUSES),
    "applicant_count",
    "new_applicant_count",
)


class ApplicationIntake:
    """Streaming job that routes lines to ``accepted`` or ``quarantine`` and updates ``daily_figures`` by sent date.

    Each batch writes its own partition in both line tables, and a replayed batch overwrites it. Earlier lines are
    never rescanned: ``applicant_dates`` stores each applicant's sent dates, and a batch looks up and upserts
    only its own applicants in that table.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._figures = StoredTable(folder / "daily_figures", [_DATE])
        self._dates = StoredTable(folder / "applicant_dates", [APPLICANT])

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that applies each batch's deltas to the metrics of the affected dates."""
        return foreach_batch_writer(lines, self._folder, self._take_in)

    def read(self) -> DataFrame:
        return self._figures.read()

    def _take_in(self, load_id: str, lines: DataFrame) -> None:
        if self._figures.has_load(load_id):
            return
        partition_dirs = [
            self._folder / name / f"load={load_id}"
            for name in ("accepted", "quarantine")
        ]
        accepted, rejected = write_accepted_and_quarantined(lines, *partition_dirs)
        incoming = accepted.groupBy(APPLICANT).agg(
            collect_set(_sent_date()).alias("dates")
        )
        existing = (
            self._dates.lookup(accepted, before=load_id)
            if self._dates.exists(before=load_id)
            else incoming.limit(0)
        )
        applicant_dates = incoming.join(
            existing.toDF(APPLICANT, "earlier"), APPLICANT, "left"
        ).selectExpr(
            APPLICANT,
            "coalesce(earlier, array()) AS earlier",
            "array_union(dates, coalesce(earlier, array())) AS dates",
        )
        self._dates.upsert(load_id, applicant_dates.drop("earlier"))

        deltas = union_all(
            [
                _line_count_deltas(union_all([accepted, rejected])),
                _applicant_count_deltas(applicant_dates),
            ]
        )
        metrics = deltas.withColumn("changed", lit(True))
        if self._figures.exists():
            metrics = union_all([metrics, self._figures.read()])
        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in _METRIC_COLUMNS
        ]
        totals = metrics.groupBy(_DATE).agg(
            *sum_exprs, F.max("changed").alias("changed")
        )
        self._figures.upsert(load_id, totals.filter("changed").drop("changed"))


def _sent_date() -> Column:
    return col("sent_at").cast("date").alias(_DATE)


def _line_count_deltas(lines: DataFrame) -> DataFrame:
    status_counts = [
        count_if(col("verdict") == status).alias(f"{status}_count")
        for status in PARSE_STATUSES
    ]
    return lines.groupBy(_sent_date()).agg(
        count("*").alias("line_count"), *status_counts
    )


def _applicant_count_deltas(applicant_dates: DataFrame) -> DataFrame:
    """Compute deltas to the daily applicant and new-applicant counts by comparing ``dates`` with ``earlier``.

    A late file can move an applicant's first date earlier, which decrements the old date's new-applicant count.
    """
    date = col(_DATE)
    is_first = date == array_min("dates")
    was_first = date.eqNullSafe(array_min("earlier"))
    return applicant_dates.withColumn(_DATE, explode("dates")).select(
        _DATE,
        (~array_contains("earlier", date)).cast("bigint").alias("applicant_count"),
        (is_first.cast("bigint") - was_first.cast("bigint")).alias(
            "new_applicant_count"
        ),
    )


def stream_application_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all application lines through the intake job, and return the daily metrics."""
    input_versions = table_versions(spark, data_dir, ["application_lines"])
    folder = resolve_resumable_folder(
        spark, output_dir, "intake_stream", input_versions
    )
    job = ApplicationIntake(folder)
    backfill(read_table(spark, data_dir, "application_lines"), folder, job.writer)
    return job.read()
