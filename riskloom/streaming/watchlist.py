"""Maintain a watchlist of loans in repeated arrears from a stream of statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    get,
    size,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.frames import nan_to_null
from riskloom.sources.location import Location
from riskloom.sources.schemas import LOAN
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import read_table, table_versions
from riskloom.sources.workspace import resolve_resumable_folder
from riskloom.streaming.batches import backfill, foreach_batch_writer


class ArrearsWatchlist:
    """Tracks loans more than ``dpd_threshold`` days past due in at least two months, with their type and amount."""

    def __init__(
        self, folder: Location, loans: DataFrame, dpd_threshold: int = 30
    ) -> None:
        self._folder = folder
        self._terms = nan_to_null(
            loans.select(LOAN, "name_k_type", "amt_cred")
        ).distinct()
        self._days = dpd_threshold
        self._watchlist = StoredTable(folder / "watchlist", [LOAN])

    def writer(self, statements: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the watchlisted loans with a delinquent statement in each batch.

        State per loan is its set of delinquent months, bounded by the loan term even with duplicate statements.
        """
        months = col("months")
        flagged_loans = (
            statements.filter((col("sk_dpd") > self._days) & col("mos_bal").isNotNull())
            .groupBy(LOAN)
            .agg(
                sort_array(collect_set("mos_bal")).alias("months"),
                F.max("sk_dpd").alias("dpd_max"),
            )
            .filter(size(months) >= 2)
            .select(
                LOAN,
                size(months).cast("bigint").alias("bad_month_count"),
                array_min(months).alias("first_bad_month"),
                get(months, 1).alias("alert_month"),
                array_max(months).alias("last_bad_month"),
                "dpd_max",
            )
        )
        return foreach_batch_writer(
            flagged_loans, self._folder, self._store, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._watchlist.read()

    def _store(self, load_id: str, flagged_loans: DataFrame) -> None:
        loan_terms = self._terms.join(flagged_loans.select(LOAN), LOAN, "left_semi")
        self._watchlist.upsert(load_id, flagged_loans.join(loan_terms, LOAN, "left"))


def stream_arrears_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all POS and cash loan statements into the stored watchlist, and return it."""
    input_versions = table_versions(
        spark, data_dir, ["previous_application", "pos_cash_bal"]
    )
    folder = resolve_resumable_folder(
        spark, output_dir, "watchlist_stream", input_versions
    )
    job = ArrearsWatchlist(folder, read_table(spark, data_dir, "previous_application"))
    backfill(read_table(spark, data_dir, "pos_cash_bal"), folder, job.writer)
    return job.read()
