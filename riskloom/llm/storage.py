"""Intermediate tables on shared storage. They truncate lineage, so losing an executor only requires a reread."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.llm.batches import CHUNK_BYTES
from riskloom.operators.joins import MAX_BROADCAST_KEYS
from riskloom.sources.workspace import new_run_folder, scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class ScratchSpace:
    """Manages the intermediate tables of one operator run."""

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._tables: list[tuple[DataFrame, ExitStack]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a scratch table and return a DataFrame that reads from it."""
        with ExitStack() as stack:
            location = stack.enter_context(scratch_folder(df.sparkSession, "scratch"))
            table = location.write_table(df, compression=self._compression)
            self._tables.append((table, stack.pop_all()))
        return table

    def replace(self, table: DataFrame, replacement: DataFrame) -> DataFrame:
        """Materialize ``replacement``, then delete the table it was computed from."""
        materialized = self.keep(replacement)
        self.discard(table)
        return materialized

    def discard(self, table: DataFrame | None = None) -> None:
        """Delete a table returned by :meth:`keep`, or all of them if none is given. Untracked tables are ignored."""
        for materialized, stack in self._tables:
            if table is None or materialized is table:
                stack.close()


@contextmanager
def scratch_tables(
    spark: SparkSession, compression: str | None = None
) -> Iterator[ScratchSpace]:
    """Yield a scratch space that is deleted on exit. While it is open, Spark deletes shuffle files after each query."""
    scratch = ScratchSpace(compression)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
        scratch.discard()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at ``CHUNK_BYTES``, since executors hold each batch in several off-heap buffers."""
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_SETTING)
    spark.conf.set(_ARROW_BATCH_BYTES_SETTING, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back, so it no longer depends on scratch tables."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder.path, compression="zstd")
    return folder.read_table(df.schema)


def materialize_keys(keys: DataFrame, label: str) -> DataFrame:
    """Materialize join keys with :func:`stored`, adding a broadcast hint if the row count is small enough."""
    table = stored(keys, label)
    return broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table
