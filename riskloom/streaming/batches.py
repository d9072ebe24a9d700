"""Helpers for micro-batch processing and for backfilling a stored table through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.columns import quoted
from riskloom.sources.location import Location
from riskloom.sources.workspace import record_or_verify_inputs


def foreach_batch_writer(
    stream: DataFrame,
    folder: Location,
    process_batch: Callable[[str, DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``process_batch`` with each micro-batch's load id and rows.

    On restart, Spark replays the last batch with the same load id. Load ids sort in batch order.
    Each batch is fully materialized once, so its state is committed even if ``process_batch`` skips it.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            process_batch(f"batch-{batch_id:012d}", batch_df)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    return writer.outputMode(output_mode).foreachBatch(handle_batch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would cause skew.
    To avoid this, each task deduplicates its Arrow batches locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def backfill(
    df: DataFrame,
    folder: Location,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
) -> None:
    """Run all rows of ``df`` through a streaming job in approximately ``batches`` micro-batches.

    Rows are staged as Parquet files, then moved to the job's input directory. The job stops after the first
    batch and restarts from its checkpoint for the rest, like a scheduled job. Rerunning resumes from the
    checkpoint and never delivers a row twice. Rerunning with different input rows raises an error.
    """
    staging_dir = folder / "staged"
    input_dir = folder / "inbox"
    row_hash = xxhash64(to_json(struct(*map(quoted, df.columns)))).cast("decimal(38)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    record_or_verify_inputs(
        folder / "source",
        {"columns": df.columns, "rows": row_count, "checksum": str(checksum)},
    )
    if staging_dir.read_receipt() is None:
        rows_per_file = max(1, math.ceil(row_count / batches))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.path, mode="overwrite"
        )
        staging_dir.write_receipt(
            {
                "files": [
                    name for name in staging_dir.names() if name.endswith(".parquet")
                ]
            }
        )

    files = staging_dir.read_receipt()["files"]
    pending_files = set(staging_dir.names())
    files_per_batch = max(1, math.ceil(len(files) / batches))
    reader = folder.spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    for run_files in (files[:files_per_batch], files[files_per_batch:]):
        for name in pending_files.intersection(run_files):
            (staging_dir / name).move_to(input_dir / name)
        writer_factory(reader.parquet(input_dir.path)).trigger(
            availableNow=True
        ).start().awaitTermination()
