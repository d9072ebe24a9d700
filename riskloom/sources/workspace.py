"""Working storage under ``spark.checkpoint.dir``, which outlives any executor."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def new_run_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique location for this run under the checkpoint root."""
    return get_checkpoint_root(spark) / f"{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, path: str | None, label: str
) -> Location:
    """Return the location of ``path``, or a new run folder if ``path`` is None."""
    return new_run_folder(spark, label) if path is None else Location(spark, path)


def resolve_resumable_folder(
    spark: SparkSession, path: str | None, label: str, inputs: Any
) -> Location:
    """Call :func:`resolve_output_folder` for a resumable job, which may only resume with the same ``inputs``."""
    folder = resolve_output_folder(spark, path, label)
    record_or_verify_inputs(folder, inputs)
    return folder


def record_or_verify_inputs(folder: Location, inputs: Any) -> None:
    """Record the inputs of a run-once job, or raise if they differ from those already recorded.

    Without this check, a rerun would silently skip the new data.
    """
    receipt = folder.read_receipt()
    if receipt is None:
        folder.write_receipt({"inputs": inputs})
    elif receipt != {"inputs": inputs}:
        raise ValueError(f"{folder.path} was started on other inputs; use a new folder")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a temporary folder for intermediate tables and delete it on exit. It must not be read afterwards."""
    folder = new_run_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = folder.resolve()
        file_system.delete(path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it is not recomputed."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()
