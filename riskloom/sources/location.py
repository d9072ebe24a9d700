"""A path on the cluster's file system, with the read and write operations that jobs need."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.columns import string_columns

_RECEIPT_FILE = "_receipt.json"
_PARQUET_DICTIONARY_OPTION = "parquet.enable.dictionary"


@dataclass(frozen=True)
class Location:
    """A file or folder path. ``location / "name"`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        **options: int | str,
    ) -> DataFrame:
        """Write the DataFrame as Parquet, overwriting any existing table, and read it back.

        Only string columns are dictionary-encoded. Dictionaries for hundreds of numeric columns save little space
        and make wide tables much slower to write and read. ``options`` are passed to Spark's writer.
        """
        dictionary_options = {
            f"{_PARQUET_DICTIONARY_OPTION}#{column}": "true"
            for column in string_columns(df)
        }
        writer = df.write.options(
            **{_PARQUET_DICTIONARY_OPTION: "false", **dictionary_options},
            partitionOverwriteMode="static",
            **options,
        )
        writer.parquet(
            self.path,
            mode="overwrite",
            partitionBy=list(partition_by),
            compression=compression,
        )
        return self.read_table(df.schema)

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table at this path. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_json(self, value: Any) -> None:
        """Write a small value, such as settings or a feature list, as a single JSON file."""
        file_system, path = self.resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read the value written by :meth:`write_json`."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            raise FileNotFoundError(self.path)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_receipt(self, receipt: dict[str, Any]) -> None:
        """Write the receipt, this folder's completion marker. Call this after all other writes to the folder."""
        (self / _RECEIPT_FILE).write_json(receipt)

    def read_receipt(self) -> dict[str, Any] | None:
        """Return the folder's receipt, or None if it is missing or only partially written."""
        try:
            return (self / _RECEIPT_FILE).read_json()
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the folder does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        statuses = file_system.listStatus(
            path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def signature(self) -> list[int]:
        """Return the size, file count and modification time, used to detect a rewritten input."""
        file_system, path = self.resolve()
        summary = file_system.getContentSummary(path)
        return [
            summary.getLength(),
            summary.getFileCount(),
            file_system.getFileStatus(path).getModificationTime(),
        ]

    def move_to(self, target: Location) -> None:
        file_system, path = self.resolve()
        _, target_path = target.resolve()
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` from the JVM, since PySpark has no wrapper for them."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
