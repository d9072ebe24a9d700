"""Stream training rows to Spark tasks as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.features.applications import is_default
from riskloom.functions.arrays import to_matrix
from riskloom.sources.schemas import TARGET

_MAX_BATCH_ROWS = 10_000
_ROWS_IN_CACHE = 256

# A decoded chunk: feature values with shape (rows, features), default labels and margins.
_Piece = tuple[np.ndarray, np.ndarray, np.ndarray]


class RowBatch(NamedTuple):
    """Consecutive rows in a task. ``by_feature`` has shape (features, rows) and is overwritten by the next batch."""

    by_feature: np.ndarray
    defaulted: np.ndarray
    margin: np.ndarray


@dataclass(frozen=True)
class Scan:
    """A scan over rows with ``width`` features. Margins are initialised from a constant or a named column."""

    source: DataFrame
    width: int
    decode: Callable[[pa.RecordBatch], Iterator[_Piece]]

    @classmethod
    def of_table(
        cls, df: DataFrame, values: Column, width: int, base_margin: str | float
    ) -> Scan:
        """Create a scan over a DataFrame that Spark has to evaluate."""

        def decode(batch: pa.RecordBatch) -> Iterator[_Piece]:
            yield to_matrix(batch["values"], width), batch[
                "defaulted"
            ].to_numpy(), batch["margin"].to_numpy()

        margin = col(base_margin) if isinstance(base_margin, str) else lit(base_margin)
        source = df.select(values, is_default().cast("double"), margin)
        return cls(source.toDF("values", "defaulted", "margin"), width, decode)

    @classmethod
    def of_files(
        cls,
        files_df: DataFrame,
        stored_width: int,
        indices: Sequence[int],
        base_margin: str | float,
    ) -> Scan:
        """Create a scan over Parquet files, passed to tasks whole to avoid Spark's per-value conversion."""
        selector = (
            slice(None)
            if list(indices) == list(range(stored_width))
            else np.array(indices, np.intp)
        )
        margin_columns = [base_margin] if isinstance(base_margin, str) else []

        def decode(batch: pa.RecordBatch) -> Iterator[_Piece]:
            for content in batch["content"]:
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                for rows in file.iter_batches(
                    _ROWS_IN_CACHE,
                    None,
                    ["features.values", TARGET, *margin_columns],
                    False,
                ):
                    values = to_matrix(rows["features"].field("values"), stored_width)[
                        :, selector
                    ]
                    margins = (
                        rows[base_margin].to_numpy()
                        if margin_columns
                        else np.full(len(rows), base_margin)
                    )
                    yield values, rows[TARGET].cast(
                        pa.float64(), safe=False
                    ).to_numpy() == 1, margins

        return cls(files_df.select("content"), len(indices), decode)

    def map(
        self, function: Callable[[RowBatch], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``function`` to each row batch, preserving partitioning and order."""
        decode, width = self.decode, self.width

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for buffer in _iter_row_buffers(
                (chunk for batch in batches for chunk in decode(batch)), width
            ):
                yield from function(RowBatch(buffer[:width], *buffer[width:].copy()))

        return self.source.mapInArrow(map_partition, schema)


def _iter_row_buffers(chunks: Iterator[_Piece], width: int) -> Iterator[np.ndarray]:
    """Transpose chunks into a reused buffer, yielding it whenever it fills and once more for any remainder."""
    buffer = np.empty((width + 2, _MAX_BATCH_ROWS))
    offset = 0
    for chunk in chunks:
        while count := min(len(chunk[0]), _MAX_BATCH_ROWS - offset, _ROWS_IN_CACHE):
            dest = buffer[:, offset : offset + count]
            dest[:width], dest[width], dest[width + 1] = (
                array[:count].T for array in chunk
            )
            chunk, offset = [array[count:] for array in chunk], (
                offset + count
            ) % _MAX_BATCH_ROWS
            if not offset:
                yield buffer
    if offset:
        yield buffer[:, :offset]
