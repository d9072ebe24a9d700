"""Pack training rows into blocks, one per DataFrame row, to avoid Spark's per-value overhead on each pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.arrays import to_lists
from riskloom.models.scans import RowBatch, Scan

_FEATURES_TYPE = pa.struct(
    {"levels": pa.list_(pa.binary()), "codes": pa.list_(pa.binary())}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "features": _FEATURES_TYPE,
        "defaulted": pa.list_(pa.float64()),
        "margin": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class EncodedFeatures:
    """A block's dictionary-encoded features. Feature ``f`` of row ``r`` is ``levels[firsts[f] + codes[f, r]]``."""

    levels: np.ndarray
    firsts: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, stored: pa.StructScalar) -> EncodedFeatures:
        (levels, offsets), (codes, _) = _decode_binaries(
            stored["levels"], np.float64
        ), _decode_binaries(stored["codes"], np.uint16)
        return cls(levels, offsets, codes.reshape(len(offsets), -1))

    def of_rows(self, row_indices: Sequence[int]) -> np.ndarray:
        """Decode the selected rows into an array of shape (rows, features)."""
        return self.levels[self.codes[:, row_indices] + self.firsts[:, None]].T

    def values(self) -> np.ndarray:
        """Decode all rows into an array of shape (rows, features)."""
        return np.array(
            [
                self.levels[offset:].take(codes)
                for offset, codes in zip(self.firsts, self.codes)
            ]
        ).T


def to_blocks(scan: Scan) -> DataFrame:
    """Pack consecutive rows into blocks, preserving partitioning and order.

    Each block holds :class:`EncodedFeatures` and the ``defaulted`` and ``margin`` arrays.
    """

    def encode_block(batch: RowBatch) -> Iterator[pa.RecordBatch]:
        levels, codes = [], []
        for values in batch.by_feature:
            encoded = pa.array(values).dictionary_encode()
            levels.append(encoded.dictionary.to_numpy().tobytes())
            codes.append(encoded.indices.to_numpy().astype(np.uint16).tobytes())
        list_columns = {
            "defaulted": to_lists(batch.defaulted[None]),
            "margin": to_lists(batch.margin[None]),
        }
        yield pa.record_batch(
            {"features": [{"levels": levels, "codes": codes}], **list_columns},
            _BLOCK_SCHEMA,
        )

    features_ddl = "features struct<levels array<binary>, codes array<binary>>"
    return scan.map(
        encode_block, f"{features_ddl}, defaulted array<double>, margin array<double>"
    )


def select_features(indices: Sequence[int]) -> Column:
    """Select the features at the given indices from each block's ``features`` column."""
    indices_sql = f"array({', '.join(map(str, indices))})"
    field_exprs = [
        f"transform({indices_sql}, at -> features.{field}[at]) AS {field}"
        for field in ("levels", "codes")
    ]
    return expr(f"struct({', '.join(field_exprs)})")


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield each row of the batches as a struct whose fields can be decoded with :func:`numbers`."""
    for batch in batches:
        yield from batch.to_struct_array()


def to_single_row_batch(**fields: np.ndarray | float) -> pa.RecordBatch:
    """Build a single-row record batch, serialising NumPy arrays to binary."""
    return pa.record_batch(
        {
            name: [value.tobytes() if isinstance(value, np.ndarray) else value]
            for name, value in fields.items()
        }
    )


def numbers(field: pa.Scalar, dtype: type | np.dtype = np.float64) -> np.ndarray:
    """Convert an Arrow list or binary scalar to a NumPy array. ``dtype`` applies only to binary values."""
    if isinstance(field, pa.ListScalar):
        return field.values.to_numpy(zero_copy_only=False)
    return np.frombuffer(field.as_buffer(), dtype)


def _decode_binaries(
    field: pa.ListScalar, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a list of binary values into one flat array, and return it with each value's start offset."""
    binary_array = field.values.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    flat_values = np.frombuffer(data.slice(offsets[0], offsets[-1] - offsets[0]), dtype)
    return flat_values, (offsets[:-1] - offsets[0]) // flat_values.itemsize
