"""Binary encoding of numeric lists between tasks. Spark converts arrays element by element, but binaries in one copy."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import pack_runs_as_binary, lengths_to_offsets


class NumberListCodec:
    """Converts between ``schema`` and ``packed``, where array columns are binary. Arrays must not contain nulls."""

    def __init__(self, schema: str) -> None:
        self.schema = schema
        self.packed = re.sub(r"array<\w+>", "binary", schema)
        self._fields = to_arrow_schema(StructType.fromDDL(schema))

    @property
    def names(self) -> list[str]:
        return self._fields.names

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Select and cast the schema's columns, encoding list columns as binary."""
        return pa.record_batch(
            {
                field.name: _pack_lists(batch[field.name].cast(field.type))
                for field in self._fields
            }
        )

    def unpack(self, table: pa.Table | pa.RecordBatch) -> pa.Table:
        """Decode any packed columns present back into lists, without copying the values."""
        table = pa.table(table)
        for index, name in enumerate(table.column_names):
            if name in self.names and pa.types.is_list(
                data_type := self._fields.field(name).type
            ):
                lists = [
                    _unpack_lists(chunk, data_type.value_type)
                    for chunk in table[name].chunks
                    if len(chunk)
                ]
                table = table.set_column(
                    index, name, pa.chunked_array(lists, data_type)
                )
        return table


def _pack_lists(column: pa.Array) -> pa.Array:
    if not pa.types.is_list(column.type):
        return column
    return pack_runs_as_binary(
        column.flatten().to_numpy(),
        lengths_to_offsets(column.value_lengths().to_numpy()),
    )


def _unpack_lists(binaries: pa.Array, value_type: pa.DataType) -> pa.ListArray:
    array = binaries.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
        // value_type.byte_width
    )
    return pa.ListArray.from_arrays(
        offsets, pa.Array.from_buffers(value_type, offsets[-1], [None, data])
    )
