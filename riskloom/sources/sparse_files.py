"""LIBSVM-style sparse files for boosting libraries: ``label INDEX:VALUE ... # comment``, with 1-based indices.

Zeros are omitted. Nulls are written as ``nan``, infinities as ``inf`` and ``-inf``, and numbers keep full precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from riskloom.functions.numeric import nan_to_null
from riskloom.sources.location import Location


def write_sparse(df: DataFrame, location: Location) -> None:
    """Write one line per ``label, values, comment`` row, overwriting existing files."""

    def format_entry(value: Column, index: Column) -> Column:
        text = coalesce(
            replace(nan_to_null(value).cast("string"), lit("Infinity"), lit("inf")),
            lit("nan"),
        )
        return when(
            ~value.eqNullSafe(0.0), concat_ws(":", (index + 1).cast("string"), text)
        )

    line = concat_ws(
        " ",
        col("label").cast("string"),
        transform("values", format_entry),
        lit("#"),
        "comment",
    )
    df.select(line).write.mode("overwrite").text(location.path)


def read_sparse(location: Location, num_features: int) -> DataFrame:
    """Read each line as ``label, values, comment``, where ``values`` is a dense array of length ``num_features``."""

    # Spark's cast parses "nan" and "inf" through an exception fallback, which is slow when many values are missing.
    @arrow_udf("array<double>")
    def parse_to_dense(lines: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(pc.replace_substring(lines, ":", " "), " ")
        flat_pairs = np.delete(
            tokens.flatten().cast(pa.float64()).to_numpy(),
            tokens.offsets.to_numpy()[:-1],
        )
        row_indices = np.repeat(
            np.arange(len(lines)), tokens.value_lengths().to_numpy() // 2
        )
        values = np.zeros((len(lines), num_features))
        in_range = flat_pairs[::2] <= num_features
        values[
            row_indices[in_range], flat_pairs[::2][in_range].astype(np.int64) - 1
        ] = flat_pairs[1::2][in_range]
        return pa.ListArray.from_arrays(
            np.arange(len(lines) + 1) * num_features,
            pa.array(values.ravel(), from_pandas=True),
        )

    return location.spark.read.text(location.path).select(
        substring_index("value", " ", 1).cast("int").alias("label"),
        parse_to_dense(substring_index("value", " #", 1)).alias("values"),
        get(split("value", " # ", 2), 1).alias("comment"),
    )
