"""Helpers for building array columns and converting between Arrow list arrays and NumPy."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

from riskloom.functions.columns import quoted


def typed_array(columns: Sequence[str], element_type: str) -> Column:
    """Cast the columns to ``element_type`` and pack them into an array. ``columns`` may be empty."""
    elements = ", ".join(
        f"CAST({quoted(column)} AS {element_type})" for column in columns
    )
    return expr(
        f"array({elements})" if columns else f"CAST(array() AS array<{element_type}>)"
    )


def double_array(columns: Sequence[str]) -> Column:
    """Pack the columns into an ``array<double>``."""
    return typed_array(columns, "double")


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array. One JSON literal takes a single JVM call instead of several per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2-D NumPy array, with nulls as NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2-D NumPy array to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
