"""Shared test helpers: a local Spark session, result assertions and brute-force reference implementations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import create_small_df
from riskloom.session import build_session
from riskloom.sources.schemas import COLUMN_TYPES


def local_session() -> SparkSession:
    """Create a session tuned for small data. Uses vfork because Hadoop spawns a process for every new local file."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


def make_input_table(
    spark: SparkSession, table_name: str, columns: str, *rows: Sequence
) -> DataFrame:
    """Build an input table from values for the space-separated ``columns``, setting all other columns to null."""
    types = COLUMN_TYPES[table_name]
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    schema = ", ".join(f"{column} {type_name}" for column, type_name in types.items())
    return create_small_df(
        spark, [[record.get(column) for column in types] for record in records], schema
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _columns(actual_table) == _columns(expected_table)
    assert_same_rows(
        _rows(actual_table), _rows(expected_table), actual_table.column_names
    )


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    columns: Sequence[str] = (),
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding."""
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for i, (value, other) in enumerate(zip(actual_row, expected_row, strict=True)):
            assert _is_close(
                value, other
            ), f"{columns[i] if columns else i} of {actual_row[:3]}: {value!r} != {other!r}"


def collect_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def pairwise_auc(labels: Iterable, scores: Iterable[float]) -> float | None:
    """Compute the AUC by comparing every positive-negative pair."""
    is_positive = np.array(list(labels)) == 1
    values = np.array(list(scores), dtype=float)
    if is_positive.all() or not is_positive.any():
        return None
    pos_scores = values[is_positive, None]
    neg_scores = values[None, ~is_positive]
    return float(
        (pos_scores > neg_scores).mean() + (pos_scores == neg_scores).mean() / 2
    )


def _columns(table: pa.Table) -> list[tuple[str, Any]]:
    types = [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, types))


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    exact_values = [
        value
        for value in row
        if isinstance(value, (int, str)) or hasattr(value, "year")
    ]
    return repr(exact_values), repr(
        [
            f"{value + 0.0:.6g}" if isinstance(value, float) else value is None
            for value in row
        ]
    )


def _is_close(value: Any, other: Any) -> bool:
    if isinstance(value, list) and isinstance(other, list):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, (int, float)):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
