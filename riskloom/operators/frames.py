"""General DataFrame utilities shared by most jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.arrays import string_array, typed_array
from riskloom.functions.columns import floating_columns, quoted


class TooManyRowsError(ValueError):
    """Something that has to be small, such as a list of category levels, is not."""


def nan_to_null(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Replace NaN with null in all columns not in ``skip``. Spark aggregates ignore null but propagate NaN."""
    float_cols = set(floating_columns(df, exclude=skip))
    if not float_cols:
        return df
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def cast_booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast every boolean column to a 0/1 integer."""
    return df.withColumns(
        {
            name: col(quoted(name)).cast("int")
            for name, dtype in df.dtypes
            if dtype == "boolean"
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot ``columns`` into name/value rows, casting values to ``value_type``. Empty ``columns`` gives no rows."""
    return map_indices_to_names(
        melt_by_index(df, id_cols, columns, name_col, value_col, value_type),
        name_col,
        columns,
    )


def melt_by_index(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    index_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot like :func:`melt`, but identify columns by index, which is much cheaper to group and sort by."""
    source_df = df if columns else df.limit(0)
    return source_df.select(
        *id_cols,
        posexplode(typed_array(columns, value_type)).alias(index_col, value_col),
    )


def map_indices_to_names(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace each index in ``column`` with the corresponding entry of ``names``."""
    return df.withColumn(column, string_array(names)[col(column)])


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cluster cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def cluster_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Range-partition and sort by key, so that a scan of the written table for a few keys can skip most files."""
    return df.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by``. Partial aggregation keeps hot keys cheap."""
    value_cols = [quoted(column) for column in df.columns if column not in key_cols]
    latest_row = max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    return df.groupBy(*key_cols).agg(latest_row).select(*key_cols, "_row.*")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect up to ``limit`` rows. If there are more, raise :class:`TooManyRowsError` without fetching them all."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"found more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, using Arrow so that later reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fill_missing_groups(
    df: DataFrame, key: str, expected_keys: Sequence, zero: Sequence[str] = ()
) -> DataFrame:
    """Return one row per expected key, filling missing groups with 0 in the ``zero`` columns and null elsewhere."""
    keys_df = create_small_df(
        df.sparkSession,
        zip(expected_keys),
        f"{key} {df.schema[key].dataType.simpleString()}",
    )
    return keys_df.join(df, key, "left").fillna(0, subset=list(zero))
