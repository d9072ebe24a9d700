"""Join strategies for two cases that a plain join handles poorly: very wide rows and skewed keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from riskloom.functions.columns import quoted

MAX_BROADCAST_KEYS = 2_000_000
_MAX_FILTER_KEYS = 2000
_SALT_BUCKETS = 16


def join_wide_tables(
    df: DataFrame, join_key: str, right_tables: Iterable[DataFrame]
) -> DataFrame:
    """Left-join several wide tables that have at most one row per join key.

    A join copies every field of every row, so chained joins would copy the first table's columns
    repeatedly. Instead, each table is packed into one struct, and all are expanded once at the end.
    """

    def pack_columns(table: DataFrame, struct_name: str) -> DataFrame:
        fields = ", ".join(
            quoted(column) for column in table.columns if column != join_key
        )
        return table.selectExpr(quoted(join_key), f"struct({fields}) AS {struct_name}")

    joined = pack_columns(df, "_part0")
    for index, table in enumerate(right_tables, start=1):
        joined = joined.join(pack_columns(table, f"_part{index}"), join_key, "left")
    return joined.select(
        join_key, *[f"{struct_name}.*" for struct_name in joined.columns[1:]]
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    row_id: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, a materialized table of distinct keys, handling key skew.

    A very small key set becomes an ``IN`` predicate, which allows data skipping on a table clustered by key.
    Larger sets, up to ``max_broadcast_keys``, are broadcast to avoid shuffling ``df``. Beyond that, the join is
    salted: rows are assigned a salt by hashing ``row_id``, and the keys are replicated for every salt.
    """
    key_count = keys_df.count()
    if key_count <= min(max_broadcast_keys, _MAX_FILTER_KEYS) and keys_df.dtypes == [
        (keys_df.columns[0], "bigint")
    ]:
        in_list = ", ".join(f"{key}L" for (key,) in keys_df.dropna().collect())
        return df.filter(f"{quoted(keys_df.columns[0])} IN ({in_list or 'NULL'})")
    if key_count <= max_broadcast_keys:
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    salted_df = df.withColumn("_salt", pmod(F.hash(row_id), lit(_SALT_BUCKETS)))
    salted_keys = keys_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_keys, salted_keys.columns, "left_semi").drop("_salt")
