"""Tests for label encoding, category vocabularies and one-hot encoding."""

import pytest
from pyspark.sql.functions import col, lit

from riskloom.operators.encoding import (
    MAX_LEVELS,
    collect_vocabularies,
    fit_first_seen_codes,
    fit_vocabulary,
    one_hot,
    vocabulary_table,
)
from riskloom.operators.feature import feature_level, feature_name
from riskloom.operators.frames import TooManyRowsError, create_small_df


def texts(spark, *values):
    return create_small_df(spark, enumerate(values), "id int, c string")


def test_one_hot_columns_are_sorted_with_missing_level_last(spark):
    df = texts(spark, "z", None, "a", "nan")
    encoded_df = one_hot(df, fit_vocabulary(df))
    assert encoded_df.columns == ["id", "c_a", "c_z", "c_nan"]
    assert encoded_df.collect() == [
        (0, 0, 1, 0),
        (1, 0, 0, 1),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
    ]


def test_vocabulary_includes_missing_level_even_without_nulls(spark):
    assert fit_vocabulary(texts(spark, "a")).texts == {"c": ["a", "nan"]}
    assert fit_vocabulary(texts(spark)).texts == {"c": ["nan"]}


def test_null_and_unseen_values_encode_as_zeros_without_missing_level(spark):
    vocabulary = fit_vocabulary(texts(spark, "z", None, "nan"), missing_level=False)
    assert vocabulary.texts == {"c": ["nan", "z"]}
    assert one_hot(texts(spark, None, "new", "nan"), vocabulary).collect() == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
    ]


def test_edge_case_levels_remain_distinct_after_parquet_round_trip(spark, folder):
    levels = [
        "Shop",
        "shop",
        "SHOP",
        "shop ",
        "a.b",
        "a`b",
        'a,"b"',
        "it's \\",
        "${java.home}",
        "",
        "NaN",
        "工房",
    ]
    levels += [
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "İ",
        "ı",
        "i",
        "x" * 400,
    ]
    df = texts(spark, *levels)
    (folder / "encoded").write_table(one_hot(df, fit_vocabulary(df)))
    stored_df = (folder / "encoded").read_table()

    expected_levels = [*sorted(levels), "nan"]
    assert [feature_level(field) for field in stored_df.schema] == [
        None,
        *expected_levels,
    ]
    assert [feature_name(field) for field in stored_df.schema] == [
        "id",
        *(f"c_{level}" for level in expected_levels),
    ]
    for row_id, *indicators in stored_df.collect():
        assert indicators == [int(level == levels[row_id]) for level in expected_levels]


@pytest.mark.parametrize("missing_level", [True, False])
def test_stored_vocabulary_matches_fitted_vocabulary(spark, folder, missing_level):
    df = texts(spark, "z", "nan", "a", None).withColumn(
        "empty", lit(None).cast("string")
    )
    stored_df = (folder / "levels").write_table(
        vocabulary_table({"t": df}, missing_level)
    )
    loaded = collect_vocabularies(stored_df, {"t": ["c", "empty"]}, missing_level)
    assert loaded == {"t": fit_vocabulary(df, missing_level)}


def test_fit_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(TooManyRowsError, match="category levels"):
        fit_vocabulary(spark.range(MAX_LEVELS + 1).select(col("id").cast("string")))


def test_codes_follow_first_seen_order_regardless_of_partitioning(spark):
    df = texts(spark, "M", "F", None, "M", "X").repartition(4)
    codes = fit_first_seen_codes(df, ["c"], ["id"])
    assert [row.c for row in codes.indexed(df).orderBy("id").collect()] == [
        0,
        1,
        -1,
        0,
        2,
    ]
    assert codes.indexed(texts(spark, "new")).first().c == -1
