"""Tests for numeric column functions with null, zero and infinite inputs."""

from math import inf, nan

import pytest
from pyspark.sql.functions import col

from riskloom.functions.numeric import (
    finite,
    mean_of_finite,
    positive_part,
    ratio,
    fast_round,
    snap_to_zero,
    sentinel_to_null,
)


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
def test_ratio_returns_inf_for_zero_denominator_and_null_when_undefined(spark):
    cases = [
        (6.0, 3.0, 2.0),
        (1.0, 0.0, inf),
        (1.0, -0.0, inf),
        (-1.0, 0.0, -inf),
        (0.0, 0.0, None),
        (None, 0.0, None),
        (1.0, None, None),
        (nan, 1.0, None),
        (inf, inf, None),
        (1.0, inf, 0.0),
    ]
    assert evaluate(spark, ratio("a", "b"), cases, "a double, b double, c double") == [
        case[2] for case in cases
    ]


def test_ratio_on_zero_supports_null_and_rejects_invalid_option(spark):
    assert evaluate(
        spark, ratio("a", "b", on_zero="null"), [(1, 0), (1, 2)], "a long, b long"
    ) == [None, 0.5]
    with pytest.raises(ValueError, match="on_zero"):
        ratio("a", "b", on_zero="zero")


def test_positive_part_returns_zero_for_negative_and_null(spark):
    assert evaluate(spark, positive_part("x"), [(5,), (-5,), (None,)], "x long") == [
        5,
        0,
        0,
    ]


def test_sentinel_to_null_replaces_only_exact_matches(spark):
    rows = [(365243,), (365242,), (-365243,), (None,)]
    assert evaluate(spark, sentinel_to_null("x", 365243), rows, "x long") == [
        None,
        365242,
        -365243,
        None,
    ]


def test_finite_replaces_inf_and_nan_with_null(spark):
    assert evaluate(
        spark, finite("x"), [(1.5,), (inf,), (-inf,), (nan,)], "x double"
    ) == [1.5, None, None, None]


def test_snap_to_zero_preserves_values_outside_tolerance(spark):
    rows = [(0.1 + 0.2 - 0.3,), (-0.01,), (None,)]
    assert evaluate(spark, snap_to_zero("x", 1e-6), rows, "x double") == [
        0.0,
        -0.01,
        None,
    ]


def test_fast_round_removes_float_error_and_preserves_large_values(spark):
    rows = [(0.1 + 0.2,), (1e305,), (-inf,), (None,)]
    assert evaluate(spark, fast_round("x", 9), rows, "x double") == [
        0.3,
        1e305,
        -inf,
        None,
    ]


def test_mean_of_finite(spark):
    rows = [(0.25, 0.75), (0.25, inf), (nan, None)]
    assert evaluate(
        spark, mean_of_finite("a", col("b")), rows, "a double, b double"
    ) == [0.5, 0.25, None]
