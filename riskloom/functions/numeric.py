"""Numeric expressions that use null as the only missing value and never raise on data, regardless of ANSI mode."""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    nanvl,
    nullif,
    rint,
    try_divide,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark sorts above infinity. Null input returns null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def sentinel_to_null(value: Column | str, sentinel: int | float) -> Column:
    """Replace a missing-value sentinel with null."""
    return nullif(as_column(value), lit(sentinel))


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    on_zero: Literal["inf", "null"] = "inf",
) -> Column:
    """Divide two columns, returning null for undefined results such as 0/0.

    Dividing a nonzero value by zero returns infinity with the numerator's sign, which distinguishes "paid although
    nothing was due" from "unknown". With ``on_zero="null"`` it returns null instead.
    """
    if on_zero not in ("inf", "null"):
        raise ValueError(f"on_zero must be 'inf' or 'null', not {on_zero!r}")
    dividend = as_column(numerator).cast("double")
    divisor = as_column(denominator).cast("double")
    quotient = try_divide(dividend, divisor)
    if on_zero == "inf":
        quotient = when(divisor == 0, dividend * math.inf).otherwise(quotient)
    return nan_to_null(quotient)


def positive_part(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(as_column(value), lit(0))


def snap_to_zero(value: Column | str, tolerance: float) -> Column:
    """Set values within ``tolerance`` of zero to 0, removing cancellation error that varies with row order."""
    value = as_column(value)
    return when(F.abs(value) <= tolerance, lit(0.0)).otherwise(value)


def fast_round(value: Column | str, decimals: int) -> Column:
    """Round a double in floating-point arithmetic. This is much faster than ``round``, which converts to decimal."""
    value, scale = as_column(value), 10.0**decimals
    return when(
        F.abs(value) * scale < 2.0**53, rint(value * scale) / scale
    ).otherwise(value)


def mean_of_finite(*values: Column | str) -> Column:
    """Return the row-wise mean of the finite values, or null if there are none."""
    finite_values = [finite(value) for value in values]
    total = sum(coalesce(value, lit(0.0)) for value in finite_values)
    return try_divide(
        total, sum(value.isNotNull().cast("int") for value in finite_values)
    )
