"""Column expressions for strict CSV parsing, missing-value handling and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Tokens that represent a missing value in the lender's exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z",
}

# Possessive quantifiers never backtrack, so long fields match in linear time without growing the JVM stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    A valid field either has no double quotes or is fully quoted with inner quotes doubled. ``from_csv``
    silently repairs malformed lines, so it cannot identify the ones to quarantine.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def is_number(text: Column, type_name: str) -> Column:
    """Check whether the text is a well-formed ``bigint`` or ``double``. Null input returns null."""
    return text.rlike(NUMBER_PATTERNS[type_name])


def inferred_type(
    row_count: Column,
    non_null_count: Column,
    integer_count: Column,
    numeric_count: Column,
) -> Column:
    """Infer the narrowest type for a column from its counts of non-null, integer and numeric values.

    Integer columns with nulls widen to ``double``, as do all-null columns.
    """
    return (
        when((non_null_count > 0) & (integer_count == row_count), "bigint")
        .when(numeric_count == non_null_count, "double")
        .otherwise("string")
    )
