"""Features derived from the application tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom.functions.columns import quoted, require_columns, string_columns
from riskloom.functions.numeric import ratio, sentinel_to_null
from riskloom.operators.encoding import Vocabulary, fit_first_seen_codes, one_hot
from riskloom.operators.frames import union_all, nan_to_null
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.schemas import (
    APPLICANT,
    COLUMN_TYPES,
    MISSING_DAY_SENTINEL,
    TARGET,
)

ORIGIN = "origin"

# Binary categorical columns, which are label encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# Affordability ratios as (numerator, denominator).
RATIOS = {
    "day_employed_pct": ("day_employed", "day_birth"),
    "income_cred_pct": ("amt_income_total", "amt_cred"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_pct": ("amt_ann", "amt_income_total"),
}

_REQUIRED_COLUMNS = (
    APPLICANT,
    *LABEL_ENCODED_COLUMNS,
    *(column for operands in RATIOS.values() for column in operands),
)


def is_default() -> Column:
    """Return whether the applicant defaulted, or null if the outcome is unknown."""
    return col(TARGET) == 1


def union_applicants(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the application tables, setting ``origin`` to 'train' or 'test'. Test rows have a null target.

    Raises if a standard column is missing from only one table, as the union would silently fill it with nulls.
    """
    standard_columns = [
        column
        for column in COLUMN_TYPES["application_test"]
        if column in train.columns + test.columns
    ]
    require_columns(train, [APPLICANT, TARGET, *standard_columns], "application_train")
    require_columns(test, [APPLICANT, *standard_columns], "application_test")
    dfs_by_origin = {"train": train, "test": test.drop(TARGET)}
    return union_all(
        df.select(lit(origin).alias(ORIGIN), "*")
        for origin, df in dfs_by_origin.items()
    )


def select_one_hot_inputs(applicants: DataFrame) -> DataFrame:
    """Select the columns to one-hot encode."""
    return applicants.select(
        *map(
            quoted, string_columns(applicants, exclude=(ORIGIN, *LABEL_ENCODED_COLUMNS))
        )
    )


def fit_label_encoding(applicants: DataFrame) -> Vocabulary:
    """Assign label codes in order of first appearance, sorting training rows first and then by applicant id."""
    require_columns(applicants, _REQUIRED_COLUMNS, "the application table")
    return fit_first_seen_codes(
        applicants, LABEL_ENCODED_COLUMNS, [col(ORIGIN) != "train", APPLICANT]
    )


def with_ratios(applicants: DataFrame) -> DataFrame:
    """Replace NaN and the ``day_employed`` sentinel with null, then add the ratio columns."""
    require_columns(applicants, _REQUIRED_COLUMNS, "the application table")
    cleaned = nan_to_null(applicants).withColumn(
        "day_employed", sentinel_to_null("day_employed", MISSING_DAY_SENTINEL)
    )
    return cleaned.withColumns(
        {name: ratio(*operands) for name, operands in RATIOS.items()}
    )


def build_applicant_block(
    applicants: DataFrame, label_vocabulary: Vocabulary, one_hot_vocabulary: Vocabulary
) -> DataFrame:
    """Add ratios and apply label and one-hot encoding. String features without an encoding are dropped."""
    encoded_columns = [*label_vocabulary.texts, *one_hot_vocabulary.texts]
    require_columns(applicants, encoded_columns, "the application table")
    pruned = applicants.drop(
        *string_columns(applicants, exclude=[ORIGIN, *encoded_columns])
    )
    return one_hot(label_vocabulary.indexed(with_ratios(pruned)), one_hot_vocabulary)


def assign_row_indices(applicants: DataFrame) -> DataFrame:
    """Assign zero-based indices to the unioned applicants, sorting training rows first and then by id.

    ``row_index`` is the position within the source table, ``stacked_index`` across both tables, and ``split_index``
    within the labelled or unlabelled rows. All three are computed from a single sort.
    """
    is_labelled = col(TARGET).isNotNull()
    is_train = col(ORIGIN) == "train"
    increments = {
        "rows": lit(1),
        "train_rows": is_train.cast("int"),
        "labelled_rows": is_labelled.cast("int"),
    }
    running_totals = with_running_totals(
        applicants.select(ORIGIN, APPLICANT, TARGET), [~is_train, APPLICANT], increments
    )
    row_count, train_count, labelled_count = map(col, increments)
    return running_totals.select(
        ORIGIN,
        APPLICANT,
        TARGET,
        is_labelled.alias("labelled"),
        (when(is_train, train_count).otherwise(row_count - train_count) - 1).alias(
            "row_index"
        ),
        (row_count - 1).alias("stacked_index"),
        (
            when(is_labelled, labelled_count).otherwise(row_count - labelled_count) - 1
        ).alias("split_index"),
    )
