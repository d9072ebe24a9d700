"""Jobs that prepare applicants for modelling: row indexing, encoding, fold assignment, clipping and imputation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.applications import (
    ORIGIN,
    select_one_hot_inputs,
    assign_row_indices,
    with_ratios,
)
from riskloom.features.matrix import (
    APPLICATION,
    get_all_applicants,
    get_categorical_tables,
)
from riskloom.functions.columns import numeric_columns
from riskloom.models.inputs import clip_and_impute, fit_bounds
from riskloom.models.settings import SEED, FoldSettings
from riskloom.models.training_set import assign_folds
from riskloom.operators.encoding import (
    collect_vocabularies,
    fit_vocabulary,
    indicator_array,
    vocabulary_table,
)
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, APPLICATION_TABLES, TARGET
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def applicant_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applicants with a contiguous row index and their train or test origin."""
    return assign_row_indices(_read_applicants(spark, data_dir))


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the levels of every categorical input column, which determine the feature matrix schema."""
    levels = vocabulary_table(get_categorical_tables(read_tables(spark, data_dir)))
    return (
        resolve_output_folder(spark, output_dir, "category_vocabulary") / "vocabulary"
    ).write_table(levels)


def applicant_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each applicant into a single array, and log and write the indicator names in order."""
    applicants = _read_applicants(spark, data_dir)
    vocabulary = fit_vocabulary(select_one_hot_inputs(applicants))
    names = [indicator.exact_name for indicator in vocabulary.indicators()]
    logger.info("indicators, in order: %s", names)
    (
        resolve_output_folder(spark, output_dir, "applicant_one_hot")
        / "indicator_names.json"
    ).write_json(names)
    return vocabulary.indexed(applicants).select(
        ORIGIN, APPLICANT, indicator_array(vocabulary).alias("indicators")
    )


def saved_vocabulary_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set's vocabulary, then one-hot encode the test set using only that table."""
    vocabulary_location = (
        resolve_output_folder(spark, output_dir, "saved_vocabulary") / "vocabulary"
    )
    train = read_table(spark, data_dir, "application_train")
    vocabulary_location.write_table(
        vocabulary_table(
            {APPLICATION: select_one_hot_inputs(train)}, missing_level=False
        )
    )
    return encode_with_stored_vocabulary(
        read_table(spark, data_dir, "application_test"), vocabulary_location
    )


def encode_with_stored_vocabulary(
    applicants: DataFrame, location: Location
) -> DataFrame:
    """One-hot encode new applicants with a stored vocabulary, and count their missing and unseen categories."""
    columns = select_one_hot_inputs(applicants).columns
    vocabulary = collect_vocabularies(
        location.read_table(), {APPLICATION: columns}, missing_level=False
    )[APPLICATION]
    missing_count = sum(col(column).isNull().cast("int") for column in columns)
    unmatched_count = sum((col(column) < 0).cast("int") for column in columns)
    return vocabulary.indexed(
        applicants.withColumn("missing_count", missing_count)
    ).select(
        APPLICANT,
        indicator_array(vocabulary).alias("indicators"),
        "missing_count",
        (unmatched_count - col("missing_count")).alias("unseen_count"),
    )


def kfold_assignment(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign labelled applicants to shuffled folds of equal size."""
    return assign_folds(
        read_table(spark, data_dir, "application_train"),
        FoldSettings(folds, False, seed),
    )


def stratified_fold_assignment(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign labelled applicants to shuffled folds, stratified by class."""
    return assign_folds(
        read_table(spark, data_dir, "application_train"),
        FoldSettings(folds, True, seed),
    )


def finite_model_input(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit bounds on labelled rows and write them, then clip and impute numeric features and ratios to finite values."""
    applicants = with_ratios(_read_applicants(spark, data_dir))
    features = numeric_columns(applicants, exclude=(APPLICANT, TARGET))
    bounds = fit_bounds(applicants.filter(col(TARGET).isNotNull()), features)
    stored_bounds = (
        resolve_output_folder(spark, output_dir, "finite_model_input") / "bounds"
    ).write_table(bounds)
    return clip_and_impute(applicants, [ORIGIN, APPLICANT], features, stored_bounds)


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_all_applicants(read_tables(spark, data_dir, APPLICATION_TABLES))
