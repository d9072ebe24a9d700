"""Jobs that evaluate and calibrate external agency scores, and baselines to compare them with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    try_divide,
)

from riskloom.features.applications import is_default
from riskloom.features.installments import days_past_due
from riskloom.functions.columns import string_columns
from riskloom.functions.numeric import is_finite, mean_of_finite, sentinel_to_null
from riskloom.models.isotonic import with_isotonic_calibration
from riskloom.models.logistic import fit_logistic
from riskloom.models.settings import SEED
from riskloom.operators.auc import auc_from_counts, exact_auc, roc_points, score_counts
from riskloom.operators.auc_estimates import bootstrap_auc, bounded_auc
from riskloom.operators.bands import gains_table, with_bands
from riskloom.operators.encoding import LEVEL_COLUMNS, melt_levels
from riskloom.operators.frames import melt, create_small_df, fill_missing_groups
from riskloom.sources.csv_files import write_score_file
from riskloom.sources.schemas import (
    APPLICANT,
    MISSING_DAY_SENTINEL,
    EXTERNAL_SCORES,
    TARGET,
)
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder

_SEGMENTS = ("code_gender", "name_k_type", "name_income_type", "organization_type")


def pooled_auc(
    spark: SparkSession, data_dir: str, scores: Sequence[str] = EXTERNAL_SCORES
) -> DataFrame:
    """Compute the exact AUC of each score over all labelled applicants."""
    counts = score_counts(
        _read_melted_scores(spark, data_dir, scores),
        "score",
        is_default(),
        ["score_name"],
    )
    # Union in zero counts so that every score gets a row. Joining afterwards would require a shuffle.
    zero_counts = create_small_df(
        spark, [(name, 0.0, 0, 0) for name in scores], counts.schema.toDDL()
    )
    return auc_from_counts(counts.union(zero_counts), ["score_name"]).withColumnRenamed(
        "positive_count", "default_count"
    )


def approx_auc(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[str] = EXTERNAL_SCORES,
    width: float = 0.005,
) -> DataFrame:
    """Estimate each score's AUC in one pass without sorting, with guaranteed bounds at most ``width`` apart."""
    auc_df = bounded_auc(
        _read_melted_scores(spark, data_dir, scores),
        "score",
        is_default(),
        "score_name",
        width,
    )
    return _fill_missing_scores(auc_df, scores)


def bootstrap_auc_interval(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[str] = EXTERNAL_SCORES,
    resamples: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Compute each score's AUC with a bootstrap standard error and 95% confidence interval for comparing scores."""
    scores_df = _read_melted_scores(spark, data_dir, scores).filter(is_finite("score"))
    return _fill_missing_scores(
        bootstrap_auc(scores_df, "score", is_default(), "score_name", resamples, seed),
        scores,
    )


def segment_auc(
    spark: SparkSession,
    data_dir: str,
    score: str = "ext_score_3",
    segments: Sequence[str] = _SEGMENTS,
) -> DataFrame:
    """Compute a score's exact AUC per applicant segment, to find the segments where it performs poorly."""
    segments_df = melt_levels(
        _read_labelled_applicants(spark, data_dir).filter(is_finite(score)),
        [TARGET, score],
        segments,
    )
    mean_scores = segments_df.groupBy(*LEVEL_COLUMNS).agg(
        avg(score).alias("mean_score")
    )
    return (
        exact_auc(segments_df, score, is_default(), LEVEL_COLUMNS)
        .join(mean_scores, list(LEVEL_COLUMNS))
        .select(
            *LEVEL_COLUMNS,
            "row_count",
            col("positive_count").alias("default_count"),
            "mean_score",
            "auc",
        )
    )


def roc_curve(
    spark: SparkSession, data_dir: str, score: str = "ext_score_2"
) -> DataFrame:
    """Count the defaulting and non-defaulting applicants that would be declined at each score threshold."""
    return roc_points(
        _read_labelled_applicants(spark, data_dir).filter(is_finite(score)),
        score,
        is_default(),
    )


def score_gains_table(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[str] = EXTERNAL_SCORES,
    bands: int = 10,
) -> DataFrame:
    """Compute default rate, lift and defaults captured per equal-frequency band of each score, riskiest first."""
    scores_df = _read_melted_scores(spark, data_dir, scores).filter(is_finite("score"))
    return gains_table(
        with_bands(scores_df, bands, APPLICANT, ["score_name"]),
        is_default(),
        ["score_name"],
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate and weight of evidence per category level, and information value per column."""
    applicants = _read_labelled_applicants(spark, data_dir)
    level_counts = (
        melt_levels(applicants, [TARGET], string_columns(applicants))
        .groupBy(*LEVEL_COLUMNS)
        .agg(
            count("*").alias("row_count"), count_if(is_default()).alias("default_count")
        )
    )
    good_count, bad_count = applicants.agg(
        count_if(~is_default()), count_if(is_default())
    ).first()
    good_share = try_divide(col("row_count") - col("default_count"), lit(good_count))
    bad_share = try_divide("default_count", lit(bad_count))
    # Spark returns null for log(0), so a level missing either class has a null weight of evidence.
    woe = log(try_divide(good_share, bad_share))
    information_values = level_counts.groupBy("column_name").agg(
        coalesce(F.sum((good_share - bad_share) * woe), lit(0.0)).alias(
            "information_value"
        )
    )
    level_stats = level_counts.withColumns(
        {"default_rate": col("default_count") / col("row_count"), "woe": woe}
    )
    return level_stats.join(information_values, "column_name")


def logistic_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression on external scores, age, tenure and late-payment share, and return its coefficients."""
    late_shares = (
        read_table(spark, data_dir, "installments_payments")
        .groupBy(APPLICANT)
        .agg(avg((days_past_due() > 0).cast("int")).alias("late_share"))
    )
    applicants = _read_labelled_applicants(spark, data_dir).withColumn(
        "day_employed", sentinel_to_null("day_employed", MISSING_DAY_SENTINEL)
    )
    features = [*EXTERNAL_SCORES, "day_birth", "day_employed", "late_share"]
    coefficients = fit_logistic(
        applicants.join(late_shares, APPLICANT, "left"), features, is_default(), penalty
    )
    return create_small_df(
        spark, coefficients.items(), "term string, coefficient double"
    )


def isotonic_score_calibration(
    spark: SparkSession, data_dir: str, score: str = "ext_score_2"
) -> DataFrame:
    """Calibrate a ranking score to default probabilities that are non-decreasing in the score."""
    scores_df = (
        _read_labelled_applicants(spark, data_dir)
        .filter(is_finite(score))
        .select(APPLICANT, TARGET, col(score).alias("score"))
    )
    return with_isotonic_calibration(scores_df, is_default()).drop(TARGET)


def score_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unweighted mean of the external scores to the score file, and return the written rows."""
    blended_df = read_table(spark, data_dir, "application_test").withColumn(
        TARGET, mean_of_finite(*EXTERNAL_SCORES)
    )
    return write_score_file(
        blended_df,
        resolve_output_folder(spark, output_dir, "score_file_export") / "score_file",
    )


def _read_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_train").filter(
        col(TARGET).isin(0, 1)
    )


def _read_melted_scores(
    spark: SparkSession, data_dir: str, scores: Sequence[str]
) -> DataFrame:
    return melt(
        _read_labelled_applicants(spark, data_dir),
        [APPLICANT, TARGET],
        scores,
        "score_name",
        "score",
        "double",
    )


def _fill_missing_scores(auc_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    renamed_df = auc_df.withColumnRenamed("positive_count", "default_count")
    count_columns = [
        column
        for column in ("row_count", "default_count")
        if column in renamed_df.columns
    ]
    return fill_missing_groups(renamed_df, "score_name", scores, zero=count_columns)
