"""Jobs that screen the numeric features of the matrix."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
)

from riskloom.features.applications import is_default
from riskloom.features.matrix import numeric_features
from riskloom.functions.numeric import finite, is_finite, fast_round
from riskloom.operators.auc import exact_auc
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.drift import population_stability
from riskloom.operators.frames import (
    melt_by_index,
    fill_missing_groups,
    map_indices_to_names,
)
from riskloom.plans.matrix import temporary_matrix
from riskloom.sources.schemas import TARGET
from riskloom.sources.workspace import checkpointed

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def profile_features(matrix: DataFrame) -> DataFrame:
    """Compute null, infinite and finite counts and summary statistics per feature, for labelled and unlabelled rows."""
    features = numeric_features(matrix)
    finite_value = finite("value")
    profile = (
        _values(
            matrix.withColumn("labelled", col(TARGET).isNotNull()),
            ["labelled"],
            features,
        )
        .groupBy("feature", "labelled")
        .agg(
            count_if(col("value").isNull()).alias("null_count"),
            count_if(F.abs("value") == math.inf).alias("infinite_count"),
            count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_samp(finite_value).alias("stddev_value"),
        )
    )
    return map_indices_to_names(profile, "feature", features)


def auc_per_feature(matrix: DataFrame) -> DataFrame:
    """Compute each feature's univariate AUC for default. Values are rounded so floating-point noise cannot break ties."""
    features = numeric_features(matrix)
    melted_df = _values(matrix.filter(col(TARGET).isin(0, 1)), [TARGET], features)
    auc_df = map_indices_to_names(
        exact_auc(melted_df, fast_round("value", 9), is_default(), ["feature"]),
        "feature",
        features,
    )
    report = auc_df.withColumnRenamed("positive_count", "default_count")
    return fill_missing_groups(
        report, "feature", features, zero=["row_count", "default_count"]
    )


def feature_quantiles(
    matrix: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of finite values per feature. Each is an observed value with rank error <= 1/``accuracy``."""
    features = numeric_features(matrix)
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    quantiles = (
        _values(matrix, [], features)
        .filter(is_finite("value"))
        .groupBy("feature")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "feature",
            "value_count",
            explode(percentile_map).alias("percentile_no", "quantile_value"),
        )
        .select("feature", "percentile_no", "value_count", "quantile_value")
    )
    return map_indices_to_names(quantiles, "feature", features)


def redundant_pairs(
    matrix: DataFrame, least_correlation: float = 0.95, least_rows: int = 30
) -> DataFrame:
    """Return the feature pairs that meet the minimum absolute correlation and row count."""
    pairs = pairwise_correlations(matrix, sorted(numeric_features(matrix)))
    return pairs.filter(
        (col("row_count") >= least_rows) & (F.abs("correlation") >= least_correlation)
    )


def drift_of_features(matrix: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between labelled and unlabelled rows."""
    drift = population_stability(
        matrix, col(TARGET).isNotNull(), numeric_features(matrix), computed=True
    )
    return drift.withColumnRenamed("column_name", "feature")


def feature_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feature matrix to detect missing values, infinite values and zero-variance features."""
    return _run_matrix_report(spark, data_dir, profile_features)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every numeric feature by its exact univariate AUC. Below 0.5, lower values indicate higher risk."""
    return _run_matrix_report(spark, data_dir, auc_per_feature)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every numeric feature, for use as bin edges and outlier thresholds."""
    return _run_matrix_report(spark, data_dir, feature_quantiles)


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of highly correlated features."""
    return _run_matrix_report(spark, data_dir, redundant_pairs)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and scoring populations, including history features."""
    return _run_matrix_report(spark, data_dir, drift_of_features)


def _values(
    matrix: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return melt_by_index(matrix, id_columns, features, "feature", "value", "double")


def _run_matrix_report(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with temporary_matrix(spark, data_dir, categories=False) as matrix:
        return checkpointed(report_fn(matrix))
