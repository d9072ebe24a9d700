"""Target features from each applicant's k nearest neighbours (k-NN)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    floor,
    lit,
    size,
    try_divide,
    when,
)

from riskloom.features.applications import ORIGIN
from riskloom.features.matrix import get_all_applicants
from riskloom.functions.columns import require_columns
from riskloom.operators.frames import melt_by_index
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATION_TABLES,
    EXTERNAL_SCORES,
    TARGET,
)
from riskloom.sources.tables import read_tables

# Quantize scores to integers so that distances and ties are exact.
_QUANTIZATION_STEPS = 1 << 20


def neighbour_default_rate(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Compute the default rate of each applicant's ``k`` nearest labelled neighbours by external scores.

    Self-matches are excluded to avoid target leakage. Ties are broken by the smaller id. Scores that are missing
    or outside [0, 1] are imputed with the labelled applicants' lower median, or 0 if they have no valid values.
    """
    applicants = get_all_applicants(read_tables(spark, data_dir, APPLICATION_TABLES))
    is_labelled = col(TARGET).isin(0, 1)
    require_columns(applicants, EXTERNAL_SCORES, "the application table")
    quantized_scores = {
        name: when(col(name).between(0, 1), floor(col(name) * _QUANTIZATION_STEPS))
        for name in EXTERNAL_SCORES
    }
    quantized_df = applicants.withColumns(quantized_scores)
    medians = _lower_medians(quantized_df.filter(is_labelled))
    point = array(
        *[
            coalesce(name, lit(medians.get(axis, 0)))
            for axis, name in enumerate(EXTERNAL_SCORES)
        ]
    )
    points = quantized_df.withColumns(
        {"id": col(APPLICANT), "point": point, "label": col(TARGET).cast("int")}
    )

    neighbours = nearest_neighbours(
        points.select(ORIGIN, "id", "point"),
        points.filter(is_labelled),
        k,
        len(EXTERNAL_SCORES),
    )
    neighbour_count = size("neighbours")
    default_count = size(array_remove("neighbours.label", 0))
    return neighbours.select(
        ORIGIN,
        col("id").alias(APPLICANT),
        neighbour_count.alias("neighbour_count"),
        default_count.alias("default_count"),
        try_divide(default_count, neighbour_count).alias("default_rate"),
        array_max("neighbours.squared_distance").alias("max_squared_distance"),
    )


def _lower_medians(quantized_df: DataFrame) -> dict[int, int]:
    """Return lower medians by score index. Windows hold one row per quantized value, regardless of applicant count."""
    grouped_scores = (
        melt_by_index(quantized_df, [], EXTERNAL_SCORES, "axis", "step", "bigint")
        .dropna()
        .groupBy("axis", "step")
    )
    axis_window = Window.partitionBy("axis")
    reaches_median = 2 * F.sum("count").over(axis_window.orderBy("step")) >= F.sum(
        "count"
    ).over(axis_window)
    return dict(
        grouped_scores.count()
        .withColumn("reached", reaches_median)
        .filter("reached")
        .groupBy("axis")
        .min("step")
        .collect()
    )
