"""Isotonic calibration of a ranking score."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank

from riskloom.operators.auc import score_counts
from riskloom.operators.joins import MAX_BROADCAST_KEYS
from riskloom.sources.workspace import checkpointed


def with_isotonic_calibration(
    df: DataFrame, is_positive: Column, most_steps: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Fit an isotonic regression of the label on ``score``, which must be finite, and add the calibration columns.

    ``calibrated`` is the positive rate of the row's step, ``step_no`` ranks the steps by ascending rate, and
    ``step_rows`` is the step's row count. Rates are recomputed from integer counts to merge steps that
    differ only by rounding error in the fit. The step lookup table is broadcast for up to ``most_steps`` steps.
    """
    row_count = col("positives") + col("negatives")
    per_score = score_counts(df, "score", is_positive).withColumns(
        {"rows": row_count, "rate": col("positives") / row_count}
    )
    per_score = checkpointed(per_score)
    estimator = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="_fitted"
    )
    model = estimator.fit(per_score)

    steps_df = (
        model.transform(per_score)
        .groupBy("_fitted")
        .agg(
            (F.sum("positives") / F.sum("rows")).alias("calibrated"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "_fitted",
            "calibrated",
            dense_rank().over(Window.orderBy("calibrated")).alias("step_no"),
            F.sum("rows").over(Window.partitionBy("calibrated")).alias("step_rows"),
        )
    )
    # The model's boundary count is an upper bound on the number of steps.
    can_broadcast = len(model.boundaries) <= most_steps
    return (
        model.transform(df)
        .join(broadcast(steps_df) if can_broadcast else steps_df, "_fitted")
        .drop("_fitted")
    )
