"""Model explainability: global permutation importance and per-applicant reason codes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    posexplode,
    posexplode_outer,
)

from riskloom.features.applications import is_default
from riskloom.features.matrix import build_feature_catalog
from riskloom.functions.arrays import double_array, string_array, to_lists, to_matrix
from riskloom.models.boosting import FoldFit
from riskloom.models.inputs import build_tree_input
from riskloom.models.scoring import shared_columns
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import Ensemble
from riskloom.operators.auc import exact_auc
from riskloom.operators.folds import shuffled_order
from riskloom.operators.ordering import with_positions
from riskloom.sources.schemas import APPLICANT, TARGET


def compute_permutation_auc(
    training: TrainingSet, fit: FoldFit, columns: Sequence[str], seed: int
) -> dict[str, float | None]:
    """Compute the held-out AUC after permuting each column, one at a time, across all held-out rows.

    Rows are ordered randomly and their values are cyclically shifted by one, so all columns share a single
    sort and join. Columns that the trees never split on get the baseline AUC.
    """
    model = fit.model
    permuted_indices = [
        model.columns.index(column) for column in columns if column in model.columns
    ]
    baseline_auc = dict.fromkeys(columns, fit.best_auc)
    if not permuted_indices:
        return baseline_auc

    @arrow_udf("array<double>")
    def score_permutations(
        original_lists: pa.Array, shifted_lists: pa.Array
    ) -> pa.Array:
        original = to_matrix(original_lists, len(model.columns))
        shifted = to_matrix(shifted_lists, len(model.columns))
        permuted, scores = original.copy(), []
        for index in permuted_indices:
            permuted[:, index] = shifted[:, index]
            scores.append(model.probability(permuted))
            permuted[:, index] = original[:, index]
        return to_lists(np.column_stack(scores))

    held_out_df = training.held_out(fit.fold).select(
        APPLICANT, TARGET, training.values(model.columns).alias("own")
    )
    indexed_df = with_positions(held_out_df, shuffled_order(APPLICANT, seed), "seat")
    shifted_df = indexed_df.select(
        pmod(col("seat") - 1, "seat_total").alias("seat"), col("own").alias("donated")
    )
    scores_df = indexed_df.join(shifted_df, "seat").select(
        TARGET,
        posexplode(score_permutations("own", "donated")).alias("variant", "score"),
    )
    auc_rows = exact_auc(scores_df, "score", is_default(), ["variant"]).collect()
    return baseline_auc | {
        model.columns[permuted_indices[row["variant"]]]: row["auc"] for row in auc_rows
    }


def compute_reason_codes(
    matrix: DataFrame,
    models: Sequence[Ensemble],
    keep_columns: Sequence[str],
    max_reasons: int = 4,
) -> DataFrame:
    """Rank the features that most increase each applicant's predicted default probability.

    At each split on an applicant's decision path, the change in expected log-odds is attributed to the split
    feature. ``contribution`` is that attribution averaged over the models, and ``feature_value`` is null
    when the reason is a missing value. Applicants with no adverse contributions get one row with rank 0.
    """
    columns, indices_by_model = shared_columns(models)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["_values"], len(columns))
            score = np.zeros(len(values))
            contributions = np.zeros(values.shape)
            for model, indices in zip(models, indices_by_model):
                score += model.probability(values[:, indices]) / len(models)
                contributions[:, indices] += model.contributions(
                    values[:, indices]
                ) / len(models)
            top_indices = np.argsort(-contributions, axis=1, kind="stable")[
                :, :max_reasons
            ]
            raw_values = to_matrix(batch["_shown"], len(columns))
            outputs = {
                "score": score,
                "at": to_lists(top_indices),
                "value": to_lists(np.take_along_axis(raw_values, top_indices, axis=1)),
                "contribution": to_lists(
                    np.take_along_axis(contributions, top_indices, axis=1)
                ),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in keep_columns}, **outputs}
            )

    schema = (
        f"{matrix.select(*keep_columns).schema.toNullable().toDDL()}, score double, "
    )
    schema += "at array<bigint>, value array<double>, contribution array<double>"
    input_df = matrix.select(
        *keep_columns,
        build_tree_input(columns).alias("_values"),
        double_array(columns).alias("_shown"),
    )
    adverse_reasons = F.filter(
        arrays_zip("at", "value", "contribution"),
        lambda reason: reason["contribution"] > 0,
    )
    name_by_column = {
        entry.column: entry.name for entry in build_feature_catalog(matrix)
    }
    feature_names = string_array(name_by_column[column] for column in columns)
    return (
        input_df.mapInArrow(explain_batches, schema)
        .select(
            *keep_columns,
            "score",
            posexplode_outer(adverse_reasons).alias("place", "reason"),
        )
        .select(
            *keep_columns,
            coalesce(col("place") + 1, lit(0)).alias("reason_rank"),
            feature_names[col("reason.at")].alias("feature"),
            nanvl("reason.value", lit(None)).alias("feature_value"),
            "reason.contribution",
            "score",
        )
    )
