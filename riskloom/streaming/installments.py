"""Incrementally update repayment features from a stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from riskloom.features.installments import (
    PAYMENT_AGG_SPEC,
    with_payment_measures,
    remove_cancellation_noise,
)
from riskloom.operators.feature import Feature
from riskloom.operators.frames import union_all
from riskloom.operators.rollup import roll_up, statistics
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.stored_table import StoredTable
from riskloom.sources.tables import read_table, table_versions
from riskloom.sources.workspace import resolve_resumable_folder
from riskloom.streaming.batches import (
    backfill,
    foreach_batch_writer,
    deduplicate_stream,
)

_VERSION = "num_inst_version"


class InstallmentFeatureStream:
    """Streaming aggregation of installment features. Uses no watermark, so late payments are never dropped."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._features = StoredTable(folder / "installment_features", [APPLICANT])

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts features for the applicants with payments in each batch.

        Streaming aggregations do not support distinct counts. Instead, the first occurrence of each schedule version
        is added as an extra row that all other aggregates ignore. This keeps the state size per applicant constant.
        """
        payment_measures = (
            with_payment_measures(payments)
            .drop(_VERSION)
            .withColumn("is_payment", lit(True))
        )
        new_versions = deduplicate_stream(payments.select(APPLICANT, _VERSION))
        features = [
            Feature(f"ins_{_VERSION}_nunique", f"count({_VERSION})"),
            *statistics(
                {
                    column: aggs
                    for column, aggs in PAYMENT_AGG_SPEC.items()
                    if column != _VERSION
                },
                "ins_",
            ),
            Feature("ins_count", "count(is_payment)"),
        ]
        agg_df = remove_cancellation_noise(
            roll_up(union_all([payment_measures, new_versions]), APPLICANT, features)
        )
        return foreach_batch_writer(
            agg_df, self._folder, self._features.upsert, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._features.read()


def stream_installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all payments into the stored repayment feature table, and return it."""
    input_versions = table_versions(spark, data_dir, ["installments_payments"])
    folder = resolve_resumable_folder(
        spark, output_dir, "installment_stream", input_versions
    )
    job = InstallmentFeatureStream(folder)
    backfill(read_table(spark, data_dir, "installments_payments"), folder, job.writer)
    return job.read()
