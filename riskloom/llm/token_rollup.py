"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a change never requires a full corpus scan: an insert adds a document's counts, a
delete subtracts them, and an update does both. The cost of a batch scales with the number of changes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.columns import require_columns
from riskloom.llm.batches import Batches, text_chunks
from riskloom.llm.tokenization import TextEncoder
from riskloom.sources.location import Location

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def count_tokens(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``doc_id``, the group columns, ``n_bytes`` and ``n_tokens`` (excluding EOS) for each input row.

    Null and empty texts count as 0. Null ids, sources and languages stay null. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text", "source", "lang"], "documents")

    def add_token_counts(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            _, offsets = encoder.encode(chunk["text"])
            yield chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets) - 1)
            )

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "CAST(source AS string) AS source",
        "CAST(lang AS string) AS lang",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "text",
    )
    counts = texts.mapInArrow(
        add_token_counts,
        "doc_id bigint, source string, lang string, n_bytes bigint, n_tokens bigint",
    )
    return counts.withColumn("tokenizer_version", lit(encoder.version))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build positive deltas from the output of :func:`count_tokens`. Rows are not deduplicated."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new. A document's size, source, language or tokenizer may change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Persisted totals, updated in batches by a single writer.

    Each batch writes its net delta and the new totals to its own folder, then writes a commit marker.
    Commits are therefore atomic and idempotent: a partial batch is never visible, and a replayed one is applied once.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return list(self._commits())

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals of each non-empty group, current or as of the given batch. Null group keys are kept."""
        commits = self._commits()
        if as_of is None and not commits:
            return self._folder.spark.createDataFrame([], _TOTALS_SCHEMA)
        return (commits[as_of or next(reversed(commits))] / "totals").read_table()

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply deltas and return True, or return False without reading them if ``batch_id`` is already committed.

        The whole batch is rejected if it subtracts more than a group holds. An empty batch leaves totals unchanged.
        """
        if not batch_id.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a batch id may hold only letters, digits, '_' and '-', not {batch_id!r}"
            )
        commits = self._commits()
        if batch_id in commits:
            return False
        name = f"{len(commits):08d}.{batch_id}"
        net_deltas = (self._folder / name / "delta").write_table(_sum_deltas(deltas))
        totals = (self._folder / name / "totals").write_table(
            _sum_deltas(net_deltas.union(self.totals())) if commits else net_deltas
        )
        if invalid_row := totals.filter(
            (col("n_documents") == 0) | (least(*METRIC_COLUMNS) < 0)
        ).first():
            raise ValueError(
                f"batch {batch_id} removes counts that were never added, leaving {invalid_row}"
            )
        (self._folder / "_commits" / name).write_json({})
        return True

    def writer(
        self, deltas: DataFrame, stream_name: str = "stream"
    ) -> DataStreamWriter:
        """Return a stream writer that commits each micro-batch of deltas. Replays after a restart are idempotent."""

        def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
            self.commit(f"{stream_name}-{epoch_id}", batch_df)

        checkpoint = self._folder / "_streams" / stream_name
        return deltas.writeStream.option(
            "checkpointLocation", checkpoint.path
        ).foreachBatch(commit_batch)

    def _commits(self) -> dict[str, Location]:
        return {
            name.split(".")[1]: self._folder / name
            for name in (self._folder / "_commits").names()
        }


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    signed_metrics = [
        (sign * coalesce(name, lit(0))).alias(name) for name in ("n_tokens", "n_bytes")
    ]
    return counts.select(
        *GROUP_COLUMNS, lit(sign).alias("n_documents"), *signed_metrics
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in METRIC_COLUMNS]
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in METRIC_COLUMNS))
