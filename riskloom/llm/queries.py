"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from riskloom.llm.decontamination import BenchmarkWindows, measure_contamination
from riskloom.llm.embedding_dedup import embedding_duplicates
from riskloom.llm.jaccard import JaccardSettings, jaccard_components
from riskloom.llm.katz import fit_and_score
from riskloom.llm.language_id import fit_language_identifier
from riskloom.llm.packing import pack_documents
from riskloom.llm.pii.candidates import KINDS
from riskloom.llm.pii.detector import fit_detector
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.token_store import write_token_store
from riskloom.llm.tokenization import TextEncoder
from riskloom.llm.toxicity import REJECTION_THRESHOLD, ToxicityModel, fit_toxicity
from riskloom.operators.frames import ensure_min_partitions
from riskloom.sources.tables import read_table


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, using the CRC-32 of the id as a string. A null id is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(7, 2)
    model, scores = fit_and_score(docs, is_held_out)
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label, at cosine similarity >= 0.93."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows and return each segment's position and token id checksum."""
    segments = pack_documents(_read_documents(spark, data_dir), TextEncoder.load(spark))
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels of 3/4 of the documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(4, 2))
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scores = toxicity_model(spark, data_dir).score(_read_documents(spark, data_dir))
    predicted = (col("score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(4, 2), "score", predicted)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with character-level models trained on 2/3 of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(3, 1)
    predictions = fit_language_identifier(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    windows = BenchmarkWindows.of(read_table(spark, data_dir, "benchmark"))
    return measure_contamination(
        read_table(spark, data_dir, "documents"), windows
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the standard-format spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(standard_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    standard_spans = F.filter("spans", lambda span: span.certain)
    detections = fit_detector(generate_synthetic_examples(docs)).find(docs)
    digest = sha2(serialize_spans(standard_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"), TextEncoder.load(spark)
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return jaccard_components(
        _read_documents(spark, data_dir),
        JaccardSettings(shingle_words=3, threshold=0.9),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")
