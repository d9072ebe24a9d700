"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels``
and ``benchmark``. Every stage except the last preserves its input columns. Documents with null or empty text pass
through and are packed as a single EOS token. Duplicate rows and null ids are kept unless their text is filtered
out, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskloom.llm.decontamination import BenchmarkWindows, drop_contaminated
from riskloom.llm.jaccard import JaccardSettings, drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.pii.detector import fit_detector
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.queries import toxicity_model
from riskloom.llm.storage import scratch_tables, stored
from riskloom.llm.tokenization import TextEncoder
from riskloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on 5-word shingles, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, JaccardSettings(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, BenchmarkWindows.of(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (email addresses, IP addresses, card numbers and phone numbers) with placeholders."""
    return fit_detector(generate_synthetic_examples(docs)).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with a checksum and a position in a 2,048-token window."""
    return pack_documents(docs, TextEncoder.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "packed-corpus")
