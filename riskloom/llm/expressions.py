"""Column helpers for the operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.columns import quoted

TEXT_KEY = ["key_id", "key_hash"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per array element."""
    return transform(array(value), body)[0]


def text_key() -> list[Column]:
    """Build a non-null key for joining findings to their text. Rows share a key only if id and text are equal."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(-1)).alias("key_id"),
        xxhash64("text").alias("key_hash"),
    ]


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings on :func:`text_key`, nesting the document columns in a ``doc`` struct to avoid name collisions.

    ``findings`` should be a materialized table, so that Spark knows its size before shuffling any text and can
    split skewed join keys.
    """
    return docs.select(
        struct(*map(quoted, docs.columns)).alias("doc"), *text_key()
    ).join(findings, TEXT_KEY, how)


def replace_text(joined: DataFrame, text: Column) -> DataFrame:
    """Unnest the documents from :func:`join_findings`, replacing ``text`` and updating ``n_chars`` if present."""
    updated_doc = col("doc").withField("text", col("new"))
    doc_schema = joined.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", length("new").cast(doc_schema["n_chars"].dataType)
        )
    output_doc = when(col("new") != col("doc.text"), updated_doc).otherwise(col("doc"))
    return (
        joined.select("doc", text.alias("new"))
        .select(output_doc.alias("doc"))
        .select("doc.*")
    )
