"""Test corpus builders, edge-case rows and reference implementations of steps shared by several operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from riskloom.operators.frames import create_small_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "part",
    "start",
    "doc",
    "key_id",
    "spans",
    "component_id",
    "words",
    "new",
    "ids",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``doc_id, text[, lang, source]`` rows, with up to three partitions and conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = create_small_df(
        spark, padded_rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(3)
    return docs.withColumns(
        {
            "n_chars": length("text").cast("bigint"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")),
        }
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and mixed-script text, null ids, duplicate rows and a duplicate id."""
    texts = [None, "", " \t\n", "É é 😀 日本語 x \x00 İ"]
    duplicates = [(first_id + 10, "the same row twice")] * 2 + [
        (first_id + 11, "one id"),
        (first_id + 11, "two texts"),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, "a row without an id"),
        (None, None),
    ]


def prose(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with Zipf-like word frequencies."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def reference_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
