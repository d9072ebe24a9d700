"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

Words are runs of digits, letters a-z and non-ASCII characters, with A-Z lower-cased. Each benchmark item yields
sliding windows (n-grams) of ``window_words`` words; a shorter, non-empty item yields one window. Null and empty
texts have no words in either input. Duplicate rows get identical results, and duplicate items count once. An item
with a null id still matches, but is omitted from ``item_ids``. An empty benchmark matches nothing.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from riskloom.functions.columns import require_columns
from riskloom.llm.expressions import (
    TEXT_KEY,
    let,
    text_key,
    join_findings,
    replace_text,
)
from riskloom.llm.storage import stored, materialize_keys

MAX_BROADCAST_BYTES = 128 << 20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Characters listed individually compile to a bit set in the JVM. Ranges match several times slower.
_ESCAPED_SEPARATORS = "".join(rf"\x{ord(char):02x}" for char in _SEPARATORS)
_WORD_PATTERN = f"[^{_ESCAPED_SEPARATORS}]+"


@dataclass(frozen=True)
class BenchmarkWindows:
    """The distinct windows of a benchmark, as ``window_hash, expected, item_ids``, and their ``lengths`` in words."""

    table: DataFrame
    lengths: list[int]
    small: bool

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        window_words: int = 10,
        most_bytes: int = MAX_BROADCAST_BYTES,
    ) -> BenchmarkWindows:
        """Build the window table. It is broadcast up to ``most_bytes`` and shuffle-joined above that, with the same result."""
        if window_words < 1:
            raise ValueError("window_words must be at least 1")
        require_columns(benchmark, ["item_id", "text"], "benchmark")
        items = benchmark.select(
            col("item_id").cast("string"), _words("text").alias("words")
        )
        starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
        windows = items.filter("size(words) > 0").select(
            "item_id", "words", explode(starts).alias("start")
        )
        grouped = windows.groupBy(
            F.slice("words", col("start"), window_words).alias("expected")
        )
        table = grouped.agg(array_sort(collect_set("item_id")).alias("item_ids"))
        table = stored(
            table.withColumn("window_hash", xxhash64("expected")), "benchmark-windows"
        )

        entries = concat("expected", "item_ids")
        row_bytes = 96 + 16 * size(entries) + octet_length(array_join(entries, ""))
        estimated_bytes, lengths = table.agg(
            F.sum(row_bytes), collect_set(size("expected"))
        ).first()
        return cls(
            table,
            sorted(lengths) or [window_words],
            (estimated_bytes or 0) <= most_bytes,
        )

    def hits(self, docs: DataFrame) -> DataFrame:
        """Return the key, ``hit_words`` (0-based word positions) and sorted ``item_ids`` of each contaminated text.

        Every document window is looked up by hash, and the task emits only the matches. These are then
        verified word for word, so hash collisions cannot cause false positives.
        """
        require_columns(docs, ["doc_id", "text"], "documents")
        tokenized = docs.select(
            *text_key(), explode(array(_words("text"))).alias("words")
        )
        by_length = tokenized.withColumn("length", explode(lit(self.lengths))).filter(
            "size(words) >= length"
        )
        windows = by_length.withColumn(
            "start", explode(sequence(lit(0), size("words") - col("length")))
        )
        windows = windows.select(
            *TEXT_KEY, "start", expr("slice(words, start + 1, length) AS found")
        )
        table = broadcast(self.table) if self.small else self.table
        matches = windows.join(table, xxhash64("found") == col("window_hash"))

        # As a filter, this comparison would be pushed into the join key and evaluated at every position.
        is_exact_match = col("found") == col("expected")
        spans = collect_set(
            when(is_exact_match, struct("start", size("found").alias("length")))
        )
        positions = transform(
            spans, lambda span: sequence(span.start, span.start + span.length - 1)
        )
        item_ids = flatten(collect_set(when(is_exact_match, col("item_ids"))))
        hits = matches.groupBy(*TEXT_KEY).agg(
            array_distinct(flatten(positions)).alias("hit_words"),
            array_sort(array_distinct(item_ids)).alias("item_ids"),
        )
        return hits.filter("size(hit_words) > 0")


def measure_contamination(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words in any matched window) and ``item_ids`` for every input row."""
    n_words = array_size(array_remove(split("text", f"[{_ESCAPED_SEPARATORS}]"), ""))
    word_counts = docs.select(
        "doc_id", coalesce(n_words, lit(0)).cast("bigint").alias("n_words"), *text_key()
    )
    return word_counts.join(
        stored(windows.hits(docs), "hits"), TEXT_KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        coalesce(array_size("hit_words"), lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Drop rows that contain any benchmark window, preserving all columns."""
    contaminated_keys = materialize_keys(
        windows.hits(docs).select(*TEXT_KEY), "contaminated"
    )
    return join_findings(docs, contaminated_keys, "left_anti").select("doc.*")


def remove_contaminated_spans(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Remove matched words and their trailing separators, preserving the remaining text and all rows and columns."""

    def remove_hit_words(tokens: Column) -> Column:
        clean_indices = array_except(sequence(lit(0), size(tokens) - 1), "hit_words")
        return array_join(transform(clean_indices, lambda i: tokens[i]), "")

    leading_separators = regexp_extract("doc.text", f"^[{_ESCAPED_SEPARATORS}]*", 0)
    cleaned_text = concat(
        leading_separators,
        let(
            regexp_extract_all(
                "doc.text", lit(f"{_WORD_PATTERN}[{_ESCAPED_SEPARATORS}]*"), 0
            ),
            remove_hit_words,
        ),
    )
    joined = join_findings(docs, stored(windows.hits(docs), "hits"))
    return replace_text(joined, when(col("hit_words").isNotNull(), cleaned_text))


def _words(text_column: str) -> Column:
    normalized = translate(
        text_column,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")
