"""Executor-side helpers for processing Arrow batches of text in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.functions.columns import require_columns

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 << 20
CACHED_WORDS = 600_000

_MAX_CACHED_WORD_LENGTH = 40
_WORD_BATCH_SIZE = 1 << 15


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with intermediate columns. Null text becomes empty."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into non-empty chunks of about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in pairwise(
            [
                *find_run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes),
                len(batch),
            ]
        ):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks, and Arrow and NumPy would otherwise retain the memory freed after tokenization.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return offsets.cumsum(out=offsets)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Return the concatenated bytes of a string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return data.slice(start, end - start)


def pack_runs_as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null texts produce no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


class WordCache:
    """Arrow-backed :func:`map_words_cached` for a whole vocabulary. Python objects would use several times the memory."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], kind: pa.DataType
    ) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        words = words.cast(pa.large_string())
        # Build the hash table on the requested words, which are the smaller side, and probe it with the cached words.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        value_indices = np.full(len(words), -1)
        value_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = words.filter(value_indices < 0)
        num_cached = len(self._words)
        value_indices[value_indices < 0] = num_cached + np.arange(len(misses))
        chunks = (
            misses.slice(start, _WORD_BATCH_SIZE)
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        computed = (
            self._compute(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        )
        values = pa.concat_arrays(
            [self._values, *(pa.array(chunk, self._values.type) for chunk in computed)]
        )

        is_cacheable = pc.less_equal(pc.utf8_length(misses), _MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, misses.filter(is_cacheable)])
        self._values = pa.concat_arrays(
            [self._values, values[num_cached:].filter(is_cacheable)]
        )
        if len(self._words) > CACHED_WORDS:
            self._words, self._values = (
                self._words[: CACHED_WORDS // 2],
                self._values[: CACHED_WORDS // 2],
            )
        return values.take(value_indices)


def map_words_cached(
    cache: dict, words: pa.Array, compute: Callable[[list[str]], Iterable]
) -> list:
    """Apply ``compute`` to distinct words, memoizing the results in a bounded cache.

    When the cache is full, its newer half is evicted, since frequent words tend to appear first.
    """
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    results = list(map(cache.get, word_list))
    miss_indices = [i for i, value in enumerate(results) if value is None]
    for i, value in zip(
        miss_indices, compute([word_list[i] for i in miss_indices]), strict=True
    ):
        results[i] = value
        if len(word_list[i]) <= _MAX_CACHED_WORD_LENGTH:
            cache[word_list[i]] = value
    if len(cache) > CACHED_WORDS:
        while len(cache) > CACHED_WORDS // 2:
            cache.popitem()
    return results
