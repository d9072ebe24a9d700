"""Word shingle sets and their compact signatures for set similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from riskloom.llm.batches import (
    Batches,
    TokenizedTexts,
    mixed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    text_chunks,
)

_SKETCH_CELLS = 1 << 20
_HASH_BITS = np.uint64(59)


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sorted arrays of distinct 64-bit shingles, rarest first.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``width`` words yields one shingle.
    A shingle's top five bits hold the approximate log frequency of its rarest word, from a fixed-size count sketch,
    and the rest is a hash. A numeric sort therefore gives a global rarest-first order. The sketch affects only speed.
    """

    width: int
    rarity: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, width: int) -> Shingler:
        """Build the word frequency sketch from all texts."""

        def count_words(batches: Batches) -> Batches:
            counts = np.zeros(_SKETCH_CELLS, np.int64)
            for chunk in text_chunks(batches):
                words = TokenizedTexts.of(pc.ascii_lower(chunk["text"]))
                np.add.at(counts, _cells(words.hashes()), np.bincount(words.codes))
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = texts.select("text").mapInArrow(
            count_words, "cell bigint, count bigint"
        )
        sums = partial_counts.groupBy("cell").sum("count").toArrow()
        counts = np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), _SKETCH_CELLS)
        denoised_counts = counts - counts.min() + 1
        return cls(width, np.minimum(np.log2(denoised_counts), 31).astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, which is empty if the text has no words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        vocab_hashes = words.hashes()
        lengths = np.diff(words.offsets)
        # Padding after each text stops shingles from crossing text boundaries and extends short texts to full width.
        starts = lengths_to_offsets(lengths + self.width - 1)
        positions = np.arange(len(words.codes)) + offsets_to_parent_indices(
            words.offsets
        ) * (self.width - 1)
        hashes = np.zeros(starts[-1] + self.width, np.uint64)
        log_freqs = np.full(starts[-1] + self.width, 31, np.uint8)
        hashes[positions], log_freqs[positions] = (
            vocab_hashes[words.codes],
            self.rarity[_cells(vocab_hashes)][words.codes],
        )

        combined = hashes[: -self.width].copy()
        min_log_freqs = log_freqs[: -self.width]
        for shift in range(1, self.width):
            combined = mixed(combined) + hashes[shift : shift - self.width]
            min_log_freqs = np.minimum(
                min_log_freqs, log_freqs[shift : shift - self.width]
            )
        shingles = min_log_freqs.astype(np.uint64) << _HASH_BITS | mixed(combined) >> (
            np.uint64(64) - _HASH_BITS
        )
        counts = np.maximum(lengths - self.width + 1, lengths > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts.tolist(), counts.tolist())
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def compute_signatures(
    texts: DataFrame, shingler: Shingler, threshold: Fraction, bitmap_bits: int
) -> DataFrame:
    """Return ``doc_id``, ``size``, 128-bit ``digest``, ``bitmap``, ``wide_bitmap`` and ``prefix`` per shingle set.

    Each shingle toggles one bit of a bitmap, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference. ``wide_bitmap`` has at least two bits per shingle, which keeps the bound tight
    for long texts, and XOR-folds to ``bitmap``. ``prefix`` holds enough of the rarest shingles that the prefixes of
    any two sets meeting the threshold overlap (prefix filtering).
    """

    def build_signatures(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            sets = shingler.sets(chunk["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            widths = bitmap_bits << np.ceil(
                np.log2(np.maximum(2 * sizes / bitmap_bits, 1))
            ).astype(np.int64)
            bit_indices = lengths_to_offsets(widths)[:-1].repeat(
                sizes
            ) + np.concatenate(sets).view(np.int64) % widths.repeat(sizes)
            packed_bits = np.packbits(
                np.bincount(bit_indices, minlength=widths.sum()) & 1
            ).view(np.int64)
            bitmaps = np.split(packed_bits, np.cumsum(widths[:-1]) // 64)
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            prefixes = [
                shingles[:length].view(np.int64)
                for shingles, length in zip(sets, sizes - min_overlap + 1)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": sizes,
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "bitmap": [
                        _fold_bitmap(bitmap, bitmap_bits // 64) for bitmap in bitmaps
                    ],
                    "wide_bitmap": [bitmap.tobytes() for bitmap in bitmaps],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id bigint, size bigint, digest binary, bitmap array<bigint>, wide_bitmap binary, prefix array<bigint>"
    return texts.mapInArrow(build_signatures, schema)


def differing_bits(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of two shingle sets' symmetric difference, given their wide bitmaps."""
    num_words = min(len(one), len(other)) // 8
    return int(
        np.bitwise_count(
            _fold_bitmap(np.frombuffer(one + other, np.uint64), num_words)
        ).sum()
    )


def intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return (
        int(
            np.count_nonzero(
                other.take(np.searchsorted(other, one), mode="clip") == one
            )
        )
        if len(other)
        else 0
    )


def _fold_bitmap(bitmap: np.ndarray, num_words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmap.reshape(-1, num_words))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_SKETCH_CELLS - 1)
