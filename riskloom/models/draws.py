"""Seeded random sampling for the tree learner. A given seed produces the same samples as Spark ML's random forests."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import accumulate, count, islice

import numpy as np

_INT, _LONG = (1 << 32) - 1, (1 << 64) - 1


def sample_feature_subsets(
    seed: int, n_features: int, fraction: float
) -> Iterator[np.ndarray]:
    """Yield a reservoir sample of candidate split features for each successive node."""
    subset_size = math.ceil(fraction * n_features)
    for node_seed in _generate_seeds(seed):
        subset = np.arange(subset_size)
        for feature, draw in zip(
            range(subset_size, n_features), _generate_uniform(node_seed)
        ):
            if (slot := int(draw * (feature + 1))) < subset_size:
                subset[slot] = feature
        yield subset


def sample_row_indices(seed: int, partition_id: int, fraction: float) -> Iterator[int]:
    """Return an infinite iterator of ascending row indices for a Bernoulli sample of a partition."""
    if fraction >= 1:
        return count()
    draws = _generate_uniform(
        next(
            islice(
                _generate_seeds(_to_signed_int32(next(_xorshift(seed)))),
                partition_id,
                None,
            )
        )
    )
    if fraction > 0.4:
        return (row for row, draw in enumerate(draws) if draw <= fraction)
    gaps = (
        1 + int(math.log(max(draw, 5e-11)) / math.log1p(-fraction)) for draw in draws
    )
    return (row - 1 for row in accumulate(gaps))


def hash_traversal_order(keys: np.ndarray) -> np.ndarray:
    """Return the hash trie traversal order of distinct numeric keys: five hash bits per level, leaves before subtrees."""
    if len(keys) <= 4:
        return np.arange(len(keys))
    with np.errstate(over="ignore", invalid="ignore"):
        as_int32 = keys.astype(np.int32)
        as_int64 = keys.astype(np.int64)
        as_float32 = keys.astype(np.float32)
    bits = np.where(as_int64 == keys, as_int64, keys.view(np.int64))
    is_float32 = (as_float32 == keys) & (as_int64 != keys)
    hashes = np.select(
        [as_int32 == keys, is_float32],
        [as_int32, as_float32.view(np.int32)],
        bits ^ bits >> 32,
    ).astype(np.uint32)
    hashes += ~(hashes << 9)
    hashes ^= hashes >> 14
    hashes += hashes << 4
    hashes ^= hashes >> 10

    sort_key, node = np.zeros((2, len(keys)), np.int64)
    for shift in range(0, 32, 5):
        digit = hashes >> shift & 31
        slot = node * 32 + digit
        has_collision = np.bincount(slot) > 1
        sort_key = sort_key * 64 + has_collision[slot] * 32 + digit
        node = (has_collision.cumsum() * has_collision)[slot]
    return np.argsort(sort_key)


def _generate_seeds(seed: int) -> Iterator[int]:
    """Generate 64-bit seeds with a 48-bit linear congruential generator."""
    multiplier = 0x5DEECE66D
    states = accumulate(
        count(),
        lambda state, _: (state * multiplier + 11) % (1 << 48),
        initial=seed ^ multiplier,
    )
    words = (_to_signed_int32(state >> 16) for state in islice(states, 1, None))
    return ((high << 32) + low for high, low in zip(words, words))


def _generate_uniform(seed: int) -> Iterator[float]:
    states = _xorshift(seed)
    return (
        (high % (1 << 26) << 27 | low % (1 << 27)) / (1 << 53)
        for high, low in zip(states, states)
    )


def _xorshift(seed: int) -> Iterator[int]:
    low = _murmur3(seed, 0x3C074A61)
    state = _murmur3(seed, low) << 32 | low
    while True:
        state ^= state << 21 & _LONG
        state ^= state >> 35
        state ^= state << 4 & _LONG
        yield state


def _murmur3(value: int, state: int) -> int:
    for word in struct.unpack("<2I", struct.pack(">Q", value & _LONG)):
        word = word * 0xCC9E2D51 & _INT
        state ^= (word << 15 | word >> 17) * 0x1B873593 & _INT
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _INT
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B & _INT
    state = (state ^ state >> 13) * 0xC2B2AE35 & _INT
    return state ^ state >> 16


def _to_signed_int32(bits: int) -> int:
    return (bits + (1 << 31) & _INT) - (1 << 31)
