"""Sequence packing of documents into training windows using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    xxhash64,
)

from riskloom.llm.batches import (
    Batches,
    pack_runs_as_binary,
    select_id_and_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    text_chunks,
)
from riskloom.llm.storage import small_batches, stored
from riskloom.llm.tokenization import TextEncoder
from riskloom.operators.ordering import with_positions

# A piece is (length, item index, token offset within the item), and a window is (load in tokens, pieces).
Piece = tuple[int, int, int]
Window = tuple[int, list[Piece]]


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    group_size: int = 1024,
    trim: bool = True,
) -> DataFrame:
    """Tokenize all documents and assign every token to exactly one window of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in that window, contiguous from 0.

    Each document is split into full-window items plus any remainder. Items are assigned in hash order to groups
    of ``group_size``, which bounds the work per task regardless of source skew or duplicates. :func:`pack_windows`
    balances each group using only the lengths. Without ``trim``, a document that fits a window is never split.

    Every input row is packed, including duplicates and rows with a null ``doc_id``. Null and empty texts encode to
    one end token. Length ties are broken by content, so the result does not depend on partitioning.
    Empty input produces no windows. Other columns are ignored.
    """
    if min(capacity, group_size) < 1:
        raise ValueError("capacity and group_size must be at least 1")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        first_position = group["position"][0].as_py()
        item_ids = group["item_id"].to_pylist()
        assignments = [
            (item_ids[item], item_offset, length, first_position + window_idx, offset)
            for window_idx, pieces in enumerate(
                pack_windows(group["size"].to_pylist(), capacity, trim)
            )
            for (length, item, item_offset), offset in zip(
                pieces, accumulate((piece[0] for piece in pieces), initial=0)
            )
        ]
        return pa.table(
            list(np.array(assignments).T),
            names=["item_id", "skip", "length", "sequence_id", "offset"],
        )

    keys = {
        "item_id": monotonically_increasing_id(),
        "lot": xxhash64("doc_id", "start", "ids"),
    }
    with small_batches(docs.sparkSession):
        items = stored(
            _tokenize_and_split(
                select_id_and_text(docs), encoder, capacity
            ).withColumns(keys),
            "token-runs",
        )
    sizes = items.select(
        "item_id", "size", "lot", (col("size") == capacity).alias("is_full")
    )
    ranked_items = with_positions(sizes, ["is_full", "lot", "item_id"])
    groups = ranked_items.withColumn(
        "group", expr(f"position div {group_size}")
    ).groupBy("group")
    assignments = groups.applyInArrow(
        pack_group,
        "item_id bigint, skip bigint, length bigint, sequence_id bigint, offset bigint",
    )
    return items.join(assignments, "item_id").selectExpr(
        "doc_id",
        "start + skip AS start",
        "length",
        "substring(ids, 4 * skip + 1, 4 * length) AS ids",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per window with ``ids`` padded to capacity, ``n_tokens``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    windows = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return windows.select(
        "sequence_id",
        rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, trim: bool = True
) -> list[list[Piece]]:
    """Return the pieces of each window. The window count starts at its lower bound and grows until none overflows.

    With ``trim``, each attempt splits off the overflow once and rebalances it into the less loaded windows.
    This removes most of the padding at the cost of at most one split per window.
    """
    count = -(-sum(lengths) // capacity)
    while True:
        windows = balance_partitions(
            [[(length, [(length, item, 0)])] for item, length in enumerate(lengths)],
            count,
        )
        if trim:
            windows = balance_partitions(_trim_overflow(windows, capacity), count)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return [pieces for _, pieces in windows]
        count += -(-overflow // capacity)


def balance_partitions(
    partitions: Sequence[Sequence[Window]], count: int
) -> list[Window]:
    """Merge partial partitions into at most ``count`` windows of near-equal load by the largest differencing method.

    Repeatedly merges the two partitions with the largest load spread, pairing the least loaded windows of one with
    the most loaded of the other, until one remains. Each partition is a heap of only its non-empty windows.
    """

    def make_entry(
        part_id: int, max_load: int, windows: list[Window]
    ) -> tuple[int, int, int, list[Window]]:
        min_load = windows[0][0] if len(windows) == count else 0
        return min_load - max_load, part_id, max_load, windows

    heap = sorted(
        make_entry(part_id, max(part)[0], sorted(part))
        for part_id, part in enumerate(partitions)
        if part
    )
    while len(heap) > 1:
        (_, part_id, max_load, large), (_, _, other_max_load, small) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(large) < len(small):
            large, small = small, large
        small.sort(reverse=True)
        for i in range(count - len(large), len(small)):
            load, pieces = heapq.heappop(large)
            small[i] = (load + small[i][0], pieces + small[i][1])
        for window in small:
            heapq.heappush(large, window)
        heapq.heappush(
            heap,
            make_entry(part_id, max(max_load, other_max_load, max(small)[0]), large),
        )
    return heap[0][3] if heap else []


def _trim_overflow(windows: Sequence[Window], capacity: int) -> list[list[Window]]:
    """Trim the longest piece of each overflowing window. Return the windows, then each tail as its own partition."""
    trimmed_windows, tails = [], []
    for load, pieces in windows:
        (length, item, item_offset), *other_pieces = sorted(pieces, reverse=True)
        overflow = max(0, min(load - capacity, length - 1))
        trimmed_windows.append(
            (load - overflow, [(length - overflow, item, item_offset), *other_pieces])
        )
        if overflow:
            tails.append(
                [(overflow, [(overflow, item, item_offset + length - overflow)])]
            )
    return [trimmed_windows, *tails]


def _tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, capacity: int
) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            doc_tokens = np.diff(offsets)
            first_item_indices = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_indices = offsets_to_parent_indices(first_item_indices)
            start = (
                np.arange(len(doc_indices)) - first_item_indices[doc_indices]
            ) * capacity
            boundaries = np.append(offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": start,
                    "size": np.diff(boundaries),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pack_runs_as_binary(ids, boundaries),
                }
            )

    return docs.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, size bigint, doc_tokens bigint, ids binary",
    )
