"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents are compared in tiles, grouped by size band. Within a tile, popcounts of hashed bitmaps give an upper bound
on each pair's overlap (Sandes et al. 2020), and sorted shingle arrays are intersected only for the remaining pairs.
Three optimizations keep the tiles from growing quadratically with the corpus, without losing any matches:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Tiles are built within buckets of documents that share one of their rarest shingles (prefix filtering).
3. Each document is first compared with two pivots from its buckets. This connects large near-duplicate clusters in
   linear time, and documents that are already connected are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    text_chunks,
)
from riskloom.llm.components import with_component, connected_components
from riskloom.llm.shingles import (
    Shingler,
    differing_bits,
    intersection_size,
    compute_signatures,
)
from riskloom.llm.storage import ScratchSpace, scratch_tables, stored, materialize_keys
from riskloom.operators.joins import filter_by_keys

Counts = Column | np.ndarray | int

_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and performance tuning. Only the first two settings affect the result.

    Attributes:
        shingle_words: Words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union), compared as an exact fraction.
        bitmap_bits: Signature width in bits, a multiple of 64.
        tile_size: Documents per side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bitmap_bits: int = 1024
    tile_size: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.tile_size, self.bitmap_bits) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the other settings at least 1"
            )
        if self.bitmap_bits % 64:
            raise ValueError("bitmap_bits must be a multiple of 64")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, sizes: Counts, differences: Counts) -> Column | np.ndarray | bool:
        """Return whether two sets meet the threshold, given their total size and symmetric difference size."""
        fraction = self.fraction
        return (sizes - differences) * fraction.denominator >= (
            sizes + differences
        ) * fraction.numerator


def jaccard_components(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null, empty and blank texts have no shingles and match nothing. Rows with the same ``doc_id`` count as one
    document, connected to the matches of all its texts. A null id matches nothing and has a null component.
    The threshold is inclusive. Empty input produces empty output, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        shingler = Shingler.fit(texts, settings.shingle_words)
        rows, sets = _deduplicate_sets(
            scratch,
            compute_signatures(
                texts, shingler, settings.fraction, settings.bitmap_bits
            ),
        )
        buckets = _buckets(scratch, sets)
        sets = scratch.replace(sets, sets.drop("prefix"))

        def verify_candidates(candidates: DataFrame) -> DataFrame:
            return _verified(
                scratch,
                scratch.keep(_filter_by_wide_bitmap(candidates, sets, settings)),
                texts,
                shingler,
                settings,
            )

        pivot_edges = verify_candidates(
            _find_pivot_candidates(scratch, buckets, sets, settings)
        )
        components = connected_components(
            scratch, rows.select("doc_id", "first").union(pivot_edges)
        )
        labelled_sets = scratch.keep(
            with_component(sets.drop("wide_bitmap"), "doc_id", components, "component")
        )
        tile_edges = verify_candidates(
            _find_tile_candidates(
                _build_tiles(scratch, buckets, labelled_sets, settings), settings
            )
        )
        if not tile_edges.isEmpty():
            components = connected_components(scratch, components.union(tile_edges))

        shingle_counts = rows.select("doc_id", col("size").alias("n_shingles"))
        return stored(
            with_component(shingle_counts, "doc_id", components, "component_id"),
            "jaccard-components",
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    All rows with that id are kept, as are rows with a null id or no words.
    """
    duplicate_rows = jaccard_components(docs, settings).filter("doc_id != component_id")
    duplicate_ids = materialize_keys(
        duplicate_rows.select("doc_id").distinct(), "duplicates"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_sets(
    scratch: ScratchSpace, signatures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``size`` and ``first`` (smallest id with the same set), and ``first``'s signature."""
    signatures = scratch.keep(
        signatures.withColumn("set_id", monotonically_increasing_id())
    )
    is_matchable = expr("doc_id IS NOT NULL AND size > 0")
    canonical = signatures.filter(is_matchable).groupBy("digest")
    canonical = scratch.keep(
        canonical.agg(
            F.min("doc_id").alias("first"), min_by("set_id", "doc_id").alias("set_id")
        )
    )
    matchable_rows = (
        signatures.filter(is_matchable)
        .join(canonical, "digest")
        .select("doc_id", "size", "first")
    )
    rows = scratch.keep(
        matchable_rows.union(
            signatures.filter(~is_matchable).select("doc_id", "size", lit(None))
        )
    )
    return rows, scratch.replace(
        signatures, signatures.join(canonical, "set_id", "left_semi").drop("digest")
    )


def _buckets(scratch: ScratchSpace, sets: DataFrame) -> DataFrame:
    """Build a ``bucket, set_id, rank`` inverted index of shared prefix shingles and their position in each prefix.

    Near-duplicates share most of their prefix, so buckets with identical members are deduplicated.
    """
    postings = sets.select("set_id", posexplode("prefix").alias("rank", "bucket"))
    shared_buckets = scratch.keep(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = scratch.replace(shared_buckets, postings.join(shared_buckets, "bucket"))
    membership_hashes = [
        bit_xor(xxhash64(lit(salt), "set_id")).alias(salt) for salt in ("high", "low")
    ]
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(*membership_hashes)
        .groupBy("high", "low")
        .agg(F.min("bucket").alias("bucket"))
    )
    return scratch.replace(
        members, members.join(scratch.keep(distinct_buckets.select("bucket")), "bucket")
    )


def _find_pivot_candidates(
    scratch: ScratchSpace,
    buckets: DataFrame,
    sets: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Pair each set with at most two pivots from its buckets that pass the bitmap filter.

    One pivot is the member with the lowest prefix rank, which tends to be the original in a cluster of edited
    copies. The other is sampled pseudo-randomly by hash, so it tends to belong to the bucket's largest cluster.
    """
    set_hash = xxhash64("set_id").bitwiseAND(0xFFFFFFFF)
    priorities = array(shiftleft(col("rank").cast("bigint"), 32) + set_hash, set_hash)
    member_priorities = buckets.select(
        "bucket", "set_id", posexplode(priorities).alias("kind", "priority")
    )
    pivot_aggs = [
        min_by("set_id", "priority").alias("pivot"),
        F.min("priority").alias("priority"),
    ]
    pivots = scratch.keep(member_priorities.groupBy("bucket", "kind").agg(*pivot_aggs))
    pivot_pairs = (
        buckets.join(pivots, "bucket")
        .filter("set_id != pivot")
        .groupBy("set_id", "kind", "pivot")
    )
    pivot_pairs = scratch.keep(pivot_pairs.agg(F.min("priority").alias("priority")))

    pivot_signatures = sets.selectExpr(
        "set_id AS pivot",
        "doc_id AS other",
        "size AS other_size",
        "bitmap AS other_bitmap",
    )
    xor_popcounts = zip_with(
        "bitmap", "other_bitmap", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = aggregate(
        xor_popcounts, lit(0), lambda total, count: total + count
    )
    pairs = pivot_pairs.join(sets, "set_id").join(pivot_signatures, "pivot")
    candidates = pairs.filter(
        settings.reached(col("size") + col("other_size"), hamming_distance)
    )
    return (
        candidates.groupBy("doc_id", "kind")
        .agg(min_by("other", "priority").alias("other"))
        .drop("kind")
    )


def _build_tiles(
    scratch: ScratchSpace,
    buckets: DataFrame,
    sets: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Return one row per tile that may connect components, with ``members`` flagged as tile rows, columns or both.

    A set is assigned to its own size band, and to the next if it can match there. In each band of a bucket, the
    largest component appears only as columns, to avoid comparing it with itself. Both sides are hash-partitioned.
    """
    band_width = math.log(max(1.25, 1.001 / settings.threshold))
    min_band, max_band = (
        floor(log(col("size") * factor) / band_width)
        for factor in (1, 1.0001 / settings.threshold)
    )
    banded_sets = sets.select(
        "set_id", "component", explode(sequence(min_band, max_band)).alias("band")
    )
    members = scratch.keep(buckets.join(banded_sets, "set_id").drop("rank"))
    band_stats = (
        members.groupBy("bucket", "band", "component").count().groupBy("bucket", "band")
    )
    band_stats = band_stats.agg(
        max_by("component", "count").alias("largest"),
        ceil(F.max("count") / settings.tile_size).alias("largest_splits"),
        ceil((F.sum("count") - F.max("count")) / settings.tile_size).alias("splits"),
    )
    members = members.join(
        scratch.keep(band_stats.filter("splits > 0")), ["bucket", "band"]
    )

    in_largest = col("component") == col("largest")
    set_hash = xxhash64("set_id")
    split = when(
        in_largest, col("splits") + pmod(set_hash, "largest_splits")
    ).otherwise(pmod(set_hash, "splits"))
    paired_splits = sequence(
        lit(0), col("splits") + when(in_largest, 0).otherwise(col("largest_splits")) - 1
    )
    tile_assignments = members.select(
        "bucket",
        "band",
        "set_id",
        split.alias("split"),
        explode(paired_splits).alias("partner"),
    )
    tile_assignments = tile_assignments.selectExpr(
        "set_id",
        "xxhash64(bucket, band, least(split, partner), greatest(split, partner)) AS tile",
        "split <= partner AS is_row",
        "split >= partner AS is_column",
    )
    member = struct("is_row", "is_column", "doc_id", "size", "component", "bitmap")
    return (
        tile_assignments.join(sets, "set_id")
        .groupBy("tile")
        .agg(collect_list(member).alias("members"))
    )


def _find_tile_candidates(tiles: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each tile's row-column pairs that are in different components and pass the size and bitmap filters."""

    def generate_candidates(batches: Batches) -> Batches:
        for batch in batches:
            members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
            tile_indices = offsets_to_parent_indices(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy())
            )
            doc_id, size, component = (
                members[name].to_numpy() for name in ("doc_id", "size", "component")
            )
            bitmaps = (
                members["bitmap"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(members), -1)
            )
            rows, columns = (
                np.flatnonzero(members[side]) for side in ("is_row", "is_column")
            )
            column_starts, column_stops = (
                np.searchsorted(tile_indices[columns], tile_indices[rows], side)
                for side in ("left", "right")
            )
            offsets = lengths_to_offsets(column_stops - column_starts)
            for start, stop in pairwise(
                [*find_run_starts(offsets[:-1] // _PAIR_BATCH_SIZE), len(rows)]
            ):
                row_indices = start + offsets_to_parent_indices(
                    offsets[start : stop + 1]
                )
                column_indices = (
                    column_starts[row_indices]
                    + np.arange(offsets[start], offsets[stop])
                    - offsets[row_indices]
                )
                pairs = np.stack([rows[row_indices], columns[column_indices]])
                left, right = pairs = pairs[
                    :, component[pairs[0]] != component[pairs[1]]
                ]
                hamming_distances = np.bitwise_count(
                    bitmaps[left] ^ bitmaps[right]
                ).sum(axis=1, dtype=np.int64)
                is_candidate = settings.reached(
                    size[left] + size[right],
                    np.maximum(hamming_distances, abs(size[left] - size[right])),
                )
                smaller_ids, larger_ids = np.sort(
                    doc_id[pairs[:, is_candidate]], axis=0
                )
                yield pa.record_batch({"doc_id": larger_ids, "other": smaller_ids})

    return tiles.mapInArrow(generate_candidates, "doc_id bigint, other bigint")


def _filter_by_wide_bitmap(
    candidates: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the distinct ``doc_id, other`` pairs that also pass the wide bitmap filter."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            hamming_distances = map(
                differing_bits,
                batch["wide_bitmap"].to_pylist(),
                batch["other_bitmap"].to_pylist(),
            )
            sizes = batch["size"].to_numpy() + batch["other_size"].to_numpy()
            yield batch.select(["doc_id", "other"]).filter(
                settings.reached(sizes, np.array(list(hamming_distances)))
            )

    signatures = sets.select("doc_id", "size", "wide_bitmap")
    pairs = (
        candidates.distinct()
        .join(signatures, "doc_id")
        .join(signatures.toDF("other", "other_size", "other_bitmap"), "other")
    )
    return pairs.mapInArrow(filter_batches, "doc_id bigint, other bigint")


def _verified(
    scratch: ScratchSpace,
    candidates: DataFrame,
    texts: DataFrame,
    shingler: Shingler,
    settings: JaccardSettings,
) -> DataFrame:
    """Filter materialized ``doc_id, other`` pairs by exact Jaccard similarity.

    Texts are shuffled instead of their shingle sets because they are half the size.
    """
    if candidates.isEmpty():
        return candidates

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in text_chunks([pa.record_batch({"text": column})]):
            yield from shingler.sets(chunk["text"])

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        total_size = len(left) + len(right)
        overlap = intersection_size(left, right)
        return overlap > 0 and settings.reached(total_size, total_size - 2 * overlap)

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            match_mask = list(
                map(
                    is_match,
                    iter_shingle_sets(batch["text"]),
                    iter_shingle_sets(batch["other_text"]),
                )
            )
            yield batch.select(["doc_id", "other"]).filter(match_mask)

    candidate_ids = scratch.keep(
        candidates.select(explode(array("doc_id", "other")).alias("doc_id")).distinct()
    )
    candidate_texts = scratch.replace(
        candidate_ids, filter_by_keys(texts, candidate_ids, "text")
    )
    pairs = candidates.join(candidate_texts, "doc_id").join(
        candidate_texts.toDF("other", "other_text"), "other"
    )
    return scratch.replace(
        candidate_texts, pairs.mapInArrow(verify_batches, "doc_id bigint, other bigint")
    )
