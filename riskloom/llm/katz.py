"""A word n-gram language model with Katz backoff (Katz 1987), with distributed fitting and scoring.

For a context ``h`` and its backoff context ``h'``::

    P(w | h) = kept(count(h, w)) / total(h)      if the n-gram was seen
             = weight(h) * P(w | h')             otherwise, with weight 1 for an unseen context

``kept`` is the Good-Turing discounted count, and the backoff ``weight`` redistributes exactly the mass freed by
discounting to the unseen words, so every distribution sums to 1. The mass freed from unigrams is assigned to the
unknown word. No n-gram is pruned.

Text is tokenized by splitting on ASCII whitespace, lower-casing A-Z and appending one end token. Words are identified
by a 64-bit hash. Each n-gram is stored as a row whose word ids are bit-packed into as few bigint keys as possible.

An n-gram, its lower-order suffixes and their contexts all share the n-gram's penultimate word. N-grams are bucketed by
that word, so one task can compute the whole backoff chain. To limit skew, n-grams that follow a frequent word are
salted across several buckets by their last word, and Spark aggregates their context sums. Each salted context also has
a home bucket, which supplies its backoff weight for words whose own bucket does not contain the context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
)

from riskloom.llm.batches import (
    Batches,
    TokenizedTexts,
    pack_runs_as_binary,
    select_id_and_text,
    concat_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    text_chunks,
)
from riskloom.llm.number_lists import NumberListCodec
from riskloom.llm.storage import ScratchSpace, scratch_tables, stored
from riskloom.operators.frames import union_all
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.location import Location
from riskloom.sources.workspace import resolve_output_folder

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1_000_000

_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
_MAX_SHARDS = 3
_TOKEN_BATCH_SIZE = 1 << 20
_BUCKET_TOKENS = 1 << 18
_BUCKETS_PER_TASK = 16
_GROUP_WORDS = 1 << 19
_HASH_MULTIPLIER = 0x61C8864680B583EB
_WORD_LISTS_SCHEMA = "tokens array<int>, hash array<bigint>, count array<int>"
_MASS_COLUMNS = ("count", "freed", "covered")
# Bit flags for the factors of a token's probability to request from a bucket: all backoff weights, and the rest.
_WEIGHTS, _REST = 1, 2
# A request's ``asker`` is a smallint that packs the document's position in its chunk, then the factor flags.
_PLACE_BITS, _FACTOR_BITS = 13, 2


@dataclass(frozen=True)
class _KeyLayout:
    """Packs word ids of width ``bits`` into the key columns ``key0, key1, ...``, earliest word first."""

    bits: int

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<i4" if self.bits < 32 else "<i8")

    def keys(self, order: int) -> list[str]:
        return list(self._groups(range(order)))

    def pack(self, ids: Sequence) -> dict:
        """Return the packed keys by column name. ``ids`` can be Spark columns or NumPy arrays."""
        groups = self._groups(ids)
        return {
            key: reduce(lambda high, low: high * (1 << self.bits) + low, group)
            for key, group in groups.items()
        }

    def narrow_types(self, order: int) -> dict[str, str]:
        """Return the Spark SQL type used to shuffle each key."""
        groups = self._groups(range(order))
        return {
            key: "int" if len(group) * self.bits < 32 else "bigint"
            for key, group in groups.items()
        }

    def narrow_lists(self, order: int) -> str:
        return ", ".join(
            f"{key} array<{sql_type}>"
            for key, sql_type in self.narrow_types(order).items()
        )

    def pack_narrow(self, ids: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
        dtypes = {
            key: np.int32 if sql_type == "int" else np.int64
            for key, sql_type in self.narrow_types(len(ids)).items()
        }
        groups = self._groups(ids).items()
        return self.pack(
            [
                column.astype(dtypes[key], copy=False)
                for key, group in groups
                for column in group
            ]
        )

    def unpack(self, rows: pa.Table | pa.RecordBatch, order: int) -> list[np.ndarray]:
        return [
            (
                rows[key].cast(pa.int64()).to_numpy()
                >> self.bits * (positions[-1] - position)
            )
            & ((1 << self.bits) - 1)
            for key, positions in self._groups(range(order)).items()
            for position in positions
        ]

    def _groups(self, items: Sequence) -> dict[str, Sequence]:
        ids_per_key = 63 // self.bits
        return {
            f"key{i // ids_per_key}": items[i : i + ids_per_key]
            for i in range(0, len(items), ids_per_key)
        }


class _OrderStats(NamedTuple):
    """Statistics for one order. ``ngram`` maps rows to their suffix n-grams; ``row`` maps each n-gram to one row."""

    ngram: np.ndarray
    row: np.ndarray
    context: np.ndarray
    count: np.ndarray
    probability: np.ndarray
    total: np.ndarray
    weight: np.ndarray
    masses_by_context: list[np.ndarray]

    def one_per_seen_context(self) -> np.ndarray:
        seen = np.flatnonzero(self.count)
        return seen[np.unique(self.context[seen], return_index=True)[1]]


@dataclass(frozen=True)
class _Estimator:
    """Executor-side computations that use the parameters of a :class:`KatzModel`."""

    packing: _KeyLayout
    order: int
    unknown_count: float
    unigram_total: int
    shards: int
    discounts: list[list[float]]
    count_steps: list[list[int]]
    buckets: int
    spreads: list[int]

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        first_ids, counts = np.array(self.count_steps)
        return counts[np.searchsorted(first_ids, ids, "right") - 1]

    def kept(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounted = counts * np.take(self.discounts[order - 1], counts, mode="clip")
        return (
            np.where(counts > 0, discounted, self.unknown_count)
            if order == 1
            else discounted
        )

    def spread(self, before: np.ndarray) -> np.ndarray:
        return np.array([*self.spreads, 1], before.dtype).take(before, mode="clip")

    def bucket(self, before: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return the bucket for the penultimate word ``before``, salted by the word ``other``."""
        return self._buckets(before, other)[0]

    def _buckets(self, before: np.ndarray, *salts: np.ndarray) -> list[np.ndarray]:
        offsets = lengths_to_offsets(np.array(self.spreads) - 1).astype(before.dtype)
        first_bucket = offsets.take(before, mode="clip") + before // self.shards
        num_salts = self.spread(before)
        return [
            _remainder(salt % num_salts + first_bucket, self.buckets) for salt in salts
        ]

    def occurrences(
        self, docs: Batches, shard: int | None = None
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield, per chunk, each token's document number and the n-gram ending at it, optionally for one shard."""
        for batch in docs:
            lengths = (
                pc.binary_length(batch["ids"]).to_numpy()
                // self.packing.id_type.itemsize
            )
            doc_numbers = batch["doc"].to_numpy()
            chunk_starts = find_run_starts(
                lengths_to_offsets(lengths)[:-1] // _TOKEN_BATCH_SIZE,
                (doc_numbers - doc_numbers[:1]) >> _PLACE_BITS,
            )
            for start, stop in pairwise([*chunk_starts, len(batch)]):
                tokens = np.frombuffer(
                    concat_bytes(batch["ids"][start:stop]), self.packing.id_type
                )
                ids = _build_ngrams(
                    tokens, lengths_to_offsets(lengths[start:stop])[:-1], self.order
                )
                in_shard = (
                    slice(None)
                    if shard is None
                    else np.flatnonzero(_remainder(ids[-2], self.shards) == shard)
                )
                if len(
                    token_docs := np.repeat(
                        doc_numbers[start:stop], lengths[start:stop]
                    )[in_shard]
                ):
                    yield token_docs, [column[in_shard] for column in ids]

    def requests(
        self, ids: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, target bucket and factor flags of each lookup request."""
        ngram_bucket, home_bucket = self._buckets(
            ids[-2], ids[-1], ids[-3 if self.order > 2 else -1]
        )
        split_idx = np.flatnonzero(home_bucket != ngram_bucket)
        factors = np.full(len(ngram_bucket) + len(split_idx), _WEIGHTS | _REST, np.int8)
        factors[split_idx], factors[len(ngram_bucket) :] = _REST, _WEIGHTS
        return (
            np.append(np.arange(len(ngram_bucket)), split_idx),
            np.append(ngram_bucket, home_bucket[split_idx]),
            factors,
        )

    def levels(self, rows: pa.Table) -> Iterator[_OrderStats]:
        """Yield statistics for orders 2 and up, given all rows of a bucket plus any key-only lookup rows.

        A backoff weight is a context's freed mass divided by the lower-order mass of its unseen words. A context
        with no discounted counts would free no mass, so it gets a pseudocount of one unseen event.
        """
        ids = self.packing.unpack(rows, self.order)
        context_order = rows["sums_of"].fill_null(0).to_numpy()
        counts = np.where(context_order == 0, rows["count"].fill_null(0).to_numpy(), 0)
        stats = discounted = None
        for order, (ngram, row, context, count) in enumerate(
            _endings(ids, counts), start=2
        ):
            if stats is None:
                lower_discounted, lower_total = (
                    self.kept(1, self.word_counts(ids[-1][row])),
                    self.unigram_total,
                )
                probability = lower_discounted / lower_total
            else:
                suffix = stats.ngram[row]
                lower_discounted, lower_total, probability = (
                    discounted[suffix],
                    stats.total[suffix],
                    stats.probability[suffix],
                )
            discounted = self.kept(order, count)
            masses = [
                np.bincount(context, mass)
                for mass in (count, count - discounted, lower_discounted * (count > 0))
            ]
            if len(sum_rows := np.flatnonzero(context_order == order)):
                for mass, name in zip(masses, _MASS_COLUMNS):
                    mass[context[ngram[sum_rows]]] = (
                        rows[name].take(sum_rows).to_numpy()
                    )
            context_count, freed, covered = masses
            pseudocount = freed == 0
            total = (context_count + pseudocount)[context]
            weight = (
                (freed + pseudocount)[context]
                / total
                / (1 - covered[context] / lower_total)
            )
            probability = np.where(count > 0, discounted / total, weight * probability)
            stats = _OrderStats(
                ngram, row, context, count, probability, total, weight, masses
            )
            yield stats


@dataclass(frozen=True, repr=False)
class KatzModel:
    """A fitted model, consisting of Parquet tables in ``folder`` and a small set of parameters.

    ``words`` maps a word's ``hash`` to its ``count`` and ``id``. ``ngrams-1`` and ``ngrams-<order>`` hold the ``count``
    of every n-gram, and ``spread-contexts`` holds the sums of contexts salted across several buckets. All other counts,
    probabilities and backoff weights are derived from these within a bucket; :meth:`table` returns them.

    Attributes:
        shards: The number of passes used to count and score the buckets, so that only one pass's shuffle files are on
            disk at a time.
        discounts: ``discounts[n - 1][c]`` is the fraction of an n-gram count ``c`` retained after discounting.
        count_steps: The first word id with each distinct count, and those counts. Ids are assigned by descending
            count, and ``N`` tokens have fewer than ``sqrt(2 * N)`` distinct counts.
        buckets: The number of buckets in each shard.
        spreads: For the lowest word ids, the number of buckets that n-grams following the word are salted across.
    """

    folder: Location
    train_tokens: int
    vocabulary_size: int
    unknown_count: float
    unigram_total: int
    order: int
    shards: int
    discounts: list[list[float]]
    count_steps: list[list[int]]
    buckets: int
    spreads: list[int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load the model that :func:`fit_katz` saved under ``path``."""
        metadata = Location(spark, path).read_receipt()
        if metadata is None:
            raise FileNotFoundError(f"{path} holds no finished language model")
        if "buckets" not in metadata:
            raise ValueError(
                f"{path} holds a language model in an older format; fit it again"
            )
        return cls(Location(spark, path), **metadata)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` per input row, including duplicates and null ids.

        ``score`` is the log10 probability of the whole text and is always finite. ``base_score`` is the same under an
        add-one smoothed unigram baseline. Null and empty texts count as one end token. Other columns are ignored.
        """
        with scratch_tables(docs.sparkSession, "zstd") as scratch:
            return self._score(
                scratch,
                self._encode(
                    scratch,
                    scratch.keep(_tokenize_into_blocks(docs, block_bytes, packed=True)),
                ),
            )

    def table(self, order: int, kind: str = "ngrams") -> DataFrame:
        """Return an order's ``ngrams`` with ``count, probability``, or its ``contexts`` with ``total, weight``."""
        if not {"ngrams": 1, "contexts": 2}.get(kind, math.inf) <= order <= self.order:
            raise ValueError(f"the model has no {kind} of order {order}")
        if order == 1:
            return self._shard("ngrams-1", 0).read_table()
        estimator = self._estimator
        key_layout = self._packing
        contents_codec = NumberListCodec(self._listed_contents)

        def compute_bucket_stats(bucket: pa.Table) -> pa.Table:
            rows = _flatten_bucket_contents(contents_codec.unpack(bucket))
            stats = list(estimator.levels(rows))[order - 2]
            ids = key_layout.unpack(rows.take(stats.row), estimator.order)[-order:]
            if kind == "ngrams":
                values = {"count": stats.count, "probability": stats.probability}
                return pa.table(key_layout.pack(ids) | values).filter(stats.count > 0)
            values = {"total": stats.total.astype(np.int64), "weight": stats.weight}
            return pa.table(key_layout.pack(ids[:-1]) | values).take(
                stats.one_per_seen_context()
            )

        if kind == "ngrams":
            schema = f"{_to_ddl(key_layout.keys(order), 'bigint')}, count bigint, probability double"
        else:
            schema = f"{_to_ddl(key_layout.keys(order - 1), 'bigint')}, total bigint, weight double"
        shards = [
            self._grouped(self._contents(shard), "bucket")
            for shard in range(self.shards)
        ]
        stats_df = union_all(
            [buckets.applyInArrow(compute_bucket_stats, schema) for buckets in shards]
        )
        return (
            stats_df
            if kind == "ngrams"
            else stats_df.dropDuplicates(key_layout.keys(order - 1))
        )

    @property
    def _packing(self) -> _KeyLayout:
        return _KeyLayout((_FIRST_WORD + self.vocabulary_size).bit_length())

    @property
    def _keys(self) -> list[str]:
        return self._packing.keys(self.order)

    @property
    def _estimator(self) -> _Estimator:
        params = (
            self.unknown_count,
            self.unigram_total,
            self.shards,
            self.discounts,
            self.count_steps,
        )
        return _Estimator(
            self._packing, self.order, *params, self.buckets, self.spreads
        )

    @property
    def _listed_contents(self) -> str:
        mass_schema = "count array<bigint>, freed array<double>, covered array<double>"
        return f"{self._packing.narrow_lists(self.order)}, {mass_schema}"

    def _shard(self, table: str, shard: int) -> Location:
        return self.folder / table / f"shard={shard}"

    def _tasks(self, buckets: int) -> int:
        return _choose_num_tasks(self.folder.spark, buckets)

    def _grouped(
        self, rows: DataFrame, *group_cols: str, buckets: int | None = None
    ) -> GroupedData:
        return rows.repartition(
            self._tasks(buckets or self.buckets), *group_cols
        ).groupBy(*group_cols)

    def _counts(self, shard: int, only_spread: bool = False) -> DataFrame:
        """Read a shard's n-gram counts as lists by bucket, optionally only those following a salted word."""
        key_layout = self._packing
        order = self.order
        num_salted_words = len(self.spreads)

        def is_salted(rows: pa.RecordBatch) -> np.ndarray:
            return key_layout.unpack(rows, order)[-2] < num_salted_words

        table = self._shard(f"ngrams-{order}", shard)
        list_schema = f"{key_layout.narrow_lists(order)}, count array<bigint>"
        counts = _read_as_lists(
            table, ["bucket"], list_schema, is_salted if only_spread else None
        )
        return counts.withColumn("sums_of", lit(0))

    def _contents(self, shard: int) -> DataFrame:
        """Read a shard's n-grams and salted context sums (with their order in ``sums_of``) as lists by bucket."""
        context_sums = _read_as_lists(
            self._shard("spread-contexts", shard),
            ["bucket", "sums_of"],
            self._listed_contents,
        )
        return union_all([self._counts(shard), context_sums])

    def _encode(self, scratch: ScratchSpace, blocks: DataFrame) -> DataFrame:
        """Replace the stored blocks with one numbered row per document, holding its word ids and unigram statistics."""
        estimator = self._estimator
        add_one_total = self.train_tokens + self.vocabulary_size + 1
        request_codec = NumberListCodec("hash array<bigint>, code array<int>")
        block_codec = NumberListCodec(_WORD_LISTS_SCHEMA)
        response_codec = NumberListCodec(
            f"wanted_by bigint, code array<int>, id array<{self._packing.narrow_types(1)['key0']}>"
        )

        def look_up_word_ids(requests: pa.Table, vocab: pa.Table) -> pa.Table:
            requests = _flatten_lists(
                request_codec.unpack(requests.select(["part", "hash", "code"]))
            )
            ids = (
                vocab["id"]
                .combine_chunks()
                .take(pc.index_in(requests["hash"], vocab["hash"]))
            )
            rows = {
                "wanted_by": requests["part"],
                "code": requests["code"],
                "id": ids.fill_null(_UNKNOWN),
            }
            rows = pa.record_batch(
                {name: column.to_numpy() for name, column in rows.items()}
            )
            return pa.table(
                response_codec.pack(_group_runs_into_lists(rows, ["wanted_by"]))
            )

        def encode_block(block: pa.Table, id_mapping: pa.Table) -> pa.Table:
            block = block_codec.unpack(block)
            id_mapping = _flatten_lists(
                response_codec.unpack(id_mapping.select(["code", "id"]))
            )
            lengths = pc.list_value_length(block["tokens"]).cast(pa.int64())
            offsets = lengths_to_offsets(lengths.to_numpy())
            tokens = pc.list_flatten(block["tokens"]).to_numpy()
            ids = np.full(tokens.max() + 1, _UNKNOWN, estimator.packing.id_type)
            ids[id_mapping["code"].to_numpy()] = id_mapping["id"].to_numpy()
            counts = estimator.word_counts(ids)
            word_stats = {
                "n_known": np.minimum(counts, 1),
                "base_score": np.log10((counts + 1) / add_one_total),
                "score": np.log10(estimator.kept(1, counts) / estimator.unigram_total),
            }
            return pa.table(
                {"part": block["part"], "doc_id": block["doc_id"], "n_tokens": lengths}
                | {
                    name: np.add.reduceat(values[tokens], offsets[:-1])
                    for name, values in word_stats.items()
                }
                | {"ids": pack_runs_as_binary(ids[tokens], offsets)}
            )

        requests, num_groups = _group_words_by_hash(
            blocks, "code", self.vocabulary_size
        )
        vocab = (
            (self.folder / "words")
            .read_table()
            .select(pmod("hash", lit(num_groups)).alias("group"), "hash", "id")
        )
        requests, vocab = (
            self._grouped(side, "group", buckets=num_groups)
            for side in (requests, vocab)
        )
        id_mapping = scratch.keep(
            requests.cogroup(vocab).applyInArrow(
                look_up_word_ids, response_codec.packed
            )
        )
        cogrouped = (
            blocks.select("part", "doc_id", "tokens")
            .groupBy("part")
            .cogroup(id_mapping.groupBy("wanted_by"))
        )
        schema = "part bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        docs = cogrouped.applyInArrow(encode_block, f"{schema}, ids binary")
        docs = scratch.replace(
            blocks, docs.withColumn("doc", monotonically_increasing_id())
        )
        scratch.discard(id_mapping)
        return docs

    def _score(self, scratch: ScratchSpace, docs: DataFrame) -> DataFrame:
        if self.order > 1:
            replica_counts = scratch.keep(self._copies(docs))
            shard_scores = union_all(
                [
                    scratch.keep(self._shard_scores(docs, replica_counts, shard))
                    for shard in range(self.shards)
                ]
            )
            docs = docs.drop("score").join(
                shard_scores.groupBy("doc").agg(F.sum("score").alias("score")), "doc"
            )
        return stored(
            docs.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
            "katz-scores",
        )

    def _copies(self, docs: DataFrame) -> DataFrame:
        """Compute the number of replicas (``copies``) each bucket needs to balance the documents' lookup requests."""
        estimator = self._estimator

        def count_requests(batches: Batches) -> Batches:
            for _, ids in estimator.occurrences(batches):
                ngram_idx, buckets, _ = estimator.requests(ids)
                counts = np.bincount(
                    buckets * estimator.shards
                    + _remainder(ids[-2], estimator.shards)[ngram_idx]
                )
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    [*divmod(nonzero, estimator.shards), counts[nonzero]],
                    ["bucket", "shard", "tokens"],
                )

        request_counts = docs.select("doc", "ids").mapInArrow(
            count_requests, "bucket bigint, shard bigint, tokens bigint"
        )
        return request_counts.groupBy("shard", "bucket").agg(
            ceil(F.sum("tokens") / (3 * _BUCKET_TOKENS)).alias("copies")
        )

    def _shard_scores(
        self, docs: DataFrame, replica_counts: DataFrame, shard: int
    ) -> DataFrame:
        """Return ``doc, score``, where ``score`` is the log10 probability of the document's tokens in this shard."""
        estimator = self._estimator
        keys = self._keys
        contents_codec = NumberListCodec(self._listed_contents)
        key_schema = self._packing.narrow_lists(self.order)
        request_codec = NumberListCodec(
            f"bucket bigint, chunk bigint, asker array<smallint>, {key_schema}"
        )
        response_codec = NumberListCodec(
            "chunk bigint, place array<smallint>, score array<double>"
        )

        def build_requests(batches: Batches) -> Batches:
            for token_docs, ids in estimator.occurrences(batches, shard):
                ngram_idx, buckets, factors = estimator.requests(ids)
                sort_idx = pc.sort_indices(buckets).to_numpy()
                chunk = token_docs.min()
                rows, ngram_idx = {
                    "bucket": buckets[sort_idx],
                    "chunk": np.full(len(ngram_idx), chunk),
                }, ngram_idx[sort_idx]
                rows["asker"] = (token_docs - chunk).astype(np.int16)[
                    ngram_idx
                ] << _FACTOR_BITS | factors[sort_idx]
                # Backoff weights do not depend on the last word, so mask it to deduplicate more weight-only requests.
                last_word = np.where(
                    sort_idx < len(token_docs), ids[-1][ngram_idx], _UNKNOWN
                )
                rows |= estimator.packing.pack_narrow(
                    [*(column[ngram_idx] for column in ids[:-1]), last_word]
                )
                yield request_codec.pack(
                    _group_runs_into_lists(pa.record_batch(rows), ["bucket", "chunk"])
                )

        def score_requests(requests: pa.Table, contents: pa.Table) -> pa.Table:
            requests, contents = (
                side.drop_columns(["bucket", "copy"]) for side in (requests, contents)
            )
            requests, contents = _flatten_lists(
                request_codec.unpack(requests)
            ), _flatten_bucket_contents(contents_codec.unpack(contents))
            tags = requests["asker"].to_numpy()
            chunks = requests["chunk"].to_numpy()
            positions = tags >> _FACTOR_BITS
            factors = tags & (_WEIGHTS | _REST)
            *lower_orders, top_order = estimator.levels(
                pa.concat_tables(
                    [contents, requests.select(keys)], promote_options="default"
                )
            )
            log_weights = np.log10(
                math.prod(
                    stats.weight[stats.ngram[top_order.row]] for stats in lower_orders
                )
                * top_order.weight
            )
            log_probs = np.log10(top_order.probability)
            score_lookup = np.empty((len(log_weights), 1 << _FACTOR_BITS))
            for flags, score in (
                (_WEIGHTS, log_weights),
                (_REST, log_probs - log_weights),
                (_WEIGHTS | _REST, log_probs),
            ):
                score_lookup[:, flags] = score
            scores = score_lookup.take(
                top_order.ngram[len(contents) :] << _FACTOR_BITS | factors
            )
            starts = find_run_starts(chunks, positions)
            rows = {
                "chunk": chunks[starts],
                "place": positions[starts],
                "score": np.add.reduceat(scores, starts),
            }
            return pa.table(
                response_codec.pack(
                    _group_runs_into_lists(pa.record_batch(rows), ["chunk"])
                )
            )

        def merge_responses(batches: Batches) -> Batches:
            return _merge_partial_scores(map(response_codec.unpack, batches))

        replica_counts = replica_counts.where(col("shard") == shard).drop("shard")
        num_groups = replica_counts.agg(F.sum("copies")).first()[0] or 1
        replica_counts = broadcast(replica_counts)
        request_side = (
            docs.select("doc", "ids")
            .mapInArrow(build_requests, request_codec.packed)
            .join(replica_counts, "bucket")
        )
        model_side = self._contents(shard).join(replica_counts, "bucket")
        request_side, model_side = [
            self._grouped(
                df.withColumn("copy", expr(replica_expr)).drop("copies"),
                "bucket",
                "copy",
                buckets=num_groups,
            )
            for df, replica_expr in (
                (request_side, "pmod(xxhash64(chunk), copies)"),
                (model_side, "explode(sequence(0, copies - 1))"),
            )
        ]
        partial_scores = (
            request_side.cogroup(model_side)
            .applyInArrow(score_requests, response_codec.packed)
            .mapInArrow(merge_responses, response_codec.schema)
        )
        return self._grouped(partial_scores, "chunk", buckets=num_groups).applyInArrow(
            _aggregate_chunk_scores, "doc bigint, score double"
        )


def fit_katz(
    docs: DataFrame,
    order: int = 3,
    discount_up_to: int = 5,
    path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> KatzModel:
    """Fit a model on all n-grams of all documents and save it under ``path``, which must not already contain one.

    Counts above ``discount_up_to`` are not discounted. Each task tokenizes ``block_bytes`` of text at a time, and the
    highest-order n-grams take one pass per ``shard_tokens`` tokens, up to three; neither setting changes the model.
    Duplicate rows are all counted, and null text is treated as empty. Empty input gives a model with only the unknown
    word.
    """
    folder = _prepare_model_folder(docs.sparkSession, path, order)
    with scratch_tables(docs.sparkSession, "zstd") as scratch:
        blocks = scratch.keep(_tokenize_into_blocks(docs, block_bytes, packed=True))
        return _fit(scratch, blocks, folder, order, discount_up_to, shard_tokens)[0]


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    discount_up_to: int = 5,
    path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """Fit as :func:`fit_katz` does on rows where ``held_out`` is not true; return the model and scores for all rows.

    Tokenization and vocabulary lookup run once per text, whereas fitting and scoring separately would run both twice.
    """
    folder = _prepare_model_folder(docs.sparkSession, path, order)
    held_out = held_out.eqNullSafe(True)
    with scratch_tables(docs.sparkSession, "zstd") as scratch:
        held_out_blocks = _tokenize_into_blocks(
            docs.where(held_out), block_bytes, packed=True
        ).withColumn("part", -1 - col("part"))
        blocks = scratch.keep(
            union_all(
                [
                    _tokenize_into_blocks(
                        docs.where(~held_out), block_bytes, packed=True
                    ),
                    held_out_blocks,
                ]
            )
        )
        model, encoded = _fit(
            scratch, blocks, folder, order, discount_up_to, shard_tokens
        )
        return model, model._score(scratch, encoded)


def _prepare_model_folder(
    spark: SparkSession, path: str | None, order: int
) -> Location:
    if order < 1:
        raise ValueError("order must be at least 1")
    folder = resolve_output_folder(spark, path, "katz-model")
    if folder.read_receipt() is not None:
        raise FileExistsError(f"{folder.path} already holds a language model")
    return folder


def _fit(
    scratch: ScratchSpace,
    blocks: DataFrame,
    folder: Location,
    order: int,
    discount_up_to: int,
    shard_tokens: int,
) -> tuple[KatzModel, DataFrame]:
    """Fit on the stored blocks with ``part >= 0``; return the model and all documents encoded with its word ids."""
    word_counts = scratch.keep(_count_words(blocks.where("part >= 0")))
    # Frequent words get small ids, which compress well.
    ranked = with_running_totals(
        word_counts.withColumn("rarity", -col("count")),
        ["rarity", "hash"],
        {"rank": lit(1)},
    )
    word_id = (col("rank") - 1 + _FIRST_WORD).cast("bigint").alias("id")
    vocab = (folder / "words").write_table(ranked.select("hash", "count", word_id))
    scratch.discard(word_counts)

    count_steps = sorted(
        vocab.groupBy("count").agg(F.min("id"), F.count("*")).collect(), reverse=True
    )
    num_tokens = sum(count * size for count, _, size in count_steps)
    histogram = _counts_of_counts(vocab, discount_up_to + 2)
    discounts = good_turing_discounts(histogram[:-1])
    freed_mass = sum(
        count * (1 - ratio) * histogram[count] for count, ratio in enumerate(discounts)
    )
    num_shards = (
        1
        if order == 1
        else min(_MAX_SHARDS, max(1, math.ceil(num_tokens / shard_tokens)))
    )
    frequent_counts = [
        count
        for count, _, size in count_steps
        if count > _BUCKET_TOKENS
        for _ in range(size)
    ]
    num_train_docs = blocks.where("part >= 0").count()
    params = {
        "train_tokens": num_tokens,
        "vocabulary_size": sum(histogram),
        "unknown_count": freed_mass or 1.0,
        "unigram_total": num_tokens + (freed_mass == 0),
        "order": order,
        "shards": num_shards,
        "discounts": [discounts],
        "count_steps": [
            [_UNKNOWN, *(first_id for _, first_id, _ in count_steps)],
            [0, *(count for count, _, _ in count_steps)],
        ],
        "buckets": num_tokens // num_shards // _BUCKET_TOKENS + 1,
        "spreads": [
            count // _BUCKET_TOKENS + 1
            for count in [0, num_train_docs, *frequent_counts]
        ],
    }
    model = KatzModel(folder, **params)
    probability = (_discounted_count(discounts) / model.unigram_total).alias(
        "probability"
    )
    model._shard("ngrams-1", 0).write_table(
        vocab.select(col("id").alias("key0"), "count", probability)
    )
    docs = model._encode(scratch, blocks)
    if order > 1:
        counts = union_all(
            [
                _write_counts(model, docs.where("part >= 0"), shard)
                for shard in range(num_shards)
            ]
        )
        low_counts = range(1, discount_up_to + 2)
        histogram_exprs = [
            array(*[count_if(col(name) == count) for count in low_counts])
            for name in _count_columns(order)
        ]
        model.discounts.extend(
            good_turing_discounts([0, *frequencies])
            for frequencies in counts.agg(*histogram_exprs).first()
        )
        for shard in range(num_shards):
            _write_salted_contexts(model, shard)
    folder.write_receipt(params)
    return model, docs


def _count_words(blocks: DataFrame) -> DataFrame:
    """Return ``hash, count`` for every word in the stored blocks."""
    (words, num_groups), codec = _group_words_by_hash(blocks, "count"), NumberListCodec(
        _WORD_LISTS_SCHEMA
    )

    def sum_counts(group: pa.Table) -> pa.Table:
        rows = _flatten_lists(codec.unpack(group.select(["hash", "count"])))
        sums = rows.group_by("hash", use_threads=False).aggregate([("count", "sum")])
        return pa.table({"hash": sums["hash"], "count": sums["count_sum"]})

    grouped = words.repartition(
        _choose_num_tasks(blocks.sparkSession, num_groups), "group"
    ).groupBy("group")
    return grouped.applyInArrow(sum_counts, "hash bigint, count bigint")


def _group_words_by_hash(
    blocks: DataFrame, value: str, num_extra_words: int = 0
) -> tuple[DataFrame, int]:
    """Hash-partition the stored blocks' words into lists by ``group`` and ``part``, with their ``count`` or ``code``.

    Also returns the number of groups, chosen to keep them small even when joined with ``num_extra_words`` more words.
    """
    num_groups = (
        (blocks.agg(F.sum("words")).first()[0] or 0) + num_extra_words
    ) // _GROUP_WORDS + 1
    block_codec = NumberListCodec(_WORD_LISTS_SCHEMA)
    group_codec = NumberListCodec(
        f"group bigint, part bigint, hash array<bigint>, {value} array<int>"
    )

    def partition_words(batches: Batches) -> Batches:
        for batch in batches:
            rows = _flatten_lists(
                block_codec.unpack(batch.drop_columns(["first_code", "words"]))
            )
            rows = {name: rows[name].to_numpy() for name in rows.column_names}
            if value == "code":
                first_codes = batch["first_code"].to_numpy()
                sizes = batch["words"].to_numpy()
                rows["code"] = np.repeat(
                    first_codes - lengths_to_offsets(sizes)[:-1], sizes
                ) + np.arange(sizes.sum())
            rows["group"] = rows["hash"] % num_groups
            yield group_codec.pack(
                _group_runs_into_lists(
                    pa.record_batch(rows).sort_by("group"), ["group", "part"]
                )
            )

    words = blocks.select("part", "first_code", "words", "hash", *({value} - {"code"}))
    return words.mapInArrow(partition_words, group_codec.packed), num_groups


def _choose_num_tasks(spark: SparkSession, groups: int) -> int:
    return max(
        min(2 * spark.sparkContext.defaultParallelism, groups // 2 + 1),
        groups // _BUCKETS_PER_TASK,
    )


def _write_counts(model: KatzModel, docs: DataFrame, shard: int) -> DataFrame:
    """Write a shard's highest-order n-gram counts. One row per ``n``-word suffix holds that suffix's ``count<n>``."""
    estimator = model._estimator
    keys = model._keys
    count_cols = _count_columns(model.order)
    codec = NumberListCodec(
        f"bucket bigint, {model._packing.narrow_lists(model.order)}, count array<int>"
    )

    def count_chunks(batches: Batches) -> Batches:
        for token_docs, ids in estimator.occurrences(batches, shard):
            rows = {
                "bucket": estimator.bucket(*ids[-2:])
            } | estimator.packing.pack_narrow(ids)
            chunk_counts = _sum_ngram_counts(
                [pa.table(rows | {"count": np.ones_like(token_docs)})]
            )
            for batch in chunk_counts.combine_chunks().sort_by("bucket").to_batches():
                yield codec.pack(_group_runs_into_lists(batch, ["bucket"]))

    def count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            partial_counts.append(_flatten_lists(codec.unpack(batch)))
            if sum(map(len, partial_counts[1:])) > max(
                len(partial_counts[0]), _TOKEN_BATCH_SIZE
            ):
                partial_counts = [_sum_ngram_counts(partial_counts)]
        rows = _sum_ngram_counts(partial_counts)
        rows = rows.take(np.argsort(rows["key0"].to_numpy()))
        suffixes = _endings(
            estimator.packing.unpack(rows, estimator.order)[1:],
            rows["count"].to_numpy(),
        )
        for name, (_, row, _, count) in zip(count_cols, suffixes):
            suffix_counts = np.zeros(len(rows), np.int64)
            suffix_counts[row] = count
            rows = rows.append_column(name, pa.array(suffix_counts))
        int64_columns = {
            name: rows[name].cast(pa.int64()) for name in ["bucket", *keys, *count_cols]
        }
        yield from pa.table(int64_columns).to_batches(1 << 16)

    buckets = model._grouped(
        docs.select("doc", "ids").mapInArrow(count_chunks, codec.packed), "bucket"
    )
    counts = buckets.applyInArrow(
        count_bucket, _to_ddl(["bucket", *keys, *count_cols], "bigint")
    )
    return _write_sorted(counts, model._shard(f"ngrams-{model.order}", shard))


def _write_salted_contexts(model: KatzModel, shard: int) -> None:
    """Write the global sums of each context ending in a salted word, for its home bucket and all buckets containing it.

    A context is keyed as an n-gram padded with the unknown word. For a single-word context, all of that word's buckets
    are home buckets.
    """
    estimator = model._estimator
    keys = model._keys
    contents_codec = NumberListCodec(model._listed_contents)

    def compute_partial_sums(bucket: pa.Table) -> pa.Table:
        rows = _flatten_lists(contents_codec.unpack(bucket))
        parts = []
        ids = estimator.packing.unpack(rows, estimator.order)
        for order, stats in enumerate(estimator.levels(rows), start=2):
            ngrams = stats.one_per_seen_context()
            row_idx = stats.row[ngrams]
            context = [
                column[row_idx] * (-order <= position < -1)
                for position, column in enumerate(ids, start=-len(ids))
            ]
            part = {
                "bucket": rows["bucket"].take(row_idx),
                "home": estimator.bucket(context[-2], context[-3] if order > 2 else 0),
                "homes": (
                    np.ones_like(row_idx)
                    if order > 2
                    else estimator.spread(context[-2])
                ),
                "sums_of": np.full(len(row_idx), order),
            }
            masses = {
                name: mass[stats.context[ngrams]]
                for name, mass in zip(_MASS_COLUMNS, stats.masses_by_context)
            }
            parts.append(pa.table(part | estimator.packing.pack(context) | masses))
        return pa.concat_tables(parts)

    def merge_partial_sums(parts: pa.Table) -> pa.Table:
        context = _factorize_rows(
            parts["sums_of"].to_numpy(),
            *estimator.packing.unpack(parts, estimator.order)[:-1],
        )
        row, count = _sum_by_group(context, parts["count"].to_numpy())
        home_contexts = offsets_to_parent_indices(
            offsets := lengths_to_offsets(parts["homes"].to_numpy()[row])
        )
        home_buckets = (
            parts["home"][0].as_py()
            + np.arange(len(home_contexts))
            - offsets[home_contexts]
        ) % estimator.buckets
        pairs = np.sort(
            np.append(parts["bucket"].to_numpy(), home_buckets) * len(row)
            + np.append(context, home_contexts)
        )
        buckets, context_idx = divmod(pairs[find_run_starts(pairs)], len(row))
        rows = {"bucket": buckets} | {
            name: parts[name].take(row[context_idx]) for name in ["sums_of", *keys]
        }
        sums = [
            count,
            *(
                np.bincount(context, parts[name].to_numpy())
                for name in _MASS_COLUMNS[1:]
            ),
        ]
        return pa.table(
            rows | {name: mass[context_idx] for name, mass in zip(_MASS_COLUMNS, sums)}
        )

    context_cols = ["home", "homes", "sums_of", *keys]
    buckets = model._grouped(model._counts(shard, only_spread=True), "bucket")
    partial_sums = buckets.applyInArrow(
        compute_partial_sums,
        f"{_to_ddl(['bucket', *context_cols], 'bigint')}, {_to_ddl(_MASS_COLUMNS, 'double')}",
    )
    schema = f"{_to_ddl(['bucket', 'sums_of', *keys, 'count'], 'bigint')}, {_to_ddl(_MASS_COLUMNS[1:], 'double')}"
    context_sums = model._grouped(partial_sums, "home").applyInArrow(
        merge_partial_sums, schema
    )
    _write_sorted(
        context_sums.sortWithinPartitions("bucket", "sums_of", *keys),
        model._shard("spread-contexts", shard),
    )


def _write_sorted(rows: DataFrame, location: Location) -> DataFrame:
    """Write rows as Parquet v2, which delta-encodes the sorted keys, and read them back."""
    options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
    }
    # Skip statistics because the files are always read in full.
    options |= {
        "parquet.column.statistics.enabled": "false",
        "parquet.size.statistics.enabled": "false",
    }
    rows.write.options(**options).parquet(location.path, mode="overwrite")
    return location.read_table(rows.schema)


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the fraction retained of each count, starting at 0. The last entry, 1, applies to all larger counts.

    ``counts_of_counts[c]`` is the number of n-grams seen ``c`` times, up to one more than the largest discounted count.
    If sparse or heavily duplicated data puts Katz's formula outside (0, 1], that count is not discounted.
    """
    n = counts_of_counts
    max_count = len(counts_of_counts) - 1
    discounts = [1.0] * (max_count + 1)
    correction = max_count * n[max_count] / n[1] if n[1] else 1
    for count in range(1, max_count):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discounts[count] = ratio if 0 < ratio <= 1 else 1.0
    return discounts


def _discounted_count(discounts: Sequence[float]) -> Column:
    return (
        col("count")
        * lit(list(discounts))[least("count", lit(len(discounts) - 1)).cast("int")]
    )


def _remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` by floor division, which is several times faster in NumPy for a constant divisor."""
    return values // divisor * -divisor + values


def _build_ngrams(
    tokens: np.ndarray, starts: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as columns. Each document is left-padded with start tokens."""
    columns = [tokens]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][starts] = _START
    return columns


def _endings(
    ids: list[np.ndarray], counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For suffix lengths 2, 3, ..., yield each row's n-gram and each n-gram's representative row, context and count."""
    if len(ids) > 1:
        context = _factorize_rows(*ids[:-1])
        ngram = _factorize_rows(context, ids[-1])
        row, count = _sum_by_group(ngram, counts)
        for suffix, suffix_row, *rest in _endings(
            [column[row] for column in ids[1:]], count
        ):
            yield suffix[ngram], row[suffix_row], *rest
        yield ngram, row, context[row], count


def _factorize_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Assign a 0-based code to each distinct row of the given columns, in order of first occurrence."""
    key = first.astype(np.int64, copy=False)
    for column in others:
        radix = int(column.max()) + 1
        key = (
            key if (int(key.max()) + 1) * radix < 1 << 63 else _factorize_rows(key)
        ) * radix + column
    # Mix the packed keys to avoid collisions in pandas' hash. A hash table sized for every row causes CPU cache misses.
    return pd.factorize(key * _HASH_MULTIPLIER, size_hint=len(key) // 3 + 1)[0]


def _sum_by_group(
    groups: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index and the total count for each group id."""
    total = np.bincount(groups, counts).astype(np.int64)
    row = np.empty_like(total)
    row[groups] = np.arange(len(groups))
    return row, total


def _count_columns(order: int) -> list[str]:
    return [*(f"count{length}" for length in range(2, order)), "count"]


def _to_ddl(names: Sequence[str], kind: str) -> str:
    return ", ".join(f"{name} {kind}" for name in names)


def _sum_ngram_counts(parts: list[pa.Table]) -> pa.Table:
    """Aggregate to one row per n-gram, summing ``count``."""
    rows = pa.concat_tables(parts).combine_chunks()
    first_key, *other_keys = [
        key.to_numpy() for key in rows.drop_columns(["bucket", "count"]).columns
    ]
    ngram = _factorize_rows(first_key)
    for key in other_keys:
        ngram = _factorize_rows(
            ngram, key if key.dtype == np.int32 else _factorize_rows(key)
        )
    row, count = _sum_by_group(ngram, rows["count"].to_numpy())
    return rows.drop_columns("count").take(row).append_column("count", pa.array(count))


def _group_runs_into_lists(
    rows: pa.RecordBatch, group_cols: list[str]
) -> pa.RecordBatch:
    """Collapse each run of equal ``group_cols`` values into one row of lists, which is far cheaper to shuffle."""
    starts = find_run_starts(*[rows[name].to_numpy() for name in group_cols])
    offsets = np.append(starts, len(rows))
    value_cols = rows.drop_columns(group_cols).column_names
    lists = {name: pa.ListArray.from_arrays(offsets, rows[name]) for name in value_cols}
    return pa.record_batch(
        {name: rows[name].take(starts) for name in group_cols} | lists
    )


def _read_as_lists(
    table: Location,
    group_cols: list[str],
    list_schema: str,
    predicate: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> DataFrame:
    """Read the rows matching ``predicate``, grouped by :func:`_group_runs_into_lists` and packed per ``list_schema``.

    Tasks read whole files, each holding a few buckets, because Spark would otherwise convert them to Arrow row by row.
    """
    codec = NumberListCodec(f"{_to_ddl(group_cols, 'bigint')}, {list_schema}")

    def read_files(batches: Batches) -> Batches:
        for content in (content for batch in batches for content in batch["content"]):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            for rows in file.iter_batches(columns=codec.names, use_threads=False):
                if len(rows := rows.filter(predicate(rows)) if predicate else rows):
                    yield codec.pack(_group_runs_into_lists(rows, group_cols))

    return (
        table.spark.read.format("binaryFile")
        .load(table.path)
        .select("content")
        .mapInArrow(read_files, codec.packed)
    )


def _flatten_lists(lists: pa.Table) -> pa.Table:
    """Explode list columns into rows; the inverse of :func:`_group_runs_into_lists`."""
    lengths = pc.list_value_length(
        next(column for column in lists.columns if pa.types.is_list(column.type))
    ).to_numpy()
    return pa.table(
        {
            name: (
                pc.list_flatten(column)
                if pa.types.is_list(column.type)
                else np.repeat(column.to_numpy(), lengths)
            )
            for name, column in zip(lists.column_names, lists.columns)
        }
    )


def _flatten_bucket_contents(lists: pa.Table) -> pa.Table:
    """Apply :func:`_flatten_lists` to a bucket's n-grams and to its context sums, which have extra columns."""
    is_context_sum = pc.field("sums_of") > 0
    parts = lists.drop_columns(["freed", "covered"]).filter(
        ~is_context_sum
    ), lists.filter(is_context_sum)
    return pa.concat_tables(map(_flatten_lists, parts), promote_options="default")


def _merge_partial_scores(batches: Iterable[pa.RecordBatch | pa.Table]) -> Batches:
    """Pre-aggregate each batch's partial scores across buckets, so each document is shuffled only once per batch."""
    for batch in filter(len, batches):
        rows = pa.table(batch).sort_by("chunk")
        starts = find_run_starts(chunks := rows["chunk"].to_numpy())
        positions, scores = zip(
            *[
                _sum_scores_by_position(rows[start:stop])
                for start, stop in pairwise([*starts, len(rows)])
            ]
        )
        yield pa.record_batch(
            {"chunk": chunks[starts], "place": list(positions), "score": list(scores)}
        )


def _aggregate_chunk_scores(answers: pa.Table) -> pa.Table:
    """Aggregate all responses for one chunk into ``doc, score``. A chunk's id is its first document's number."""
    positions, scores = _sum_scores_by_position(answers)
    return pa.table(
        {
            "doc": answers["chunk"][0].as_py() + positions.astype(np.int64),
            "score": scores,
        }
    )


def _sum_scores_by_position(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct document positions in the given responses for one chunk, and the total score of each."""
    positions, scores = (
        pc.list_flatten(answers[name]).to_numpy() for name in ("place", "score")
    )
    distinct_positions = np.flatnonzero(np.bincount(positions))
    return (
        distinct_positions.astype(np.int16),
        np.bincount(positions, scores)[distinct_positions],
    )


def _tokenize_into_blocks(
    docs: DataFrame, block_bytes: int, packed: bool = False
) -> DataFrame:
    """Return one row per document, with ``tokens`` indexing the vocabulary of the block identified by ``part``.

    That vocabulary (a ``hash`` and ``count`` per word) is split across the block's rows, with each row's slice starting
    at ``first_code``. Parquet is written and read thousands of rows at a time, so a row must not be much larger than a
    document. Blocks are stored with their lists ``packed``.
    """
    codec = NumberListCodec(
        f"doc_id bigint, place bigint, first_code bigint, words bigint, {_WORD_LISTS_SCHEMA}"
    )

    def tokenize(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, block_bytes):
            tokenized = TokenizedTexts.of(pc.ascii_lower(chunk["text"]))
            positions = np.arange(len(chunk) + 1)
            tokens = np.insert(tokenized.codes + 1, tokenized.offsets[1:], 0)
            vocab_offsets = positions * (len(tokenized.distinct) + 1) // len(chunk)
            rows = pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "place": positions[:-1],
                    "first_code": vocab_offsets[:-1],
                    "words": np.diff(vocab_offsets),
                    "tokens": pa.ListArray.from_arrays(
                        tokenized.offsets + positions, tokens
                    ),
                    "hash": pa.ListArray.from_arrays(
                        vocab_offsets,
                        np.insert(tokenized.hashes(), 0, 0).view(np.int64),
                    ),
                    "count": pa.ListArray.from_arrays(
                        vocab_offsets, np.bincount(tokens).astype(np.int32)
                    ),
                }
            )
            yield codec.pack(rows) if packed else rows

    blocks = select_id_and_text(docs).mapInArrow(
        tokenize, codec.packed if packed else codec.schema
    )
    return blocks.withColumn("part", monotonically_increasing_id() - col("place")).drop(
        "place"
    )


def _counts_of_counts(counts: DataFrame, max_count: int) -> list[int]:
    """Return the number of n-grams seen 0, 1, ... times. The last entry covers ``max_count`` times or more."""
    histogram = dict(
        counts.select(least("count", lit(max_count)).alias("seen"))
        .groupBy("seen")
        .count()
        .collect()
    )
    return [histogram.get(count, 0) for count in range(max_count + 1)]
