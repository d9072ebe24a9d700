"""Test the distributed Katz backoff model against a recursive reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from riskloom.llm import katz
from riskloom.llm.katz import (
    KatzModel,
    _KeyLayout,
    fit_and_score,
    fit_katz,
    good_turing_discounts,
)
from tests.llm.support import documents, edge_case_rows, prose, words
from tests.support import assert_same_rows

START, END = " start", " end"


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        counts_of_counts = Counter(
            (len(context), count)
            for context, counts in self.followers.items()
            for count in counts.values()
        )
        self.discounts = [
            good_turing_discounts(
                [counts_of_counts[length, count] for count in range(7)]
            )
            for length in range(order)
        ]
        self.seen_and_weight = cache(self.seen_and_weight)

    def events(self, text):
        tokens = [START] * (self.order - 1) + words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def seen_and_weight(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        seen_probs = {word: count / total for word, count in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.seen_and_weight(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id, text):
        events = self.events(text)
        counts = self.followers[()]
        unigram_score = sum(math.log10(counts[word] + 1) for _, word in events)
        unigram_score -= len(events) * math.log10(counts.total() + len(counts) + 1)
        score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            doc_id,
            len(events),
            sum(word in counts for _, word in events),
            unigram_score,
            score,
        )


def make_corpus(seed, num_docs):
    rng = random.Random(seed)
    rows = [(doc_id, prose(rng, rng.randrange(60), 900)) for doc_id in range(num_docs)]
    frequent_context = " ".join(f"Of the {prose(rng, 1, 900)}" for _ in range(1500))
    return [
        *rows,
        (num_docs, frequent_context),
        (num_docs + 1, "again " * 3000),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_across_many_shards(spark, tmp_path, order):
    train_rows = make_corpus(1, 120)
    eval_rows = make_corpus(1, 20) + make_corpus(2, 40)
    fit_katz(
        documents(spark, train_rows),
        order,
        path=str(tmp_path),
        block_bytes=8000,
        shard_tokens=600,
    )
    scores = KatzModel.load(spark, str(tmp_path)).score(
        documents(spark, eval_rows), block_bytes=8000
    )
    reference = ReferenceKatz([text for _, text in train_rows], order)
    assert_same_rows(scores.collect(), [reference.row(*row) for row in eval_rows])
    expected_counts = [
        n
        for context, counts in reference.followers.items()
        if len(context) == order - 1
        for n in counts.values()
    ]
    ngrams_df = spark.read.parquet(f"{tmp_path}/ngrams-{order}")
    assert sorted(row["count"] for row in ngrams_df.collect()) == sorted(
        expected_counts
    )
    with pytest.raises(FileExistsError):
        fit_katz(documents(spark, train_rows), order, path=str(tmp_path))


def test_fit_and_score_excludes_held_out_rows_from_training(spark):
    rows = make_corpus(4, 60)
    _, scores = fit_and_score(
        documents(spark, rows),
        col("doc_id") % 3 == 1,
        block_bytes=8000,
        shard_tokens=900,
    )
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id % 3 != 1], 3
    )
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])


def test_small_model_scores_many_blocks(spark):
    train_rows = [(1, "w1 w2 w1 w3"), (2, "w2 w2")]
    eval_rows = make_corpus(3, 40)
    scores = fit_katz(documents(spark, train_rows), order=2).score(
        documents(spark, eval_rows), block_bytes=100
    )
    reference = ReferenceKatz([text for _, text in train_rows], 2)
    assert_same_rows(scores.collect(), [reference.row(*row) for row in eval_rows])


def test_scores_match_reference_with_composite_ngram_keys(spark, monkeypatch):
    monkeypatch.setattr(KatzModel, "_packing", _KeyLayout(31))
    rows = make_corpus(5, 30)
    model, scores = fit_and_score(documents(spark, rows), col("doc_id") < 10)
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id >= 10], 3
    )
    assert model.table(3).columns == ["key0", "key1", "count", "probability"]
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])


def test_tokenized_rows_contain_at_most_one_document(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{i}" for i in range(20))) for doc_id in range(300)
    ]
    tokenized_df = katz._tokenize_into_blocks(
        documents(spark, rows).coalesce(1), katz.BLOCK_BYTES
    )
    assert tuple(
        tokenized_df.agg(F.max(size("tokens")), F.max(size("hash"))).first()
    ) == (21, 21)


@pytest.mark.parametrize("order", [2, 4])
def test_salting_frequent_words_preserves_scores(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "_BUCKET_TOKENS", 100)
    monkeypatch.setattr(KatzModel, "_tasks", lambda *_: 2)
    rows = make_corpus(6, 150)
    model, scores = fit_and_score(
        documents(spark, rows), col("doc_id") < 40, order, shard_tokens=7000
    )
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id >= 40], order
    )
    assert max(model.spreads) > 10
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])

    estimates = [
        reference.seen_and_weight(context)
        for context, counts in reference.followers.items()
        if counts and len(context) == 1
    ]
    expected_probs = sorted(
        prob for seen_probs, _ in estimates for prob in seen_probs.values()
    )
    assert sorted(row.probability for row in model.table(2).collect()) == pytest.approx(
        expected_probs
    )
    expected_weights = sorted(weight for _, weight in estimates)
    assert sorted(
        row.weight for row in model.table(2, "contexts").collect()
    ) == pytest.approx(expected_weights)


def test_packing_words_and_ngrams_into_many_groups_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(katz, "_GROUP_WORDS", 200)
    rows = make_corpus(7, 40)
    model, scores = fit_and_score(
        documents(spark, rows), col("doc_id") < 10, block_bytes=2000
    )
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id is None or doc_id >= 10], 3
    )
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])
    assert not any(dtype.startswith("array") for _, dtype in model._contents(0).dtypes)


def test_partial_scores_are_summed_per_document_within_task():
    partial_scores = [
        {"chunk": 7, "place": [0, 2], "score": [-1.0, -0.5]},
        {"chunk": 1 << 33, "place": [2, 8191], "score": [-2.0, 0.0]},
    ]
    (merged,) = katz._merge_partial_scores(
        [pa.RecordBatch.from_pylist(partial_scores * 50)]
    )
    assert len(merged) == 2 and len(merged["score"].flatten()) == 4
    assert [
        katz._aggregate_chunk_scores(pa.table(merged.slice(i, 1))).to_pydict()
        for i in range(2)
    ] == [
        {"doc": [7, 9], "score": [-50.0, -25.0]},
        {"doc": [(1 << 33) + 2, (1 << 33) + 8191], "score": [-100.0, 0.0]},
    ]


def test_duplicate_ngram_lookups_are_estimated_once():
    estimator = katz._Estimator(
        _KeyLayout(4), 3, 1.0, 10, 1, [[1.0, 0.5, 1.0]] * 3, [[0, 2], [0, 3]], 1, [1, 1]
    )
    seen_key, unseen_key = (
        estimator.packing.pack(ids)["key0"] for ids in ([2, 3, 4], [2, 3, 2])
    )
    rows = [
        {"key0": seen_key, "sums_of": 0, "count": 1},
        *[{"key0": seen_key}, {"key0": unseen_key}] * 500,
    ]
    bigrams, trigrams = estimator.levels(pa.Table.from_pylist(rows))
    assert bigrams.probability.tolist() == pytest.approx([0.5, 0.5 / 0.7 * 0.3])
    assert len(trigrams.probability) == 2 and trigrams.ngram.tolist() == [
        0,
        *[0, 1] * 500,
    ]


def test_scores_match_reference_when_document_count_exceeds_chunk_size(spark):
    rows = [(doc_id, f"w{doc_id % 89} w{doc_id**2 % 101}") for doc_id in range(9000)]
    _, scores = fit_and_score(documents(spark, rows).coalesce(1), lit(False))
    reference = ReferenceKatz([text for _, text in rows], 3)
    assert_same_rows(scores.collect(), [reference.row(*row) for row in rows])


def test_reference_distributions_sum_to_one():
    reference = ReferenceKatz([text for _, text in make_corpus(1, 120)], 3)
    outcomes = [*reference.followers[()], "never seen"]
    for context in [
        (START, START),
        ("of", "the"),
        ("again", "again"),
        ("w1", "w2"),
        ("new", "w1"),
        ("new", "new"),
    ]:
        assert sum(
            reference.probability(context, word) for word in outcomes
        ) == pytest.approx(1, abs=1e-10)


def test_total_discount_equals_singleton_mass():
    counts_of_counts = [0, 1000, 300, 130, 70, 42, 28]
    discounts = good_turing_discounts(counts_of_counts)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.168) / (1 - 0.168)) and discounts[6] == 1
    )
    assert sum(
        count * n * (1 - discounts[count]) for count, n in enumerate(counts_of_counts)
    ) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 5, 0, 0, 0, 0]) == [1.0] * 7


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = fit_katz(documents(spark, []), order=2)
    assert_same_rows(
        model.score(documents(spark, [(1, "a b")])).collect(), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(documents(spark, [])).isEmpty()
