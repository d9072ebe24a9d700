"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from riskloom.llm import jaccard
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard import JaccardSettings, jaccard_components
from riskloom.llm.queries import shingle_groups
from riskloom.llm.sql_definitions import load_corpus_sql
from riskloom.llm.storage import scratch_tables
from riskloom.operators.frames import create_small_df
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    reference_connected_components,
    words,
)
from tests.support import assert_same_rows, assert_same_table, run_sql


def brute_force_clusters(rows, width, threshold):
    def build_shingles(tokens):
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [(doc_id, build_shingles(words(text))) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_sets, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    components = reference_connected_components((doc_id for doc_id, _ in rows), edges)
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


def mutate_text(rng, text):
    tokens = text.split()
    start = rng.randrange(len(tokens))
    tokens[start : start + rng.randrange(3)] = (
        prose(rng, rng.randrange(1, 3)).upper().split()
    )
    return " ".join(tokens)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.6")])
def test_components_match_brute_force(spark, width, threshold):
    rng = random.Random(width)
    texts = [prose(rng, rng.choice([1, 2, 5, 40, 80, 150]), 5000) for _ in range(30)]
    for _ in range(220):
        texts.append(mutate_text(rng, rng.choice(texts)))
    long_text = prose(rng, 30_000, 10**6)
    unique_tokens = [f"n{number}" for number in range(22)]
    boundary_texts = [
        " ".join(unique_tokens),
        " ".join(unique_tokens[:20]),
        " ".join(unique_tokens[3:]),
    ]
    texts += [long_text, mutate_text(rng, long_text), *boundary_texts, *texts[:20]]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (9500, "one id"), (9501, "two texts")]

    settings = JaccardSettings(width, float(threshold), bitmap_bits=128, tile_size=3)
    result = jaccard_components(documents(spark, rows), settings)
    assert_same_rows(
        result.collect(), brute_force_clusters(rows, width, Fraction(threshold))
    )


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(0)
    candidate_counts = []
    original_verify = jaccard._verified
    base_text = prose(rng, 300, 5000)

    def count_and_verify(scratch, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(scratch, candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    result = jaccard_components(
        documents(
            spark, [(doc_id, mutate_text(rng, base_text)) for doc_id in range(600)]
        )
    )
    assert {row.component_id for row in result.collect()} == {0} and sum(
        candidate_counts
    ) <= 1200


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_same_table(
        shingle_groups(spark, tiny_dir),
        run_sql(tiny_dir, load_corpus_sql("shingle_groups")),
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]
    with scratch_tables(spark) as scratch:
        components = connected_components(
            scratch, create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    assert dict(components) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 200), 100
    )
