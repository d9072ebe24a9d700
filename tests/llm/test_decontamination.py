"""Test benchmark decontamination against hand-computed examples and the reference SQL."""

import re

import pytest

from riskloom.llm.decontamination import (
    BenchmarkWindows,
    measure_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from riskloom.llm.queries import benchmark_overlap
from riskloom.llm.sql_definitions import load_corpus_sql
from riskloom.operators.frames import create_small_df
from tests.llm.support import documents
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

BENCHMARK_ITEMS = [
    (2, "a b c d e"),
    (2, "a b c d e"),
    (10, "B, c d!"),
    (3, "É x"),
    (4, None),
    (5, " ?! "),
    (None, "lost item"),
]
FILLER = "filler " * 50_000

# Doc id, text, word count, matched word count, matched item ids, and the text with contaminated spans removed.
CASES = [
    (1, "(z A_b c\nd e. z)", 7, 5, ["10", "2"], "(z z)"),
    (2, "a b x c d", 5, 0, [], "a b x c d"),
    (3, "é x, É X", 4, 2, ["3"], "é x, "),
    (4, "a b c a b c", 6, 6, ["2"], ""),
    (4, "a b c a b c", 6, 6, ["2"], ""),
    (4, "the same id", 3, 0, [], "the same id"),
    (None, "😀 lost item", 3, 2, [], "😀 "),
    (5, None, 0, 0, [], None),
    (6, "", 0, 0, [], ""),
    (7, f"{FILLER}c d e", 50_003, 3, ["2"], FILLER),
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [case[:2] for case in CASES])


def make_benchmark_windows(spark, items, **options):
    return BenchmarkWindows.of(
        create_small_df(spark, items, "item_id bigint, text string"),
        window_words=3,
        **options,
    )


@pytest.mark.parametrize(
    ("most_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin Inner")]
)
def test_broadcast_and_shuffle_joins_find_same_matches(
    spark, docs, like_a_cluster, most_bytes, join
):
    windows = make_benchmark_windows(spark, BENCHMARK_ITEMS, most_bytes=most_bytes)
    result = measure_contamination(docs, windows)
    hits_plan = get_physical_plan(windows.hits(docs))
    assert join in hits_plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", hits_plan + get_physical_plan(result)
    )
    assert_same_rows(result.collect(), [(case[0], *case[2:5]) for case in CASES])


def test_removes_contaminated_documents_or_spans(spark, docs):
    windows = make_benchmark_windows(spark, BENCHMARK_ITEMS)
    assert_same_table(
        drop_contaminated(docs, windows),
        documents(spark, [case[:2] for case in CASES if not case[3]]),
    )
    assert_same_table(
        remove_contaminated_spans(docs, windows),
        documents(spark, [(case[0], case[5]) for case in CASES]),
    )
    assert measure_contamination(documents(spark, []), windows).isEmpty()


def test_empty_benchmark_drops_no_documents(spark, docs):
    assert_same_table(drop_contaminated(docs, make_benchmark_windows(spark, [])), docs)


def test_hash_collisions_do_not_cause_false_positives(spark, docs):
    windows = make_benchmark_windows(spark, BENCHMARK_ITEMS)
    collisions_df = windows.table.selectExpr(
        "window_hash", "item_ids", "array('other') AS expected"
    )
    assert_same_table(
        drop_contaminated(docs, BenchmarkWindows(collisions_df, windows.lengths, True)),
        docs,
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_table(
        benchmark_overlap(spark, small_dir),
        run_sql(small_dir, load_corpus_sql("benchmark_overlap")),
    )
