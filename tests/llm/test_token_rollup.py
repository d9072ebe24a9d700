"""Tests that incremental totals match a full recomputation, even when batches are replayed or interrupted."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from riskloom.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from riskloom.sources.location import Location
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows

KEPT = [
    (1, "one two", "en", "web"),
    (2, "zwölf " * 30_000, "de", "web"),
    *edge_case_rows(),
]
DELETED = [(3, "gone soon", "en", "mirror")]
DRAFT = [(4, "a draft", None, "web")]
FINAL = [(4, "the longer, final text", "en", "web")]


@pytest.fixture
def counts(spark, encoder):
    return lambda rows: count_tokens(documents(spark, rows), encoder)


@pytest.fixture
def recount(encoder, plain_ids):
    def compute_totals(rows):
        groups = defaultdict(list)
        for _, text, lang, source, *_ in ((*row, None, None) for row in rows):
            groups[source, lang, encoder.version].append(
                (1, len(plain_ids(text)) - 1, len((text or "").encode()))
            )
        return [(*key, *map(sum, zip(*metrics))) for key, metrics in groups.items()]

    return compute_totals


def test_inserts_deletes_and_updates_apply_exactly_once(folder, counts, recount):
    batches = {
        "crawl": build_insert_deltas(counts(KEPT + DELETED + DRAFT)),
        "edits": build_update_deltas(counts(DRAFT), counts(FINAL)).union(
            build_delete_deltas(counts(DELETED))
        ),
        "quiet-day": build_insert_deltas(counts([])),
    }
    assert TokenRollup(folder).totals().isEmpty()
    assert [
        TokenRollup(folder).commit(*batch) for batch in 2 * list(batches.items())
    ] == [True] * 3 + [False] * 3
    assert_same_rows(TokenRollup(folder).totals().collect(), recount(KEPT + FINAL))
    assert_same_rows(
        TokenRollup(folder).totals(as_of="crawl").collect(),
        recount(KEPT + DELETED + DRAFT),
    )


def test_interrupted_commit_or_invalid_delete_leaves_totals_unchanged(
    folder, counts, recount, monkeypatch
):
    rollup = TokenRollup(folder)
    rollup.commit("first", build_insert_deltas(counts(FINAL)))
    with pytest.raises(ValueError, match="never added"):
        rollup.commit("wrong", build_delete_deltas(counts(DELETED)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "write_json", lambda *_: 1 / 0)
        rollup.commit("second", build_insert_deltas(counts(DRAFT)))
    assert_same_rows(rollup.totals().collect(), recount(FINAL))
    assert rollup.commit(
        "second", build_insert_deltas(counts(DRAFT))
    ) and rollup.batches() == ["first", "second"]
    assert_same_rows(rollup.totals().collect(), recount(FINAL + DRAFT))


def test_streaming_rollup_groups_by_tokenizer_version(spark, folder, counts):
    counts_df = counts(FINAL).union(
        counts(FINAL).withColumn("tokenizer_version", lit("next"))
    )
    deltas_df = (folder / "inbox").write_table(build_insert_deltas(counts_df))
    rollup = TokenRollup(folder / "rollup")
    for _ in range(2):
        stream_df = spark.readStream.schema(deltas_df.schema).parquet(
            (folder / "inbox").path
        )
        rollup.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
    assert [row.n_documents for row in rollup.totals().collect()] == [1, 1]
