"""Tests for each pipeline stage using targeted and edge-case rows. The insults and PII are synthetic."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from riskloom.llm.storage import stored
from riskloom.operators.frames import create_small_df
from tests.llm.support import documents, edge_case_rows, prose
from tests.support import assert_same_rows, assert_same_table

RNG = random.Random(0)
BENCHMARK_ITEM = prose(RNG, 15, 10**6)
CLEAN = [(doc_id, prose(RNG, 120)) for doc_id in range(60)] + [
    (60, prose(RNG, 30_000)),
    *edge_case_rows(),
]
TOXIC = [(doc_id, f"{prose(RNG, 120)} idiot") for doc_id in range(100, 120)]
DUPLICATES = [(200, CLEAN[0][1]), (201, f"{CLEAN[1][1]} and more")]
CONTAMINATED = [(300, f"{prose(RNG, 50)} {BENCHMARK_ITEM.upper()}")]
PRIVATE = [(400, "Ask jane@example.com today")]
REDACTED = [(400, "Ask <EMAIL> today")]
CORPUS = CLEAN + TOXIC + DUPLICATES + CONTAMINATED + PRIVATE


def write_data_dir(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(120)]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(
    spark, tmp_path, plain_ids, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(stored(docs, "stage-input"))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, CORPUS))

    expected = [
        CORPUS,
        CLEAN + DUPLICATES + CONTAMINATED + PRIVATE,
        CLEAN + CONTAMINATED + PRIVATE,
        CLEAN + PRIVATE,
        CLEAN + REDACTED,
    ]
    for docs, rows in zip(stage_inputs, expected, strict=True):
        assert_same_table(docs, documents(spark, rows))
    token_counts = [(doc_id, len(plain_ids(text))) for doc_id, text in expected[-1]]
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id", "doc_tokens").collect(),
        token_counts,
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
