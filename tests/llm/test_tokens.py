"""Exact round-trip tests for tokenization, sequence packing and the token store against the reference tokenizer."""

import os
import random
import tracemalloc
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from riskloom.llm import batches, packing
from riskloom.llm.packing import (
    balance_partitions,
    pack_windows,
    pack_documents,
    build_padded_sequences,
)
from riskloom.llm.queries import packed_pieces, stored_token_ids
from riskloom.llm.token_store import StoreSettings, TokenStore, write_token_store
from riskloom.llm.tokenization import TextEncoder
from tests.llm.support import documents, edge_case_rows, prose
from tests.support import assert_same_rows, assert_same_table

FRAGMENTS = st.sampled_from(
    [*" \n\t\x0b\x1c\xa0 .,!'\"-1ÉßJΣ̌", "'s", "Word", "<|endoftext|>"]
)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    lengths = [rng.randrange(60) for _ in range(150)] + [20_000]
    return [
        (doc_id, prose(rng, length))
        for doc_id, length in zip(rng.sample(range(1000), 151), lengths)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.by_word and encoded(encoder, texts) == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "Two  words\n"
    expected = [*Tokenizer.from_file(path).encode(text).ids, 50256]
    assert encoded(TextEncoder.load(spark, path, end_id=50256), [text]) == [expected]


def test_map_words_cached_limits_cache_size(monkeypatch):
    monkeypatch.setattr(batches, "CACHED_WORDS", 4)
    cache, words = {}, list("abcdefg")
    assert batches.map_words_cached(
        cache, pa.array(words), lambda misses: map(str.upper, misses)
    ) == list("ABCDEFG")
    assert cache == {"a": "A", "b": "B"}


def test_word_cache_reuses_results_and_limits_size(monkeypatch):
    monkeypatch.setattr(batches, "CACHED_WORDS", 4)
    computed, long_word = [], "x" * 41
    cache = batches.WordCache(
        lambda misses: computed.extend(misses) or list(map(str.upper, misses)),
        pa.string(),
    )
    for words in (
        ["a", long_word, "b"],
        [],
        ["b", "c", long_word, "a"],
        ["d", "e"],
        ["c", "b", "a"],
    ):
        assert cache.of(pa.array(words, pa.string())).to_pylist() == list(
            map(str.upper, words)
        )
    assert computed == ["a", long_word, "b", "c", long_word, "d", "e", "c"]


def test_encoder_memory_per_word_is_bounded(spark):
    encoder = TextEncoder.load(spark)
    word_count = 20_000
    texts = pa.array([" ".join(map(str, range(word_count)))])
    encoder.encode(pa.array(["first"]))
    tracemalloc.start()
    baseline_bytes = pa.total_allocated_bytes()
    encoder.encode(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 60 * word_count


def test_packing_limits_arrow_batch_size(spark, encoder, monkeypatch):
    def checked_text_chunks(record_batches):
        record_batches = list(record_batches)
        if max(batch.nbytes for batch in record_batches) > 1.5 * batches.CHUNK_BYTES:
            raise MemoryError("too much text at once")
        return batches.text_chunks(record_batches)

    monkeypatch.setattr(packing, "text_chunks", checked_text_chunks)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' ', 100000) AS text"
    )
    assert pack_documents(docs, encoder).count() == 100
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_differencing_method_matches_known_partitions():
    singletons = [[(length, [(length, length, 0)])] for length in (8, 7, 6, 5, 4)]
    assert [
        sorted(load for load, _ in balance_partitions(singletons, count))
        for count in (2, 3)
    ] == [[14, 16], [8, 11, 11]]
    assert [len(pack_windows([8, 7, 6, 5, 4], 15, trim)) for trim in (False, True)] == [
        3,
        2,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60), st.booleans())
def test_windows_contain_each_token_exactly_once(lengths, trim):
    windows = pack_windows(lengths, 20, trim)
    tokens = [
        (item, start + i)
        for pieces in windows
        for length, item, start in pieces
        for i in range(length)
    ]
    assert sorted(tokens) == [
        (item, i) for item, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        0 < sum(piece[0] for piece in pieces) <= 20 for pieces in windows
    ) and len(windows) <= len(lengths)
    assert trim or sum(map(len, windows)) == len(lengths)


def test_packing_round_trips_all_documents(spark, encoder, plain_ids, rows):
    rows = rows + edge_case_rows()
    packed_df = pack_documents(
        documents(spark, rows), encoder, capacity=128, group_size=64
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 128, pad_id=7).collect()
    }
    tokens, next_offsets = [], defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
        ids = decode_token_ids(sequences[piece.sequence_id].ids)[piece.offset :][
            : piece.length
        ]
        tokens += [
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        ]
    expected = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert_same_rows(
        tokens,
        [
            (doc_id, len(ids), *token)
            for doc_id, ids in expected
            for token in enumerate(ids)
        ],
    )
    assert all(
        decode_token_ids(row.ids)[next_offsets[key] :] == [7] * (128 - row.n_tokens)
        for key, row in sequences.items()
    )
    assert_same_table(
        pack_documents(
            documents(spark, rows[::-1]), encoder, capacity=128, group_size=64
        ),
        packed_df,
    )


def test_packing_query_padding_is_under_two_percent(spark, small_dir, plain_ids):
    packed_pdf = packed_pieces(spark, small_dir).toPandas()
    ids = (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .set_index("doc_id")
        .text.map(plain_ids)
    )
    assert (
        packed_pdf.length.sum()
        == ids.map(len).sum()
        > 0.98 * 2048 * packed_pdf.sequence_id.nunique()
    )
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
        for row in packed_pdf.itertuples()
    )


def test_store_supports_full_scan_and_lookup_by_id(
    spark, encoder, plain_ids, rows, tmp_path, like_a_cluster
):
    docs = documents(spark, rows + edge_case_rows())
    write_token_store(
        docs,
        encoder,
        str(tmp_path),
        StoreSettings(dictionary_bytes=2048, block_bytes=500),
    )
    store = TokenStore.open(spark, str(tmp_path))
    actual = store.read().orderBy("start").collect()
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row.doc_id for row in actual[2:]),
    ]
    expected = [
        (doc_id, checksum(plain_ids(text))) for doc_id, text in rows + edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, zlib.crc32(row.ids)) for row in actual], expected)
    lookup_ids = [rows[3][0], 9010, -5]
    assert_same_rows(
        store.read(lookup_ids).collect(),
        [row for row in actual if row.doc_id in lookup_ids],
    )

    with pytest.raises(PythonException, match="another dictionary"):
        replace(store, dictionary=b"").read().collect()
    with pytest.raises(FileExistsError):
        write_token_store(docs, encoder, str(tmp_path))


def test_dictionary_improves_compression_of_short_documents(spark, encoder, rows):
    def get_compressed_size(dictionary_bytes):
        store = write_token_store(
            documents(spark, rows[:-1]),
            encoder,
            settings=StoreSettings(dictionary_bytes),
        )
        return (
            (store.folder / "blocks")
            .read_table()
            .selectExpr("sum(length(frames))")
            .first()[0]
        )

    assert get_compressed_size(8192) < 0.8 * get_compressed_size(0)


def test_dictionary_compresses_shared_suffix_of_long_documents(spark, encoder):
    rng = random.Random(1)
    suffix = prose(rng, 600, 100_000)
    docs = documents(
        spark,
        [(doc_id, f"{'the ' * 1100}{prose(rng, 5)} {suffix}") for doc_id in range(100)],
    )

    def get_compressed_size(dictionary_bytes):
        store = write_token_store(
            docs, encoder, settings=StoreSettings(dictionary_bytes)
        )
        return (
            (store.folder / "blocks")
            .read_table()
            .selectExpr("sum(length(frames))")
            .first()[0]
        )

    assert get_compressed_size(16384) < 0.5 * get_compressed_size(0)


def test_store_query_reports_offsets_and_checksums(spark, tiny_dir, plain_ids):
    ids = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
        .map(plain_ids)
    )
    expected = zip(
        ids.index, accumulate(ids.map(len), initial=0), ids.map(len), ids.map(checksum)
    )
    assert_same_rows(stored_token_ids(spark, tiny_dir).collect(), expected)


def test_empty_input_produces_no_windows_and_empty_store(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()
    assert write_token_store(documents(spark, []), encoder).read().isEmpty()
