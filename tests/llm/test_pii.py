"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pandas as pd
import pytest

from riskloom.llm.pii.candidates import KINDS
from riskloom.llm.pii.detector import fit_detector, find_threshold_for_precision
from riskloom.llm.pii.examples import generate_synthetic_examples
from riskloom.llm.queries import personal_data
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_table, get_physical_plan


def digits(span):
    return [int(char) for char in span if char.isdigit()]


def is_card(span):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(span)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


STANDARD_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 10 <= len(digits(span)) <= 15),
}


def standard_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STANDARD_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark, tiny_dir):
    return fit_detector(
        generate_synthetic_examples(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )


def test_certain_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"+-. @()_😀éa0",
        "1.",
        "25",
        "256",
        "007.",
        "a@b.c",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 555 010",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    spans_by_doc = dict(detector.find(documents(spark, enumerate(texts))).collect())
    certain_spans = [
        [(span.kind, span.start, span.end) for span in spans_by_doc[i] if span.certain]
        for i in range(len(texts))
    ]
    assert certain_spans == list(map(standard_spans, texts)) and {
        span[0] for spans in certain_spans for span in spans
    } == {*KINDS}


def test_redacts_nonstandard_formats_without_false_positives(spark, detector):
    redactions = {
        "Write to jane.roe [at] example [dot] org soon": "Write to <EMAIL> soon",
        "😀 call (212) 555-0147, or 212-555-0198.": "😀 call <PHONE>, or <PHONE>.",
        "phone: 2125550147 for order: 2125550147": "phone: <PHONE> for order: 2125550147",
        "from 2001:db8::8a2e:7334 and 192.0.2.7": "from <IP> and <IP>",
        "pay 4111.1111.1111.1111 now": "pay <CARD> now",
        "x4111111111111111@example.com!": "<EMAIL>!",
        "a@example.com " * 20_000: "<EMAIL> " * 20_000,
    }
    non_pii_texts = [
        "On 2024-03-15 at 12:30:45, version 2.0 of 1999 cost 1 250 000 or 349.99.",
        "ISBN 978-3-16-148410-0 and commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb6",
        "7" * 200_000,
        "a" * 200_000 + " @",
    ]
    non_pii_rows = edge_case_rows() + [
        (9100 + i, text) for i, text in enumerate(non_pii_texts)
    ]
    redacted_df = detector.redact(
        documents(
            spark,
            [*enumerate(redactions), *non_pii_rows, *[(None, "at a@example.com")] * 2],
        )
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(redacted_df)
    )
    assert_same_table(
        redacted_df,
        documents(
            spark,
            [
                *enumerate(redactions.values()),
                *non_pii_rows,
                *[(None, "at <EMAIL>")] * 2,
            ],
        ),
    )
    assert (
        detector.find(documents(spark, non_pii_rows)).count() == len(non_pii_rows)
        and detector.find(documents(spark, [])).isEmpty()
    )


def test_precision_and_recall_on_unseen_examples(spark, detector, small_dir):
    holdout_df = generate_synthetic_examples(
        spark.read.parquet(f"{small_dir}/documents.parquet"), 9500
    ).where("doc_id >= 8000")
    expected, predicted = (
        {
            (row.doc_id, span.kind, span.start, span.end)
            for row in df.collect()
            for span in row.spans
        }
        for df in (holdout_df, detector.find(holdout_df))
    )
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_synthetic_examples_sample_distinct_passages_from_full_text(spark):
    # Synthetic corpus: Cyrillic letters appear only after a long prefix, and one short text is heavily duplicated.
    cyrillic_text = "".join(random.Random(0).choices("абвгдежзик", k=5000))
    docs = documents(
        spark,
        [
            (0, "opening " * 20 + cyrillic_text),
            *[(1, "a copied text")] * 3000,
            (2, None),
        ],
    )

    def sample_passages(**kwargs):
        texts = [
            row.text
            for row in generate_synthetic_examples(docs, 600, **kwargs).collect()
        ]
        return {passage for text in texts for passage in re.findall("[а-я]+", text)}

    assert len(sample_passages()) > 300
    passages = sample_passages(hosts=5, host_characters=90)
    assert (
        4 <= len(passages) <= 5
        and max(map(len, passages)) == 90
        and all(passage in cyrillic_text for passage in passages)
    )


def test_detects_only_certain_spans_without_training_examples(spark):
    detector = fit_detector(generate_synthetic_examples(documents(spark, []), count=0))
    (row,) = detector.redact(
        documents(spark, [(1, "a@example.com (212) 555-0147")])
    ).collect()
    assert row.text == "<EMAIL> (212) 555-0147"


def test_threshold_search_groups_tied_scores():
    assert find_threshold_for_precision(
        [(0.9, 1), (0.8, 1), (0.8, 0), (0.2, 0)], 0.9
    ) == pytest.approx(0.85)
    assert (
        find_threshold_for_precision([(0.9, 1), (0.2, 1)], 0.9) == 0.5
        and find_threshold_for_precision([(0.9, 0)], 0.9) == 1
    )


def test_personal_data_query_hashes_standard_spans(spark, tiny_dir):
    result_pdf = (
        personal_data(spark, tiny_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert len(result_pdf) == 200 and result_pdf.n_email.sum() > 0
    for row in result_pdf.itertuples():
        spans = [":".join(map(str, span)) for span in standard_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
