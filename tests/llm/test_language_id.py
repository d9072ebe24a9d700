"""Test character n-gram language identification against a reference Kneser-Ney model and on held-out documents."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from riskloom.llm.language_id import (
    LanguageSettings,
    extract_character_ngrams,
    fit_language_identifier,
)
from riskloom.llm.queries import language_predictions
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_rows, collect_by_key

SETTINGS = LanguageSettings(calibration_folds=2)
TEXTS = {
    "de": [
        "Der Hund läuft über die Straße.",
        "Ich habe die Katze nicht gesehen",
        "die Kinder und der Hund",
    ],
    "en": [
        "The dog runs across the street.",
        "I have not seen the cat, 42 times",
        "the children and the dog",
    ],
}


@pytest.fixture(scope="module")
def training(spark):
    labelled_rows = [(1, text, lang) for lang, texts in TEXTS.items() for text in texts]
    return documents(
        spark, [*labelled_rows, (2, None, "en"), (3, "123", "de"), *edge_case_rows()]
    )


def grams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_entropy(training_texts, text):
    counts_by_order = [
        Counter(
            ngram for training_text in training_texts for ngram in grams(training_text)
        )
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def compute_probability(ngram):
        prob = 1 / (2**15 - 1)
        for order, counts in enumerate(counts_by_order, start=1):
            counts_of_counts = Counter(counts.values())
            counts_by_context = defaultdict(list)
            discount = (counts_of_counts[1] + 1) / (
                counts_of_counts[1] + 2 * counts_of_counts[2] + 3
            )
            for seen_ngram, count in counts.items():
                counts_by_context[seen_ngram[:-1]].append(count)
            if next_counts := counts_by_context[ngram[-order:-1]]:
                prob = (
                    max(counts[ngram[-order:]] - discount, 0)
                    + discount * len(next_counts) * prob
                ) / sum(next_counts)
        return prob

    return -sum(math.log2(compute_probability(ngram)) for ngram in grams(text)) / len(
        grams(text)
    )


def test_predicts_language_with_lowest_reference_cross_entropy(spark, training):
    texts = [
        "THE CAT!",
        "...",
        "über die Kinder",
        None,
        "dog " * 30_000,
        "",
        "日本語",
        "42",
    ]
    identifier = fit_language_identifier(training, SETTINGS)
    predictions = collect_by_key(
        identifier.predict(documents(spark, enumerate(texts))), "doc_id"
    )
    for doc_id in (0, 2, 6):
        entropy, lang = min(
            (reference_entropy(TEXTS[lang], texts[doc_id]), lang) for lang in TEXTS
        )
        assert (
            predictions[doc_id]["lang_pred"],
            predictions[doc_id]["cross_entropy"],
        ) == (lang, approx(entropy))
        assert 0.5 <= predictions[doc_id]["score"] <= 1
    assert predictions[4]["lang_pred"] == "en"
    assert {tuple(predictions[doc_id].values())[1:] for doc_id in (1, 3, 5, 7)} == {
        ("und", 0.0, None, True)
    }
    assert identifier.predict(documents(spark, edge_case_rows())).count() == len(
        edge_case_rows()
    )
    assert identifier.predict(documents(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def too_large_to_broadcast(training):
    return fit_language_identifier(training, replace(SETTINGS, most_entries=250))


def test_broadcast_threshold_does_not_change_predictions(
    spark, training, too_large_to_broadcast
):
    texts = ["THE CAT!", "...", "über die Kinder", "dog " * 30_000, "日本語", "42"]
    docs = documents(spark, [*enumerate(texts), *edge_case_rows()])
    broadcast_identifier = fit_language_identifier(training, SETTINGS)
    assert_same_rows(
        too_large_to_broadcast.predict(docs).collect(),
        broadcast_identifier.predict(docs).collect(),
    )
    assert too_large_to_broadcast.ceilings == broadcast_identifier.ceilings
    assert too_large_to_broadcast.predict(documents(spark, [(1, "")])).collect() == [
        (1, "und", 0.0, None, True)
    ]
    assert too_large_to_broadcast.predict(documents(spark, [])).isEmpty()


def test_broadcast_and_stored_models_keep_all_ngrams_and_sum_to_one(
    spark, training, too_large_to_broadcast
):
    broadcast_models = fit_language_identifier(training, SETTINGS).models
    stored_models = too_large_to_broadcast.models
    seen_ngrams = {
        (lang, ngram[i:])
        for lang in TEXTS
        for text in TEXTS[lang]
        for ngram in grams(text)
        for i in range(4)
    }
    assert (
        sum(len(model.shares.hashes) for model in broadcast_models.values())
        == stored_models.entries.count()
        == len(seen_ngrams)
        > 250
    )

    contexts = np.unique(
        extract_character_ngrams(pa.array(["the zebra"]), SETTINGS)[0] >> SETTINGS.bits
    )
    outcomes = contexts[:, None] << SETTINGS.bits | np.arange(1, 2**SETTINGS.bits)
    for context_ngrams in outcomes:
        assert broadcast_models["en"].probabilities(
            context_ngrams, SETTINGS
        ).sum() == approx(1)
    probs_df = stored_models.probabilities(
        spark.createDataFrame(pa.table({"gram": outcomes.ravel()})), SETTINGS
    )
    probs = np.array(probs_df.toArrow().sort_by("gram")["probabilities"].to_pylist())
    assert probs.reshape(*outcomes.shape, len(TEXTS)).sum(axis=1) == approx(1)


def test_empty_training_set_predicts_undetermined(spark):
    (row,) = (
        fit_language_identifier(documents(spark, []))
        .predict(documents(spark, [(1, "some text")]))
        .collect()
    )
    assert row == (1, "und", 0.0, None, True)


def test_rejects_unknown_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    predictions = (
        fit_language_identifier(docs.where("lang != 'es'"))
        .predict(docs)
        .join(docs, "doc_id")
        .toPandas()
    )
    rejection_rates = predictions.groupby(predictions.lang == "es").rejected.mean()
    assert rejection_rates[True] > 0.9 and rejection_rates[False] < 0.05


def test_accuracy_on_held_out_documents(spark, small_dir):
    predictions = (
        language_predictions(spark, small_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{small_dir}/documents.parquet"))
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == 1000
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
        and predictions.score.between(0, 1).all()
    )
