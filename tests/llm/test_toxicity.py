"""Tests for the string kernel against its definition and the classifier on held-out text. The insults are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.string_kernel import SubsequenceKernel
from riskloom.llm.toxicity import REJECTION_THRESHOLD, ToxicitySettings, fit_toxicity
from riskloom.operators.frames import create_small_df
from tests.llm.support import documents, edge_case_rows
from tests.support import assert_same_table, pairwise_auc

INSULTS = ["idiot", "moron", "worthless", "pathetic"]
HARMLESS = "you are such a an this good kind student idiom moon worth path more morning radio poetic less".split()


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, " ".join(rng.choices(HARMLESS, k=6) + rng.choices(INSULTS, k=toxic)))
        for doc_id, toxic in labels
    ]
    edge_case_labels = [
        (9000, 1),
        (9001, 0),
        (9010, 0),
        (9010, 0),
        (9011, None),
        (None, 1),
        (12345, 1),
    ]
    docs = documents(spark, rows + edge_case_rows())
    return fit_toxicity(
        docs,
        make_labels_df(spark, labels + edge_case_labels),
        ToxicitySettings(mining_passes=1),
    )


def test_kernel_matches_reference_implementation():
    def featurize(word):
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f"^{word}$"), 3):
            weights[a, b, c] += 0.6 ** (last - first)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    kernel = SubsequenceKernel(0.6)
    strings = ["a", "banana", "bandana", "naïve1"]
    landmarks = ["banana", "naïve", "x"]
    expected = [
        [
            sum(w * featurize(b).get(key, 0) for key, w in featurize(a).items())
            for b in landmarks
        ]
        for a in strings
    ]
    assert kernel.gram(strings, landmarks) == approx(np.array(expected), abs=1e-5)
    coefficients = np.array([2.0, -1.0, 0.5])
    assert kernel.against(strings, kernel.combine(landmarks, coefficients)) == approx(
        expected @ coefficients, abs=1e-5
    )


def test_drops_obfuscated_insults_and_keeps_clean_documents(spark, model):
    obfuscated = [
        "You IDIOT!",
        "an i.d.i.o.t",
        "an i d i o t here",
        "such a morron",
        "wor7thless",
        "pathqetic",
    ]
    toxic_texts = [*obfuscated, "good morning " * 100_000 + "moron"]
    clean_rows = [
        (100, "a good idiom this morning"),
        (101, "unheard words entirely"),
        (102, "x" * 50_000),
        *edge_case_rows(),
    ]
    docs = documents(spark, [*enumerate(toxic_texts), *clean_rows])
    assert_same_table(model.drop_toxic(docs), documents(spark, clean_rows))
    scores = model.score(docs).toPandas().score
    assert (
        len(scores) == docs.count()
        and scores.between(0, 1).all()
        and (scores >= REJECTION_THRESHOLD).sum() == len(toxic_texts)
    )
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(9003, 0), (9010, 0)]])
def test_keeps_all_documents_without_toxic_training_examples(spark, labels):
    docs = documents(spark, edge_case_rows())
    assert_same_table(
        fit_toxicity(docs, make_labels_df(spark, labels)).drop_toxic(docs), docs
    )


def test_auc_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_pdf = (
        toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    )
    scores_pdf = scores_pdf[scores_pdf.held_out]
    true_positives = (scores_pdf.predicted * scores_pdf.toxic).sum()
    assert pairwise_auc(
        scores_pdf.toxic, scores_pdf.score
    ) > 0.96 and true_positives > 0.9 * max(
        scores_pdf.toxic.sum(), scores_pdf.predicted.sum()
    )
