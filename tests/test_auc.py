"""Tests for exact, bounded and bootstrapped AUC against a brute-force pairwise reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from riskloom.operators import auc_estimates
from riskloom.operators.auc import exact_auc, roc_points
from riskloom.operators.auc_estimates import bootstrap_auc, bounded_auc
from riskloom.operators.frames import create_small_df
from riskloom.plans.score_reports import approx_auc, bootstrap_auc_interval
from riskloom.sources.schemas import EXTERNAL_SCORES
from tests.support import collect_by_key, pairwise_auc, run_sql

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def scored(spark, groups):
    rows = [
        (name, bool(label), score)
        for name, group in groups.items()
        for label, score in zip(*group)
    ]
    return create_small_df(spark, rows, "name string, bad boolean, score double")


def noisy_scores(size, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.random(size) < 0.2
    return labels, labels + rng.normal(size=size)


def read_finite_scores(data_dir, score_col):
    sql = f"SELECT target, {score_col} FROM application_train WHERE target IN (0, 1) AND isfinite({score_col})"
    return [column.to_numpy() for column in run_sql(data_dir, sql).columns]


def delong_standard_error(labels, scores):
    pos_scores = scores[labels == 1, None]
    neg_scores = scores[None, labels == 0]
    concordance = (pos_scores > neg_scores) + (pos_scores == neg_scores) / 2
    return np.sqrt(
        concordance.mean(axis=1).var(ddof=1) / pos_scores.size
        + concordance.mean(axis=0).var(ddof=1) / neg_scores.size
    )


def test_exact_auc_per_group(spark):
    labels, scores = noisy_scores(2000)
    groups = {
        "by hand": ([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]),
        "distinct": (labels, scores),
        "half tied": (labels, np.maximum(scores, 0).round(1)),
        "constant": ([0, 1, 1], [0.0, -0.0, 0.0]),
        "infinite": ([0, 1, 0, 1], [-inf, 1e308, inf, inf]),
        "one class": ([1, 1], [0.1, 0.2]),
    }
    result = collect_by_key(
        exact_auc(scored(spark, groups), "score", col("bad"), ["name"]), "name"
    )
    assert result["by hand"]["auc"] == 0.875
    for name, group in groups.items():
        assert result[name]["auc"] == approx(pairwise_auc(*group), abs=1e-12)
        assert (result[name]["row_count"], result[name]["positive_count"]) == (
            len(group[0]),
            sum(group[0]),
        )


def test_excludes_null_and_nan_scores(spark):
    scores_df = scored(spark, {"a": ([0, 1, 0, 0], [0.1, 0.2, nan, None])})
    assert exact_auc(scores_df, "score", col("bad")).collect() == [(2, 1, 1.0)]
    assert exact_auc(scores_df.limit(0), "score", col("bad")).collect() == [
        (0, 0, None)
    ]


def test_roc_rates_are_null_for_an_absent_class(spark):
    roc_df = roc_points(
        scored(spark, {"a": ([0, 0, 0], [0.1, 0.2, 0.2])}), "score", col("bad")
    )
    assert sorted(roc_df.collect()) == [
        (1, 0.2, 0, 2, None, 2 / 3),
        (2, 0.1, 0, 3, None, 1.0),
    ]


def test_auc_bounds_are_valid_and_tight_for_edge_case_scores(spark):
    labels, scores = noisy_scores(1500)
    groups = {
        "both signs": (labels, scores),
        "mostly tied": (labels, np.where(scores < 1, 0.1, scores)),
        "crowded": (labels, 1000 + scores * 1e-6),
        "extreme": (
            labels,
            np.sign(scores.round()) * 10.0 ** np.clip(scores * 100, -320, 300),
        ),
        "one class": ([0, 0], [0.1, 0.2]),
    }
    result = collect_by_key(
        bounded_auc(scored(spark, groups), "score", col("bad"), "name", width=0.005),
        "name",
    )
    one_class = result.pop("one class")
    assert (
        one_class["row_count"],
        one_class["auc"],
        one_class["auc_low"],
        one_class["auc_high"],
    ) == (2, None, None, None)
    assert len(result) == 4
    for name, row in result.items():
        assert (
            row["auc_low"] - 1e-9
            <= pairwise_auc(*groups[name])
            <= row["auc_high"] + 1e-9
        )
        assert row["auc_low"] <= row["auc"] <= row["auc_high"] <= row["auc_low"] + 0.005


def test_auc_bounds_for_external_scores(spark, odd_dir):
    result = collect_by_key(approx_auc(spark, odd_dir), "score_name")
    for name in EXTERNAL_SCORES:
        labels, scores = read_finite_scores(odd_dir, name)
        row = result[name]
        assert (row["row_count"], row["default_count"]) == (len(labels), labels.sum())
        assert (
            row["auc_low"] - 1e-9
            <= pairwise_auc(labels, scores)
            <= row["auc_high"] + 1e-9
        )


def test_bootstrap_agrees_with_delong(spark, odd_dir):
    result = collect_by_key(bootstrap_auc_interval(spark, odd_dir), "score_name")
    for name in EXTERNAL_SCORES:
        labels, scores = read_finite_scores(odd_dir, name)
        row = result[name]
        auc = pairwise_auc(labels, scores)
        std_error = delong_standard_error(labels, scores)
        assert (row["row_count"], row["auc"]) == approx((len(labels), auc), abs=1e-12)
        assert row["std_error"] == approx(std_error, rel=0.3)
        assert (row["auc_low"], row["auc_high"]) == approx(
            (auc - 1.96 * std_error, auc + 1.96 * std_error), abs=1.2 * std_error
        )


def test_chunked_bootstrap_depends_on_seed_not_partitioning(spark, monkeypatch):
    monkeypatch.setattr(auc_estimates, "_SCORES_PER_CHUNK", 100)
    labels, scores = noisy_scores(1000)
    scores_df = scored(spark, {"a": (labels, scores)})
    baseline, repartitioned, reseeded = (
        bootstrap_auc(df, "score", col("bad"), "name", 200, seed).drop("name").first()
        for df, seed in [(scores_df, 1), (scores_df.repartition(3), 1), (scores_df, 2)]
    )
    assert (
        tuple(baseline) == approx(tuple(repartitioned), abs=1e-12)
        and baseline.std_error != reseeded.std_error
    )
    assert baseline.auc == approx(pairwise_auc(labels, scores), abs=1e-12)
    assert baseline.std_error == approx(delong_standard_error(labels, scores), rel=0.3)
