"""Tests that models fitted on the same fold decode rows once and match independently fitted models."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from riskloom.models import boosting
from riskloom.models.boosting import fit_model, cache_training_blocks
from riskloom.models.cross_validation import cross_validate_each
from tests.test_forest import SETTINGS, make_synthetic_training_set

STUMPS = replace(SETTINGS, max_rounds=2, max_depth=1)


@pytest.fixture(scope="module")
def training(spark):
    with make_synthetic_training_set(spark, 900) as dataset:
        yield dataset


@pytest.fixture
def decoding():
    with patch.object(boosting, "to_blocks", wraps=boosting.to_blocks) as to_blocks_spy:
        yield to_blocks_spy


def test_feature_subsets_reuse_cached_blocks(training, decoding):
    feature_subsets = [training.features, training.features[:1:-1]]
    with cache_training_blocks(training, 2) as cached_blocks:
        fits = [
            fit_model(training, 2, STUMPS, features, shared=cached_blocks)
            for features in feature_subsets
        ]
    assert decoding.call_count == 1
    assert (
        fits[1].grown.to_dict()
        == fit_model(training, 2, STUMPS, feature_subsets[1]).grown.to_dict()
    )


def test_hyperparameter_candidates_reuse_cached_blocks_per_fold(training, decoding):
    candidates = [STUMPS, replace(STUMPS, learning_rate=0.5)]
    fits = cross_validate_each(training, candidates)
    assert (
        decoding.call_count == 3
        and [[fit.fold for fit in candidate_fits] for candidate_fits in fits]
        == [[1, 2, 3]] * 2
    )
    assert (
        fits[1][2].grown.to_dict()
        == fit_model(training, 3, candidates[1]).grown.to_dict()
    )
