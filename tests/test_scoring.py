"""End-to-end tests for the scoring job through the Python API and CLI."""

import logging
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from riskloom.cli import main
from riskloom.models.settings import BoostingSettings
from riskloom.sql_definitions import sql_definition
from tests.support import assert_same_table, run_sql

TWO_ROUNDS = BoostingSettings(max_rounds=2, max_depth=2, min_leaf_rows=10)


def score_file(output_dir):
    return pd.concat(
        pd.read_csv(path) for path in Path(output_dir.path, "score_file").glob("*.csv")
    )


def unlabelled(data_dir):
    return run_sql(
        data_dir, f"FROM ({sql_definition('applicants')}) WHERE target IS NULL"
    ).to_pandas()


def test_cli_scoring_reproduces_scores_from_training(spark, tiny_dir, folder):
    features_dir, train_dir, score_dir, settings_file = (
        folder / name for name in ("features", "trained", "scored", "settings.json")
    )
    settings_file.write_json({"max_rounds": 1})
    main(
        [
            "features",
            "--data",
            tiny_dir,
            "--output",
            features_dir.path,
            "--no-missing-level",
        ]
    )
    main(
        [
            "train",
            "--features",
            features_dir.path,
            "--output",
            train_dir.path,
            "--settings",
            settings_file.path,
            "--no-stratify",
        ]
    )
    main(
        [
            "score",
            "--data",
            tiny_dir,
            "--model",
            (train_dir / "model").path,
            "--output",
            score_dir.path,
        ]
    )
    expected_df = (
        (train_dir / "scores").read_table().where("origin = 'test'").drop("origin")
    )
    assert_same_table((score_dir / "scores").read_table(), expected_df)
