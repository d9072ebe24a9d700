"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
import pytest
from riskloom.sources.location import Location
from riskloom.sources.schemas import INPUT_TABLES
from tests.odd_tables import write_edge_case_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(Path(small_dir), folder)
    return str(folder)


@pytest.fixture(scope="session")
def csv_dir(tiny_dir, tmp_path_factory) -> str:
    """Write the tiny tables as typical CSV exports: uppercase headers, NA for nulls, nullable integers as floats."""
    folder = tmp_path_factory.mktemp("csv-tables")
    for name in INPUT_TABLES:
        table = pd.read_parquet(f"{tiny_dir}/{name}.parquet").rename(columns=str.upper)
        table.to_csv(
            folder / f"{name.replace('pos_cash', 'POS_CASH')}.csv",
            index=False,
            na_rep="NA",
        )
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def like_a_cluster(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
