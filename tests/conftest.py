"""Shared fixtures: the Spark session, an empty lake and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from farelake.operators import changes
from farelake.session import build_session
from farelake.storage.lake import Lake
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a local session in a time zone far from UTC, since results must not depend on it."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.host": "127.0.0.1",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of source tables generated at the smallest scale factor."""
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return a data directory with enough trips to evaluate estimates and models."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small source tables in which almost every row is an edge case."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def small_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the bucket size so that merges split even a hundred-row table into buckets."""
    monkeypatch.setattr(changes, "BUCKET_ROWS", 20)


@pytest.fixture
def tiny_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the bucket size so that merges split even a table of a few rows into buckets."""
    monkeypatch.setattr(changes, "BUCKET_ROWS", 1)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
