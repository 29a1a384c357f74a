"""Shared fixtures for the local Spark session and the sample data directories."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from ratelens.sources.store import ArtifactStore
from tests.support import LARGE_TABLE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture
def reported(caplog: pytest.LogCaptureFixture) -> Callable[[str], list]:
    """Return a function that lists the arguments of captured log messages containing `text`."""
    caplog.set_level(logging.INFO, "ratelens")
    return lambda text: [
        record.args for record in caplog.records if text in str(record.msg)
    ]


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> ArtifactStore:
    return ArtifactStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force small tables through the large-table code paths."""
    configure(LARGE_TABLE_SETTINGS)
