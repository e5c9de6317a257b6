"""Fixtures that all tests share. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from snaplake import Lake, build_session
from snaplake.jobs import silver
from snaplake.operators import skew
from snaplake.sources import table
from tests.awkward_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        # On tiny datasets the JVM's optimising JIT compiler costs far more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def low_hot_key_threshold(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot key threshold to three rows to exercise skew handling."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)


@pytest.fixture
def no_small_tables(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force merges to use the code paths for large tables and large files."""
    monkeypatch.setattr(silver, "SMALL_TABLE_ROWS", 0)
    monkeypatch.setattr(table, "SMALL_FILE_BYTES", 0)
