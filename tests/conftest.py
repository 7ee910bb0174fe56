"""Shared fixtures for the Spark session and the input tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from formbook import build_session
from formbook.operators.groups import ROWS_PER_TASK_SETTING
from formbook.session import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "formbook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "2g",
            # Test jobs are too short to benefit from full JIT optimization or checksum files.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[int]:
    """Lower the rows-per-task limit so small groups count as oversized, and yield the limit."""
    with changed_settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        yield 40
