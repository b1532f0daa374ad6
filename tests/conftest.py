"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hopweave.plans.sizing import ROWS_PER_TASK_SETTING
from tests.datasets import Dataset, edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session, deliberately in a time zone with a fractional-hour UTC offset."""
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.default.parallelism", os.environ.get("TEST_PARALLELISM", "8"))
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "4m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Create a session with few rows per task, so small tables are salted and never broadcast."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "120")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def dataset(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Dataset]:
    """Yield each dataset, submitting the selected tests' queries up front to run concurrently."""
    name = request.param
    if name == "sample":
        data_dir = request.getfixturevalue("sample_dir")
    else:
        tables = edge_case_tables() if name == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(name), tables)
    session = request.getfixturevalue("cramped" if name == "awkward" else "spark")
    selected = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    queries = [params["query"] for params in selected if params.get("dataset") == name]
    pool = ThreadPoolExecutor(max_workers=8)
    yield Dataset(name, data_dir, session, queries, pool)
    pool.shutdown(cancel_futures=True)
