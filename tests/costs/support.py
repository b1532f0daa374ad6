"""Helpers for simulating large inputs with synthetic data and measuring shuffle sizes."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event, Thread

from pyspark.sql import DataFrame, SparkSession

from hopweave.plans.sizing import ROWS_PER_TASK_SETTING


def session_with_task_budget(spark: SparkSession, rows_per_task: int) -> SparkSession:
    """Create a session that only broadcasts tables of at most ``rows_per_task / 4`` rows."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def random_edges(spark: SparkSession, num_vertices: int, num_edges: int) -> DataFrame:
    endpoints = [
        f"pmod(xxhash64(id, '{col}'), {num_vertices}) AS {col}"
        for col in ("src", "dst")
    ]
    return spark.range(num_edges).selectExpr(*endpoints)


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[Counter]:
    """Measure the bytes written by each shuffle in the ``with`` block.

    Shuffle files are polled in the background because Spark may delete them before the block exits.
    """
    local_dir = Path(
        os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")
    )
    pattern = "blockmgr-*/*/shuffle_*.data"
    preexisting = set(local_dir.glob(pattern))
    file_sizes = {}
    sizes = Counter()
    stop_event = Event()

    def record_file_sizes() -> None:
        for path in set(local_dir.glob(pattern)) - preexisting:
            with suppress(FileNotFoundError):
                file_sizes[path.name] = path.stat().st_size

    def poll() -> None:
        while not stop_event.wait(0.2):
            record_file_sizes()

    poller = Thread(target=poll)
    poller.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        poller.join()
    record_file_sizes()
    for name, size in file_sizes.items():
        sizes[name.split("_")[1]] += size
    assert sizes, "no shuffle file was seen"
