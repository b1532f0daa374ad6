"""Snapshots: intermediate tables materialized in the cluster's shared checkpoint folder.

A snapshot truncates lineage and survives executor loss. It also collects its row count and any
other aggregates during the write, so an iterative algorithm can test for convergence, or check
a size before broadcasting, without running another job.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hopweave.errors import HopweaveError
from hopweave.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[files.OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Snapshot:
    """A materialized table with its row count and the metrics observed during the write.

    It can also wrap a derived DataFrame, with ``rows`` as a guaranteed upper bound on its size.
    """

    df: DataFrame
    rows: int
    metrics: dict[str, Any] = field(default_factory=dict)
    scratch: files.OwnedFolder | None = None

    def advance(self, next_df: DataFrame, **metrics: Column) -> Snapshot:
        """Materialize the next iteration's state, then release this snapshot."""
        next_snapshot = snapshot(next_df, **metrics)
        self.release()
        return next_snapshot

    def release(self) -> None:
        """Delete the scratch files. Tables stored at a caller-provided path are not deleted."""
        if self.scratch:
            self.scratch.remove()

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise HopweaveError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopweave-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block when it exits, instead of at application exit.

    DataFrames created in the block may depend on that data, so write them out before leaving it.
    """
    scoped_folders: list[files.OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder, to be deleted at application exit."""
    folder = _reserve_scratch_folder(spark, "hopweave-work")
    files.make_folder(spark, folder.path)
    folder.remove_at_exit()
    return folder.path


def write_observed(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[int, dict[str, Any]]:
    """Write Parquet to a new folder; return the row count and the values of ``metrics``."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, expr("count(*) AS _rows"), *metric_cols).write.parquet(path)
    observed = dict(observation.get)
    return observed.pop("_rows"), observed


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``df`` and retain it until it is released or the application exits."""
    spark = df.sparkSession
    folder = _reserve_scratch_folder(spark, "hopweave-snapshot")
    try:
        row_count, observed = write_observed(df, folder.path, **metrics)
    finally:
        folder.remove_at_exit()
    return Snapshot(
        spark.read.schema(df.schema).parquet(folder.path), row_count, observed, folder
    )


def isolated_snapshot(build: Callable[[], DataFrame]) -> Snapshot:
    """Snapshot the result of ``build`` and delete any other scratch data it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(snapshot, build())


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files left by completed jobs.

    Spark removes them only after a garbage collection in the driver JVM, which rarely happens in
    a loop of a few large jobs.
    """
    spark.sparkContext._jvm.System.gc()


def _reserve_scratch_folder(spark: SparkSession, prefix: str) -> files.OwnedFolder:
    folder = files.OwnedFolder(spark, get_shared_folder(spark), prefix)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder
