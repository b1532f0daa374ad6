"""Named checkpoint tables that allow an interrupted job to resume."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from hopweave.errors import StaleStageError
from hopweave.plans.snapshots import Snapshot, write_observed
from hopweave.sources.publishing import read_manifest, publishing

log = logging.getLogger(__name__)


def save_stage(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Publish ``df`` as Parquet with its schema and return a DataFrame that reads it back."""
    with publishing(df.sparkSession, path, replace) as staging:
        staging.facts.update(_write_table(df, staging.path, metrics={}))
    return _open_table(df.sparkSession, path, staging.facts).df


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved stage, raising ``FileNotFoundError`` if it is missing or incomplete."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete table")
    return _open_table(spark, path, manifest).df


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the paths, sizes and modification times of the files under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return rows_fingerprint(files_df.select("path", "length", "modificationTime"))


def rows_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows that is sensitive to duplicates."""
    row_hash = xxhash64(*df.columns).cast("decimal(28,0)")
    row_count, digest = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{row_count}:{digest or 0}"


class Stages:
    """The checkpointed stages of one job, each in its own folder under ``root``.

    ``origin`` is a JSON-serializable description of the job's input and parameters. A completed
    stage with a matching origin is reused as is. A stage with a different origin raises
    ``StaleStageError``, or is rebuilt if ``replace`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        origin: dict[str, Any],
        replace: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.origin = origin
        self._replace = replace

    @classmethod
    def reopen(cls, spark: SparkSession, root: str, first_stage: str) -> Stages:
        """Open a previous run's stages using the origin in its first stage's manifest."""
        manifest = read_manifest(spark, f"{root}/{first_stage}")
        if manifest is None:
            raise FileNotFoundError(
                f"{root} holds no complete stage named {first_stage}"
            )
        return cls(spark, root, manifest["origin"])

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        check: Callable[[dict[str, Any]], None] = lambda metrics: None,
        **metrics: Column,
    ) -> Snapshot:
        """Return stage ``name``, calling ``build`` only if no completed stage can be reused.

        ``check`` validates the values of ``metrics``. If it raises, a new stage is discarded.
        """
        path = f"{self.root}/{name}"
        manifest = read_manifest(self.spark, path)
        if manifest and manifest.get("origin") == self.origin:
            log.info("continuing from the stored stage %s", path)
            check(manifest["metrics"])
            return _open_table(self.spark, path, manifest)
        if manifest and not self._replace:
            raise StaleStageError(
                f"{path} was made from {manifest.get('origin')}, not {self.origin}"
            )
        with publishing(self.spark, path, replace=True) as staging:
            staging.facts.update(
                _write_table(build(), staging.path, metrics), origin=self.origin
            )
            check(staging.facts["metrics"])
        return _open_table(self.spark, path, staging.facts)


def _write_table(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> dict[str, Any]:
    row_count, observed = write_observed(df, path, **metrics)
    return {"schema": df.schema.jsonValue(), "rows": row_count, "metrics": observed}


def _open_table(spark: SparkSession, path: str, manifest: dict[str, Any]) -> Snapshot:
    df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    return Snapshot(df, manifest["rows"], manifest["metrics"])
