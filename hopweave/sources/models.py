"""Persistence for fitted models: a published folder of Parquet tables and scalar parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from hopweave.plans.snapshots import Snapshot
from hopweave.sources.publishing import read_manifest, publishing


def save_model(components: dict[str, Any], path: str, replace: bool = False) -> None:
    """Write each snapshot in ``components`` as a table, and the other values to the manifest."""
    tables = {
        name: value for name, value in components.items() if isinstance(value, Snapshot)
    }
    spark = next(iter(tables.values())).df.sparkSession
    with publishing(spark, path, replace) as staged:
        for name, table in tables.items():
            table.df.write.parquet(f"{staged.path}/{name}")
        staged.facts["tables"] = {name: table.rows for name, table in tables.items()}
        staged.facts["parameters"] = {
            key: components[key] for key in components.keys() - tables.keys()
        }


def load_model(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the model components written by :func:`save_model`."""
    manifest = read_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no complete model")
    tables = {
        name: Snapshot(spark.read.parquet(f"{path}/{name}"), row_count)
        for name, row_count in manifest["tables"].items()
    }
    return {**tables, **manifest["parameters"]}
