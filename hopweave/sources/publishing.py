"""Atomic publishing of output folders.

Output is written to a hidden staging folder next to its destination, given a manifest and then
renamed. The manifest records the data size in bytes, so a partial write or copy is detected even
on a file system without atomic renames.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from hopweave.errors import OutputExistsError
from hopweave.sources import files

MANIFEST = "_MANIFEST.json"

log = logging.getLogger(__name__)


@dataclass
class StagedOutput:
    """A staging folder and the metadata to record in its manifest."""

    path: str
    facts: dict[str, Any] = field(default_factory=dict)


def check_overwrite(spark: SparkSession, path: str, replace: bool) -> None:
    """Raise if ``path`` exists and ``replace`` is false."""
    if not replace and files.exists(spark, path):
        raise OutputExistsError(
            f"{path} already exists; choose another path or ask to replace it"
        )


@contextmanager
def publishing(
    spark: SparkSession, path: str, replace: bool = False
) -> Iterator[StagedOutput]:
    """Yield a staging folder to write to, and move it to ``path`` if the block succeeds.

    With ``replace``, existing data at ``path`` stays readable until staging is complete and is
    then backed up next to it as ``_<name>.replaced-<id>``, so a mistyped path never destroys data.
    """
    check_overwrite(spark, path, replace)
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    folder = files.OwnedFolder(spark, parent, f"_{name}.draft")
    staged = StagedOutput(folder.path)
    try:
        yield staged
        manifest = {**staged.facts, "bytes": files.size_in_bytes(spark, staged.path)}
        files.write_json(spark, f"{staged.path}/{MANIFEST}", manifest)
        if replace and files.exists(spark, path):
            backup_path = f"{parent}/_{name}.replaced-{uuid.uuid4().hex}"
            files.rename(spark, path, backup_path)
            log.warning("the earlier contents of %s are kept in %s", path, backup_path)
        files.rename(spark, staged.path, path)
    except BaseException:
        folder.remove()
        raise


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return a folder's manifest, or None if it is missing or the data size does not match."""
    manifest_path = f"{path}/{MANIFEST}"
    if not files.exists(spark, manifest_path):
        return None
    manifest = files.read_json(spark, manifest_path)
    data_bytes = files.size_in_bytes(spark, path) - files.size_in_bytes(
        spark, manifest_path
    )
    return manifest if manifest["bytes"] == data_bytes else None
