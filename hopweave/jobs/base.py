"""Shared logic for text-to-text jobs: validation, quarantine, checkpointing and atomic output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs.intake import MALFORMED_SCHEMA, StagedInputReader
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import create_scratch_folder, scratch_scope
from hopweave.plans.stages import Stages, files_fingerprint
from hopweave.sources import files
from hopweave.sources.publishing import read_manifest, publishing, check_overwrite
from hopweave.sources.writers import save_lines

QUARANTINE_DIR = "_quarantine"


@dataclass(frozen=True)
class JobReport:
    """Counts of lines read, well-formed lines and rows written for a job run."""

    lines_read: int
    lines_used: int
    rows_written: int


@dataclass(kw_only=True)
class Job(ABC):
    """A job that reads text files and publishes an output directory atomically.

    Subclasses declare their paths as fields: one per name in ``INPUTS``, ``output`` and
    ``intermediate``. Rerunning an interrupted job resumes from its checkpointed stages.
    """

    NAME: ClassVar[str]
    INPUTS: ClassVar[tuple[str, ...]]
    PARAMETERS: ClassVar[tuple[str, ...]] = ()
    REFUSES_STALE_STAGES: ClassVar[bool] = False
    """Whether stages built from different input raise an error instead of being rebuilt."""

    strict: bool = False
    """Fail on a malformed line instead of moving it to the output's quarantine."""
    replace: bool = False
    """Overwrite existing output and any stale stages."""

    @abstractmethod
    def rows(self, reader: StagedInputReader) -> DataFrame:
        """Return the rows to publish. For text output, these are the lines in order."""

    def run(self, spark: SparkSession) -> JobReport:
        """Validate the paths, run the job and publish the output."""
        self.check(spark)
        check_overwrite(spark, self.output, self.replace)
        with scratch_scope():
            return self._publish(self._intake(spark))

    def check(self, spark: SparkSession) -> None:
        """Raise if an input is missing, or if a directory to be written overlaps another path."""
        for path in self._inputs().values():
            if not files.glob_exists(spark, path):
                raise FileNotFoundError(f"{self.NAME}: the input {path} does not exist")
        check_no_path_overlap(spark, self.written_paths(), self._inputs().values())

    def written_paths(self) -> list[str]:
        """Return the configured output and intermediate directories."""
        return [path for path in (self.output, self.intermediate) if path]

    def finished(self, spark: SparkSession) -> JobReport | None:
        """Return the previous run's report, if it completed with the same inputs and parameters."""
        manifest = read_manifest(spark, self.output)
        if manifest and manifest.get("origin") == self._origin(spark):
            return JobReport(**manifest["report"])
        return None

    def _inputs(self) -> dict[str, str]:
        return {name: getattr(self, name) for name in self.INPUTS}

    def _origin(self, spark: SparkSession) -> dict[str, Any]:
        fingerprint_tasks = [
            partial(files_fingerprint, spark, path) for path in self._inputs().values()
        ]
        return {
            "program": self.NAME,
            "parameters": {name: getattr(self, name) for name in self.PARAMETERS},
            "inputs": dict(
                zip(self.INPUTS, run_concurrently(spark, *fingerprint_tasks))
            ),
        }

    def _intake(self, spark: SparkSession) -> StagedInputReader:
        root = self.intermediate or create_scratch_folder(spark)
        rebuild = self.replace or not self.REFUSES_STALE_STAGES
        stages = Stages(spark, root, self._origin(spark), rebuild)
        return StagedInputReader(stages, self._inputs(), self.strict)

    def _publish(self, reader: StagedInputReader) -> JobReport:
        rows = self.rows(reader)
        with publishing(rows.sparkSession, self.output, self.replace) as staging:
            rows_written = self._save(rows, staging.path)
            reader.malformed().write.parquet(f"{staging.path}/{QUARANTINE_DIR}")
            report = JobReport(reader.count("read"), reader.count("used"), rows_written)
            staging.facts.update(origin=reader.stages.origin, report=asdict(report))
        return report

    def _save(self, rows: DataFrame, path: str) -> int:
        return save_lines(rows, path)


def check_no_path_overlap(
    spark: SparkSession, written: Sequence[str], read: Iterable[str] = ()
) -> None:
    """Raise if a path in ``written`` equals, contains or is inside any other given path."""
    paths = [f"{files.qualify_path(spark, path)}/" for path in (*written, *read)]
    for i, target in enumerate(paths[: len(written)]):
        for other in paths[i + 1 :]:
            if target.startswith(other) or other.startswith(target):
                raise ValueError(f"the paths {target} and {other} overlap")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed lines quarantined by the job that wrote ``output``."""
    return spark.read.schema(MALFORMED_SCHEMA).parquet(
        f"{output}/{QUARANTINE_DIR}/*.parquet"
    )
