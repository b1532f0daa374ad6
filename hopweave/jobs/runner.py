"""Run multiple jobs as one restartable pipeline."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs.base import Job, check_no_path_overlap
from hopweave.jobs.programs import (
    DegreesJob,
    JoinJob,
    MeanJob,
    MultiplyJob,
    PartitionJob,
)
from hopweave.operators.relational import create_small_table
from hopweave.sources.publishing import check_overwrite

PROGRAMS = {
    job.NAME: job for job in (MeanJob, JoinJob, DegreesJob, MultiplyJob, PartitionJob)
}

REPORT_SCHEMA = (
    "program STRING, lines_read BIGINT, lines_used BIGINT, rows_written BIGINT"
)

log = logging.getLogger(__name__)


def run_programs(
    spark: SparkSession,
    paths: Mapping[str, Sequence[str]],
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run the named programs sequentially, each on its own paths, and return their row counts.

    All names and paths are validated before any program starts. A program whose output is complete
    and came from the same input is skipped. The first failure aborts the run.
    """
    jobs = [
        _create_job(name, job_paths, strict, replace)
        for name, job_paths in paths.items()
    ]
    for job in jobs:
        job.check(spark)
    check_no_path_overlap(spark, [path for job in jobs for path in job.written_paths()])
    reports = {job.NAME: job.finished(spark) for job in jobs}
    for job in jobs:
        if not reports[job.NAME]:
            check_overwrite(spark, job.output, replace)

    for job in jobs:
        if reports[job.NAME]:
            log.info("skipping %s: %s is complete", job.NAME, job.output)
        else:
            reports[job.NAME] = job.run(spark)
    rows = [(name, *astuple(report)) for name, report in reports.items()]
    return create_small_table(spark, rows, REPORT_SCHEMA)


def _create_job(name: str, paths: Sequence[str], strict: bool, replace: bool) -> Job:
    if name not in PROGRAMS:
        raise ValueError(f"unknown program {name!r}; choose from {', '.join(PROGRAMS)}")
    try:
        return PROGRAMS[name](*paths, strict=strict, replace=replace)
    except TypeError as error:
        raise ValueError(f"wrong number of paths for {name}: {error}") from error
