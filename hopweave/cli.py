"""Command-line interface. See ``python -m hopweave --help``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hopweave.errors import HopweaveError
from hopweave.functions.columns import total
from hopweave.incremental.graphs import DegreeDistribution, EdgeCounts, TargetSketches
from hopweave.incremental.records import KeyMeans
from hopweave.jobs.base import Job
from hopweave.jobs.conversions import EdgeListJob, StaffTableJob, export_adjacency
from hopweave.jobs.graphs import LayersJob, SpanningForestJob
from hopweave.jobs.programs import PartitionJob
from hopweave.jobs.runner import PROGRAMS, run_programs
from hopweave.jobs.validation import (
    TextInput,
    audit_product_folder,
    compare_mean_folders,
    validate_inputs,
)
from hopweave.plans.stages import save_stage
from hopweave.queries.catalog import all_queries
from hopweave.sources import formats
from hopweave.sources.publishing import check_overwrite
from hopweave.sources.readers import read_edges, read_lines, with_line_ids
from hopweave.streaming.feeds import follow_files

Action = Callable[[argparse.Namespace], object]

_RECORD_FORMATS = {
    "measurements": formats.MEASUREMENT,
    "employees": formats.EMPLOYEE,
    "departments": formats.DEPARTMENT,
    "edges": formats.EDGE,
    "matrix": formats.MATRIX_ENTRY,
    "adjacency": formats.ADJACENCY,
}
_VIEWS = {
    "means": KeyMeans,
    "edge-counts": EdgeCounts,
    "degrees": DegreeDistribution,
    "targets": TargetSketches,
}
_FLAG_HELP = {
    "strict": "fail on a malformed line instead of quarantining it",
    "replace": "take the place of an existing output, which is kept beside it",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report as JSON and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("hopweave").setLevel(logging.INFO)
    try:
        print(json.dumps(args.action(args), indent=2))
    except (HopweaveError, FileNotFoundError, ValueError) as error:
        print(f"hopweave: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hopweave")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Action, doc_source: object, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(doc_source),
            description=_get_docstring_summary(doc_source),
        )
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(
                f"--{flag}", action="store_true", help=_FLAG_HELP[flag]
            )
        return subparser

    for job_cls in (
        *PROGRAMS.values(),
        SpanningForestJob,
        LayersJob,
        EdgeListJob,
        StaffTableJob,
    ):
        _add_job_arguments(
            add_command(job_cls.NAME, _run_job, job_cls, "strict", "replace"), job_cls
        )

    resume_parser = add_command(
        "resume-partition", _resume_partition, PartitionJob.resume, "replace"
    )
    resume_parser.add_argument("intermediate")
    resume_parser.add_argument("output")

    run_parser = add_command("run", _run_programs, run_programs, "strict", "replace")
    run_parser.add_argument(
        "--program",
        action="append",
        nargs="+",
        required=True,
        metavar=("NAME", "PATH"),
        help="a program and the paths that its own command takes; may be repeated",
    )

    validate_parser = add_command(
        "validate", _validate_files, _validate_files, "replace"
    )
    validate_parser.add_argument("format", choices=_RECORD_FORMATS)
    validate_parser.add_argument("input")
    validate_parser.add_argument("output")

    adjacency_parser = add_command(
        "adjacency", _write_adjacency, _write_adjacency, "replace"
    )
    adjacency_parser.add_argument("edges")
    adjacency_parser.add_argument("output")

    merge_parser = add_command("merge", _merge_files_into_view, _merge_files_into_view)
    merge_parser.add_argument("view", choices=_VIEWS)
    merge_parser.add_argument("input")
    merge_parser.add_argument("root", help="the folder that holds the view")
    merge_parser.add_argument(
        "--every", help="keep watching the input, at an interval like '1 minute'"
    )

    compare_parser = add_command("compare", _compare, compare_mean_folders)
    compare_parser.add_argument("old")
    compare_parser.add_argument("new")

    audit_parser = add_command("audit-product", _audit_product, audit_product_folder)
    for arg_name in ("m", "n", "product"):
        audit_parser.add_argument(arg_name)

    query_parser = add_command("query", _run_query, _run_query, "replace")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")
    query_parser.add_argument(
        "--work-dir", help="where to keep what the query writes along the way"
    )

    add_command("list-queries", _list_queries, _list_queries)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job_cls: type[Job]) -> None:
    """Add a job's required fields as positional arguments and its other fields as options."""
    parser.set_defaults(job=job_cls)
    for field in dataclasses.fields(job_cls):
        if field.default is dataclasses.MISSING:
            parser.add_argument(field.name)
        elif field.name not in _FLAG_HELP:
            arg_type = str if field.default is None else type(field.default)
            option = "--" + field.name.replace("_", "-")
            parser.add_argument(option, type=arg_type, default=field.default)


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.getOrCreate()


def _run_job(args: argparse.Namespace) -> object:
    job_kwargs = {
        field.name: getattr(args, field.name) for field in dataclasses.fields(args.job)
    }
    return dataclasses.asdict(args.job(**job_kwargs).run(_get_spark_session()))


def _resume_partition(args: argparse.Namespace) -> object:
    report = PartitionJob.resume(
        _get_spark_session(), args.intermediate, args.output, args.replace
    )
    return dataclasses.asdict(report)


def _run_programs(args: argparse.Namespace) -> object:
    paths_by_program = {name: paths for name, *paths in args.program}
    if len(paths_by_program) < len(args.program):
        raise ValueError("a program may be named only once in a run")
    report = run_programs(
        _get_spark_session(), paths_by_program, args.strict, args.replace
    )
    return [row.asDict() for row in report.collect()]


def _validate_files(args: argparse.Namespace) -> object:
    """Parse text files into a typed table, quarantine malformed lines and report line counts."""
    lines = with_line_ids(read_lines(_get_spark_session(), args.input))
    text_input = TextInput(args.format, args.input, lines, _RECORD_FORMATS[args.format])
    file_counts = validate_inputs([text_input], args.output, args.replace)
    totals = [
        total(name).alias(name) for name in file_counts.columns if name.startswith("n_")
    ]
    return file_counts.select(totals).first().asDict()


def _write_adjacency(args: argparse.Namespace) -> object:
    """Convert src,dst lines (all must be valid) to adjacency lists for the partition command."""
    adjacency = export_adjacency(
        read_edges(_get_spark_session(), args.edges), args.output, args.replace
    )
    return {"rows_written": adjacency.count()}


def _merge_files_into_view(args: argparse.Namespace) -> object:
    """Merge unprocessed text files into a materialized view."""
    view = _VIEWS[args.view](_get_spark_session(), args.root)
    if args.every:
        follow_files(view, args.input, args.every).awaitTermination()
    else:
        view.deliver(read_lines(view.spark, args.input))
    return {"version": view.store.latest().number, "rows": view.result().count()}


def _compare(args: argparse.Namespace) -> object:
    status_counts = (
        compare_mean_folders(_get_spark_session(), args.old, args.new)
        .groupBy("status")
        .count()
    )
    return dict(sorted(status_counts.collect()))


def _audit_product(args: argparse.Namespace) -> object:
    report = audit_product_folder(_get_spark_session(), args.m, args.n, args.product)
    return (
        report.selectExpr("count(*) AS rows", "count_if(NOT agrees) AS wrong")
        .first()
        .asDict()
    )


def _run_query(args: argparse.Namespace) -> object:
    """Run a built-in query on a dataset directory and write the result as Parquet."""
    spark = _get_spark_session()
    query = all_queries()[args.name]
    check_overwrite(spark, args.output, args.replace)
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        args.data_dir,
        **({"work_dir": args.work_dir} if accepts_work_dir else {}),
    )
    return {"rows_written": save_stage(result, args.output, args.replace).count()}


def _list_queries(args: argparse.Namespace) -> object:
    """List the built-in queries."""
    return {
        name: _get_docstring_summary(query) for name, query in all_queries().items()
    }
