"""Load the dataset's tables in the formats that the operators expect."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hopweave.graph.edges import adjacency_to_edges, filter_valid_edges
from hopweave.graph.partition import first_seeds
from hopweave.operators.measurements import filter_valid_measurements
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import create_scratch_folder
from hopweave.sources import formats
from hopweave.sources.readers import parse_records
from hopweave.sources.restoring import restore_files
from hopweave.sources.tables import read_archive, read_table


class ArchivedText(NamedTuple):
    """A text input's archive table, line format and SQL predicate for selecting its lines."""

    table: str
    line_format: formats.LineFormat
    selection: str = "true"


TEXT_INPUTS = {
    "measurements": ArchivedText("measurement_lines", formats.MEASUREMENT),
    "employees": ArchivedText("staff_lines", formats.EMPLOYEE, "kind = 'employee'"),
    "departments": ArchivedText(
        "staff_lines", formats.DEPARTMENT, "kind = 'department'"
    ),
    "edges": ArchivedText("edge_lines", formats.EDGE),
    "m": ArchivedText("matrix_lines", formats.MATRIX_ENTRY, "side = 'M'"),
    "n": ArchivedText("matrix_lines", formats.MATRIX_ENTRY, "side = 'N'"),
    "graph": ArchivedText("adjacency_lines", formats.ADJACENCY),
}


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if provided, otherwise a new scratch folder."""
    return work_dir or create_scratch_folder(spark)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``graph_edges``."""
    return filter_valid_edges(read_table(spark, data_dir, "graph_edges"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``adjacency_lists`` table."""
    return read_table(spark, data_dir, "adjacency_lists")


def read_seeded_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of ``adjacency_lists`` and its first ten vertices as seeds."""
    adjacency_df = adjacency(spark, data_dir)
    return adjacency_to_edges(adjacency_df), first_seeds(adjacency_df)


def read_factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``matrix_m`` and ``matrix_n`` tables."""
    return read_table(spark, data_dir, "matrix_m"), read_table(
        spark, data_dir, "matrix_n"
    )


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``measurements``."""
    return filter_valid_measurements(read_table(spark, data_dir, "measurements"))


def staff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``employees`` and ``departments`` tables."""
    return read_table(spark, data_dir, "employees"), read_table(
        spark, data_dir, "departments"
    )


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the archived lines of the named input in :data:`TEXT_INPUTS`."""
    input_spec = TEXT_INPUTS[name]
    return read_archive(spark, data_dir, input_spec.table).filter(input_spec.selection)


def read_archived_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parse the named input in :data:`TEXT_INPUTS` into records, skipping malformed lines."""
    return parse_records(
        lines(spark, data_dir, name), TEXT_INPUTS[name].line_format, strict=False
    )


def restore_text_files(
    spark: SparkSession, data_dir: str, folder: str, *names: str
) -> list[str]:
    """Restore the named :data:`TEXT_INPUTS` as files under ``folder`` and return their paths."""

    def restore_input(name: str) -> str:
        path = f"{folder}/input/{name}"
        return restore_files(
            lines(spark, data_dir, name), path, ordered=name == "graph"
        )

    return run_concurrently(spark, *(partial(restore_input, name) for name in names))
