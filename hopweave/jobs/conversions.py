"""Jobs that convert data between the programs' input formats."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hopweave.graph import edges as graph
from hopweave.graph.clusters import find_ghost_vertices
from hopweave.graph.degrees import out_degrees
from hopweave.graph.partition import with_unassigned
from hopweave.jobs.base import StagedInputReader, Job
from hopweave.matrix.cells import cells, transpose
from hopweave.operators.relational import sort_by_key, tagged_union, union_all
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import Snapshot, snapshot, write_observed
from hopweave.plans.stages import save_stage
from hopweave.sources import formats
from hopweave.sources.publishing import publishing, check_overwrite
from hopweave.sources.readers import parse_records, read_lines, with_line_ids
from hopweave.sources.writers import (
    to_delimited_lines,
    to_key_value_lines,
    save_lines,
    write_lines,
)

_EXPORTED_CELL_FORMAT = formats.RecordFormat(
    formats.MATRIX_ENTRY.schema, sep="\t", finite=False
)


@dataclass
class EdgeListJob(Job):
    """Read adjacency lines and write one ``src,dst`` line per neighbour."""

    NAME = "edge-list"
    INPUTS = ("graph",)

    graph: str
    output: str
    intermediate: str | None = None

    def rows(self, reader: StagedInputReader) -> DataFrame:
        [adjacency] = reader.records(graph=formats.ADJACENCY)
        return to_delimited_lines(graph.adjacency_to_edges(adjacency))


@dataclass
class StaffTableJob(Job):
    """Read employees (tag 0) and departments (tag 1) and write them as one Parquet table."""

    NAME = "staff-table"
    INPUTS = ("employees", "departments")

    employees: str
    departments: str
    output: str
    intermediate: str | None = None

    def rows(self, reader: StagedInputReader) -> DataFrame:
        inputs = reader.records(
            employees=formats.EMPLOYEE, departments=formats.DEPARTMENT
        )
        return tagged_union(*inputs).select("tag", "dno", "ename", "address", "dname")

    def _save(self, df: DataFrame, path: str) -> int:
        rows_written, _ = write_observed(df, path)
        return rows_written


def export_adjacency(edges: DataFrame, output: str, replace: bool = False) -> DataFrame:
    """Write edges as adjacency lines ordered by vertex, and return ``(id, piece, line)``."""
    check_overwrite(edges.sparkSession, output, replace)
    adjacency = snapshot(graph.edges_to_adjacency(edges)).df
    write_lines(sort_by_key(adjacency, ["id", "piece"]).select("line"), output, replace)
    return adjacency


def export_transition_matrix(
    edges: DataFrame, dense_ids_path: str, matrix_path: str, replace: bool = False
) -> DataFrame:
    """Write the dense vertex IDs as a table, and the transition matrix as ``i,j,v`` lines.

    Returns the cells with their original vertex IDs: ``(src, dst, i, j, v)``.
    """
    for path in (dense_ids_path, matrix_path):
        check_overwrite(edges.sparkSession, path, replace)
    dense_ids = save_stage(graph.assign_dense_ids(edges), dense_ids_path, replace)
    matrix = snapshot(graph.build_transition_matrix(edges, dense_ids)).df
    write_lines(to_delimited_lines(matrix.select("i", "j", "v")), matrix_path, replace)
    return matrix


def export_sorted_matrix(
    matrix: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write the cells in coordinate order to ``<output>/rows`` and ``<output>/transposed``.

    Returns ``(layout, i, j, v, line_no)`` as read back from the files.
    """
    spark = matrix.sparkSession
    with publishing(spark, output, replace) as staging, snapshot(
        cells(matrix)
    ) as cleaned:
        layouts = {"rows": cleaned.df, "transposed": transpose(cleaned.df)}
        writes = [
            partial(
                save_lines,
                to_key_value_lines(layout, ["i", "j"]),
                f"{staging.path}/{name}",
            )
            for name, layout in layouts.items()
        ]
        lines_per_layout, _ = run_concurrently(spark, *writes)

    def read_layout(name: str) -> DataFrame:
        records = parse_records(
            read_lines(spark, f"{output}/{name}"), _EXPORTED_CELL_FORMAT, keep=["pos"]
        )
        return records.select(lit(name).alias("layout"), "*")

    exported = with_line_ids(union_all(*map(read_layout, layouts)))
    line_offset = when(col("layout") == "rows", 0).otherwise(lines_per_layout)
    return exported.withColumn("line_no", col("line_id") - line_offset).drop(
        "pos", "line_id"
    )


def export_shards(
    adjacency: DataFrame, labels: Snapshot, output: str, replace: bool = False
) -> DataFrame:
    """Partition a labelled graph into one directory per cluster, writing every edge exactly once.

    ``<output>/adjacency/shard=<centroid>`` holds a cluster's adjacency lines; unassigned vertices
    go to ``shard=unreached``. ``<output>/ghosts`` lists each shard's remote destination vertices
    and the shards that own them. Returns ``(shard, id, is_ghost, home, n_edges)``.
    """
    spark = adjacency.sparkSession
    edges = graph.adjacency_to_edges(adjacency)
    with publishing(spark, output, replace) as staging:
        vertices = with_unassigned(labels.df, adjacency).select("id")
        lines = graph.edges_to_adjacency(edges, vertices).withColumnRenamed("id", "src")
        sharded = graph.join_vertex_attributes(
            lines, labels, ["centroid"], ends=["src"]
        ).selectExpr("coalesce(string(src_centroid), 'unreached') AS shard", "line")
        ghost_writer = find_ghost_vertices(edges, labels).write.partitionBy("shard")
        run_concurrently(
            spark,
            partial(
                sharded.write.partitionBy("shard").text, f"{staging.path}/adjacency"
            ),
            partial(ghost_writer.parquet, f"{staging.path}/ghosts"),
        )

    ghosts = spark.read.schema("id BIGINT, home BIGINT, shard BIGINT").parquet(
        f"{output}/ghosts"
    )
    owned_vertices = labels.df.join(
        out_degrees(edges).withColumnRenamed("src", "id"), "id", "left"
    )
    return owned_vertices.selectExpr(
        "centroid AS shard",
        "id",
        "false AS is_ghost",
        "centroid AS home",
        "coalesce(degree, 0) AS n_edges",
    ).union(ghosts.selectExpr("shard", "id", "true", "home", "0L"))
