"""Edge lists, adjacency lists and the conversions between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
)

from hopweave.functions.columns import explode_rows
from hopweave.operators.ranking import add_row_numbers, rank_in_group
from hopweave.operators.relational import union_all
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import Snapshot, snapshot

NEIGHBOURS_PER_LINE = 1000


def filter_valid_edges(df: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for rows where both endpoints are non-null."""
    return df.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode ``(id, adjacent)`` rows into edges, keeping duplicates and dropping nulls."""
    return filter_valid_edges(
        adjacency.selectExpr("id AS src", "explode(adjacent) AS dst")
    )


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def get_listed_ids(adjacency: DataFrame) -> DataFrame:
    """Return the distinct non-null values of the ``id`` column."""
    return adjacency.select("id").filter(isnotnull("id")).distinct()


def get_all_adjacency_ids(adjacency: DataFrame) -> DataFrame:
    """Return the distinct ids of vertices that have an adjacency row or appear as a neighbour."""
    targets = adjacency_to_edges(adjacency).select("dst")
    return get_listed_ids(adjacency.select("id").union(targets))


def build_self_loops(vertices: DataFrame) -> DataFrame:
    """Build a self-loop for each vertex so it is included in its own neighbour aggregation."""
    return vertices.selectExpr("id AS src", "id AS dst")


def count_edges_per_pair(edges: DataFrame) -> DataFrame:
    """Return each distinct ``(src, dst)`` pair with its edge count, ``n_edges``."""
    return edges.groupBy("src", "dst").agg(count("*").alias("n_edges"))


def get_canonical_endpoints() -> list[Column]:
    """Return columns for an edge's smaller and larger endpoint, aliased ``lo`` and ``hi``."""
    return [least("src", "dst").alias("lo"), greatest("src", "dst").alias("hi")]


def to_undirected_links(edges: DataFrame) -> DataFrame:
    """Return the simple undirected graph (``lo < hi``) with edge counts for each direction."""
    links = edges.filter("src != dst").groupBy(*get_canonical_endpoints())
    return links.agg(
        expr("count_if(src < dst) AS n_forward"),
        expr("count_if(src > dst) AS n_backward"),
    )


def to_simple_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per undirected link, with ``src < dst``."""
    return to_undirected_links(edges).selectExpr("lo AS src", "hi AS dst")


def deduplicate_links(edges: DataFrame) -> DataFrame:
    """Deduplicate like :func:`to_simple_edges`, but keep self-loops so no vertex is dropped."""
    return edges.select(*get_canonical_endpoints()).distinct().toDF("src", "dst")


def count_neighbours(links: DataFrame) -> DataFrame:
    """Return ``(id, degree)`` from the output of :func:`deduplicate_links`, ignoring self-loops."""
    endpoints = links.selectExpr(
        "explode(array(src, dst)) AS id", "src != dst AS is_proper"
    )
    return endpoints.groupBy("id").agg(count_if("is_proper").alias("degree"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving all other columns."""
    forward = {name: name for name in edges.columns}
    return edges.select(explode_rows(forward, {**forward, "src": "dst", "dst": "src"}))


def symmetrize_with_direction(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with a ``forward`` flag marking the original."""
    return edges.select(
        explode_rows(
            {"src": "src", "dst": "dst", "forward": lit(True)},
            {"src": "dst", "dst": "src", "forward": lit(False)},
        )
    )


def join_vertex_attributes(
    edges: DataFrame,
    vertices: Snapshot,
    columns: Sequence[str],
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Left-join vertex columns onto each edge's endpoints as ``src_<name>`` and ``dst_<name>``.

    The added columns are null for an endpoint with no match in ``vertices``.
    """
    joined = edges
    for endpoint in ends:
        lookup = vertices.df.selectExpr(
            f"id AS {endpoint}", *(f"{c} AS {endpoint}_{c}" for c in columns)
        )
        joined = lookup_join(
            joined, lookup, endpoint, "left", vertices.rows, keys_like=edges
        )
    return joined


def apply_group_merges(
    members: DataFrame, merges: Snapshot, group_col: str
) -> DataFrame:
    """Remap each member's ``group_col`` using ``merges``, leaving unmatched groups unchanged."""
    targets = merges.df.selectExpr(f"{group_col} AS _target", f"id AS {group_col}")
    joined = lookup_join(members, targets, group_col, "left", merges.rows)
    return joined.withColumn(group_col, coalesce("_target", group_col)).select(
        *members.columns
    )


def relabel_groups_by_min_id(members: DataFrame, group_col: str) -> DataFrame:
    """Relabel each group in ``(id, <group_col>)`` with its smallest id and add its ``size``."""
    groups = snapshot(
        members.groupBy(group_col).agg(F.min("id").alias("least"), _size_column())
    )
    joined = lookup_join(members, groups.df, group_col, table_rows=groups.rows)
    return joined.select("id", col("least").alias(group_col), "size")


def with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    """Add the ``size`` of each member's group to ``(id, <group_col>)``."""
    groups = snapshot(members.groupBy(group_col).agg(_size_column()))
    joined = lookup_join(members, groups.df, group_col, table_rows=groups.rows)
    return joined.select("id", group_col, "size")


def edges_to_adjacency(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    per_line: int = NEIGHBOURS_PER_LINE,
) -> DataFrame:
    """Return adjacency text as ``(id, piece, line)``, up to ``per_line`` sorted neighbours each.

    Any vertex in ``vertices`` (default: all edge endpoints) with no outgoing edge gets a line with
    only its id. The neighbours of a high-degree vertex are ranked across tasks and never collected
    into a single list.
    """
    chunk_index = expr(f"int(rank DIV {per_line:d}) AS piece")
    chunks = (
        rank_in_group(edges.select("src", "dst"), "src", ["dst"])
        .groupBy(col("src").alias("id"), chunk_index)
        .agg(sort_array(collect_list("dst")).cast("array<string>").alias("targets"))
    )
    candidates = (
        edges.selectExpr("dst AS id").distinct() if vertices is None else vertices
    )
    dangling = candidates.join(
        edges.selectExpr("src AS id").distinct(), "id", "left_anti"
    )
    lines = union_all(chunks, dangling.select("id", lit(0).alias("piece")))
    return lines.select(
        "id", "piece", expr("concat_ws(',', string(id), targets) AS line")
    )


def assign_dense_ids(edges: DataFrame) -> DataFrame:
    """Return ``(id, number)``, numbering vertices consecutively from 0 in ascending id order."""
    return add_row_numbers(get_vertex_ids(edges), ["id"], "number")


def compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, share)``: the fraction of each source's edges going to each target."""
    degrees = snapshot(edges.groupBy("src").agg(count("*").alias("degree")))
    pairs = lookup_join(
        count_edges_per_pair(edges), degrees.df, "src", "inner", degrees.rows, edges
    )
    return pairs.selectExpr("src", "dst", "n_edges / degree AS share")


def build_transition_matrix(edges: DataFrame, dense_ids: DataFrame) -> DataFrame:
    """Build the row-normalised transition matrix as ``(src, dst, i, j, v)``.

    ``dense_ids`` is the materialised output of :func:`assign_dense_ids`.
    """
    indexed = join_vertex_attributes(
        compute_transition_probabilities(edges),
        Snapshot(dense_ids, dense_ids.count()),
        ["number"],
    )
    return indexed.selectExpr(
        "src", "dst", "src_number AS i", "dst_number AS j", "share AS v"
    )


def _size_column() -> Column:
    return count("*").alias("size")
