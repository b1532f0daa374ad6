"""Incremental queries that initialize from the typed tables, then merge the archived text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopweave.incremental.graphs import DegreeDistribution, EdgeCounts, PartitionLabels
from hopweave.incremental.matrices import MatrixProduct, union_factors
from hopweave.incremental.records import DepartmentDirectory, KeyMeans
from hopweave.queries import inputs, sql
from hopweave.sources.tables import read_archive

MERGED_MEANS_SQL = f"""
WITH {sql.VALID_MEASUREMENTS}, {sql.PARSED_MEASUREMENTS}
SELECT key_id, count(*) AS n_values, avg(val) AS mean
FROM (SELECT key_id, val FROM readings UNION ALL SELECT key_id, val FROM parsed_measurements)
GROUP BY key_id"""


def merge_key_means(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the mean per key after two overlapping batches: the first file, then all files."""
    view = KeyMeans(spark, f"{inputs.resolve_work_folder(spark, work_dir)}/means")
    view.start(inputs.measurements(spark, data_dir))
    lines = inputs.lines(spark, data_dir, "measurements")
    first_file = lines.select(F.min("file_name")).first()[0]
    view.deliver(lines.filter(col("file_name") == first_file))
    view.deliver(lines)
    return view.result()


MERGED_EDGE_COUNTS_SQL = f"""
WITH {sql.EDGES}, {sql.PARSED_EDGES}
SELECT src, dst, count(*) AS n_edges,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM (SELECT src, dst, false AS is_new FROM edges UNION ALL SELECT src, dst, true FROM parsed_edges)
GROUP BY src, dst"""


def merge_edge_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each distinct edge and its occurrence count after merging the edge files."""
    view = EdgeCounts(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/edge_counts"
    )
    view.start(inputs.edges(spark, data_dir))
    view.deliver(inputs.lines(spark, data_dir, "edges"))
    return view.result()


DEGREE_SHIFT_SQL = f"""
WITH {sql.DEGREES}, {sql.PARSED_EDGES},
grown AS (
  SELECT count(*) AS degree
  FROM (SELECT src FROM edges UNION ALL SELECT src FROM parsed_edges) GROUP BY src)
SELECT degree, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
FROM (SELECT degree, true AS is_old FROM degrees UNION ALL SELECT degree, false FROM grown)
GROUP BY degree"""


def merge_degree_distribution(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the out-degree histogram before and after merging the edge files."""
    view = DegreeDistribution(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/degrees"
    )
    view.start(inputs.edges(spark, data_dir))
    view.deliver(inputs.lines(spark, data_dir, "edges"))
    return view.shift_since(version=1)


MERGED_PRODUCT_SQL = f"""
WITH {sql.FACTORS}, {sql.PARSED_ENTRIES},
entries AS (
  SELECT side, i, j, v, true AS is_new FROM parsed_entries
  UNION ALL SELECT 'M', *, false FROM m UNION ALL SELECT 'N', *, false FROM n)
SELECT a.i, b.j, sum(a.v * b.v) AS v, bool_and(a.is_new OR b.is_new) AS is_new
FROM entries a JOIN entries b ON a.j = b.i WHERE a.side = 'M' AND b.side = 'N' GROUP BY a.i, b.j"""


def merge_matrix_product(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add the matrix files to both factors and return their product with new cells flagged."""
    view = MatrixProduct(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/product"
    )
    view.start(union_factors(*inputs.read_factors(spark, data_dir)))
    view.deliver(read_archive(spark, data_dir, "matrix_lines"))
    return view.growth_since(version=1)


LABEL_MOVES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_GRAPH}, {sql.PARSED_ADJACENCY},
all_arcs AS (SELECT * FROM arcs UNION SELECT id, unnest(adjacent) FROM parsed_adjacency),
{sql.nearest_seeds_ctes("relabelled", "all_arcs")}
SELECT id, b.centroid, b.depth, a.centroid AS old_centroid, a.depth AS old_depth
FROM relabelled b LEFT JOIN labelled a USING (id)"""


def merge_partition_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each vertex's cluster before and after merging edges from the adjacency files."""
    view = PartitionLabels(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/labels"
    )
    view.start(inputs.adjacency(spark, data_dir))
    view.deliver(inputs.lines(spark, data_dir, "graph"))
    return view.moves_since(version=1)


REFRESHED_STAFF_SQL = f"""
WITH {sql.PARSED_DEPARTMENTS},
changes AS (SELECT dno, arg_max(dname, line_id) AS dname FROM parsed_departments GROUP BY dno),
directory AS (
  SELECT dno, dname, false AS refreshed FROM departments ANTI JOIN changes USING (dno)
  UNION ALL SELECT dno, dname, true FROM changes)
SELECT dno, ename, dname, refreshed FROM employees JOIN directory USING (dno)"""


def upsert_departments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert records from the department files and return the employee-department join."""
    employees, departments = inputs.staff(spark, data_dir)
    view = DepartmentDirectory(
        spark, f"{inputs.resolve_work_folder(spark, work_dir)}/staff", employees
    )
    view.start(departments)
    view.deliver(inputs.lines(spark, data_dir, "departments"))
    return view.result()
