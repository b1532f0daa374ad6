"""Queries that run the text-to-text jobs on the dataset's archived files and read their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.jobs.conversions import EdgeListJob, StaffTableJob
from hopweave.jobs.graphs import LayersJob, SpanningForestJob
from hopweave.jobs.programs import (
    DegreesJob,
    JoinJob,
    MeanJob,
    MultiplyJob,
    PartitionJob,
)
from hopweave.jobs.runner import run_programs
from hopweave.jobs.validation import (
    TextInput,
    audit_product_folder,
    compare_mean_folders,
    validate_inputs,
)
from hopweave.operators.relational import group_mean
from hopweave.plans.parallel import run_concurrently
from hopweave.queries import inputs, sql
from hopweave.sources import formats
from hopweave.sources.readers import read_edges, read_result
from hopweave.sources.restoring import restore_files
from hopweave.sources.tables import read_table
from hopweave.sources.writers import write_text

TEXT_MEANS_SQL = f"""
WITH {sql.PARSED_MEASUREMENTS}
SELECT key_id, avg(val) AS mean FROM parsed_measurements GROUP BY key_id"""


def mean_per_key_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the mean job on the measurement files and return the mean per key."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    job = MeanJob(
        *inputs.restore_text_files(spark, data_dir, base_dir, "measurements"),
        f"{base_dir}/means",
    )
    job.run(spark)
    return read_result(spark, job.output, "key_id INT, mean DOUBLE")


TEXT_JOIN_SQL = f"""
WITH {sql.PARSED_EMPLOYEES}, {sql.PARSED_DEPARTMENTS}
SELECT dno, ename, dname FROM parsed_employees JOIN parsed_departments USING (dno)"""


def employee_join_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the join job on the staff files and return all matching employee-department pairs."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    staff_files = inputs.restore_text_files(
        spark, data_dir, base_dir, "employees", "departments"
    )
    job = JoinJob(*staff_files, f"{base_dir}/staff", intermediate=f"{base_dir}/stages")
    job.run(spark)
    return job.pairs(spark)


TEXT_DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.PARSED_EDGES}
SELECT degree, count(*) AS n_vertices
FROM (SELECT count(*) AS degree FROM parsed_edges GROUP BY src) GROUP BY degree"""


def degree_distribution_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the degree job on the edge files and return the vertex count per out-degree."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    job = DegreesJob(
        *inputs.restore_text_files(spark, data_dir, base_dir, "edges"),
        f"{base_dir}/distribution",
    )
    job.run(spark)
    return read_result(spark, job.output, "degree BIGINT, n_vertices BIGINT")


TEXT_PRODUCT_SQL = f"""
WITH {sql.PARSED_ENTRIES}
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM parsed_entries m JOIN parsed_entries n ON m.j = n.i
WHERE m.side = 'M' AND n.side = 'N' GROUP BY m.i, n.j"""


def matrix_multiply_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the multiply job on the matrix files and return the sparse product."""
    job = _run_multiply_job(spark, data_dir, work_dir)
    return read_result(spark, job.output, formats.MATRIX_ENTRY.schema)


def product_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the multiply job, then validate each output row against the input files."""
    job = _run_multiply_job(spark, data_dir, work_dir)
    return audit_product_folder(spark, job.m, job.n, job.output)


def _run_multiply_job(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> MultiplyJob:
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    m_path, n_path = inputs.restore_text_files(spark, data_dir, base_dir, "m", "n")
    job = MultiplyJob(m_path, n_path, f"{base_dir}/stages", f"{base_dir}/product")
    job.run(spark)
    return job


TEXT_CLUSTER_SIZES_SQL = f"""
WITH RECURSIVE {sql.LABELLED_TEXT_GRAPH}
SELECT centroid, count(*) AS size FROM labelled GROUP BY centroid"""


def graph_partition_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the partition job on the adjacency files; return the sizes of ten eight-hop clusters."""
    job = _create_partition_job(spark, data_dir, work_dir)
    job.run(spark)
    return read_result(spark, job.output, "centroid BIGINT, size BIGINT")


CLUSTER_GROWTH_SQL = f"""
WITH RECURSIVE {sql.LABELLED_TEXT_GRAPH}
SELECT CAST(round_no AS INT) AS round_no, centroid, count(*) AS size
FROM (SELECT centroid, unnest(range(depth, 9)) AS round_no FROM labelled) GROUP BY ALL"""


def graph_partition_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Stop the partition job early, resume from saved state, and return cluster sizes per round."""
    job = _create_partition_job(spark, data_dir, work_dir)
    job.run_until(spark, stop_after)
    PartitionJob.resume(spark, job.intermediate, job.output)
    return job.sizes_by_round(spark)


def _create_partition_job(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> PartitionJob:
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    [graph_path] = inputs.restore_text_files(spark, data_dir, base_dir, "graph")
    return PartitionJob(graph_path, f"{base_dir}/stages", f"{base_dir}/sizes")


_PARSE_STATUSES = f"""
{sql.PARSED_MEASUREMENTS}, {sql.PARSED_EMPLOYEES}, {sql.PARSED_DEPARTMENTS},
{sql.PARSED_EDGES}, {sql.PARSED_ENTRIES}, {sql.PARSED_ADJACENCY},
verdicts AS (
  SELECT 'measurement_lines' AS table_name, file_name, line_id, verdict FROM judged_measurements
  UNION ALL SELECT 'staff_lines', file_name, line_id, verdict FROM judged_employees
  UNION ALL SELECT 'staff_lines', file_name, line_id, verdict FROM judged_departments
  UNION ALL SELECT 'edge_lines', file_name, line_id, verdict FROM judged_edges
  UNION ALL SELECT 'matrix_lines', file_name, line_id, verdict FROM judged_entries
  UNION ALL SELECT 'adjacency_lines', file_name, line_id, verdict FROM judged_adjacency)"""

PROGRAM_REPORT_SQL = f"""
WITH {_PARSE_STATUSES},
outputs(program, table_name, rows_written) AS (
  SELECT 'mean', 'measurement_lines', count(*) FROM ({TEXT_MEANS_SQL})
  UNION ALL SELECT 'join', 'staff_lines', count(*) FROM ({TEXT_JOIN_SQL})
  UNION ALL SELECT 'degrees', 'edge_lines', count(*) FROM ({TEXT_DEGREE_DISTRIBUTION_SQL})
  UNION ALL SELECT 'multiply', 'matrix_lines', count(*) FROM ({TEXT_PRODUCT_SQL})
  UNION ALL SELECT 'partition', 'adjacency_lines', count(*) FROM ({TEXT_CLUSTER_SIZES_SQL}))
SELECT program, count(verdict) AS lines_read,
       count(*) FILTER (verdict = 'good') AS lines_used, rows_written
FROM outputs LEFT JOIN verdicts USING (table_name) GROUP BY program, rows_written"""


def run_all_programs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the five programs as a restartable pipeline and report their input and output counts."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    restored_paths = inputs.restore_text_files(
        spark, data_dir, base_dir, *inputs.TEXT_INPUTS
    )
    input_paths = dict(zip(inputs.TEXT_INPUTS, restored_paths))
    program_paths = {
        "mean": [input_paths["measurements"], f"{base_dir}/mean"],
        "join": [
            input_paths["employees"],
            input_paths["departments"],
            f"{base_dir}/join",
        ],
        "degrees": [input_paths["edges"], f"{base_dir}/degrees"],
        "multiply": [
            input_paths["m"],
            input_paths["n"],
            f"{base_dir}/multiply.stages",
            f"{base_dir}/multiply",
        ],
        "partition": [
            input_paths["graph"],
            f"{base_dir}/partition.stages",
            f"{base_dir}/partition",
        ],
    }
    return run_programs(spark, program_paths)


FILE_PARSE_STATUS_SQL = f"""
WITH {_PARSE_STATUSES}
SELECT table_name, file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'good') AS n_good,
       min(line_id) FILTER (verdict IN ('missing', 'bad_number')) AS first_bad_line_id
FROM verdicts GROUP BY table_name, file_name"""


def validate_input_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split archived lines into valid and malformed, and count lines by file and parse status."""
    text_inputs = [
        TextInput(
            name, spec.table, inputs.lines(spark, data_dir, name), spec.line_format
        )
        for name, spec in inputs.TEXT_INPUTS.items()
    ]
    return validate_inputs(
        text_inputs, f"{inputs.resolve_work_folder(spark, work_dir)}/validated"
    )


TAGGED_STAFF_SQL = f"""
WITH {sql.PARSED_EMPLOYEES}, {sql.PARSED_DEPARTMENTS}
SELECT CAST(0 AS SMALLINT) AS tag, dno, ename, address, NULL AS dname FROM parsed_employees
UNION ALL SELECT CAST(1 AS SMALLINT), dno, NULL, NULL, dname FROM parsed_departments"""


def tagged_union(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the employee and department files into one typed table, tagged by source."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    staff_files = inputs.restore_text_files(
        spark, data_dir, base_dir, "employees", "departments"
    )
    job = StaffTableJob(*staff_files, f"{base_dir}/staff")
    job.run(spark)
    return spark.read.parquet(job.output)


EDGE_LIST_SQL = f"""
WITH {sql.PARSED_ADJACENCY} SELECT id AS src, unnest(adjacent) AS dst FROM parsed_adjacency"""


def adjacency_to_edges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the adjacency files into the edge list files that the degree job reads."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    job = EdgeListJob(
        *inputs.restore_text_files(spark, data_dir, base_dir, "graph"),
        f"{base_dir}/edges",
    )
    job.run(spark)
    return read_edges(spark, job.output)


def spanning_forest_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the minimum spanning forest job, treating all matrix files as one weighted edge list."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    graph_path = restore_files(
        read_table(spark, data_dir, "matrix_lines"), f"{base_dir}/input/links"
    )
    job = SpanningForestJob(graph_path, f"{base_dir}/stages", f"{base_dir}/forest")
    job.run(spark)
    return read_result(spark, job.output, "lo BIGINT, hi BIGINT, cost DOUBLE")


def topological_layers_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the layers job on the edge files and return each vertex's topological layer.

    Vertices in the same strongly connected component share a layer.
    """
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    [edges_path] = inputs.restore_text_files(spark, data_dir, base_dir, "edges")
    job = LayersJob(edges_path, f"{base_dir}/stages", f"{base_dir}/layers")
    job.run(spark)
    layers = read_result(spark, job.output, "layer INT, component BIGINT, id BIGINT")
    return layers.select("id", "component", "layer")


MEAN_COMPARISON_SQL = f"""
WITH {sql.VALID_MEASUREMENTS},
old_run AS (SELECT key_id, avg(val) AS old_mean FROM readings GROUP BY key_id),
new_run AS (SELECT CAST(key_id AS BIGINT) AS key_id, mean AS new_mean FROM ({TEXT_MEANS_SQL}))
SELECT key_id, old_mean, new_mean,
       CASE WHEN new_mean IS NULL THEN 'only_old' WHEN old_mean IS NULL THEN 'only_new'
            WHEN abs(old_mean - new_mean) <= 0.01 * greatest(abs(old_mean), abs(new_mean))
            THEN 'similar' ELSE 'different' END AS status
FROM old_run FULL JOIN new_run USING (key_id)"""


def compare_result_folders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write per-key means for the measurements table and archived files, then compare them."""
    base_dir = inputs.resolve_work_folder(spark, work_dir)
    baseline_means = group_mean(inputs.measurements(spark, data_dir), ["key_id"], "val")
    mean_job = MeanJob(
        *inputs.restore_text_files(spark, data_dir, base_dir, "measurements"),
        f"{base_dir}/new",
    )
    run_concurrently(
        spark,
        lambda: write_text(baseline_means, f"{base_dir}/old", ["key_id"]),
        lambda: mean_job.run(spark),
    )
    return compare_mean_folders(spark, f"{base_dir}/old", mean_job.output)
