"""Queries that run the file readers and writers on the standard dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.incremental.matrices import union_factors
from hopweave.matrix.cells import cells
from hopweave.operators.relational import union_all
from hopweave.operators.staff import join_employee_departments
from hopweave.plans import stages
from hopweave.queries import inputs, sql
from hopweave.sources import formats, readers, writers
from hopweave.sources.tables import read_table

STAFF_RECORDS_SQL = f"""
WITH {sql.PARSED_EMPLOYEES}, {sql.PARSED_DEPARTMENTS}
SELECT 'employee' AS kind, ename AS name, dno, address FROM parsed_employees
UNION ALL SELECT 'department', dname, dno, NULL FROM parsed_departments"""


def read_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the employee and department files into typed records, skipping malformed lines."""
    folder = inputs.resolve_work_folder(spark, work_dir)
    paths = inputs.restore_text_files(
        spark, data_dir, folder, "employees", "departments"
    )
    employees_df, departments_df = (
        readers.read_records(spark, path, line_format.schema, strict=False)
        for path, line_format in zip(paths, (formats.EMPLOYEE, formats.DEPARTMENT))
    )
    return union_all(
        employees_df.selectExpr(
            "'employee' AS kind", "ename AS name", "dno", "address"
        ),
        departments_df.selectExpr("'department' AS kind", "dname AS name", "dno"),
    )


EDGE_RECORDS_SQL = f"WITH {sql.PARSED_EDGES} SELECT src, dst FROM parsed_edges"


def read_edges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the edge files, skipping malformed lines."""
    return readers.read_edges(
        spark, _restore_text_input(spark, data_dir, work_dir, "edges"), strict=False
    )


MATRIX_RECORDS_SQL = (
    f"WITH {sql.PARSED_ENTRIES} SELECT i, j, v, side FROM parsed_entries"
)


def read_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the entries of both factor matrices, skipping malformed lines."""
    paths = inputs.restore_text_files(
        spark, data_dir, inputs.resolve_work_folder(spark, work_dir), "m", "n"
    )
    return union_factors(
        *(readers.read_matrix(spark, path, strict=False) for path in paths)
    )


ADJACENCY_RECORDS_SQL = f"""
WITH {sql.PARSED_ADJACENCY}
SELECT id, coalesce(array_to_string(adjacent, ','), '') AS adjacent FROM parsed_adjacency"""


def read_adjacency(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read each valid adjacency line as a vertex ID and comma-separated decimal neighbour IDs."""
    path = _restore_text_input(spark, data_dir, work_dir, "graph")
    df = readers.read_adjacency(spark, path, strict=False)
    return df.selectExpr(
        "id", "array_join(CAST(adjacent AS ARRAY<STRING>), ',') AS adjacent"
    )


JOIN_LINES_SQL = f"""
WITH {sql.PARSED_EMPLOYEES}, {sql.PARSED_DEPARTMENTS}
SELECT concat(dno, chr(9), ename, ' ', dname) AS line
FROM parsed_employees JOIN parsed_departments USING (dno)"""


def write_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join archived employees to departments, write text sorted by key, and return the lines."""
    employees_df = inputs.read_archived_records(spark, data_dir, "employees")
    departments_df = inputs.read_archived_records(spark, data_dir, "departments")
    path = f"{inputs.resolve_work_folder(spark, work_dir)}/staff"
    writers.write_text(
        join_employee_departments(employees_df, departments_df),
        path,
        ["dno"],
        value_sep=" ",
    )
    return readers.read_lines(spark, path).select("line")


STORED_CELLS_SQL = f"WITH {sql.FACTORS} SELECT i, j, v FROM n"


def save_stage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the right-hand matrix's cells as a typed intermediate table and read it back."""
    path = f"{inputs.resolve_work_folder(spark, work_dir)}/cells"
    return stages.save_stage(cells(read_table(spark, data_dir, "matrix_n")), path)


def _restore_text_input(
    spark: SparkSession, data_dir: str, work_dir: str | None, name: str
) -> str:
    [path] = inputs.restore_text_files(
        spark, data_dir, inputs.resolve_work_folder(spark, work_dir), name
    )
    return path
