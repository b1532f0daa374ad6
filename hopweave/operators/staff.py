"""Joins and headcounts for employees ``(ename, dno)`` and departments ``(dname, dno)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnull, when

from hopweave.operators.relational import equi_join, tagged_union
from hopweave.plans.sizing import is_broadcastable


def join_employee_departments(
    employees: DataFrame, departments: DataFrame, n_departments: int | None = None
) -> DataFrame:
    """Inner join employees to departments on ``dno``, returning ``(dno, ename, dname)``.

    If ``n_departments``, a guaranteed upper bound on the department row count, is small, that
    table is broadcast and key profiling is skipped.
    """
    columns = ["dno", "ename", "dname"]
    if is_broadcastable(employees.sparkSession, n_departments):
        return employees.join(broadcast(departments), "dno").select(columns)
    return equi_join(employees, departments, "dno", columns)


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the input row counts, joined row count and match status per department number."""
    tagged = tagged_union(employees.select("dno"), departments.select("dno", "dname"))
    counts = tagged.groupBy("dno").agg(
        F.min("dname").alias("dname"),
        count_if(col("tag") == 0).alias("n_employees"),
        count_if(col("tag") == 1).alias("n_departments"),
    )
    n_employees = col("n_employees")
    n_departments = col("n_departments")
    n_joined = when(isnull("dno"), 0).otherwise(n_employees * n_departments)
    status = (
        when(isnull("dno"), "no_key")
        .when(n_departments == 0, "unknown")
        .when(n_employees == 0, "empty")
        .when(n_departments > 1, "repeated")
        .otherwise("ok")
    )
    return counts.withColumns({"n_joined": n_joined, "status": status})
