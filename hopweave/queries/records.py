"""Queries over the measurements and staff tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators import measurements, relational, staff
from hopweave.queries import inputs, sql

KEY_MEANS_SQL = f"WITH {sql.VALID_MEASUREMENTS} SELECT key_id, avg(val) AS mean FROM readings GROUP BY key_id"


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean measurement per key."""
    return relational.group_mean(
        inputs.measurements(spark, data_dir), ["key_id"], "val"
    )


KEY_STATISTICS_SQL = f"""
WITH {sql.VALID_MEASUREMENTS}
SELECT key_id, count(*) AS n_values, sum(val) AS total, avg(val) AS mean,
       stddev_samp(val) AS std_dev, min(val) AS min_val, max(val) AS max_val,
       median(val) AS median_val
FROM readings GROUP BY key_id"""


def key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, standard deviation, min, max and exact median per key."""
    return measurements.key_statistics(inputs.measurements(spark, data_dir))


OUTLIERS_SQL = f"""
WITH {sql.VALID_MEASUREMENTS},
spreads AS (
  SELECT key_id, avg(val) AS mean, stddev_samp(val) AS std_dev
  FROM readings GROUP BY key_id HAVING min(val) < max(val))
SELECT key_id, val, taken_at, mean, (val - mean) / std_dev AS z_score
FROM readings JOIN spreads USING (key_id) WHERE abs(val - mean) > 3 * std_dev"""


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements more than three standard deviations from their key's mean."""
    outliers = measurements.find_outliers(inputs.measurements(spark, data_dir))
    return outliers.select("key_id", "val", "taken_at", "mean", "z_score")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th percentiles per key."""
    return measurements.approx_percentiles(inputs.measurements(spark, data_dir))


STAFF_JOIN_SQL = "SELECT dno, ename, dname FROM employees JOIN departments USING (dno)"


def equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join employees to departments on department number."""
    return staff.join_employee_departments(*inputs.staff(spark, data_dir))


HEADCOUNT_SQL = """
WITH e AS (SELECT dno, count(*) AS n FROM employees GROUP BY dno),
d AS (SELECT dno, count(*) AS n, min(dname) AS dname FROM departments GROUP BY dno),
counts AS (
  SELECT coalesce(e.dno, d.dno) AS dno, dname,
         coalesce(e.n, 0) AS n_employees, coalesce(d.n, 0) AS n_departments
  FROM e FULL JOIN d ON e.dno IS NOT DISTINCT FROM d.dno)
SELECT *, IF(dno IS NULL, 0, n_employees * n_departments) AS n_joined,
       CASE WHEN dno IS NULL THEN 'no_key' WHEN n_departments = 0 THEN 'unknown'
            WHEN n_employees = 0 THEN 'empty' WHEN n_departments > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM counts"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per department number and flag null, unmatched or duplicate join keys."""
    return staff.department_headcount(*inputs.staff(spark, data_dir))
