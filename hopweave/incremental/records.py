"""Incremental views over measurements and staff records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hopweave.incremental.views import FileSourceView
from hopweave.operators.measurements import filter_valid_measurements
from hopweave.operators.skew import lookup_join
from hopweave.operators.staff import join_employee_departments
from hopweave.sources import formats
from hopweave.sources.readers import POSITION_TYPE
from hopweave.sources.store import Table, Transaction, merge_by_key


class KeyMeans(FileSourceView):
    """The mean per key. Stores running counts and sums, so old measurements are never reread."""

    FORMAT = formats.MEASUREMENT
    TABLES = {
        "sums": Table(
            "key_id BIGINT, n_values BIGINT, total DOUBLE",
            merge_by_key("key_id", n_values="sum", total="sum"),
        )
    }

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        values = filter_valid_measurements(rows).selectExpr(
            "key_id", "1 AS n_values", "val AS total"
        )
        txn.upsert("sums", values)

    def result(self) -> DataFrame:
        """Return ``(key_id, n_values, mean)`` for each key."""
        return self.table("sums").selectExpr(
            "key_id", "n_values", "total / n_values AS mean"
        )


def _get_latest_per_department(rows: DataFrame) -> DataFrame:
    """Keep the rows of each department's latest ``version``, plus rows with a null ``dno``."""
    latest_versions = rows.groupBy("dno").agg(F.max("version").alias("newest"))
    joined = lookup_join(rows, latest_versions, "dno", "left")
    return joined.filter("version = newest OR dno IS NULL").drop("newest")


class DepartmentDirectory(FileSourceView):
    """Departments joined with static ``employees``, updated as ingested files rename departments.

    For each department number, the last line in input order takes precedence, regardless of file
    arrival order. Employees are stored once, by department, and only those in updated
    departments are reread, joined and rewritten.
    """

    FORMAT = formats.DEPARTMENT
    LINE_COLUMNS = ("pos",)
    TABLES = {
        "departments": Table(
            "dno BIGINT, dname STRING, version INT", _get_latest_per_department
        ),
        "employees": Table("dno BIGINT, ename STRING", lookup=("dno",)),
        "renamed": Table("dno BIGINT, newest INT", merge_by_key("dno", newest="max")),
        "staff": Table(
            "dno BIGINT, ename STRING, dname STRING, version INT",
            _get_latest_per_department,
        ),
        "last_lines": Table(
            f"dno BIGINT, line STRUCT<pos: {POSITION_TYPE}, dname: STRING>",
            merge_by_key("dno", line="max"),
            lookup=("dno",),
        ),
    }

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame) -> None:
        super().__init__(spark, root)
        self._employees = employees

    def load(self, txn: Transaction, rows: DataFrame) -> None:
        """Store the initial departments ``(dname, dno)`` without deduplicating by number."""
        self._put(txn, rows, version=0)

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        lines = rows.selectExpr("dno", "struct(pos, dname) AS line")
        updates = txn.upsert("last_lines", lines)
        current = txn.read("last_lines", matching=updates.df.select("dno"))
        txn.append("renamed", updates.df.withColumn("newest", lit(txn.number)))
        self._put(txn, current.select("dno", "line.dname"), txn.number)

    def result(self) -> DataFrame:
        """Return ``(dno, ename, dname, refreshed)``; ``refreshed`` marks upserted departments."""
        latest = self.store.latest()
        staff = latest.read_unmerged("staff")
        renamed = latest.read("renamed")
        joined = lookup_join(staff, renamed, "dno", "left", latest.max_rows("renamed"))
        current = joined.filter("version = coalesce(newest, 0)")
        return current.selectExpr("dno", "ename", "dname", "version > 0 AS refreshed")

    def _put(self, txn: Transaction, departments: DataFrame, version: int) -> None:
        stored = txn.append(
            "departments", departments.withColumn("version", lit(version))
        )
        if not txn.max_rows("employees"):
            txn.append("employees", self._employees.filter("dno IS NOT NULL"))
        employees = txn.read("employees", matching=stored.df.select("dno"))
        staff = join_employee_departments(employees, stored.df, stored.rows)
        txn.append("staff", staff.withColumn("version", lit(version)))
