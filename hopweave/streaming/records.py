"""Streaming jobs over measurements and employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from hopweave.functions.columns import (
    MICROS_PER_HOUR,
    get_period_number,
    get_period_start,
)
from hopweave.incremental.views import IncrementalView
from hopweave.operators.measurements import filter_valid_measurements
from hopweave.operators.skew import lookup_join
from hopweave.operators.staff import join_employee_departments
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import snapshot
from hopweave.sources.store import Table, Transaction, merge_by_key


class HourlyMeans(IncrementalView):
    """Mean of on-time measurements per key and UTC hour.

    A row is on time if its event time is within ``tolerance_hours`` of its load time; other rows
    are routed to ``not_on_time``. The check is per row and uses no watermark, so arrival order and
    batch size never cause rows to be dropped.
    """

    TABLES = {
        "hours": Table(
            "key_id BIGINT, hour_start TIMESTAMP, n_values BIGINT, total DOUBLE",
            merge_by_key("key_id", "hour_start", n_values="sum", total="sum"),
        ),
        "not_on_time": Table(
            "key_id BIGINT, val DOUBLE, taken_at TIMESTAMP, loaded_at TIMESTAMP"
        ),
    }

    def __init__(
        self, spark: SparkSession, root: str, tolerance_hours: int = 2
    ) -> None:
        super().__init__(spark, root)
        self._tolerance_hours = tolerance_hours

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        lag_micros = F.abs(unix_micros("loaded_at") - unix_micros("taken_at"))
        is_on_time = coalesce(
            lag_micros <= self._tolerance_hours * MICROS_PER_HOUR, lit(False)
        )
        valid_df = filter_valid_measurements(df)
        hour_start = get_period_start(get_period_number("taken_at", 1), 1)
        increments = valid_df.filter(is_on_time).withColumns(
            {"hour_start": hour_start, "n_values": lit(1), "total": col("val")}
        )
        run_concurrently(
            self.spark,
            lambda: txn.upsert("hours", increments),
            lambda: txn.append("not_on_time", valid_df.filter(~is_on_time)),
        )

    def result(self) -> DataFrame:
        """Return ``(key_id, hour_start, n_values, mean)``."""
        mean_expr = "total / n_values AS mean"
        return self.table("hours").selectExpr(
            "key_id", "hour_start", "n_values", mean_expr
        )


class EmployeeJoin(IncrementalView):
    """Stream-static join of employees to departments. Rows without a match go to ``unmatched``."""

    TABLES = {
        "staff": Table("dno BIGINT, ename STRING, dname STRING"),
        "unmatched": Table("ename STRING, dno BIGINT, address STRING"),
    }

    def __init__(self, spark: SparkSession, root: str, departments: DataFrame) -> None:
        super().__init__(spark, root)
        self._departments = departments
        self._numbers = snapshot(departments.select("dno").distinct())

    def absorb(self, txn: Transaction, df: DataFrame) -> None:
        unmatched = lookup_join(
            df, self._numbers.df, "dno", "left_anti", self._numbers.rows
        )
        run_concurrently(
            self.spark,
            lambda: txn.append(
                "staff", join_employee_departments(df, self._departments)
            ),
            lambda: txn.append("unmatched", unmatched),
        )

    def result(self) -> DataFrame:
        """Return ``(dno, ename, dname)``."""
        return self.table("staff")
