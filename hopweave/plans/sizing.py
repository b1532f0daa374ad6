"""Row-based sizing for task counts, shuffle partitions and broadcast thresholds.

Spark sizes tasks by input bytes, which underestimates the cost of a high-fan-out join or a table
that is joined repeatedly. Those steps are sized by row count instead, using one session setting.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.hopweave.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that one task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def min_rows_per_task(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task."""
    return math.ceil(rows_per_task(spark) / 100)


def task_count(spark: SparkSession, row_count: float) -> int:
    """Return a task count within the per-task row limits, using full waves where possible."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(row_count / rows_per_task(spark) / cores)
    return max(1, min(waves * cores, int(row_count // min_rows_per_task(spark))))


def shuffle_partitions(spark: SparkSession, row_count: float) -> int:
    """Return the session's shuffle partition count, increased if ``row_count`` requires more."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        task_count(spark, row_count),
    )


def broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast."""
    return rows_per_task(spark) // 4


def is_broadcastable(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether ``row_count`` is known and within the broadcast limit."""
    return row_count is not None and row_count <= broadcast_row_limit(spark)
