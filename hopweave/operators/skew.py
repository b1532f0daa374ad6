"""Skew-aware joins that salt hot keys to spread them over several tasks.

Each operator first profiles its keys, which runs a small job at call time. Profiling only affects
partitioning: every row takes part in the join regardless of the estimates. Join keys must be
single columns of an atomic type.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from hopweave.functions.columns import total
from hopweave.plans.sizing import (
    is_broadcastable,
    rows_per_task,
    min_rows_per_task,
    task_count,
)
from hopweave.plans.snapshots import Snapshot, snapshot

# Maximum hot keys collected to the driver. At this limit, a second pass snapshots them instead.
_KEYS_PER_MEASUREMENT = 4096

# Slices are hash-partitioned, so they must be small enough for several to share a task.
_SLICES_PER_TASK = 4

# Expected number of sampled rows for the least frequent key that could count as hot.
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class KeySplit:
    """A salting plan: the table ``(key, slices)`` of a column's hot keys, if it has any.

    A slice is one salt bucket of a key, and unlisted keys use a single slice. A hot key has more
    work than fits in one, so the table has fewer than four rows per join task and is small enough
    to broadcast.
    """

    key: str
    slices: DataFrame | None
    column: str = "_slice"

    @property
    def columns(self) -> list[str]:
        """The salt column to add to the join keys, if any key is salted."""
        return [] if self.slices is None else [self.column]

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._with_slices(df, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._with_slices(df, "left_anti")

    def scatter(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Assign each row a salt. Rows with the same key and ``by`` value get the same salt.

        Without ``by``, the hash includes the input partition ID, so duplicate rows are spread too.
        Unlike a random salt, this is stable across task retries.
        """
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if not ("map<" in dtype or "variant" in dtype)
        ]
        hash_inputs = [by] if by else [spark_partition_id(), *hashable_cols]
        row_hash = when(isnotnull("_n"), xxhash64(*hash_inputs))
        return self._with_column(df, coalesce(pmod(row_hash, "_n").cast("int"), lit(0)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return self._with_column(df, expr("explode(sequence(0, coalesce(_n, 1) - 1))"))

    def _with_column(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.slices is None:
            return df
        return (
            self._with_slices(df, "left")
            .withColumn(self.column, salt)
            .drop("_hot", "_n")
        )

    def _with_slices(self, df: DataFrame, how: str) -> DataFrame:
        slices = broadcast(self.slices.selectExpr("key AS _hot", "int(slices) AS _n"))
        return df.join(slices, col(self.key).eqNullSafe(col("_hot")), how)


@dataclass(frozen=True)
class _JoinWorkload:
    """A join's estimated workload: task count, hot keys and maximum work per slice."""

    tasks: int
    hot: DataFrame | None
    per_slice: float
    totals: dict[str, float]

    @classmethod
    def of(cls, work_per_key: DataFrame, **totals: Column) -> _JoinWorkload:
        spark = work_per_key.sparkSession
        sums = [
            total(value).alias(name)
            for name, value in {"work": "work", **totals}.items()
        ]
        totals_df = work_per_key.agg(*sums).withColumn("is_total", lit(True))
        candidates = work_per_key.filter(col("work") > min_rows_per_task(spark))
        top_candidates = candidates.orderBy(desc("work")).limit(_KEYS_PER_MEASUREMENT)
        stats = totals_df.unionByName(
            top_candidates, allowMissingColumns=True
        ).toArrow()
        [totals_row] = stats.filter(pc.field("is_total")).to_pylist()
        n_tasks = task_count(spark, totals_row["work"])
        work_per_slice = totals_row["work"] / (_SLICES_PER_TASK * n_tasks)
        collected_keys = stats.filter(
            pc.field("is_total").is_null() & (pc.field("work") > work_per_slice)
        )
        if len(collected_keys) == _KEYS_PER_MEASUREMENT:
            hot_keys = snapshot(candidates.filter(col("work") > work_per_slice)).df
        else:
            hot_keys = (
                spark.createDataFrame(collected_keys.select(candidates.columns))
                if len(collected_keys)
                else None
            )
        return cls(n_tasks, hot_keys, work_per_slice, totals_row)

    def pieces(self) -> Column:
        """Return the number of slices needed to hold a hot key's work."""
        return ceil(col("work") / self.per_slice)

    def split(self, key: str, n_slices: Column, salt_col: str = "_slice") -> KeySplit:
        """Build a salting plan that gives each hot key ``n_slices`` slices."""
        slice_counts = (
            None
            if self.hot is None
            else self.hot.select("key", n_slices.alias("slices"))
        )
        return KeySplit(key, slice_counts, salt_col)


def split_hot_keys(
    df: DataFrame, key: str, rows: int | None = None
) -> tuple[KeySplit, int]:
    """Return a salting plan for keys that would overload a task, and a recommended task count.

    Key frequencies are estimated from a sample. Sampling is skipped if ``rows`` shows that the
    table is small enough to broadcast.
    """
    spark = df.sparkSession
    if is_broadcastable(spark, rows):
        return KeySplit(key, None), task_count(spark, rows)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows_per_task(spark))
    sampled_keys = df.select(col(key).alias("key")).sample(fraction, seed=0)
    workload = _JoinWorkload.of(
        sampled_keys.groupBy("key").agg((count("*") / fraction).alias("work"))
    )
    return workload.split(key, workload.pieces()), workload.tasks


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    table_rows: int | None = None,
    keys_like: DataFrame | Snapshot | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that has few rows per key.

    ``lookup_df`` is broadcast if ``table_rows``, a guaranteed upper bound on its row count, is
    small. Otherwise the hot keys of ``df`` are salted. Pass ``keys_like`` to profile a table that
    has the same keys as ``df`` but is cheaper to compute. A small snapshot skips profiling.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if is_broadcastable(df.sparkSession, table_rows):
        return df.join(broadcast(lookup_df), key, how)
    if isinstance(keys_like, Snapshot):
        split, _ = split_hot_keys(keys_like.df, key, keys_like.rows)
    else:
        split, _ = split_hot_keys(df if keys_like is None else keys_like, key)
    joined = split.scatter(df).join(
        split.replicate(lookup_df), [key, *split.columns], how
    )
    return joined.drop(split.column)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, packed: bool = False
) -> DataFrame:
    """Perform a many-to-many inner join, balancing tasks by output size rather than input size.

    The matches of a hot key form a grid of left rows by right rows. It is split into near-square
    tiles to minimize input replication. If ``packed``, a left row's matches in one tile are
    returned as one row, with an array for each right column; these arrays cannot hold nulls.
    """
    left, right = left.filter(isnotnull(key)), right.filter(isnotnull(key))
    workload = _estimate_join_workload(left, right, key)
    aspect_ratio = expr("greatest(n_left, 1) / greatest(n_right, 1)")
    left_slices = least(workload.pieces(), ceil(sqrt(workload.pieces() * aspect_ratio)))
    left_split = workload.split(key, left_slices, "_left_slice")
    right_split = workload.split(
        key, ceil(workload.pieces() / left_slices), "_right_slice"
    )
    join_keys = [key, *left_split.columns, *right_split.columns]
    left = right_split.replicate(left_split.scatter(left))
    array_aggs = [
        collect_list(name).alias(name) for name in right.columns if name != key
    ]
    right = left_split.replicate(right_split.scatter(right))
    if has_high_fan_out := workload.totals["produced"] > 2 * workload.totals["read"]:
        left = left.repartition(workload.tasks, *join_keys)
        right = right.repartition(workload.tasks, *join_keys)
    if packed:
        right = right.groupBy(*join_keys).agg(*array_aggs)
    right = right.hint("merge") if has_high_fan_out else right
    return left.join(right, join_keys).drop(left_split.column, right_split.column)


def _estimate_join_workload(
    left: DataFrame, right: DataFrame, key: str
) -> _JoinWorkload:
    tagged_keys = left.select(key, lit(True)).union(right.select(key, lit(False)))
    counts = (
        tagged_keys.toDF("key", "is_left")
        .groupBy("key")
        .agg(
            expr("double(count_if(is_left)) AS n_left"),
            expr("double(count_if(NOT is_left)) AS n_right"),
        )
    )
    input_rows = expr("n_left + n_right")
    output_rows = expr("n_left * n_right")
    return _JoinWorkload.of(
        counts.withColumn("work", input_rows + output_rows),
        read=input_rows,
        produced=output_rows,
    )


class JoinIndex:
    """A large table, such as a graph's edges, partitioned once for repeated joins on one key.

    When first needed, the table is salted, partitioned, sorted and cached. After that, a join
    shuffles only its other side. Partitions lost with an executor are recomputed from ``table``,
    which should therefore be cheap to compute. Use the index in a ``with`` block to free the cache.
    """

    def __init__(self, table: DataFrame, key: str, rows: int | None = None) -> None:
        self._table = table
        self._key = key
        self._rows = rows
        self._cached: DataFrame | None = None
        self._may_broadcast = rows_per_task(table.sparkSession)

    def join(self, other: DataFrame, other_rows: int | None = None) -> DataFrame:
        """Inner join with a DataFrame that has the join key and few rows per key.

        As long as ``other_rows`` is small on every call, ``other`` is broadcast and the table is
        only scanned, so a local graph search avoids the cost of building the cache. Broadcasts
        share a total budget of one task's rows, however many joins the search runs.
        """
        can_broadcast = (
            is_broadcastable(other.sparkSession, other_rows)
            and other_rows <= self._may_broadcast
        )
        if self._cached is None and can_broadcast:
            self._may_broadcast -= other_rows
            return self._table.join(broadcast(other), self._key)
        split, _ = self._layout
        join_keys = [self._key, *split.columns]
        if self._cached is None:
            self._cached = self._partitioned(
                split.scatter(self._table)
            ).sortWithinPartitions(*join_keys)
            # Spark only reuses a cached table's partitioning once the cache is materialized.
            self._cached.persist().count()
        partitioned_other = self._partitioned(split.replicate(other)).hint("merge")
        return self._cached.join(partitioned_other, join_keys).drop(split.column)

    @cached_property
    def _layout(self) -> tuple[KeySplit, int]:
        return split_hot_keys(self._table, self._key, self._rows)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        split, n_partitions = self._layout
        return df.repartition(n_partitions, self._key, *split.columns)

    def __enter__(self) -> JoinIndex:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()
