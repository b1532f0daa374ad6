"""Grouped aggregations, equi-joins, sorting and tagged unions, with SQL null semantics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopweave.operators.skew import fan_out_join


def group_mean(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the arithmetic mean of ``value_col`` per key, as the column ``mean``."""
    return df.groupBy(*keys).agg(avg(value_col).alias("mean"))


def group_sum(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum ``value_col`` per key, preserving the column name. Groups that sum to zero are kept."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))


def equi_join(
    left: DataFrame, right: DataFrame, on: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Inner join on one column, returning every matching pair and dropping unmatched rows.

    A join key that is skewed on either side, or on both, is spread over several tasks.
    """
    if not columns:
        return fan_out_join(left, right, on)
    unused_cols = {*left.columns, *right.columns} - {on, *columns}
    return fan_out_join(left.drop(*unused_cols), right.drop(*unused_cols), on).select(
        *columns
    )


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows in ascending key order, using range partitioning to distribute the work.

    Ties are broken by input partition ID, which lets a hot key span many tasks.
    """
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*keys, "_origin").drop("_origin")


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds it in the plan and avoids Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if not dfs:
        raise ValueError("a union needs at least one input")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(*dfs: DataFrame) -> DataFrame:
    """Union all rows of inputs with different schemas; ``tag`` is the 0-based input index."""
    return union_all(
        *(
            df.select(lit(i).cast("smallint").alias("tag"), "*")
            for i, df in enumerate(dfs)
        )
    )
