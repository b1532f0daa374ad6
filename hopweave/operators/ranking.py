"""Row numbering and ranking without shuffling a whole table or hot key to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hopweave.functions.columns import ColumnOrName
from hopweave.operators.relational import sort_by_key
from hopweave.operators.skew import split_hot_keys
from hopweave.plans.sizing import is_broadcastable
from hopweave.plans.snapshots import snapshot


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit before the shuffle as well, so a hot key receives at most ``k`` rows
    from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers, sorted ascending by ``order_by``."""
    return add_row_numbers_from_blocks(
        sort_by_key(df, order_by),
        spark_partition_id(),
        monotonically_increasing_id(),
        output_col,
    )


def add_row_numbers_from_blocks(
    df: DataFrame, block_id: Column, counter: Column, output_col: str
) -> DataFrame:
    """Add 0-based row numbers from a sortable block ID and a counter that is consecutive per block.

    A block is a partition or a file split, so the size of the offset table is on the order of a
    stage's task count.
    """
    tagged = snapshot(df.withColumns({"_block": block_id, "_counter": counter})).df
    block_stats = tagged.groupBy("_block").agg(
        count("*").alias("n"), F.min("_counter").alias("first")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("_block")) - col("n")
    offsets = snapshot(
        block_stats.select("_block", (preceding_rows - col("first")).alias("_offset"))
    )
    can_broadcast = is_broadcastable(df.sparkSession, offsets.rows)
    joined = tagged.join(
        broadcast(offsets.df) if can_broadcast else offsets.df, "_block"
    )
    return joined.select(
        *df.columns, (col("_counter") + col("_offset")).alias(output_col)
    )


def rank_in_group(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``rank`` within its key, and the key's ``group_size``.

    Hot keys are ranked with a distributed sort. All other keys use a window function.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "rank": (row_number().over(window) - 1).cast("bigint"),
        "group_size": count("*").over(unbounded_window),
    }
    split, _ = split_hot_keys(df, key)
    if split.slices is None:
        return df.withColumns(window_cols)

    hot_rows = add_row_numbers(split.hot_rows(df), [key, *order_by], "_number")
    key_stats = hot_rows.groupBy(col(key).alias("_hot_key")).agg(
        F.min("_number").alias("_first"), count("*").alias("group_size")
    )
    # Safe to broadcast: one row per hot key, the same size as the split table.
    ranked = hot_rows.join(
        broadcast(key_stats), col(key).eqNullSafe(col("_hot_key"))
    ).select(*df.columns, (col("_number") - col("_first")).alias("rank"), "group_size")
    return split.other_rows(df).withColumns(window_cols).unionByName(ranked)
