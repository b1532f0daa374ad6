"""Per-key statistics over measurements ``(key_id, val)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    percentile_approx,
    stddev_samp,
    when,
)

from hopweave.functions.columns import is_finite
from hopweave.operators.ranking import rank_in_group
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import snapshot


def filter_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Keep rows with a non-null key and a finite value, as the other operators require."""
    return measurements.filter(isnotnull("key_id") & is_finite("val"))


def key_statistics(measurements: DataFrame) -> DataFrame:
    """Compute count, sum, mean, sample standard deviation, min, max and exact median per key."""
    ranked = rank_in_group(measurements.select("key_id", "val"), "key_id", ["val"])
    is_median_row = F.abs(2 * col("rank") + 1 - col("group_size")) <= 1
    return ranked.groupBy("key_id").agg(
        count("*").alias("n_values"),
        F.sum("val").alias("total"),
        avg("val").alias("mean"),
        _std_dev().alias("std_dev"),
        F.min("val").alias("min_val"),
        F.max("val").alias("max_val"),
        avg(when(is_median_row, col("val"))).alias("median_val"),
    )


def find_outliers(measurements: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Return rows more than ``threshold`` standard deviations from their key's ``mean``."""
    key_stats = measurements.groupBy("key_id").agg(
        avg("val").alias("mean"), _std_dev().alias("std_dev")
    )
    nonconstant_stats = snapshot(key_stats.filter(col("std_dev") > 0))
    return (
        lookup_join(
            measurements,
            nonconstant_stats.df,
            "key_id",
            table_rows=nonconstant_stats.rows,
        )
        .withColumn("z_score", (col("val") - col("mean")) / col("std_dev"))
        .filter(F.abs("z_score") > threshold)
        .drop("std_dev")
    )


def approx_percentiles(
    measurements: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Return each key's count and percentiles (``p50``, ``p90``, ...) using mergeable sketches.

    Each estimate is one of the key's values, with a rank error up to about ``n_values / accuracy``.
    """
    estimates = percentile_approx("val", [p / 100 for p in percentiles], accuracy)
    key_stats = measurements.groupBy("key_id").agg(
        count("*").alias("n_values"), estimates.alias("estimates")
    )
    percentile_cols = [
        col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    ]
    return key_stats.select("key_id", "n_values", *percentile_cols)


def compare_means(old: DataFrame, new: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare two ``(key_id, mean)`` results with a full outer join, adding a ``status`` per key.

    Means are similar if they differ by at most ``tolerance`` times the larger absolute mean.
    """
    old_mean = col("old_mean")
    new_mean = col("new_mean")
    max_diff = tolerance * greatest(F.abs(old_mean), F.abs(new_mean))
    status = (
        when(new_mean.isNull(), "only_old")
        .when(old_mean.isNull(), "only_new")
        .when(F.abs(old_mean - new_mean) <= max_diff, "similar")
        .otherwise("different")
    )
    joined = old.withColumnRenamed("mean", "old_mean").join(
        new.withColumnRenamed("mean", "new_mean"), "key_id", "full"
    )
    return joined.withColumn("status", status)


def _std_dev() -> Column:
    """Return the sample standard deviation, avoiding rounding error when all values are equal."""
    is_constant = (count("*") > 1) & (F.min("val") == F.max("val"))
    return when(is_constant, 0.0).otherwise(stddev_samp("val"))
