"""Data quality checks for a job's text inputs and results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hopweave.functions.columns import total
from hopweave.matrix.products import audit_product
from hopweave.operators.measurements import compare_means
from hopweave.operators.relational import union_all
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.snapshots import snapshot
from hopweave.sources import formats
from hopweave.sources.publishing import publishing
from hopweave.sources.readers import parse_records, read_matrix, read_result


@dataclass(frozen=True)
class TextInput:
    """Archived lines ``(line_id, file_name, line)`` with their format and source table name."""

    name: str
    table_name: str
    lines: DataFrame
    line_format: formats.LineFormat


def validate_inputs(
    inputs: Sequence[TextInput], output: str, replace: bool = False
) -> DataFrame:
    """Classify each line as valid, blank or malformed, and return the counts per file.

    Each input's valid lines are written to the typed table ``<output>/<name>``. Malformed lines go
    unchanged to ``<output>/quarantine``, with their file name, ``line_id`` and reason.
    """
    spark = inputs[0].lines.sparkSession
    with publishing(spark, output, replace) as staging:
        writes = [partial(_write_valid_lines, text, staging.path) for text in inputs]
        classify = partial(snapshot, union_all(*map(_classify_lines, inputs)))
        classified, *_ = run_concurrently(spark, classify, *writes)
        quarantine = classified.df.filter(formats.is_malformed()).drop("count")
        quarantine.write.parquet(f"{staging.path}/quarantine")

    reason = col("reason")
    return classified.df.groupBy("table_name", "file_name").agg(
        F.sum("count").alias("n_lines"),
        total("count", reason == formats.BLANK).alias("n_blank"),
        total("count", reason == formats.MISSING_FIELD).alias("n_missing"),
        total("count", reason == formats.BAD_NUMBER).alias("n_bad_number"),
        total("count", reason.isNull()).alias("n_good"),
        F.min("line_id").alias("first_bad_line_id"),
    )


def compare_mean_folders(
    spark: SparkSession, old: str, new: str, tolerance: float = 0.01
) -> DataFrame:
    """Compare two directories of ``key<TAB>mean`` lines by key."""
    results = [
        read_result(spark, path, "key_id BIGINT, mean DOUBLE") for path in (old, new)
    ]
    return compare_means(*results, tolerance)


def audit_product_folder(
    spark: SparkSession, m: str, n: str, product: str
) -> DataFrame:
    """Verify a product's ``i<TAB>j<TAB>v`` lines against the valid lines of its input matrices."""
    matrices = [read_matrix(spark, path, strict=False) for path in (m, n)]
    return audit_product(
        *matrices, read_result(spark, product, formats.MATRIX_ENTRY.schema)
    )


def _write_valid_lines(text: TextInput, folder: str) -> None:
    parse_records(text.lines, text.line_format, strict=False).write.parquet(
        f"{folder}/{text.name}"
    )


def _classify_lines(text: TextInput) -> DataFrame:
    """Return one row per malformed line, plus per-file counts of valid and blank lines."""
    error_cols = [
        when(formats.is_malformed(), col(c)).alias(c) for c in ("line_id", "line")
    ]
    counts = (
        text.line_format.parse(text.lines)
        .groupBy("file_name", *error_cols, "reason")
        .count()
    )
    return counts.select(lit(text.table_name).alias("table_name"), "*")
