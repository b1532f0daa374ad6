"""Lazy readers for headerless text files.

A path may be a file, a folder (read recursively) or a glob. Names that start with ``_``
or ``.`` are marker files and are skipped. Blank lines are skipped too. A malformed line fails the
query that reads it, or is dropped if ``strict`` is false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hopweave.operators.ranking import add_row_numbers_from_blocks
from hopweave.sources import formats
from hopweave.sources.restoring import restore_line_bom

POSITION_TYPE = "STRUCT<file: STRING, split: BIGINT, row: BIGINT>"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line as ``(file_name, pos, line)``.

    Sorting by ``pos`` gives the input order (by file name, then by position within the file),
    regardless of how Spark splits the files across tasks.
    """
    pos = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    file_name, line = line_columns()
    return spark.read.text(path, recursiveFileLookup=True).select(
        file_name, pos.alias("pos"), line
    )


def line_columns() -> list[Column]:
    """Return the ``file_name`` and ``line`` columns for a batch or streaming text scan."""
    path = col("_metadata.file_path")
    return [path.alias("file_name"), restore_line_bom(path, col("value")).alias("line")]


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_id``, in input order, to the unfiltered rows of :func:`read_lines`."""
    numbered_df = add_row_numbers_from_blocks(
        lines, struct("pos.file", "pos.split"), col("pos.row"), "line_id"
    )
    return numbered_df.withColumn("line_id", col("line_id") + 1)


def parse_records(
    lines: DataFrame,
    line_format: formats.LineFormat,
    strict: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse well-formed lines into records, passing through the input columns in ``keep``."""
    record = when(isnull("reason"), array(struct(*line_format.columns, *keep)))
    if strict:
        record = record.when(
            formats.is_malformed(), raise_error(formats.malformed_line_message())
        )
    # Use a generator because a filter would be pushed down and parse each line again.
    return line_format.parse(lines).select(inline(record))


def read_records(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    strict: bool = True,
) -> DataFrame:
    """Read delimited records with the given schema, such as ``"key_id INT, val DOUBLE"``."""
    return parse_records(
        read_lines(spark, path), formats.RecordFormat(schema, sep), strict
    )


def read_edges(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a ``src,dst`` edge list as ``(src, dst)``, keeping duplicates and self-loops."""
    return parse_records(read_lines(spark, path), formats.EDGE, strict)


def read_matrix(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read unordered ``i,j,v`` entries of a sparse matrix as ``(i, j, v)``."""
    return parse_records(read_lines(spark, path), formats.MATRIX_ENTRY, strict)


def read_adjacency(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read variable-length ``id,n1,n2,...`` lines as ``(pos, id, adjacent)``."""
    return parse_records(read_lines(spark, path), formats.ADJACENCY, strict)


def read_result(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the tab-separated output folder of an earlier job."""
    result_format = formats.RecordFormat(schema, sep="\t", finite=False)
    return parse_records(read_lines(spark, path), result_format)
