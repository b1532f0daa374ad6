"""Writers for headerless text folders. Each publishes its folder atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType

from hopweave.errors import HopweaveError
from hopweave.operators.relational import sort_by_key
from hopweave.sources.publishing import publishing

# Spark pads part numbers to five digits, so file names beyond this limit would sort out of order.
MAX_PARTS = 100_000


def to_delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """Format each row as one delimited line containing all its columns."""
    return df.select(_concat_fields(df, df.columns, sep).alias("line"))


def to_key_value_lines(
    df: DataFrame, keys: Sequence[str], value_sep: str = "\t"
) -> DataFrame:
    """Format each row as a ``key<TAB>value`` line, in ascending key order.

    Key columns are joined by tabs, and all other columns by ``value_sep``.
    """
    value_cols = [name for name in df.columns if name not in keys]
    parts = [_concat_fields(df, keys, "\t")] + (
        [_concat_fields(df, value_cols, value_sep)] if value_cols else []
    )
    return sort_by_key(df, keys).select(concat_ws("\t", *parts).alias("line"))


def save_lines(lines: DataFrame, path: str) -> int:
    """Write a single-column DataFrame of lines to a new folder and return the line count.

    Raises if there are too many part files for their names to sort in line order.
    """
    observation = Observation()
    max_partition_id = F.max(spark_partition_id()).alias("last_part")
    lines.observe(observation, count("*").alias("lines"), max_partition_id).write.text(
        path
    )
    if (observation.get["last_part"] or 0) >= MAX_PARTS:
        raise HopweaveError(
            f"text takes at most {MAX_PARTS} parts; use fewer shuffle partitions"
        )
    return observation.get["lines"]


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> int:
    """Publish a single-column DataFrame of lines, preserving sort order across part files."""
    with publishing(lines.sparkSession, path, replace) as staged:
        staged.facts["rows"] = save_lines(lines, staged.path)
    return staged.facts["rows"]


def write_text(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    value_sep: str = "\t",
    replace: bool = False,
) -> int:
    """Publish key-ordered ``key<TAB>value`` part files and return the number of lines.

    Doubles are written with enough digits to be read back exactly. A null, or text with a line
    break, fails the write, because the line could not be read back.
    """
    return write_lines(to_key_value_lines(df, keys, value_sep), path, replace)


def _concat_fields(df: DataFrame, names: Sequence[str], sep: str) -> Column:
    return concat_ws(sep, *(_field_text(df, name) for name in names))


def _field_text(df: DataFrame, name: str) -> Column:
    value = col(name)
    is_writable = value.isNotNull()
    if isinstance(df.schema[name].dataType, StringType):
        is_writable &= ~value.contains("\n") & ~value.contains("\r")
    error_message = lit(f"cannot write a null or a line break in column {name} as text")
    return when(is_writable, value.cast("string")).otherwise(raise_error(error_message))
