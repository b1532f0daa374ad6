"""Restore archived lines to text files, partitioned by original file name.

Each archived file becomes a folder of part files, so large files are written in parallel. The
folder path encodes the file name in portable characters, split over several levels if needed,
and :func:`original_file_name` decodes it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    lag,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    spark_partition_id,
    translate,
    try_url_decode,
    url_encode,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Name suffix for a folder whose lines all begin with a byte order mark (BOM).
_BOM_MARKER = "@marked"

_CHARACTERS_PER_LEVEL = 200


def restore_files(
    lines: DataFrame, folder: str, ordered: bool = False, groups: Sequence[str] = ()
) -> str:
    """Write ``(line_id, file_name, line)`` rows as text under a new ``folder``; return its path.

    With ``ordered``, reading the part files in path order yields the lines in ``line_id`` order.
    The columns in ``groups`` become the top-level partition columns.
    """
    encoded_name = replace(url_encode("file_name"), lit("*"), lit("%2A"))
    encoded_name = translate(encoded_name, "%", "~")
    max_len = (
        lines.select("file_name")
        .distinct()
        .select(F.max(length(encoded_name)))
        .first()[0]
    )
    suffix = when(col("line").startswith(_BYTE_ORDER_MARK), _BOM_MARKER).otherwise("@")
    levels = {
        f"archived{n}": concat(
            encoded_name.substr(1 + n * _CHARACTERS_PER_LEVEL, _CHARACTERS_PER_LEVEL),
            suffix,
        )
        for n in range(math.ceil((max_len or 1) / _CHARACTERS_PER_LEVEL))
    }
    df = lines.withColumns(levels)
    partition_cols = [*groups, *levels]
    if ordered:
        df = _with_run_ids(df, list(levels))
        partition_cols = [*groups, "run", *levels]
        df = df.sortWithinPartitions(*partition_cols, "line_id")
    df.select(*partition_cols, "line").write.partitionBy(*partition_cols).text(folder)
    return folder


def original_file_name(path: Column) -> Column:
    """Return the original name of a restored part file, or ``path`` for any other file."""
    levels = regexp_extract_all(path, lit(r"/archived\d+=([\w.+~-]*)@"))
    name = try_url_decode(translate(array_join(levels, ""), "~", "%"))
    return coalesce(when(size(levels) > 0, name), path)


def restore_line_bom(path: Column, line: Column) -> Column:
    """Restore an archived line's BOM, which Hadoop strips from the first line of a part file."""
    is_bom_missing = path.contains(f"{_BOM_MARKER}/") & ~line.startswith(
        _BYTE_ORDER_MARK
    )
    return when(is_bom_missing, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(line)


def _with_run_ids(lines: DataFrame, levels: list[str]) -> DataFrame:
    """Range-partition by ``line_id`` and add a string ``run`` that increases at folder changes."""
    partitioned_df = lines.repartitionByRange("line_id").withColumn(
        "block", spark_partition_id()
    )
    window = Window.partitionBy("block").orderBy("line_id")
    folder_key = concat(*levels)
    flagged_df = partitioned_df.withColumn(
        "changes", folder_key != lag(folder_key).over(window)
    )
    run_id = format_string("%010d-%012d", "block", count_if("changes").over(window))
    return flagged_df.withColumn("run", run_id)
