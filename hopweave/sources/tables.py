"""The standard dataset: twelve Parquet tables in one folder, each stored as ``<name>.parquet``.

Seven hold typed records that were loaded without cleaning. Five archive text files line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from hopweave.sources.readers import POSITION_TYPE

_LINE = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "graph_edges": "src BIGINT, dst BIGINT, seen_at TIMESTAMP, loaded_at TIMESTAMP",
    "adjacency_lists": "pos BIGINT, id BIGINT, adjacent ARRAY<BIGINT>",
    "matrix_m": "i BIGINT, j BIGINT, v DOUBLE",
    "matrix_n": "i BIGINT, j BIGINT, v DOUBLE",
    "measurements": "key_id BIGINT, val DOUBLE, taken_at TIMESTAMP, loaded_at TIMESTAMP",
    "employees": "ename STRING, dno BIGINT, address STRING",
    "departments": "dname STRING, dno BIGINT",
    "edge_lines": _LINE,
    "adjacency_lines": _LINE,
    "matrix_lines": f"{_LINE}, side STRING",
    "measurement_lines": _LINE,
    "staff_lines": f"{_LINE}, kind STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read archived lines with a schema compatible with ``read_lines``."""
    lines = read_table(spark, data_dir, name)
    return lines.withColumn(
        "pos", struct(lit(""), lit(0), "line_id").cast(POSITION_TYPE)
    )
