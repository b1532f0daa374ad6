"""Test inputs for the corpus operators. All texts generated here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopweave.operators.relational import create_small_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\x0b\x0c", "word", "Two  words\n", "a\N{NO-BREAK SPACE}b \0 c"),
    *(
        "ÉCOLE école İ ß \N{GRINNING FACE}",
        "line\r\nline\nline\n\nline\n \n ",
        "x" * 5000,
    ),
]

# Column names that the operators use internally.
CLASHING_NAMES = [
    *(
        "row",
        "key",
        "cut",
        "digests",
        "digest",
        "score",
        "verdict",
        "row_key",
        "visit",
        "rule",
    ),
    *(
        "rank",
        "n",
        "id",
        "shard",
        "original",
        "layout",
        "parsed",
        "_slice",
        "_n",
        "dotted.name",
    ),
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that are unlikely to contain repeated n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def text_table(
    spark: SparkSession, texts: Iterable, id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from texts, word lists or ``(id, text)`` pairs. Ids default to indices."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [
        (row_id, " ".join(text) if isinstance(text, list) else text)
        for row_id, text in pairs
    ]
    return create_small_table(spark, rows, f"{id_col} BIGINT, text STRING")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def python_plan_nodes(df: DataFrame) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|InArrow)\w*", plan)
