"""Corpus table schemas and DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, struct

from hopweave.functions.columns import hash_to_fraction
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import Snapshot

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def is_held_out() -> Column:
    """Return whether a document is in the deterministic 25% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_rows`` labelled ids, sampled by hash.

    Labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    """
    valid_labels = labels.filter(col(column).isin(0, 1) & isnotnull("doc_id"))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(column).cast("int").alias("label")
    )
    sample_key = hash_to_fraction("doc_id")
    candidates = labels_by_id.filter(sample_key * labels_by_id.count() < 2 * max_rows)
    sampled_labels = candidates.orderBy(sample_key).limit(max_rows)
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def wrap_rows_in_struct(df: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys`` to avoid column name collisions."""
    return df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def exclude_keys(df: DataFrame, key: Column, excluded: Snapshot) -> DataFrame:
    """Return the rows whose ``key`` is not in the single column of ``excluded`` (an anti join)."""
    keyed = wrap_rows_in_struct(df, key=key)
    keys = excluded.df.toDF("key")
    return lookup_join(keyed, keys, "key", "left_anti", excluded.rows).select("row.*")
