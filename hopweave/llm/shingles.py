"""Hashed word shingle sets for ``(doc_id, text)`` rows, and counts of shingles unique to a row."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hopweave.llm.texts import (
    Columns,
    Words,
    salt_hashes_by_row,
    to_list_array,
    map_texts,
    mix64,
    release_memory,
)
from hopweave.plans.sizing import task_count


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's shingle set and its size as ``(doc_id, n, shingles)``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        hashes, rows = _hash_distinct_shingles(batch["text"], width)
        sizes = np.bincount(rows, minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "n": sizes,
            "shingles": to_list_array(hashes.view(np.int64), sizes),
        }

    return map_texts(
        docs, shingle_batch, "doc_id BIGINT, n BIGINT, shingles ARRAY<BIGINT>"
    )


def compute_set_digests(docs: DataFrame, width: int) -> DataFrame:
    """Return the size and 128-bit digest of each row's shingle set as ``(doc_id, n, digest)``."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        hashes, rows = _hash_distinct_shingles(batch["text"], width)
        low, high = np.zeros((2, len(batch)), np.uint64)
        np.add.at(low, rows, hashes)
        np.add.at(high, rows, mix64(hashes))
        return {
            "doc_id": batch["doc_id"],
            "n": np.bincount(rows, minlength=len(batch)),
            "digest": [halves.tobytes() for halves in np.column_stack([low, high])],
        }

    return map_texts(docs, hash_batch, "doc_id BIGINT, n BIGINT, digest BINARY")


def count_unshared_shingles(docs: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return ``(doc_id, n_unshared)``, a lower bound on the number of shingles unique to a row.

    This is the only shuffle of all ``n_shingles`` shingles in the corpus, so they are packed into
    arrays, one per batch slice and task-sized hash bucket. Shingles are deduplicated within each
    slice, so a frequent shingle does not skew its bucket. Within a bucket, shingles are compared by
    a 32-bit key. A rare collision only lowers a count, so no matching pair is missed.
    The partial counts are shuffled the same way, as one array per bucket of documents.
    """
    n_buckets = task_count(docs.sparkSession, n_shingles)

    def partition_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, rows = _hash_distinct_shingles(batch["text"], width)
        codes, distinct = pd.factorize(hashes)
        doc_ids = np.zeros(len(distinct), np.int64)
        doc_ids[codes] = batch["doc_id"].to_numpy()[rows]
        is_singleton = np.bincount(codes) == 1
        return _bucket_by_hash_range(
            distinct,
            n_buckets,
            key=distinct.astype(np.int32),
            id=doc_ids,
            single=is_singleton,
        )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        keys, doc_ids, is_singleton = _flatten_list_columns(
            bucket, "key", "id", "single"
        )
        is_unshared = is_singleton & ~pd.Index(keys).duplicated(keep=False)
        ids, counts = np.unique(doc_ids[is_unshared], return_counts=True)
        release_memory()
        return pa.table(
            _bucket_by_hash_range(
                mix64(ids.view(np.uint64)), n_buckets, id=ids, n=counts
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = pa.table(_flatten_list_columns(bucket, "id", "n"), ["id", "n"])
        return partial_counts.group_by("id", use_threads=False).aggregate(
            [("n", "sum")]
        )

    return (
        map_texts(
            docs,
            partition_shingles,
            "range INT, key ARRAY<INT>, id ARRAY<BIGINT>, single ARRAY<BOOLEAN>",
        )
        .groupBy("range")
        .applyInArrow(
            compute_partial_counts, "range INT, id ARRAY<BIGINT>, n ARRAY<BIGINT>"
        )
        .groupBy("range")
        .applyInArrow(sum_partial_counts, "id BIGINT, n_sum BIGINT")
        .toDF("doc_id", "n_unshared")
    )


def _bucket_by_hash_range(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> Columns:
    """Return one row per non-empty hash bucket (``range``), with each column's values as a list."""
    buckets = ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order].astype(np.int64), prepend=-1))
    sizes = np.diff(starts, append=len(order))
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return {"range": buckets[order[starts]].astype(np.int32), **list_columns}


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row indices, ordered by row."""
    words = Words(pc.ascii_lower(texts))
    text_stop = np.cumsum(words.counts)
    is_shingle_start = np.zeros(len(words.row), bool)
    is_shingle_start[words.window_starts(width)] = True
    is_shingle_start[(text_stop - words.counts)[words.counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    rows = words.row[starts]
    hashes = words.run_hashes(starts, np.minimum(starts + width, text_stop[rows]))
    is_first_occurrence = ~pd.Index(salt_hashes_by_row(hashes, rows)).duplicated()
    return hashes[is_first_occurrence], rows[is_first_occurrence]
