"""Connect streams to incrementally maintained views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hopweave.errors import HopweaveError
from hopweave.incremental.views import FileSourceView, IncrementalView
from hopweave.plans.sizing import rows_per_task
from hopweave.plans.snapshots import scratch_scope
from hopweave.sources import files
from hopweave.sources.readers import line_columns
from hopweave.sources.store import TableStore, Transaction

# Approximate on-disk size of a narrow row.
_BYTES_PER_ROW = 16


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits batches to ``files_per_batch``, or to about one wave of tasks."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    rows_per_batch = rows_per_task(spark) * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", rows_per_batch * _BYTES_PER_ROW)


def follow(
    view: IncrementalView, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates ``view`` from ``stream``.

    With a trigger interval ``every``, such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available data and terminates. In both cases the next query
    resumes from the checkpoint.
    """
    return _commit_batches(
        view.store, stream, view.absorb, every, skips_known_rows=False
    )


def follow_files(
    view: FileSourceView,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``view`` from new text files under ``folder``.

    The view tracks ingested files, so it resumes correctly even if the checkpoint is lost.
    """
    lines = (
        file_stream_reader(view.spark, files_per_batch)
        .text(folder)
        .select(line_columns())
    )
    return _commit_batches(
        view.store, lines, view.absorb_lines, every, skips_known_rows=True
    )


def _commit_batches(
    store: TableStore,
    stream: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None,
    skips_known_rows: bool,
) -> StreamingQuery:
    """Apply each micro-batch to ``store`` exactly once.

    The query id and batch id are committed with the batch's changes. If Spark replays a batch
    because the query stopped before Spark's own commit, these ids mark it as already applied.
    A different query id means a new checkpoint, whose batch ids are unrelated to the stored one.
    """
    checkpoint = f"{store.root}/checkpoint"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(store.spark, f"{checkpoint}/metadata")["id"]
        with scratch_scope(), store.transaction() as txn:
            is_same_query = txn.notes.get("query", query_id) == query_id
            if not (is_same_query or skips_known_rows):
                raise HopweaveError(
                    f"{checkpoint} is not the checkpoint that filled this view; "
                    "restore that one, or rebuild the view in a new folder"
                )
            if not is_same_query or batch_id > txn.notes.get("batch", -1):
                apply_batch(txn, batch_df)
                txn.notes.update(query=query_id, batch=batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint)
