"""Backfill a streaming job by replaying a stored table as a file stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hopweave.sources import files
from hopweave.sources.restoring import restore_files
from hopweave.streaming.feeds import file_stream_reader

DEFAULT_REPLAY_BATCHES = 3


class Replay:
    """A table split into ``arrivals`` batches, moved one by one into a stream's input directory.

    If ``order_by``, a numeric expression, is given, rows are range-partitioned into batches by it
    in ascending order. If ``as_text`` is set, the rows are treated as archived lines and written
    as text files instead of Parquet.
    """

    def __init__(
        self,
        df: DataFrame,
        base_dir: str,
        order_by: Column | None = None,
        arrivals: int = DEFAULT_REPLAY_BATCHES,
        as_text: bool = False,
    ) -> None:
        self.inbox = f"{base_dir}/inbox"
        self.arrivals = arrivals
        self._spark = df.sparkSession
        self._schema = df.schema
        self._waiting = f"{base_dir}/waiting"
        batched_df = df.withColumn("arrival", _batch_index(df, order_by, arrivals))
        if as_text:
            restore_files(batched_df, self._waiting, groups=["arrival"])
        else:
            batched_df.write.partitionBy("arrival").parquet(self._waiting)
        files.make_folder(self._spark, self.inbox)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the released Parquet files."""
        return (
            file_stream_reader(self._spark, files_per_batch)
            .schema(self._schema)
            .parquet(self.inbox)
        )

    def release(self, batch_id: int) -> None:
        """Move one batch's files into the input directory with a single rename."""
        staging_path = f"{self._waiting}/arrival={batch_id}"
        if files.exists(self._spark, staging_path):
            files.rename(self._spark, staging_path, f"{self.inbox}/arrival-{batch_id}")


def run_replays(
    replays: Sequence[Replay], *query_factories: Callable[[], StreamingQuery]
) -> None:
    """Release each batch, then run the queries from their checkpoints until they terminate."""
    for batch_id in range(max(replay.arrivals for replay in replays)):
        for replay in replays:
            replay.release(batch_id)
        queries = [start_query() for start_query in query_factories]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _batch_index(df: DataFrame, order_by: Column | None, num_batches: int) -> Column:
    if order_by is None:
        return pmod(xxhash64(*df.columns), lit(num_batches))
    probabilities = [n / num_batches for n in range(1, num_batches)]
    boundaries = df.select(order_by.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    return sum(((order_by > boundary).cast("int") for boundary in boundaries), lit(0))
