"""A merge-on-read table for iterative upserts that avoids rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from hopweave.plans.sizing import is_broadcastable, task_count
from hopweave.plans.snapshots import Snapshot, snapshot

MAX_LAYERS = 24


class LayeredTable:
    """A keyed table stored as a base plus delta layers. Reads return the latest row per key.

    Each step shuffles its candidate rows and the delta layers, and writes only the changed rows.
    The base stays cached and partitioned by key. Layers are compacted into it once they reach half
    its size, which bounds total writes to a small multiple of the initial rows plus the changes.
    Task and file counts scale with the row count, because each adds overhead to every iteration.
    Use the table as a context manager to release its storage.
    """

    def __init__(self, start: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._values = [name for name in start.columns if name not in keys]
        self._typed = [f"CAST({name} AS {dtype})" for name, dtype in start.dtypes]
        self._base: Snapshot | None = None
        self._layers: list[Snapshot] = []
        self._steps = 0
        self.put(start)

    def put(self, updates_df: DataFrame) -> None:
        """Upsert rows and expose them as ``latest`` until the next call."""
        self._steps += 1
        delta_df = updates_df.selectExpr(*self._typed, f"{self._steps} AS _step")
        layer = snapshot(delta_df.hint("rebalance") if self._base else delta_df)
        self._tidy()
        self._layers.append(layer)
        self.latest = Snapshot(layer.df.drop("_step"), layer.rows)

    def beside(self, candidates_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate candidates by key and attach each key's current values, or nulls if absent.

        Non-key columns of ``candidates_df`` must not share names with the table's columns. The
        aggregates must ignore nulls, because they are also evaluated over the table's own rows.
        """
        union_df = self._read(self._layers).unionByName(
            candidates_df, allowMissingColumns=True
        )
        df = union_df.groupBy(*self._keys).agg(
            *aggregates, *self._newest(), expr("bool_or(_step IS NULL) AS _offered")
        )
        df = df.filter("_offered").drop("_offered")
        if self._base:
            value_exprs = {
                name: expr(f"IF(_step IS NULL, _base.{name}, {name})")
                for name in self._values
            }
            df = self._partitioned(df, self._base.rows)
            df = df.join(self._base.df.hint("merge"), self._keys, "left").withColumns(
                value_exprs
            )
        return df.drop("_step", "_base")

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._read(self._layers)
        if self._base:
            df = df.unionByName(
                self._base.df.selectExpr(*self._keys, "_base.*", "0 AS _step")
            )
        return df.groupBy(*self._keys).agg(*self._newest()).drop("_step")

    def _tidy(self) -> None:
        n_delta = sum(layer.rows for layer in self._layers)
        is_large = self._layers and not is_broadcastable(
            self._layers[0].df.sparkSession, n_delta
        )
        if is_large and 2 * n_delta > (self._base.rows if self._base else 0):
            self._fold()
        elif len(self._layers) >= MAX_LAYERS:
            # Size-tiered compaction: include an older layer only if newer ones total half its size.
            batch = [self._layers.pop(), self._layers.pop()]
            while self._layers and self._layers[-1].rows <= 2 * sum(
                layer.rows for layer in batch
            ):
                batch.append(self._layers.pop())
            self._layers.append(
                snapshot(self._read(batch).groupBy(*self._keys).agg(*self._newest()))
            )
            for layer in batch:
                layer.release()

    def _fold(self) -> None:
        base = snapshot(
            self.current().select(*self._keys, struct(*self._values).alias("_base"))
        )
        self.__exit__()
        partitioned_df = self._partitioned(base.df, base.rows).sortWithinPartitions(
            *self._keys
        )
        # Spark only uses a cached table's partitioning after the cache is materialized.
        partitioned_df.persist().count()
        self._base = Snapshot(partitioned_df, base.rows, scratch=base.scratch)

    def _partitioned(self, df: DataFrame, base_row_count: int) -> DataFrame:
        return df.repartition(task_count(df.sparkSession, base_row_count), *self._keys)

    def _newest(self) -> list[Column]:
        return [
            expr(f"max_by({name}, _step) AS {name}")
            for name in (*self._values, "_step")
        ]

    @staticmethod
    def _read(layers: list[Snapshot]) -> DataFrame:
        first_df = layers[0].df
        return first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(layer.scratch.path for layer in layers)
        )

    def __enter__(self) -> LayeredTable:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._base:
            self._base.df.unpersist()
            self._base.release()
        for layer in self._layers:
            layer.release()
        self._base, self._layers = None, []
