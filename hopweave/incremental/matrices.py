"""An incrementally maintained sparse matrix product."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from hopweave.incremental.views import FileSourceView
from hopweave.matrix.cells import usable_entries
from hopweave.matrix.products import partial_products, partition_terms_by_row
from hopweave.operators.relational import union_all
from hopweave.plans.parallel import run_concurrently
from hopweave.plans.sizing import is_broadcastable, shuffle_partitions
from hopweave.plans.snapshots import Snapshot
from hopweave.sources import formats
from hopweave.sources.store import Table, Transaction, merge_by_key

# In a hash aggregation, one cell uses about as much memory as this many narrow rows.
_CELL_WEIGHT = 4

_factor_table = partial(
    Table, "i BIGINT, j BIGINT, v DOUBLE", merge_by_key("i", "j", v="sum")
)


def union_factors(m: DataFrame, n: DataFrame) -> DataFrame:
    """Union the entries of two matrices, batch or streaming, tagging each with its ``side``."""
    return union_all(m.withColumn("side", lit("M")), n.withColumn("side", lit("N")))


def _get_small_delta_indices(delta: Snapshot, index_expr: str) -> DataFrame | None:
    """Return the delta's distinct inner indices for broadcast, or ``None`` if it is too large.

    Filtering the other factor by these indices avoids shuffling its unmatched entries.
    """
    if not is_broadcastable(delta.df.sparkSession, delta.rows):
        return None
    return broadcast(delta.df.selectExpr(index_expr).distinct())


class MatrixProduct(FileSourceView):
    """Two factors and their product, updated by additive deltas ``(side, i, j, v)``.

    Given deltas dM and dN, the product changes by dM (N + dN) + M dN, so each pair of entries is
    multiplied exactly once, regardless of arrival order.
    """

    FORMAT = formats.MATRIX_ENTRY
    LINE_COLUMNS = ("side",)
    FILE_KEY = ("side", "file_name")
    TABLES = {
        "M": _factor_table(lookup=("j",)),
        "N": _factor_table(lookup=("i",)),
        "product": Table(
            "i BIGINT, j BIGINT, v DOUBLE, since INT",
            merge_by_key("i", "j", v="sum", since="min"),
        ),
    }

    def absorb(self, txn: Transaction, rows: DataFrame) -> None:
        upserts = [
            partial(txn.upsert, side, usable_entries(rows.filter(col("side") == side)))
            for side in ("M", "N")
        ]
        delta_m, delta_n = run_concurrently(self.spark, *upserts)
        new_n = txn.read("N", matching=_get_small_delta_indices(delta_m, "j AS i"))
        factor_pairs = [(delta_m.df, new_n)]
        if txn.base.max_rows("M") and delta_n.rows:
            old_m = txn.base.read(
                "M", matching=_get_small_delta_indices(delta_n, "i AS j")
            )
            factor_pairs.append((old_m, delta_n.df))
        if is_broadcastable(self.spark, delta_m.rows + delta_n.rows):
            terms = union_all(*(partial_products(m, n) for m, n in factor_pairs))
        else:
            terms = partition_terms_by_row(*factor_pairs)
        txn.upsert("product", terms.withColumn("since", lit(txn.number)))

    def result(self) -> DataFrame:
        """Return the product as ``(i, j, v)``."""
        return self._product().drop("since")

    def growth_since(self, version: int) -> DataFrame:
        """Return the product, with ``is_new`` marking the cells added after ``version``."""
        return (
            self._product().withColumn("is_new", col("since") > version).drop("since")
        )

    def _product(self) -> DataFrame:
        """Read the stored product. If large, merge it with a partition count based on its size."""
        latest = self.store.latest()
        max_rows = latest.max_rows("product")
        if len(latest.segments["product"]) == 1 or is_broadcastable(
            self.spark, max_rows
        ):
            return self.table("product")
        # Cells are unique within a segment, so map-side aggregation would only waste memory.
        n_partitions = shuffle_partitions(self.spark, _CELL_WEIGHT * max_rows)
        partitioned = latest.read_unmerged("product").repartition(
            n_partitions, "i", "j"
        )
        return self.TABLES["product"].merge(partitioned)
