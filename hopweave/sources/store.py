"""A versioned store of Parquet tables with atomic multi-table commits.

A table is a list of immutable segments (folders), and a version is a small JSON file that lists
them. A transaction writes new segments before the next version file, so an interrupted writer
leaves the last version intact. An upsert writes only the incoming keys; rows with the same key are
merged on read, and permanently when the table's segments are compacted.

Large segments of a table with a lookup key are hash-bucketed by that key, so that a batch
reads only the buckets containing its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hopweave.operators.relational import union_all
from hopweave.plans.sizing import min_rows_per_task
from hopweave.plans.snapshots import Snapshot, write_observed
from hopweave.sources import files

MAX_SEGMENTS = 12

# Each bucket holds enough rows for a few minimum-size tasks, until a segment reaches this limit.
MAX_BUCKETS = 1 << 14
_TASKS_PER_BUCKET = 5


@dataclass(frozen=True)
class Table:
    """A table's schema and per-key merge function. Without ``merge``, rows are appended.

    ``lookup`` lists the key columns that batches use to look up rows.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    lookup: tuple[str, ...] = ()

    def bucket(self, num_buckets: int) -> Column:
        """Hash a row's lookup key into one of ``num_buckets`` buckets."""
        fields = StructType.fromDDL(self.schema)
        key_cols = [col(name).cast(fields[name].dataType) for name in self.lookup]
        return pmod(xxhash64(*key_cols), lit(num_buckets)).cast("int").alias("_bucket")


def merge_by_key(*keys: str, **aggregates: str) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function that groups by ``keys`` and applies each column's SQL aggregate."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(
            expr(f"{aggregate}({name}) AS {name}")
            for name, aggregate in aggregates.items()
        )
    )


class _Segment(NamedTuple):
    folder: str
    rows: int
    buckets: int = 1


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0].removeprefix("v"))


class Version:
    """All tables as of one commit. Version 0 is the empty store."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        segments: Mapping[str, list[_Segment]],
        notes: Mapping[str, Any],
    ) -> None:
        self.store = store
        self.number = number
        self.notes = dict(notes)
        self.segments = {name: list(segments.get(name, [])) for name in store.tables}

    def max_rows(self, name: str) -> int:
        """Return an upper bound on a table's row count without running a Spark job."""
        return sum(segment.rows for segment in self.segments[name])

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the lookup keys in ``matching``."""
        return self._read(name, self.segments[name], matching)

    def read_unmerged(self, name: str) -> DataFrame:
        """Read all stored rows of a table without applying its merge function."""
        return self._scan(name, self.segments[name])

    def _read(
        self, name: str, segments: list[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        table, bucket_ids = self.store.tables[name], None
        if matching is not None and any(segment.buckets > 1 for segment in segments):
            buckets_df = matching.select(
                table.bucket(max(segment.buckets for segment in segments))
            )
            bucket_ids = [row[0] for row in buckets_df.distinct().collect()]
        rows = self._scan(name, segments, bucket_ids)
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        return table.merge(rows) if table.merge and len(segments) > 1 else rows

    def _scan(
        self, name: str, segments: list[_Segment], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        """Scan the segments, pruning bucketed ones to ``bucket_ids`` if given.

        Bucket counts are powers of two, so ids for the largest count map to smaller ones by modulo.
        """
        spark = self.store.spark
        schema = self.store.tables[name].schema
        paths = {
            segment: f"{self.store.root}/{name}/{segment.folder}"
            for segment in segments
        }
        scans = [
            spark.read.schema(schema).parquet(
                *(paths[s] for s in segments if s.buckets == 1)
            )
        ]
        for segment in (segment for segment in segments if segment.buckets > 1):
            scan = spark.read.schema(f"{schema}, _bucket INT").parquet(paths[segment])
            if bucket_ids is not None:
                buckets_to_read = sorted(
                    {-1, *(bucket % segment.buckets for bucket in bucket_ids)}
                )
                scan = scan.filter(
                    f"_bucket IN ({', '.join(map(str, buckets_to_read))})"
                )
            scans.append(scan.drop("_bucket"))
        return union_all(*scans)


class Transaction(Version):
    """The next, uncommitted version. Reads see the transaction's own writes."""

    def __init__(self, base: Version) -> None:
        super().__init__(base.store, base.number + 1, base.segments, base.notes)
        self.base = base
        self.written: list[files.OwnedFolder] = []

    def upsert(self, name: str, rows: DataFrame, **metrics: Column) -> Snapshot:
        """Merge ``rows`` into a table and return them as stored, with one row per key."""
        return self.append(name, self.store.tables[name].merge(rows), **metrics)

    def append(self, name: str, rows: DataFrame, **metrics: Column) -> Snapshot:
        """Append ``rows`` without merging. The table's merge function must be a no-op on them."""
        snapshot = self._add_segment(name, rows, metrics)
        if len(self.segments[name]) > MAX_SEGMENTS:
            self._compact(name)
        return snapshot

    def replace(self, name: str, rows: DataFrame) -> Snapshot:
        """Overwrite a table with ``rows``, which must have one row per key."""
        self.segments[name] = []
        return self._add_segment(name, rows, {})

    def _add_segment(
        self, name: str, rows: DataFrame, metrics: Mapping[str, Column]
    ) -> Snapshot:
        fields = StructType.fromDDL(self.store.tables[name].schema).fields
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )
        folder = self._new_folder(name)
        row_count, observed_metrics = write_observed(typed_df, folder.path, **metrics)
        segment = self._bucketed(name, folder, row_count)
        if row_count:
            self.segments[name].append(segment)
        return Snapshot(self._read(name, [segment]), row_count, observed_metrics)

    def _bucketed(self, name: str, source: files.OwnedFolder, rows: int) -> _Segment:
        """Return the segment for a newly written folder, bucketing it if it is large enough."""
        table = self.store.tables[name]
        segment = _Segment(source.name, rows)
        min_buckets = rows // (_TASKS_PER_BUCKET * min_rows_per_task(self.store.spark))
        if not (table.lookup and min_buckets):
            return segment
        num_buckets = min(1 << min_buckets.bit_length(), MAX_BUCKETS)
        target = self._new_folder(name)
        bucketed_df = self._scan(name, [segment]).select("*", table.bucket(num_buckets))
        bucketed_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            target.path
        )
        source.remove()
        return _Segment(target.name, rows, num_buckets)

    def _new_folder(self, name: str) -> files.OwnedFolder:
        folder = files.OwnedFolder(
            self.store.spark, f"{self.store.root}/{name}", f"v{self.number}"
        )
        self.written.append(folder)
        return folder

    def _compact(self, name: str) -> None:
        """Merge the newest segments, adding an older one only if it is no larger than their sum."""
        segments = self.segments[name]
        to_compact = [segments.pop(), segments.pop()]
        while segments and segments[-1].rows <= sum(
            segment.rows for segment in to_compact
        ):
            to_compact.append(segments.pop())
        self._add_segment(name, self._read(name, to_compact), {})


class TableStore:
    """Versioned storage for ``tables`` under ``root``. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        committed = [
            n
            for n in files.list_names(spark, f"{root}/versions")
            if n.endswith(".json")
        ]
        self._last_seen = int(committed[-1].removesuffix(".json")) if committed else 0

    def version(self, number: int) -> Version:
        """Return the tables as of the given commit."""
        if number == 0:
            return Version(self, 0, {}, {})
        commit = files.read_json(self.spark, self._version_file(number))
        segments = {
            name: [_Segment(*s) for s in specs]
            for name, specs in commit["tables"].items()
        }
        return Version(self, number, segments, commit["notes"])

    def latest(self) -> Version:
        """Return the latest committed version."""
        while files.exists(self.spark, self._version_file(self._last_seen + 1)):
            self._last_seen += 1
        return self.version(self._last_seen)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes as one new version, unless it fails or changes nothing."""
        base = self.latest()
        txn = Transaction(base)
        try:
            yield txn
        except BaseException:
            for folder in txn.written:
                folder.remove()
            raise
        if txn.written or txn.notes != base.notes:
            commit = {"tables": txn.segments, "notes": txn.notes}
            files.write_json(self.spark, self._version_file(txn.number), commit)

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest version, for use by a retention policy.

        The store never deletes them itself, because earlier versions may still be read.
        """
        latest = self.latest()
        in_use = {
            segment.folder for table in latest.segments.values() for segment in table
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in self.tables
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
            if folder not in in_use and _parse_version(folder) <= latest.number
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
