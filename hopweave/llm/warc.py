"""Deterministic WARC archives that are byte-identical regardless of input partitioning.

Spark's range partitioner samples its boundaries at random, so shard boundaries are computed from
exact cumulative sizes instead. Payloads are shuffled once. Tasks write through ``pyarrow.fs``, so
it must be able to reach the output folder from every executor, e.g. on HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    make_dt_interval,
    nvl,
    sha1,
    spark_partition_id,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopweave.functions.columns import total
from hopweave.llm.texts import SLICE_BYTES, slices
from hopweave.llm.warc_records import (
    DamagedArchiveError,
    Record,
    build_capture_member,
    build_warcinfo_member,
    read_captures,
)
from hopweave.operators.relational import union_all
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import Snapshot, snapshot
from hopweave.sources import files
from hopweave.sources.publishing import MANIFEST, publishing

# The Parquet table inside an archive that lists its files. It is the readers' only source of truth.
MANIFEST_NAME = "manifest"

_MANIFEST_SCHEMA = """file STRING, n_records BIGINT, n_bytes BIGINT, sha256 STRING,
    first_page_id BIGINT, last_page_id BIGINT"""
_RECORD_SCHEMA = """file STRING, record_id STRING, record_type STRING, page_id BIGINT, url STRING,
    date STRING, refers_to_record STRING, payload_digest STRING, payload_bytes BIGINT"""
_SORT_COLUMNS = ["page_id", "digest", "url", "date"]

# Approximate size of a record's headers.
_HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    path: str,
    file_bytes: int = 10**9,
    revisit_min_bytes: int = 1000,
    shards: int | None = None,
    fetched_at: Column | None = None,
    level: int = 6,
    replace: bool = False,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in id order under ``path``, and return the manifest.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records. A shard rolls over to a new file before it
    would exceed ``file_bytes``, compressed at ``level``. ``shards`` defaults to the square root of
    the data size in MiB. Records are dated ``fetched_at``, falling back to the Unix epoch.

    A task writes each file under a temporary name and then renames it; a retry writes the same
    bytes. The folder is published at ``path`` only once its manifest is complete.

    Null html becomes an empty payload, and a null URL becomes ``about:blank``. Null ids sort
    first. Duplicate rows each get a record, and rows tied for the largest id are all responses.
    """
    spark = pages.sparkSession
    records = _pages_to_records(pages, fetched_at)
    with (
        publishing(spark, path, replace) as staging,
        snapshot(records.drop("payload")) as metadata,
        _with_originals(metadata, revisit_min_bytes) as plan,
    ):
        revisits = plan.df.where("original IS NOT NULL").select(
            "page_id", "digest", "original"
        )
        boundaries = _compute_shard_boundaries(plan, shards)
        page_window = Window.partitionBy("shard", "page_id", "digest")
        ordered_window = page_window.orderBy("url", "date").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Shuffle the revisit references with the payloads so that a single sort matches them up.
        sorted_records = (
            union_all(records, revisits)
            .withColumn("shard", _get_shard_number(boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .withColumn("original", F.max("original").over(ordered_window))
            .where("payload IS NOT NULL")
            .sortWithinPartitions("shard", *_SORT_COLUMNS)
        )
        folder = files.qualify_path(spark, staging.path)
        files.make_folder(spark, folder)
        arrow_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, rows in groupby(_iter_batch_rows(batches), itemgetter("shard")):
                manifest_entries = list(
                    _write_shard(folder, shard, rows, file_bytes, level)
                )
                yield pa.RecordBatch.from_pylist(manifest_entries, arrow_schema)

        sorted_records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/{MANIFEST_NAME}"
        )
        staging.facts["records"] = metadata.rows
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a complete archive: its files with sizes, checksums and id ranges."""
    if not files.exists(spark, f"{path}/{MANIFEST}"):
        raise FileNotFoundError(f"{path} holds no complete archive")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/{MANIFEST_NAME}")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of an archive. Each file is streamed by one task.

    A revisit has a null ``payload`` and ``payload_bytes``. A record that does not match its
    digests, or a file that does not match the manifest, fails the job.
    """
    manifest = read_manifest(spark, path)
    folder = files.qualify_path(spark, path)
    schema = _RECORD_SCHEMA + (", payload BINARY" if payloads else "")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for records in _read_file(folder, entry):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to, file)`` per record.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the size and page id of the referenced
    response.
    """
    metadata = snapshot(records.drop("payload", "url", "date"))
    responses = metadata.df.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = metadata.df.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = lookup_join(revisits, targets, "refers_to_record", "left", metadata.rows)
    return union_all(responses, resolved).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def _pages_to_records(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    payload = nvl("html", lit("")).cast("binary")
    seconds = lit(0) if fetched_at is None else nvl(unix_seconds(fetched_at), lit(0))
    utc = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(secs=seconds)
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        concat(F.replace(utc.cast("string"), lit(" "), lit("T")), lit("Z")).alias(
            "date"
        ),
        unhex(sha1(payload)).alias("digest"),
        length(payload).alias("n_bytes"),
        payload.alias("payload"),
    )


def _with_originals(metadata: Snapshot, min_bytes: int) -> Snapshot:
    """Return each page with the ``original`` it duplicates, if any, and its estimated size."""
    by_digest = metadata.df.where(col("n_bytes") >= min_bytes).groupBy("digest")
    latest = by_digest.agg(
        expr("max(struct(page_id, url, date)) AS latest"), expr("count(*) AS n")
    )
    with snapshot(latest.where("n > 1")) as duplicates:
        plan = lookup_join(
            metadata.df, duplicates.df, "digest", "left", duplicates.rows
        ).selectExpr(
            "page_id",
            "digest",
            "IF(page_id <=> latest.page_id, NULL, latest) AS original",
            f"bigint(IF(original IS NULL, n_bytes, 0)) + {_HEADER_BYTES} AS size",
        )
        return snapshot(plan, size=total("size"))


def _compute_shard_boundaries(plan: Snapshot, shards: int | None) -> list[int]:
    """Return the page ids where the cumulative size reaches a multiple of the target shard size."""
    total_bytes = plan.metrics["size"]
    shard_bytes = total_bytes // (shards or math.isqrt(total_bytes >> 20) + 1) + 1
    page_sizes = plan.df.groupBy("page_id").agg(F.sum("size").alias("size"))
    partitioned_df = page_sizes.repartitionByRange("page_id").withColumn(
        "block", spark_partition_id()
    )
    with snapshot(partitioned_df) as partitioned:
        # One row per range partition.
        partition_sizes = partitioned.df.groupBy("block").agg(
            F.sum("size").alias("own")
        )
        offsets = partition_sizes.select(
            "block",
            (F.sum("own").over(Window.orderBy("block")) - col("own")).alias("before"),
        )
        local_cumsum = F.sum("size").over(
            Window.partitionBy("block").orderBy("page_id")
        )
        cumulative_sizes = partitioned.df.join(offsets, "block").withColumn(
            "end", col("before") + local_cumsum
        )
        boundaries = cumulative_sizes.where(
            f"page_id IS NOT NULL AND end DIV {shard_bytes} > (end - size) DIV {shard_bytes}"
        )
        return sorted(row.page_id for row in boundaries.select("page_id").collect())


def _get_shard_number(boundaries: list[int]) -> Column:
    """Count the ``boundaries`` at or below the page id, using binary search."""
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    ids = from_json(lit(str(boundaries)), "array<bigint>")
    return aggregate(
        lit(steps),
        lit(0),
        lambda n, step: when(
            get(ids, n + step - 1) <= col("page_id"), n + step
        ).otherwise(n),
    )


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["payload"])):
            yield from batch[row_slice].to_pylist()


def _write_shard(
    folder: str, shard: int, pages: Iterator[Record], file_bytes: int, level: int
) -> Iterator[Record]:
    members = (
        (page, build_capture_member(page, duplicate_index, level))
        for _, duplicates in groupby(pages, itemgetter(*_SORT_COLUMNS))
        for duplicate_index, page in enumerate(duplicates)
    )
    file_system, root = _resolve_filesystem(folder)
    file_index, (page, member) = 0, next(members)
    while page:
        name = f"part-{shard:06d}-{file_index:06d}.warc.gz"
        temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_member(name, page, level)
        entry = {
            "file": name,
            "n_records": 0,
            "n_bytes": len(warcinfo),
            "first_page_id": page["page_id"],
        }
        checksum = hashlib.sha256(warcinfo)
        with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as out:
            out.write(warcinfo)
            while page and (
                not entry["n_records"] or entry["n_bytes"] + len(member) <= file_bytes
            ):
                out.write(member)
                checksum.update(member)
                entry["n_records"] += 1
                entry["n_bytes"] += len(member)
                entry["last_page_id"] = page["page_id"]
                page, member = next(members, (None, None))
        file_system.move(temp_path, f"{root}/{name}")
        yield entry | {"sha256": checksum.hexdigest()}
        file_index += 1


def _read_file(folder: str, entry: Record) -> Iterator[list[Record]]:
    file_system, root = _resolve_filesystem(folder)
    records, buffered_bytes, n_records = [], 0, 0
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", None, SLICE_BYTES
    ) as stream:
        for n_records, record in enumerate(read_captures(stream), 1):
            records.append(record | {"file": entry["file"]})
            buffered_bytes += _HEADER_BYTES + (record["payload_bytes"] or 0)
            if buffered_bytes >= SLICE_BYTES:
                yield records
                records, buffered_bytes = [], 0
    if n_records != entry["n_records"]:
        raise DamagedArchiveError(
            f"{entry['file']} has {n_records} of {entry['n_records']} records"
        )
    yield records


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Hadoop paths are unescaped, but Arrow expects a URI."""
    return FileSystem.from_uri(quote(folder, safe="/:@"))
