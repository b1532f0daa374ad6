"""Round-trip and byte-level tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, timestamp_seconds

from hopweave.errors import OutputExistsError
from hopweave.llm import queries, warc
from hopweave.llm.corpus import SCHEMAS
from hopweave.llm.warc import read_warc, resolve_revisits, write_warc
from hopweave.operators.relational import create_small_table
from tests.helpers import MAX_ID, MIN_ID, assert_rows
from tests.llm.support import random_words, with_clashing_columns

DUPLICATE_TEXT = "é" * 500
PAGES = [
    (
        7 * n - 300,
        f"https://example.com/{n}",
        DUPLICATE_TEXT if n % 3 == 0 else " ".join(random_words(n, 20 * n)),
    )
    for n in range(60)
]


def page_table(spark, rows):
    return create_small_table(spark, rows, SCHEMAS["pages"])


def contents(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip_and_revisits_reference_max_id(cramped, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    rows = [
        *(
            (MIN_ID, None, DUPLICATE_TEXT),
            (None, "u", DUPLICATE_TEXT),
            (5, "u", DUPLICATE_TEXT),
            (5, "u", DUPLICATE_TEXT),
            (MAX_ID, "v", DUPLICATE_TEXT),
        ),
        *(
            (6, "a\r\nWARC-Type: x é", warc_like_html),
            (6, "", None),
            (7, "u", ""),
            (None, None, None),
        ),
        *(
            (8, "u", DUPLICATE_TEXT[1:] + "x"),
            (9, "u", DUPLICATE_TEXT[1:] + "x"),
            (10, "u", "x" * 20_000_000),
        ),
    ]
    path = str(tmp_path / "an ärchive%20")
    write_warc(with_clashing_columns(page_table(cramped, rows)), path, shards=3)
    records = read_warc(cramped, path)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == DUPLICATE_TEXT and page_id != MAX_ID
        type_and_ref = ("revisit", MAX_ID) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(resolve_revisits(records).drop("file"), expected)
    assert records.select("record_id").distinct().count() == len(rows)
    expected_page_6 = [
        ("a%0D%0AWARC-Type:%20x%20%C3%A9", warc_like_html),
        ("about:blank", ""),
    ]
    assert_rows(
        records.filter("page_id = 6").selectExpr("url", "string(payload)"),
        expected_page_6,
    )


def test_files_roll_over_in_id_order_regardless_of_partitioning(
    spark, cramped, tmp_path
):
    options = {
        "file_bytes": 9000,
        "shards": 4,
        "fetched_at": timestamp_seconds(lit(86_461)),
    }
    manifest = write_warc(
        page_table(spark, PAGES), f"{tmp_path}/a", **options
    ).collect()
    write_warc(
        page_table(cramped, PAGES[::-1]).repartition(5), f"{tmp_path}/b", **options
    )
    files = contents(tmp_path / "a")
    assert files == contents(tmp_path / "b")
    assert len({name.split("-")[1] for name in files}) == 4 < len(files) / 2
    assert max(map(len, files.values())) <= 9000
    expected_manifest = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert_rows(
        [(row.file, row.n_bytes, row.sha256) for row in manifest], expected_manifest
    )

    warc_bytes = b"".join(map(gzip.decompress, files.values()))
    assert [int(n) for n in re.findall(rb"WARC-Page-ID: (\S+)", warc_bytes)] == [
        page[0] for page in PAGES
    ]
    assert set(re.findall(rb"WARC-Date: (\S+)", warc_bytes)) == {
        b"1970-01-02T00:01:01Z"
    }
    for record in warc_bytes.split(b"WARC/1.1\r\n")[1:]:
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n"))
        assert int(fields[b"Content-Length"]) == len(block)
        assert fields[b"WARC-Block-Digest"] == b"sha1:" + base64.b32encode(
            hashlib.sha1(block).digest()
        )


def test_write_is_atomic_and_does_not_overwrite_existing_archive(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/archive"
    original_write_shard = warc._write_shard

    def write_and_fail(*args):
        list(original_write_shard(*args))
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(PythonException):
        patch.setattr(warc, "_write_shard", write_and_fail)
        write_warc(page_table(spark, PAGES), path)
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError):
        read_warc(spark, path)
    assert (
        write_warc(page_table(spark, []), path).isEmpty()
        and read_warc(spark, path).isEmpty()
    )
    with pytest.raises(OutputExistsError):
        write_warc(page_table(spark, PAGES), path)


def test_reader_raises_on_corrupt_file(spark, tmp_path):
    [entry] = write_warc(
        page_table(spark, [(1, "u", "hello")]), f"{tmp_path}/a"
    ).collect()
    path = tmp_path / "a" / entry.file
    warc_bytes = gzip.decompress(path.read_bytes())
    # Simulate corruption: a modified payload, a truncated record and a missing record.
    corrupt_variants = (
        warc_bytes.replace(b"hello", b"jello"),
        warc_bytes[:-6],
        warc_bytes[: warc_bytes.rindex(b"WARC/1.1\r\n")],
    )
    for corrupt_bytes in corrupt_variants:
        path.write_bytes(gzip.compress(corrupt_bytes))
        with pytest.raises(PythonException, match="DamagedArchiveError"):
            read_warc(spark, f"{tmp_path}/a").collect()


def test_archived_pages_match_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    assert_rows(
        queries.archived_pages(spark, sample_dir),
        conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall(),
    )
