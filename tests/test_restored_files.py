"""Test file names, line order and byte order marks in restored text files. All data is synthetic."""

import pytest

from hopweave.errors import HopweaveError
from hopweave.jobs.base import read_quarantine
from hopweave.operators.relational import create_small_table
from hopweave.queries import programs
from hopweave.sources import writers
from hopweave.sources.readers import read_lines
from hopweave.sources.restoring import restore_files, original_file_name
from hopweave.sources.tables import SCHEMAS
from tests.datasets import FILE_NAMES, write_tables
from tests.helpers import assert_rows

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NAMES = [*FILE_NAMES, "", "a+b ~@marked", "数据" * 60 + ".txt", "x" * 300]


def test_ordered_restore_preserves_lines_order_and_file_names(spark, tmp_path):
    rows = [
        (
            5 * n - 40,
            NAMES[n // 3 % len(NAMES)],
            BYTE_ORDER_MARK * (n % 4 == 0) + str(n),
        )
        for n in range(40)
    ]
    archive = create_small_table(spark, rows[::-1], SCHEMAS["edge_lines"]).repartition(
        3
    )
    lines = read_lines(spark, restore_files(archive, f"{tmp_path}/text", ordered=True))
    actual = (
        lines.orderBy("pos")
        .select(original_file_name(lines.file_name), "line")
        .collect()
    )
    assert actual == [row[1:] for row in rows]


@pytest.mark.parametrize(
    "job", [programs.graph_partition_job, programs.adjacency_to_edges]
)
def test_quarantine_records_original_file_names(spark, tmp_path, job):
    malformed_lines = [(name, f"oops {n}") for n, name in enumerate(NAMES)]
    rows = [(n, *line) for n, line in enumerate([("a.txt", "1,2"), *malformed_lines])]
    assert (
        job(
            spark, write_tables(tmp_path, {"adjacency_lines": rows}), f"{tmp_path}/work"
        ).count()
        == 1
    )
    [quarantine] = tmp_path.glob("work/*/_quarantine")
    assert_rows(
        read_quarantine(spark, str(quarantine.parent)).select("file_name", "line"),
        malformed_lines,
    )


@pytest.mark.parametrize("step", [1, -1], ids=["first", "last"])
def test_line_with_bom_is_malformed_at_any_position(spark, tmp_path, step):
    rows = [
        (n, "a.txt", line)
        for n, line in enumerate([f"{BYTE_ORDER_MARK}1,100", "1,2"][::step])
    ]
    means = programs.mean_per_key_job(
        spark, write_tables(tmp_path, {"measurement_lines": rows})
    )
    assert_rows(means, [(1, 2.0)])


def test_write_exceeding_max_parts_fails_without_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "MAX_PARTS", 2)
    lines = spark.range(3, numPartitions=3).selectExpr("string(id)")
    with pytest.raises(HopweaveError, match="parts"):
        writers.write_lines(lines, f"{tmp_path}/text")
    assert not list(tmp_path.iterdir())
