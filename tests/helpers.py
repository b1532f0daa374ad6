"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hopweave.operators.relational import create_small_table

MIN_ID, MAX_ID = -(2**63), 2**63 - 1


def edge_table(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, list(edges), "src BIGINT, dst BIGINT")


def id_table(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return create_small_table(spark, [(vertex,) for vertex in ids], "id BIGINT")


def matrix_table(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    return create_small_table(spark, list(entries), "i BIGINT, j BIGINT, v DOUBLE")


def dense_to_entries(
    dense: Iterable[Iterable[float | None]],
) -> list[tuple[int, int, float]]:
    """Convert a dense row-major matrix to ``(i, j, v)`` entries, skipping None cells."""
    return [
        (i, j, float(v))
        for i, row in enumerate(dense)
        for j, v in enumerate(row)
        if v is not None
    ]


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_part_lines(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    part_files = sorted(Path(directory).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).split("\n")[
        :-1
    ]


def file_timestamps(directory: Path | str) -> dict[Path, int]:
    """Map every file under a directory to its mtime, to check that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by their non-float columns first, so that rounding cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Iterable], expected: Iterable[Iterable]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    return a == b
