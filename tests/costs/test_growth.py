"""Check that each edge batch scans its source and the stored state once, on synthetic data."""

import io
import re
from contextlib import redirect_stdout
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import timestamp_seconds

from hopweave.operators.relational import create_small_table
from hopweave.sources import store
from hopweave.streaming.graphs import GraphGrowth
from tests.costs.support import random_edges, session_with_task_budget
from tests.helpers import assert_rows


def timed_edge_table(spark, rows):
    """Create timestamped edges from ``(src, dst, day)`` tuples, where ``day`` is in March 2024."""
    edges = [
        (src, dst, day and datetime(2024, 3, day, tzinfo=UTC)) for src, dst, day in rows
    ]
    return create_small_table(spark, edges, "src BIGINT, dst BIGINT, seen_at TIMESTAMP")


def test_batch_is_read_from_source_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    edges = random_edges(spark, 50, 200).withColumn("seen_at", timestamp_seconds("src"))
    batch = edges.mapInArrow(count_rows, edges.schema)
    view = GraphGrowth(spark, str(tmp_path))
    view.add(batch)
    assert rows_read.value == 200
    view.add(batch)
    assert rows_read.value == 400, "nothing may stay cached between batches"


def test_large_batch_scans_each_stored_segment_once(spark, tmp_path, monkeypatch):
    session = session_with_task_budget(spark, 2000)
    plans = io.StringIO()
    original_write = store.write_observed
    edges = random_edges(session, 300, 600).withColumn(
        "seen_at", timestamp_seconds("src")
    )
    view = GraphGrowth(session, str(tmp_path))
    view.start(edges)

    def capture_plan_and_write(df, path):
        if "/days/" in path:
            with redirect_stdout(plans):
                df.explain()
        return original_write(df, path)

    monkeypatch.setattr(store, "write_observed", capture_plan_and_write)
    view.add(edges)
    scans = re.findall(r"FileScan parquet \[(src|id)#.*\(1 paths\)", plans.getvalue())
    assert sorted(scans) == ["id", "id", "src", "src"]


@pytest.mark.parametrize("others", [0, 100], ids=["scanned", "looked up"])
def test_handles_late_data_duplicates_and_nulls(spark, tmp_path, others):
    view = GraphGrowth(spark, str(tmp_path))
    null_rows = [(None, 8, 1), (8, None, 1), (8, 8, None)]
    self_loops = [(vertex, vertex, 9) for vertex in range(10, 10 + others)]
    for batch in (
        [(1, 2, 5), (1, 2, 5), (2, 2, 9), *self_loops, *null_rows],
        [(1, 2, 3), (2, 1, 3)],
        null_rows,
        [(1, 2, 4), (2, 1, 3), (2, 2, 2)],
    ):
        view.add(timed_edge_table(spark, batch))
    expected = [
        (2, 1, 1, 1),
        (3, 3, 2, 1),
        (4, 1, 0, 0),
        (5, 2, 0, 0),
        (9, 1 + others, others, others),
    ]
    assert_rows(
        view.result(), [(date(2024, 3, day), *counts) for day, *counts in expected]
    )
