"""Test streaming failure recovery, batch replay and late data. All data is synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from hopweave.incremental.graphs import DegreeDistribution
from hopweave.incremental.records import KeyMeans
from hopweave.operators.measurements import filter_valid_measurements
from hopweave.operators.relational import create_small_table
from hopweave.sources.readers import read_lines
from hopweave.sources.tables import SCHEMAS, read_table
from hopweave.streaming.feeds import follow, follow_files
from hopweave.streaming.graphs import GraphGrowth, MutualEdges
from hopweave.streaming.records import EmployeeJoin, HourlyMeans
from hopweave.streaming.replay import Replay, run_replays
from tests.helpers import assert_rows, write_file


def at(hours: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def remove_last_checkpoint_commit(root: str) -> None:
    """Simulate a query failure between the sink commit and Spark's checkpoint commit."""
    last_commit = max(Path(root, "checkpoint", "commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def copy_without_checkpoint(root: str) -> str:
    return shutil.copytree(
        root, f"{root}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "view")


def test_failed_batch_is_applied_exactly_once_after_restart(spark, tmp_path, root):
    class FailingView(DegreeDistribution):
        def absorb(self, change, rows):
            super().absorb(change, rows)
            raise ConnectionError("stopped by the test")

    input_dir = tmp_path / "inbox"
    view = DegreeDistribution(spark, root)
    write_file(input_dir / "a.txt", ["1,2"])
    follow_files(view, str(input_dir)).awaitTermination()
    write_file(input_dir / "b.txt", ["1,3", "oops"])
    with pytest.raises(StreamingQueryException):
        follow_files(FailingView(spark, root), str(input_dir)).awaitTermination()
    assert_rows(view.result(), [(1, 1)])
    follow_files(view, str(input_dir)).awaitTermination()
    assert_rows(view.result(), [(2, 1)])
    assert_rows(view.table("quarantine").select("line"), [("oops",)])


def test_running_query_processes_new_files_and_skips_replayed_batch(
    spark, tmp_path, root
):
    input_dir = tmp_path / "inbox"
    view = KeyMeans(spark, root)
    write_file(input_dir / "a.txt", ["1,2"])
    follow_files(view, str(input_dir)).awaitTermination()
    remove_last_checkpoint_commit(root)
    write_file(input_dir / "b.txt", ["1,4"])
    query = follow_files(view, str(input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_rows(view.result(), [(1, 2, 3.0)])
    finally:
        query.stop()


def test_backlog_is_batched_and_skips_already_merged_files(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    view = KeyMeans(spark, root)
    first_file, *_ = [write_file(input_dir / f"{n}.txt", [f"1,{n}"]) for n in range(3)]
    view.deliver(read_lines(spark, first_file))
    follow_files(view, str(input_dir), files_per_batch=1).awaitTermination()
    assert view.store.latest().notes["batch"] == 2
    assert_rows(view.result(), [(1, 3, 1.0)])


def test_hourly_state_survives_replay_and_keeps_rows_at_lateness_threshold(
    spark, tmp_path, root
):
    on_time = [
        (1, 1.0, at(12), at(10)),
        (1, 2.0, at(8), at(10)),
        (1, 4.0, at(8.5), at(10.5)),
    ]
    not_on_time = [(1, 8.0, at(8.25), at(10.5)), (1, 9.0, None, at(10))]
    df = create_small_table(spark, on_time + not_on_time, SCHEMAS["measurements"])
    replay = Replay(df, str(tmp_path), unix_seconds("loaded_at"), arrivals=2)
    view = HourlyMeans(spark, root)
    replay.release(0)
    follow(view, replay.stream()).awaitTermination()
    remove_last_checkpoint_commit(root)
    run_replays([replay], partial(follow, view, replay.stream()))
    hourly_means = view.result().selectExpr(
        "unix_seconds(hour_start) DIV 3600", "n_values", "mean"
    )
    assert_rows(hourly_means, [(8, 2, 3.0), (12, 1, 1.0)])
    assert_rows(view.table("not_on_time").select("val"), [(8.0,), (9.0,)])


def test_hourly_means_are_independent_of_batch_size_and_order(
    spark, sample_dir, tmp_path, root
):
    df = read_table(spark, sample_dir, "measurements")
    batch_view = HourlyMeans(spark, f"{root}-at-once")
    stream_view = HourlyMeans(spark, root)
    batch_view.add(df)
    replay = Replay(
        df.repartition(3), str(tmp_path), unix_seconds("loaded_at"), arrivals=2
    )
    run_replays(
        [replay], partial(follow, stream_view, replay.stream(files_per_batch=1))
    )
    assert stream_view.store.latest().notes["batch"] == 5
    assert_rows(stream_view.result(), batch_view.result().collect())
    n_on_time = stream_view.result().select(F.sum("n_values")).first()[0]
    assert (
        n_on_time + stream_view.table("not_on_time").count()
        == filter_valid_measurements(df).count()
    )


def test_file_based_view_recovers_from_lost_checkpoint(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    write_file(input_dir / "a.txt", ["1,2"])
    follow_files(KeyMeans(spark, root), str(input_dir)).awaitTermination()
    restored = KeyMeans(spark, copy_without_checkpoint(root))
    write_file(input_dir / "b.txt", ["1,4"])
    follow_files(restored, str(input_dir)).awaitTermination()
    assert_rows(restored.result(), [(1, 2, 3.0)])


def test_row_based_view_fails_to_resume_without_checkpoint(spark, tmp_path, root):
    replay = Replay(
        spark.range(3).selectExpr("id AS src", "id AS dst"), str(tmp_path), arrivals=1
    )
    run_replays(
        [replay], partial(follow, DegreeDistribution(spark, root), replay.stream())
    )
    restored = DegreeDistribution(spark, copy_without_checkpoint(root))
    with pytest.raises(StreamingQueryException, match="not the checkpoint that filled"):
        follow(restored, replay.stream()).awaitTermination()
    assert_rows(restored.result(), [(1, 3)])


def test_pre_epoch_timestamps_are_not_treated_as_late(spark, tmp_path, root):
    df = create_small_table(
        spark, [(1, 2.0, at(-9.5), at(-9))], SCHEMAS["measurements"]
    )
    replay = Replay(df, str(tmp_path), arrivals=1)
    view = HourlyMeans(spark, root)
    run_replays([replay], partial(follow, view, replay.stream()))
    assert_rows(
        view.result().selectExpr("unix_seconds(hour_start)", "mean"), [(-36_000, 2.0)]
    )


def test_employees_without_department_are_written_to_unmatched_table(
    spark, tmp_path, root
):
    employees = [("Ann", 1, "a"), ("Bo", 2, "b"), ("Cy", None, "c")]
    replay = Replay(
        create_small_table(spark, employees, SCHEMAS["employees"]),
        str(tmp_path),
        arrivals=2,
    )
    departments = create_small_table(
        spark, [("A", 1), ("A", 1)], SCHEMAS["departments"]
    )
    view = EmployeeJoin(spark, root, departments)
    run_replays([replay], partial(follow, view, replay.stream()))
    assert_rows(view.result(), 2 * [(1, "Ann", "A")])
    assert_rows(view.table("unmatched"), employees[1:])


def test_late_row_updates_first_seen_date_of_edge_and_vertices(spark, root):
    view = GraphGrowth(spark, root)
    for batch in ([(1, 2, at(0)), (2, 3, at(1))], [(1, 2, at(-0.5))]):
        view.add(create_small_table(spark, batch, SCHEMAS["graph_edges"]))
    assert_rows(view.result(), [(at(-1).date(), 1, 1, 2), (at(0).date(), 2, 1, 1)])


def test_mutual_edges_handle_late_rows_in_either_direction(spark, root):
    view = MutualEdges(spark, root)
    for batch in (
        [(1, 2, at(-0.5)), (2, 1, at(0.5))],
        [(2, 1, at(0))],
        [(1, 2, at(-1))],
    ):
        view.add(create_small_table(spark, batch, SCHEMAS["graph_edges"]))
    mutual_edges = view.result().select(
        "src", unix_seconds("seen_at"), unix_seconds("answered_at")
    )
    assert_rows(mutual_edges, [(1, -1800, 0), (1, -3600, 0)])
