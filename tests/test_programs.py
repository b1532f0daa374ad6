"""End-to-end tests for the five programs, from text input to text output.

The first cases are small worked examples with known results. The malformed lines are synthetic.
"""

from pathlib import Path

import pytest

from hopweave.errors import MalformedInputError, OutputExistsError, StaleStageError
from hopweave.jobs import base
from hopweave.jobs.base import JobReport, read_quarantine
from hopweave.jobs.conversions import EdgeListJob
from hopweave.jobs.programs import (
    DegreesJob,
    JoinJob,
    MeanJob,
    MultiplyJob,
    PartitionJob,
)
from hopweave.jobs.runner import run_programs
from hopweave.plans.stages import read_stage
from tests.helpers import (
    assert_rows,
    dense_to_entries,
    file_timestamps,
    read_part_lines,
    write_file,
)

MEASUREMENTS = ["1,2.3", "2,3.4", "1,4.5", "3,6.6", "2,3.0"]
CHAIN = [f"{vertex},{vertex + 1}" for vertex in range(12)]


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stages(tmp_path):
    return str(tmp_path / "stages")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Simulate a cluster failure in the next run, between writing and publishing its output."""
    original_save_lines = base.save_lines

    def save_and_fail(lines, path):
        monkeypatch.undo()
        original_save_lines(lines, path)
        raise ConnectionError("stopped by the test")

    monkeypatch.setattr(base, "save_lines", save_and_fail)


def test_mean(spark, tmp_path, out):
    report = MeanJob(write_file(tmp_path / "in.txt", MEASUREMENTS), out).run(spark)
    assert read_part_lines(out) == ["1\t3.4", "2\t3.2", "3\t6.6"]
    assert report == JobReport(lines_read=5, lines_used=5, rows_written=3)
    assert read_quarantine(spark, out).isEmpty()


def test_join(spark, tmp_path, out):
    employees = [
        "Smith,1,23 Park Ave",
        "Jones,2,100 Main St",
        "Mary,1,35 S. Center Str",
        "Al,3,x",
    ]
    paths = write_file(tmp_path / "e.txt", employees), write_file(
        tmp_path / "d", ["CSE,1", "EE,2"]
    )
    JoinJob(*paths, out).run(spark)
    *first_lines, last_line = read_part_lines(out)
    assert (sorted(first_lines), last_line) == (
        ["1\tMary CSE", "1\tSmith CSE"],
        "2\tJones EE",
    )


def test_degrees(spark, tmp_path, out):
    degrees = {8: 7, 9: 5, 10: 3, 11: 2, 12: 4, 13: 5, 14: 3, 15: 2}
    edges = [f"{src},{8 + n}" for src, degree in degrees.items() for n in range(degree)]
    DegreesJob(write_file(tmp_path / "edges.txt", edges), out).run(spark)
    assert read_part_lines(out) == ["2\t2", "3\t2", "4\t1", "5\t2", "7\t1"]
    assert_rows(read_stage(spark, f"{out}.stages/degrees"), degrees.items())


def test_multiply_keeps_entries_that_sum_to_zero(spark, tmp_path, stages, out):
    m = [[5, -3, -1], [3, -2, 4], [1, None, 6], [-4, 2, 7]]
    n = [[5, -3, -1], [3, 8, -2], [9, 4, None]]
    product = [[7, -43, 1], [45, -9, 1], [59, 21, -1], [49, 56, 0]]
    paths = [
        write_file(
            tmp_path / name,
            [f"{i},{j},{v}" for i, j, v in reversed(dense_to_entries(dense))],
        )
        for name, dense in (("m.txt", m), ("n.txt", n))
    ]
    MultiplyJob(*paths, stages, out).run(spark)
    assert read_part_lines(out) == [
        f"{i}\t{j}\t{v}" for i, j, v in dense_to_entries(product)
    ]


def test_partition_merges_adjacency_lines_for_same_vertex(spark, tmp_path, stages, out):
    graph_path = write_file(tmp_path / "graph.txt", ["x,9", "10,2", "10,3", "9", "4,9"])
    job = PartitionJob(graph_path, stages, out, seeds=2, max_depth=3)
    job.run(spark)
    assert read_part_lines(out) == ["9\t1", "10\t3"]
    expected = [
        (n, seed, size if n else 1)
        for n in range(4)
        for seed, size in ((9, 1), (10, 3))
    ]
    assert_rows(job.sizes_by_round(spark), expected)


def test_job_output_is_valid_input_for_downstream_job(spark, tmp_path, out):
    graph_path = write_file(tmp_path / "graph.txt", ["1,2,2,1", "3", "4,1,", "5,x"])
    EdgeListJob(graph_path, f"{tmp_path}/edges").run(spark)
    DegreesJob(f"{tmp_path}/edges", out, strict=True).run(spark)
    assert read_part_lines(out) == ["1\t1", "3\t1"]


def test_malformed_lines_are_quarantined_with_file_and_reason(spark, tmp_path, out):
    write_file(tmp_path / "in" / "a.txt", ["1,1", "1,x", "", "1,x"])
    write_file(tmp_path / "in" / "b.txt", ["7", "01,3"])
    assert MeanJob(f"{tmp_path}/in", out).run(spark) == JobReport(6, 2, 1)
    assert read_part_lines(out) == ["1\t2.0"]
    rows = [
        (Path(name).name, *rest)
        for name, *rest in read_quarantine(spark, out).collect()
    ]
    assert_rows(
        rows, [("a.txt", "1,x", "bad_number", 2), ("b.txt", "7", "missing_field", 1)]
    )


def test_strict_job_rejects_malformed_input_on_every_run_without_publishing(
    spark, tmp_path, out
):
    job = DegreesJob(write_file(tmp_path / "in.txt", ["1,2", "3;4"]), out, strict=True)
    for _ in range(2):
        with pytest.raises(MalformedInputError, match="'3;4' in .*in.txt"):
            job.run(spark)
    assert not Path(out).exists()


def test_overwriting_output_requires_replace_flag(spark, tmp_path, out):
    edges_path = write_file(tmp_path / "in.txt", ["1,2"])
    DegreesJob(edges_path, out).run(spark)
    write_file(tmp_path / "in.txt", ["1,2", "1,3"])
    with pytest.raises(OutputExistsError):
        DegreesJob(edges_path, out).run(spark)
    DegreesJob(edges_path, out, replace=True).run(spark)
    assert read_part_lines(out) == ["2\t1"]


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    input_path = write_file(tmp_path / "in" / "a.txt", MEASUREMENTS)
    for paths in (
        (input_path, f"{tmp_path}/in"),
        (f"{tmp_path}/in", f"{tmp_path}/in/out"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            MeanJob(*paths, replace=True).run(spark)


@pytest.mark.usefixtures("stop_before_publishing")
def test_failed_job_publishes_nothing_and_reuses_stages_on_retry(
    spark, tmp_path, stages, out
):
    job = DegreesJob(
        write_file(tmp_path / "in.txt", ["1,2", "1,2", "1,1"]), out, stages
    )
    with pytest.raises(ConnectionError):
        job.run(spark)
    assert {path.name for path in tmp_path.iterdir()} == {"in.txt", "stages"}
    timestamps_before = file_timestamps(stages)
    job.run(spark)
    assert (
        read_part_lines(out) == ["3\t1"]
        and file_timestamps(stages) == timestamps_before
    )


def test_resume_reuses_complete_rounds_and_recomputes_corrupt_rounds(
    spark, tmp_path, stages, out
):
    graph_path = tmp_path / "graph.txt"
    PartitionJob(
        write_file(graph_path, CHAIN), stages, out, seeds=1, max_depth=4
    ).run_until(spark, 3)
    assert not Path(out).exists() and not Path(stages, "round-4").exists()
    timestamps_before = file_timestamps(f"{stages}/round-1")
    next(Path(stages, "round-2").glob("part-*")).write_bytes(b"cut short")
    Path(stages, "round-3", "_MANIFEST.json").unlink()
    graph_path.unlink()
    assert PartitionJob.resume(spark, stages, out) == JobReport(12, 12, 1)
    assert (
        read_part_lines(out) == ["0\t5"]
        and file_timestamps(f"{stages}/round-1") == timestamps_before
    )


def test_rejects_stale_stages_when_input_or_parameters_change(
    spark, tmp_path, stages, out
):
    graph_path = write_file(tmp_path / "graph.txt", CHAIN)
    PartitionJob(graph_path, stages, out).run_until(spark, 0)
    with pytest.raises(StaleStageError):
        PartitionJob(graph_path, stages, out, seeds=3).run(spark)
    write_file(tmp_path / "graph.txt", CHAIN[::-1])
    with pytest.raises(StaleStageError):
        PartitionJob(graph_path, stages, out).run(spark)


def test_runner_validates_all_programs_before_starting_any(spark, tmp_path, out):
    input_path = write_file(tmp_path / "in.txt", MEASUREMENTS)
    existing_output = write_file(tmp_path / "taken", [])
    for invalid_program, expected_error in [
        ({"median": [input_path, "x"]}, ValueError),
        ({"join": [input_path, f"{out}2"]}, ValueError),
        ({"degrees": [input_path, out]}, ValueError),
        ({"degrees": [f"{tmp_path}/absent", f"{out}2"]}, FileNotFoundError),
        ({"degrees": [input_path, existing_output]}, OutputExistsError),
    ]:
        with pytest.raises(expected_error):
            run_programs(spark, {"mean": [input_path, out], **invalid_program})
    assert not Path(out).exists()


def test_runner_skips_completed_programs_on_restart(spark, tmp_path, out):
    paths = {
        "mean": [write_file(tmp_path / "in.txt", MEASUREMENTS), out],
        "degrees": [write_file(tmp_path / "edges.txt", ["1,"]), f"{tmp_path}/degrees"],
    }
    with pytest.raises(MalformedInputError):
        run_programs(spark, paths, strict=True)
    timestamps_before = file_timestamps(out)
    assert timestamps_before and not (tmp_path / "degrees").exists()
    write_file(tmp_path / "edges.txt", ["1,2", ""])
    report = run_programs(spark, paths, strict=True)
    assert_rows(report, [("mean", 5, 5, 3), ("degrees", 2, 1, 1)])
    assert file_timestamps(out) == timestamps_before
