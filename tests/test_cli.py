"""Tests for the command-line interface. All input lines are synthetic."""

import json

import pytest

from hopweave.cli import main
from tests.helpers import read_part_lines, write_file


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_program_runs_directly_or_via_run_command_and_reports_errors(
    run, tmp_path, capsys
):
    input_path = write_file(tmp_path / "in.txt", ["1,2", "1,4", "2,0"])
    out = str(tmp_path / "out")
    assert run("mean", input_path, out, "--strict")["rows_written"] == 2
    assert run("run", "--program", "mean", input_path, out)[0]["lines_read"] == 3
    assert run("compare", out, out) == {"similar": 2}
    assert (
        main(["mean", input_path, out]) == 1
        and "already exists" in capsys.readouterr().err
    )


def test_converts_and_partitions_edge_list(run, tmp_path):
    graph_dir = tmp_path / "graph"
    stage_dir = tmp_path / "stages"
    edges_path = write_file(tmp_path / "edges.txt", ["1,2", "0,1"])
    assert run("adjacency", edges_path, graph_dir) == {"rows_written": 3}
    run(
        "partition",
        graph_dir,
        stage_dir,
        tmp_path / "sizes",
        "--seeds",
        1,
        "--max-depth",
        1,
    )
    run("resume-partition", stage_dir, tmp_path / "again")
    assert (
        read_part_lines(tmp_path / "sizes")
        == read_part_lines(tmp_path / "again")
        == ["0\t2"]
    )


def test_validates_and_merges_files(run, spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_file(input_dir / "a.txt", ["1,2", ""])
    write_file(input_dir / "b.txt", ["1,x", "1,3"])
    expected_counts = {
        "n_lines": 4,
        "n_blank": 1,
        "n_missing": 0,
        "n_bad_number": 1,
        "n_good": 2,
    }
    assert run("validate", "edges", input_dir, tmp_path / "checked") == expected_counts
    assert spark.read.parquet(f"{tmp_path}/checked/quarantine").first().line_id == 3
    for _ in range(2):
        assert run("merge", "edge-counts", input_dir, tmp_path / "view") == {
            "version": 1,
            "rows": 2,
        }


def test_audit_product_counts_incorrect_rows(run, tmp_path):
    matrix_path = write_file(tmp_path / "m.txt", ["0,0,2", "1,1,3"])
    product_path = write_file(tmp_path / "product.txt", ["0\t0\t4.0", "1\t1\t6.0"])
    assert run("audit-product", matrix_path, matrix_path, product_path) == {
        "rows": 2,
        "wrong": 1,
    }


def test_lists_and_runs_queries(run, tmp_path, sample_dir):
    assert "first_seeds" in run("list-queries")
    assert run("query", "first_seeds", sample_dir, tmp_path / "seeds") == {
        "rows_written": 10
    }
    run(
        "query",
        "save_stage",
        sample_dir,
        tmp_path / "out",
        "--work-dir",
        tmp_path / "work",
    )
    assert (tmp_path / "work" / "cells").is_dir()
