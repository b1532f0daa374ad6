"""Tests for the files written by export jobs. The malformed lines are synthetic."""

from hopweave import adjacency_to_edges, first_seeds, read_adjacency, read_matrix
from hopweave.graph.partition import label_by_nearest_seed
from hopweave.jobs import conversions
from hopweave.jobs.validation import TextInput, validate_inputs
from hopweave.matrix.products import matrix_power
from hopweave.operators.relational import create_small_table
from hopweave.sources import formats
from hopweave.sources.tables import SCHEMAS
from tests.helpers import (
    assert_rows,
    edge_table,
    file_timestamps,
    read_part_lines,
    matrix_table,
)


def test_hub_adjacency_list_is_split_into_sorted_chunks_and_round_trips(
    cramped, tmp_path
):
    edges = [(10, n % 700) for n in range(2001)] + [(9, -1)]
    out = str(tmp_path / "out")
    conversions.export_adjacency(edge_table(cramped, edges), out)
    lines = [list(map(int, line.split(","))) for line in read_part_lines(out)]
    assert [line[0] for line in lines] == sorted([-1, 10, 10, *range(700)])
    chunks = [line[1:] for line in lines if line[0] == 10]
    assert [len(chunk) for chunk in chunks] == [1000, 1000, 1]
    assert [dst for chunk in chunks for dst in chunk] == sorted(
        dst for _, dst in edges[:-1]
    )
    assert_rows(adjacency_to_edges(read_adjacency(cramped, out)), edges)


def test_exported_transition_matrix_loads_with_read_matrix(spark, tmp_path):
    edges = edge_table(spark, [(50, -7), (50, -7), (50, 50), (50, 9), (9, 50)])
    conversions.export_transition_matrix(
        edges, f"{tmp_path}/numbers", f"{tmp_path}/matrix"
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/numbers"), [(-7, 0), (9, 1), (50, 2)])
    expected = [(2, 0, 0.5), (2, 1, 0.25), (2, 2, 0.25), (1, 2, 1.0)]
    assert_rows(read_matrix(spark, f"{tmp_path}/matrix"), expected)


def test_exported_matrix_and_transpose_are_sorted_numerically(spark, tmp_path):
    matrix = matrix_table(
        spark, [(10, 1, 1.0), (9, 10, 2.0), (9, 9, 3.0), (10, 1, -1.0)]
    )
    conversions.export_sorted_matrix(matrix, f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out/rows") == [
        "9\t9\t3.0",
        "9\t10\t2.0",
        "10\t1\t0.0",
    ]
    assert read_part_lines(tmp_path / "out/transposed") == [
        "1\t10\t0.0",
        "9\t9\t3.0",
        "10\t9\t2.0",
    ]


def test_shards_contain_every_edge_exactly_once(spark, tmp_path):
    adjacency_rows = [
        (0, 1, [3, 3, 2]),
        (1, 2, [4]),
        (2, 4, [5]),
        (3, 6, [1]),
        (4, 7, None),
    ]
    adjacency = create_small_table(spark, adjacency_rows, SCHEMAS["adjacency_lists"])
    labels = label_by_nearest_seed(
        adjacency_to_edges(adjacency), first_seeds(adjacency, 2), 1
    )
    conversions.export_shards(adjacency, labels, f"{tmp_path}/out")
    shards = {
        p.name: sorted(read_part_lines(p))
        for p in tmp_path.glob("out/adjacency/shard=*")
    }
    assert shards == {
        "shard=1": ["1,2,3,3", "3"],
        "shard=2": ["2,4", "4,5"],
        "shard=unreached": ["6,1", "7"],
    }
    assert_rows(spark.read.parquet(f"{tmp_path}/out/ghosts"), [(2, 2, 1), (5, None, 2)])


def test_validation_separates_valid_and_malformed_lines(spark, tmp_path):
    lines = [(4, "a", "1, 2"), (6, "a", " x,2 "), (7, "a", " x,2 "), (9, "b", "")]
    edge_input = TextInput(
        "edges",
        "t",
        create_small_table(spark, lines, SCHEMAS["edge_lines"]),
        formats.EDGE,
    )
    report = validate_inputs([edge_input], f"{tmp_path}/out")
    assert_rows(report, [("t", "a", 3, 0, 0, 2, 1, 6), ("t", "b", 1, 1, 0, 0, 0, None)])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/edges"), [(1, 2)])
    quarantined = [("t", "a", line_id, " x,2 ", "bad_number") for line_id in (6, 7)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out/quarantine"), quarantined)


def test_matrix_cube_reuses_checkpointed_square(spark, tmp_path):
    matrix = matrix_table(spark, [(0, 0, 1.0), (0, 1, 1.0), (1, 1, -1.0)])
    assert_rows(
        matrix_power(matrix, 2, str(tmp_path)), [(0, 0, 1.0), (0, 1, 0.0), (1, 1, 1.0)]
    )
    timestamps_before = file_timestamps(tmp_path)
    assert_rows(matrix_power(matrix, 3, str(tmp_path)), matrix.collect())
    assert timestamps_before.items() <= file_timestamps(tmp_path).items()
