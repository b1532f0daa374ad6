"""Property tests on seeded random inputs. The malformed lines are synthetic test data."""

import math
import random
import re
from collections import Counter

import pytest

import hopweave as hw
from hopweave.graph.balancing import compute_balanced_partition
from hopweave.graph.cores import compute_core_numbers
from hopweave.graph.edges import get_vertex_ids
from hopweave.graph.pagerank import personalized_pagerank
from hopweave.graph.paths import compute_cluster_size_bounds, compute_seed_distances
from hopweave.graph.similarity import find_similar_vertices
from hopweave.graph.sketches import sample_sources
from hopweave.operators.relational import create_small_table
from hopweave.sources import formats
from hopweave.sources.readers import parse_records
from tests import brute_force
from tests.helpers import MAX_ID, MIN_ID, assert_rows, edge_table, id_table


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(11)
    return [(rng.randrange(64), rng.randrange(64)) for _ in range(300)]


def parse_matrix_entry(line: str) -> tuple[int, int, float] | None:
    """Parse a matrix entry with Python's int and float, returning None if the line is invalid."""
    try:
        i, j, v = line.split(",")[:3]
        entry = int(i), int(j), float(v)
    except ValueError:
        return None
    in_range = all(MIN_ID <= index <= MAX_ID for index in entry[:2]) and math.isfinite(
        entry[2]
    )
    return entry if in_range and re.fullmatch(r"[-+0-9.eE ]*", i + j + v) else None


def test_fuzzed_lines_match_python_parsing(spark):
    rng = random.Random(10)
    tokens = [*"0123456789", *"+-.eE ,\tfx_", "NaN", str(MAX_ID), "999"]

    def generate_field() -> str:
        return "".join(rng.choices(tokens, k=rng.choice([1, 1, 2, 3])))

    lines = [
        f"{generate_field()},{generate_field()},{generate_field()}{generate_field()}"
        for _ in range(20_000)
    ]
    lines_df = create_small_table(
        spark, [(line,) for line in lines], "line STRING"
    ).repartition(4)
    expected = [entry for line in lines if (entry := parse_matrix_entry(line))]
    assert len(expected) > 300
    assert_rows(parse_records(lines_df, formats.MATRIX_ENTRY, strict=False), expected)


def test_degree_distribution_accounts_for_every_edge(spark, edges):
    histogram = hw.degree_distribution(
        edge_table(spark, edges).repartition(7)
    ).collect()
    assert sum(degree * n_vertices for degree, n_vertices in histogram) == len(edges)


def test_sampling_keeps_all_edges_of_sampled_sources_regardless_of_row_order(
    spark, edges
):
    sample = sample_sources(edge_table(spark, edges), 0.5).collect()
    sources = {row.src for row in sample}
    assert 20 < len(sources) < 44
    assert_rows(sample, [edge for edge in edges if edge[0] in sources])
    assert_rows(
        sample_sources(edge_table(spark, edges[::-1]).repartition(5), 0.5), sample
    )


def test_cluster_size_bounds_hold_under_random_tie_breaking(spark, edges):
    rng = random.Random(12)
    graph = brute_force.targets(edges)
    seeds = range(10)
    bounds = compute_cluster_size_bounds(
        edge_table(spark, edges), id_table(spark, seeds)
    ).collect()
    min_hops = brute_force.distances(graph, seeds, limit=8)
    hops = {seed: brute_force.distances(graph, [seed]) for seed in seeds}
    nearest_seeds = [
        [seed for seed in seeds if hops[seed].get(v) == min_hops[v]] for v in min_hops
    ]
    assert sum(row.size for row in bounds) == len(min_hops)
    for _ in range(50):
        sizes = Counter(rng.choice(candidates) for candidates in nearest_seeds)
        assert all(
            row.min_size <= sizes[row.centroid] <= row.max_size for row in bounds
        )


def test_seeded_algorithms_handle_multiple_seed_batches(spark):
    rng, seeds = random.Random(11), range(100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(900)]
    graph = brute_force.targets(edges)
    tables = (edge_table(spark, edges), id_table(spark, seeds))
    hops = {seed: brute_force.distances(graph, [seed], limit=2) for seed in seeds}
    expected_distances = [
        (seed, *entry) for seed in seeds for entry in hops[seed].items()
    ]
    assert_rows(compute_seed_distances(*tables, max_depth=2), expected_distances)

    min_hops = brute_force.distances(graph, seeds, limit=2)
    nearest_seeds = [
        [seed for seed in seeds if hops[seed].get(v) == min_hops[v]] for v in min_hops
    ]
    expected_bounds = [
        (
            s,
            nearest_seeds.count([s]),
            sum(t[0] == s for t in nearest_seeds),
            sum(s in t for t in nearest_seeds),
        )
        for s in seeds
    ]
    assert_rows(compute_cluster_size_bounds(*tables, max_depth=2), expected_bounds)

    ranks = personalized_pagerank(*tables, iterations=2)
    assert_rows(ranks.select("seed", "id"), [row[:2] for row in expected_distances])
    assert_rows(ranks.groupBy("seed").sum("score"), [(seed, 1.0) for seed in seeds])


def test_balanced_partition_is_independent_of_row_order(spark, edges):
    tables = edge_table(spark, edges), edge_table(spark, edges[::-1]).repartition(5)
    first, second = (
        compute_balanced_partition(table, get_vertex_ids(table), k=3)
        for table in tables
    )
    assert_rows(first, second.collect())


def test_core_numbers_for_triangle_with_long_attached_path(spark):
    path_edges = spark.range(2, 3000).selectExpr("id AS src", "id + 1 AS dst")
    cores = compute_core_numbers(
        path_edges.union(edge_table(spark, [(0, 1), (1, 2), (2, 0)]))
    )
    assert_rows(cores.groupBy("core").count(), [(2, 3), (1, 2998)])


def test_shared_high_degree_targets_do_not_cause_candidate_pair_explosion(spark):
    edges_df = spark.range(100_000).selectExpr(
        "id AS src", "explode(array(-1, -2, -3, greatest(id, 1))) AS dst"
    )
    assert_rows(find_similar_vertices(edges_df), [(0, 1, 1.0)])
