"""Test that small updates need little I/O regardless of state size. All data is synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import expr, lit

from hopweave.graph.partition import label_by_min_cost_seed, multi_source_bfs
from hopweave.graph.seeding import select_farthest_first_seeds
from hopweave.incremental.graphs import DegreeDistribution
from hopweave.incremental.matrices import MatrixProduct, union_factors
from hopweave.incremental.records import DepartmentDirectory
from hopweave.operators.relational import create_small_table
from hopweave.plans import layers
from hopweave.plans.layers import LayeredTable
from hopweave.plans.sizing import ROWS_PER_TASK_SETTING
from hopweave.sources import store
from hopweave.sources.readers import read_lines
from hopweave.streaming.graphs import GraphGrowth
from tests.helpers import assert_rows, edge_table, id_table, write_file

KEYS = 2000


@pytest.fixture
def session(spark):
    """Return a session with tasks sized so that a table of ``KEYS`` rows uses 32 buckets."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, KEYS)
    return session


@pytest.fixture
def scans(monkeypatch):
    """Capture the DataFrame from each stored table scan, before any joins."""
    captured, original_scan = [], store.Version._scan
    monkeypatch.setattr(
        store.Version,
        "_scan",
        lambda *args: captured.append(original_scan(*args)) or captured[-1],
    )
    return captured


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each snapshot written by a layered table."""
    row_counts = []
    original_snapshot = layers.snapshot

    def snapshot_spy(df):
        stored = original_snapshot(df)
        row_counts.append(stored.rows)
        return stored

    monkeypatch.setattr(layers, "snapshot", snapshot_spy)
    return row_counts


def assert_partitions_pruned(scans, capsys):
    for scan in scans:
        scan.explain()
        assert scan.count() < KEYS / 10
    assert re.search(r"PartitionFilters: \[_bucket\S* IN", capsys.readouterr().out)


def test_degree_distribution_update_prunes_partitions(session, tmp_path, scans, capsys):
    view = DegreeDistribution(session, str(tmp_path))
    view.start(session.range(KEYS).selectExpr("id AS src", "id AS dst"))
    scans.clear()
    view.add(edge_table(session, [(7, 1), (-1, 1)]))
    assert_partitions_pruned(scans, capsys)
    assert_rows(view.result(), [(1, KEYS), (2, 1)])


def test_graph_growth_update_prunes_partitions(session, tmp_path, scans, capsys):
    view = GraphGrowth(session, str(tmp_path))
    edges = session.range(KEYS).selectExpr(
        "id AS src", "id AS dst", "timestamp_seconds(0) AS seen_at"
    )
    view.start(edges)
    scans.clear()
    view.add(edges.filter("src = 7").withColumn("dst", expr("explode(array(7, -1))")))
    assert_partitions_pruned(scans, capsys)
    assert_rows(view.result().drop("seen_on"), [(KEYS + 2, KEYS + 1, KEYS + 1)])


def test_matrix_product_update_prunes_partitions(session, tmp_path, scans, capsys):
    view = MatrixProduct(session, str(tmp_path))
    identity = session.range(KEYS).selectExpr("id AS i", "id AS j", "1D AS v")
    view.start(union_factors(identity, identity))
    scans.clear()
    view.add(union_factors(identity.filter("i = 7"), identity.filter("i IN (7, 8)")))
    assert_partitions_pruned(scans, capsys)
    assert_rows(view.result().filter("v != 1"), [(7, 7, 4.0), (8, 8, 2.0)])


def test_department_rename_prunes_partitions(session, tmp_path, scans, capsys):
    employees = session.range(KEYS).selectExpr(
        "id AS dno", "'Ann' AS ename", "'Old' AS dname"
    )
    view = DepartmentDirectory(session, f"{tmp_path}/view", employees.drop("dname"))
    view.start(employees.drop("ename"))
    scans.clear()
    view.deliver(read_lines(session, write_file(tmp_path / "renames.txt", ["New,7"])))
    assert_partitions_pruned(scans, capsys)
    assert_rows(view.result().groupBy("dname").count(), [("Old", KEYS - 1), ("New", 1)])


@pytest.mark.parametrize(
    "search",
    [
        lambda edges, seeds: multi_source_bfs(edges, seeds, max_depth=None),
        lambda edges, seeds: label_by_min_cost_seed(
            edges.withColumn("cost", lit(1.0)), seeds
        ),
        lambda edges, seeds: select_farthest_first_seeds(edges, k=3),
    ],
    ids=["hops", "costs", "landmarks"],
)
def test_deep_search_does_not_rewrite_settled_vertices(spark, written, search):
    star_edges = [edge for leaf in range(100, KEYS) for edge in ((0, leaf), (leaf, 0))]
    search(
        edge_table(spark, star_edges + [(n, n + 1) for n in range(7)]),
        id_table(spark, [0]),
    )
    assert len(written) > 7 and sum(written) < 2.2 * KEYS


def test_layered_table_keeps_latest_rows_after_compaction(
    cramped, written, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 3)
    rng, batch_sizes, expected = (
        random.Random(2),
        [2, 1, 3, 2, 1, 90, 4, 2],
        dict.fromkeys(range(100)),
    )
    with LayeredTable(
        create_small_table(cramped, list(expected.items()), "id INT, n INT"), ["id"]
    ) as table:
        for batch_size in batch_sizes:
            ids = rng.sample(range(120), batch_size)
            updates = create_small_table(
                cramped, 2 * [(key, 1) for key in ids], "id INT, more INT"
            )
            joined = table.beside(updates, expr("int(sum(more)) AS more"))
            table.put(joined.withColumn("n", expr("coalesce(n, 0) + more")))
            expected |= {key: (expected.get(key) or 0) + 2 for key in ids}
        assert_rows(table.current(), expected.items())
    assert sum(written) < 3 * (100 + sum(batch_sizes))
