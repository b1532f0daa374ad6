"""Tests for incremental views with duplicate, out-of-order and interrupted batches.

All input lines are synthetic.
"""

import pytest

from hopweave.incremental.graphs import (
    DegreeDistribution,
    EdgeCounts,
    PartitionLabels,
    TargetSketches,
)
from hopweave.incremental.matrices import MatrixProduct, union_factors
from hopweave.incremental.records import DepartmentDirectory, KeyMeans
from hopweave.operators.relational import create_small_table
from hopweave.sources import store
from hopweave.sources.readers import read_lines
from tests.helpers import (
    assert_rows,
    edge_table,
    file_timestamps,
    matrix_table,
    write_file,
)

COUNT_TABLES = {
    "counts": store.Table("k BIGINT, n BIGINT", store.merge_by_key("k", n="sum"))
}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "view")


@pytest.fixture
def delivery(spark, tmp_path):
    return lambda name, *lines: read_lines(
        spark, write_file(tmp_path / "inbox" / name, lines)
    )


def test_compaction_limits_segment_count_and_preserves_versions(
    spark, root, monkeypatch
):
    monkeypatch.setattr(store, "MAX_SEGMENTS", 2)
    table_store = store.TableStore(spark, root, COUNT_TABLES)
    for batch_size in (9, 1, 2, 3):
        with table_store.transaction() as txn:
            txn.upsert(
                "counts", spark.range(batch_size).selectExpr("id AS k", "1 AS n")
            )
    reopened = store.TableStore(spark, root, COUNT_TABLES)
    assert [segment.rows for segment in reopened.latest().segments["counts"]] == [9, 3]
    assert_rows(
        reopened.latest().read("counts"), enumerate([4, 3, 2, 1, 1, 1, 1, 1, 1])
    )
    assert len(reopened.superseded_folders()) == 4
    assert_rows(
        reopened.version(2).read("counts"), enumerate([2, 1, 1, 1, 1, 1, 1, 1, 1])
    )


def test_concurrent_transactions_fail_on_second_commit(spark, root):
    table_store = store.TableStore(spark, root, COUNT_TABLES)
    with pytest.raises(FileExistsError), table_store.transaction() as slow_txn:
        slow_txn.notes["writer"] = "slow"
        with table_store.transaction() as fast_txn:
            fast_txn.notes["writer"] = "fast"
    assert table_store.latest().notes == {"writer": "fast"}


def test_file_ingestion_is_idempotent(spark, tmp_path, root, delivery):
    KeyMeans(spark, root).deliver(delivery("a.txt", "1,1", "1,x"))
    timestamps_before = file_timestamps(root)
    view = KeyMeans(spark, root)
    view.deliver(read_lines(spark, f"{tmp_path}/inbox"))
    assert file_timestamps(root) == timestamps_before
    delivery("b.txt", "1,1", "1,7")
    view.deliver(read_lines(spark, f"{tmp_path}/inbox"))
    assert_rows(view.result(), [(1, 3, 3.0)])
    assert_rows(view.table("quarantine").drop("file_name"), [("1,x", "bad_number")])


def test_failed_merge_preserves_last_version_and_can_be_retried(spark, root, delivery):
    class FailingDegreeDistribution(DegreeDistribution):
        def absorb(self, txn, df):
            super().absorb(txn, df)
            raise ConnectionError("stopped by the test")

    view = DegreeDistribution(spark, root)
    batch = delivery("a.txt", "1,3", "4,4", "4,4")
    view.start(edge_table(spark, [(1, 2)]))
    with pytest.raises(ConnectionError):
        FailingDegreeDistribution(spark, root).deliver(batch)
    assert_rows(view.result(), [(1, 1)])
    view.deliver(batch)
    assert_rows(view.shift_since(1), [(1, 1, 0), (2, 0, 2)])


def test_upsert_preserves_existing_files_and_start_is_idempotent(spark, root, delivery):
    view = EdgeCounts(spark, root)
    edges = edge_table(spark, [(1, 2), (2, 1)])
    view.start(edges)
    timestamps_before = file_timestamps(root)
    view.start(edges)
    view.deliver(delivery("a.txt", "1,2", "3,3"))
    assert timestamps_before.items() <= file_timestamps(root).items()
    expected = [(1, 2, 2, "updated"), (2, 1, 1, "unchanged"), (3, 3, 1, "inserted")]
    assert_rows(view.result(), expected)


def test_keeps_latest_department_record_regardless_of_arrival_order(
    spark, root, delivery
):
    employees = create_small_table(
        spark, [("Ann", 1), ("Bo", 2), ("Cy", 3)], "ename STRING, dno BIGINT"
    )
    view = DepartmentDirectory(spark, root, employees)
    view.start(
        create_small_table(
            spark, [("A", 1), ("A2", 1), ("B", 2)], "dname STRING, dno BIGINT"
        )
    )
    view.deliver(delivery("2.txt", "Z,1", "Last,1"))
    view.deliver(delivery("1.txt", "Older,1", "C,3"))
    expected = [(1, "Ann", "Last", True), (2, "Bo", "B", False), (3, "Cy", "C", True)]
    assert_rows(view.result(), expected)


def test_matrix_product_combines_factor_updates_from_separate_batches(
    spark, root, delivery
):
    view = MatrixProduct(spark, root)
    empty_batch = delivery("empty.txt")
    view.start(union_factors(*(matrix_table(spark, [(0, 0, v)]) for v in (2.0, 3.0))))
    view.deliver(union_factors(empty_batch, delivery("n.txt", "0,0,-3", "5,1,4")))
    view.deliver(union_factors(delivery("m.txt", "0,5,0.5"), empty_batch))
    assert_rows(view.growth_since(1), [(0, 0, 0.0, False), (0, 1, 2.0, True)])


def test_updates_to_both_factors_can_share_file_name(spark, root, delivery):
    view = MatrixProduct(spark, root)
    empty_batch = delivery("empty.txt")
    batch = delivery("a", "0,0,1")
    view.start(union_factors(*(matrix_table(spark, [(0, 0, 1.0)]) for _ in "mn")))
    for m, n in ((batch, empty_batch), (empty_batch, batch), (batch, batch)):
        view.deliver(union_factors(m, n))
    assert_rows(view.result(), [(0, 0, 4.0)])


def test_new_edges_reassign_tied_vertices_and_label_newly_reachable_vertices(
    spark, root, delivery
):
    adjacency_rows = [(0, 9, [1]), (1, 8, []), (2, 1, [2]), (3, 2, [3]), (4, 3, [4])]
    view = PartitionLabels(spark, root, k=2, max_depth=2)
    view.start(
        create_small_table(
            spark, adjacency_rows, "pos INT, id BIGINT, adjacent ARRAY<BIGINT>"
        )
    )
    view.deliver(delivery("a.txt", "8,1", "9,3"))
    reassigned = [
        (1, 8, 1, 9, 1),
        (2, 8, 2, 9, 2),
        (3, 9, 1, None, None),
        (4, 9, 2, None, None),
    ]
    assert_rows(view.moves_since(1), [(8, 8, 0, 8, 0), (9, 9, 0, 9, 0), *reassigned])


def test_sketches_merge_new_edges_with_bounded_size(spark, root):
    view = TargetSketches(spark, root)
    view.start(spark.range(0, 60_000).selectExpr("1L AS src", "id AS dst"))
    view.add(spark.range(30_000, 100_000).selectExpr("1L AS src", "id AS dst"))
    assert view.result().first() == (1, 130_000, pytest.approx(100_000, rel=0.05))
    assert len(view.table("sketches").first().sketch) < 10_000
