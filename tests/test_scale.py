"""Scalability tests for skew handling, physical query plans and scratch storage."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from hopweave.errors import HopweaveError
from hopweave.graph.partition import multi_source_bfs
from hopweave.matrix.products import matmul
from hopweave.operators import skew
from hopweave.operators.ranking import add_row_numbers, rank_in_group
from hopweave.operators.relational import sort_by_key
from hopweave.operators.skew import JoinIndex, fan_out_join, lookup_join, split_hot_keys
from hopweave.plans.sizing import ROWS_PER_TASK_SETTING
from hopweave.plans.snapshots import scratch_scope, get_shared_folder, snapshot
from hopweave.queries import degrees, graphs, matrices, records
from tests.helpers import assert_rows, edge_table, id_table

ROWS = 24_000
TASKS = 12


@pytest.fixture
def session(spark):
    """Return a session with Spark's skew mitigation disabled, so only the library's is measured."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, ROWS // TASKS)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["id", "0L"], ids=["distinct rows", "exact copies"])
def skewed(session, request):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    df = session.range(ROWS, numPartitions=48).withColumn(
        "k", expr("IF(id % 2 = 0, 0, id)")
    )
    return df.selectExpr("k", f"IF(k = 0, {request.param}, id) AS v")


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_lookup_join_distributes_hot_key_and_preserves_rows(session, skewed):
    joined = lookup_join(
        skewed, session.range(100).selectExpr("id AS k", "1 AS w"), "k", "left"
    )
    assert joined.selectExpr("count(*)", "sum(w)").first() == (ROWS, ROWS // 2 + 50)
    assert largest_partition_fraction(joined) < 0.25


@pytest.mark.parametrize("keys_per_measurement", [10_000, 3])
def test_salt_buckets_never_exceed_rows_per_task(
    session, monkeypatch, keys_per_measurement
):
    monkeypatch.setattr(skew, "_KEYS_PER_MEASUREMENT", keys_per_measurement)
    session.conf.set(ROWS_PER_TASK_SETTING, 100)
    df = session.range(1_200_000).selectExpr(
        "IF(id < 600000, 0, id DIV 120) AS k", "id"
    )
    split, _ = split_hot_keys(df, "k")
    bucket_sizes = split.scatter(df).groupBy("k", split.column).count()
    n_buckets, max_bucket_size = bucket_sizes.selectExpr(
        "count(*)", "max(count)"
    ).first()
    assert n_buckets > 4096 and max_bucket_size <= 100


def test_lookup_join_broadcasts_only_tables_known_to_be_small(session, capsys):
    df = session.range(10)
    lookup_df = session.range(10)
    for max_rows, expect_broadcast in ((10, True), (10**9, False), (None, False)):
        plan = explain_plan(
            lookup_join(df, lookup_df, "id", table_rows=max_rows), capsys
        )
        assert ("Broadcast" in plan) == expect_broadcast


def test_fan_out_join_distributes_key_skewed_on_both_sides(session):
    left = session.range(300).selectExpr("IF(id < 200, 0, id) AS k", "id AS a")
    right = session.range(300).selectExpr("IF(id < 120, 0, id) AS k", "map(id, 1) AS b")
    joined = fan_out_join(left, right, "k")
    assert_rows(joined, left.join(right, "k").collect())
    assert largest_partition_fraction(joined) < 0.25


def test_join_index_distributes_hot_key_without_reshuffling_cached_table(
    session, skewed, capsys
):
    with JoinIndex(skewed, "k") as index:
        joined = index.join(session.range(ROWS).toDF("k"))
        assert joined.count() == ROWS and largest_partition_fraction(joined) < 0.25
        plan_above_cache = explain_plan(joined, capsys).split("InMemoryTableScan")[0]
        assert "Exchange" not in plan_above_cache and "Sort [" not in plan_above_cache


def test_join_index_works_after_cache_is_cleared(session, skewed):
    with JoinIndex(skewed, "k") as index:
        assert index.join(session.range(2).toDF("k")).count() == ROWS // 2 + 1
        session.catalog.clearCache()
        assert index.join(session.range(2).toDF("k")).count() == ROWS // 2 + 1


def test_sort_distributes_hot_key_across_partitions(skewed):
    rows = (
        sort_by_key(skewed, ["k"])
        .select("k", spark_partition_id().alias("part"))
        .collect()
    )
    assert [row.k for row in rows] == sorted(row.k for row in rows)
    assert len({row.part for row in rows if row.k == 0}) >= TASKS // 3


def test_row_numbers_and_ranks_are_consecutive_across_partitions(skewed):
    df = skewed.selectExpr("nullif(k, 0) AS k", "v")
    hot_values = sorted(row.v for row in df.filter("k IS NULL").collect())
    other_rows = [(k, k) for k in range(1, ROWS, 2)]
    sorted_rows = [(None, v) for v in hot_values] + other_rows
    assert_rows(
        add_row_numbers(df, ["k", "v"], "n"),
        [(*row, n) for n, row in enumerate(sorted_rows)],
    )
    ranks = [(None, v, n, len(hot_values)) for n, v in enumerate(hot_values)] + [
        (*row, 0, 1) for row in other_rows
    ]
    assert_rows(rank_in_group(df, "k", ["v"]), ranks)


@pytest.mark.parametrize(
    "analysis",
    [
        degrees.degree_tails,
        degrees.top_degree_vertices,
        graphs.graph_summary,
        matrices.matmul,
        matrices.matrix_profile,
        records.equi_join,
        records.key_statistics,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, analysis, capsys):
    plan = explain_plan(analysis(spark, sample_dir), capsys)
    assert not [node for node in ("Python", "Cartesian", "NestedLoop") if node in plan]


def test_degree_distribution_uses_filter_pushdown_and_partial_aggregation(
    spark, sample_dir, capsys
):
    plan = explain_plan(degrees.degree_distribution(spark, sample_dir), capsys)
    assert plan.count("Exchange") == plan.count("partial_count") == 2
    assert (
        "[IsNotNull(src), IsNotNull(dst)], ReadSchema: struct<src:bigint,dst:bigint>"
        in plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    plan = explain_plan(degrees.top_degree_vertices(spark, sample_dir), capsys)
    assert "row_number(), 100, Partial" in plan


def test_iteration_retains_only_final_snapshot_in_shared_folder(spark):
    folder = Path(get_shared_folder(spark))
    initial_paths = set(folder.iterdir())
    labels = multi_source_bfs(edge_table(spark, [(0, 1), (1, 2)]), id_table(spark, [0]))
    assert labels.count() == 3 and len(set(folder.iterdir()) - initial_paths) == 1


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = snapshot(spark.range(2).selectExpr("id AS i", "id AS j", "2D AS v")).df
    folder = Path(get_shared_folder(spark))
    initial_paths = set(folder.iterdir())
    with scratch_scope():
        assert (
            matmul(outer_df, outer_df).count() == 2
            and set(folder.iterdir()) > initial_paths
        )
    assert set(folder.iterdir()) == initial_paths and outer_df.count() == 2


def test_local_session_creates_temp_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HopweaveError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
