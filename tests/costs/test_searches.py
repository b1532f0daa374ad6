"""Check that search cost scales with row count rather than iteration count, on synthetic data."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopweave.operators.skew import JoinIndex
from hopweave.plans.layers import LayeredTable
from tests.costs.support import session_with_task_budget


def test_small_layer_writes_one_file_regardless_of_shuffle_partitions(spark):
    session = session_with_task_budget(spark, 1000)
    session.conf.set("spark.sql.shuffle.partitions", 100)
    with LayeredTable(session.range(1000).selectExpr("id", "0L AS n"), ["id"]) as table:
        for _ in range(2):
            joined = table.beside(
                session.range(300).selectExpr("id", "1L AS more"), F.sum("more")
            )
            table.put(joined.withColumn("n", col("n") + col("sum(more)")))
        assert table.current().agg(F.sum("n")).first()[0] == 600
        assert len(table.latest.df.inputFiles()) == 1


def test_join_index_stops_broadcasting_when_cumulative_rows_exceed_budget(
    spark, capsys
):
    session = session_with_task_budget(spark, 1000)
    with JoinIndex(session.range(5000), "id", 5000) as index:
        used_broadcast = []
        for _ in range(6):
            joined = index.join(session.range(250), 250)
            joined.explain()
            used_broadcast.append("Broadcast" in capsys.readouterr().out)
        assert joined.count() == 250 and used_broadcast == [True] * 4 + [False] * 2
