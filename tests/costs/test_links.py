"""Check that link prediction shuffles candidate links only once, on a synthetic graph."""

from dataclasses import replace

from pyspark.sql.functions import timestamp_seconds

from hopweave.learning.links import LinkPredictionModel
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import assert_rows


def test_non_broadcast_model_returns_same_suggestions_within_shuffle_budget(spark):
    hub = spark.range(1500).selectExpr("0 AS src", "id AS dst")
    edges = random_edges(spark, 2000, 10_000).union(hub)
    model = LinkPredictionModel.fit(
        edges.withColumn("seen_at", timestamp_seconds("dst"))
    )
    session = session_with_task_budget(spark, 6000)
    pairs, vertices = (
        replace(table, df=session.read.parquet(table.scratch.path))
        for table in (model.pairs, model.vertices)
    )
    with shuffle_sizes(session) as sizes:
        suggestions = replace(model, pairs=pairs, vertices=vertices).suggest().collect()
    assert_rows(model.suggest(), suggestions)
    assert sizes.total() / len(suggestions) < 100
