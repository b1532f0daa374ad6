"""Check that large updates shuffle factor rows instead of partial products, on synthetic data."""

import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from hopweave.incremental.matrices import MatrixProduct, union_factors
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import assert_rows, matrix_table


def test_partial_products_are_summed_within_row_partition(spark, tmp_path):
    session = session_with_task_budget(spark, 20_000)
    hot_column = session.range(400).selectExpr("id AS src", "0 AS dst")
    coordinates = random_edges(session, 400, 6000).union(hot_column)
    matrix = coordinates.selectExpr("src AS i", "dst AS j", "1D + (src + dst) % 5 AS v")
    view = MatrixProduct(session, str(tmp_path))
    with shuffle_sizes(session) as sizes:
        view.start(union_factors(matrix, matrix))
    view.add(union_factors(matrix, matrix))
    dense = np.zeros((400, 400))
    for i, j, v in matrix.collect():
        dense[i, j] += 2 * v
    product = dense @ dense
    assert_rows(
        view.result(), [(i, j, product[i, j]) for i, j in np.argwhere(product).tolist()]
    )
    assert max(sizes.values()) / (np.sign(dense) @ np.sign(dense)).sum() < 6


def test_partition_size_stays_bounded_as_product_grows(spark, tmp_path):
    session = session_with_task_budget(spark, 8000)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    matrix = random_edges(session, 400, 4000).selectExpr(
        "src AS i", "dst AS j", "1D AS v"
    )
    view = MatrixProduct(session, str(tmp_path))
    view.start(union_factors(matrix, matrix))
    view.add(union_factors(matrix, matrix))
    rows_per_file = (
        view.store.latest().read_unmerged("product").groupBy(input_file_name()).count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] <= 8000
    rows_per_partition = view.result().groupBy(spark_partition_id()).count()
    assert rows_per_partition.agg(F.max("count")).first()[0] <= 8000 / 4


def test_large_updates_keep_zeros_sum_duplicates_and_drop_invalid_entries(
    spark, tmp_path
):
    session = session_with_task_budget(spark, 8)
    invalid = [
        (None, 0, 1.0),
        (0, None, 1.0),
        (0, 0, None),
        (0, 0, math.nan),
        (0, 0, math.inf),
    ]
    m = matrix_table(session, [(0, 0, 1.0), (0, 0, 1.0), (1, 0, 0.0), *invalid])
    n = matrix_table(session, [(0, 0, 3.0), (0, 1, -1.0), *invalid])
    view = MatrixProduct(session, str(tmp_path))
    empty = matrix_table(session, [])
    view.start(union_factors(m, empty))
    assert_rows(view.result(), [])
    view.add(union_factors(m, n))
    view.add(
        union_factors(
            empty, matrix_table(session, [(0, 1, 1.0), (0, 2, 5.0), (7, 0, 1.0)])
        )
    )
    existing = [
        (0, 0, 12.0, False),
        (0, 1, 0.0, False),
        (1, 0, 0.0, False),
        (1, 1, 0.0, False),
    ]
    assert_rows(
        view.growth_since(2), [*existing, (0, 2, 20.0, True), (1, 2, 0.0, True)]
    )
