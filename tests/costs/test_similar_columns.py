"""Check that column pairs are summed in the partition that ranks one of them, on synthetic data."""

import math

import numpy as np
import pytest

from hopweave.matrix.products import similar_columns
from tests.costs.support import random_edges, shuffle_sizes, session_with_task_budget
from tests.helpers import MAX_ID, MIN_ID, assert_rows, matrix_table


def nearest_columns(dense):
    dot_products = dense.T @ dense
    norms = np.sqrt((dense * dense).sum(axis=0))
    np.fill_diagonal(dot_products, 0)
    for j, row in enumerate(dot_products):
        cosines = {
            b: row[b] / (norms[j] * norms[b]) for b in np.flatnonzero(row > 0).tolist()
        }
        top_columns = sorted(cosines, key=lambda b: (-round(cosines[b], 9), b))[:5]
        yield from ((j, rank, b, cosines[b]) for rank, b in enumerate(top_columns, 1))


def test_shuffles_few_bytes_per_partial_product(spark):
    session = session_with_task_budget(spark, 200_000)
    hot_columns = session.range(1000).selectExpr(
        "id AS src", "explode(array(0L, 999L)) AS dst"
    )
    coordinates = random_edges(session, 2000, 40_000).union(hot_columns)
    matrix = coordinates.selectExpr(
        "src AS i", "dst AS j", "hash(src, dst) % 9 + 0D AS v"
    )
    with shuffle_sizes(session) as sizes:
        actual = similar_columns(matrix).collect()
    dense = np.zeros((2000, 2000))
    for i, j, v in matrix.collect():
        dense[i, j] += v
    assert_rows(actual, nearest_columns(dense))
    num_products = sum(
        math.comb(n, 2) for _, n in matrix.distinct().groupBy("i").count().collect()
    )
    assert max(sizes.values()) / num_products < 15


@pytest.mark.parametrize(
    "rows_per_task", [1, 25, 10_000], ids=["rare", "mixed", "common"]
)
def test_handles_duplicate_zero_sum_and_invalid_entries(spark, rows_per_task):
    session = session_with_task_budget(spark, rows_per_task)
    invalid = [
        (None, 1, 1.0),
        (0, None, 1.0),
        (0, 1, None),
        (0, 1, math.nan),
        (1, 1, math.inf),
    ]
    duplicates = [(0, MIN_ID, 1.5), (0, MIN_ID, 1.5), (1, MIN_ID, 4.0)]
    zero_sum = [(0, 2, 1.0), (0, 2, -1.0)]
    orthogonal = [(0, 3, -4.0), (1, 3, 3.0)]
    entries = [
        *invalid,
        *duplicates,
        *zero_sum,
        *orthogonal,
        (0, 1, 2.0),
        (0, MAX_ID, 7.0),
    ]
    expected = [(MIN_ID, 1, 1, 0.6), (MIN_ID, 2, MAX_ID, 0.6), (1, 1, MAX_ID, 1.0)]
    expected += [(1, 2, MIN_ID, 0.6), (MAX_ID, 1, 1, 1.0), (MAX_ID, 2, MIN_ID, 0.6)]
    assert_rows(similar_columns(matrix_table(session, entries)), expected)
    assert_rows(similar_columns(matrix_table(session, invalid)), [])
