"""Check that truncated SVD multiplies only new basis vectors, on a synthetic matrix."""

import numpy as np
import pytest

from hopweave.matrix import svd
from tests.helpers import dense_to_entries, matrix_table


def test_matrix_vector_products_are_not_recomputed(spark, monkeypatch):
    block_widths, original_product = [], svd._product

    def product_spy(matrix, block, rows):
        block_widths.append(len(block.columns) - 1)
        return original_product(matrix, block, rows)

    monkeypatch.setattr(svd, "_product", product_spy)
    matrix = matrix_table(spark, dense_to_entries(np.diag(0.7 ** np.arange(20))))
    assert svd.truncated_svd(matrix, k=1).first().sigma == pytest.approx(1, rel=0.005)
    assert len(block_widths) > 2 and max(block_widths) == block_widths[0]
