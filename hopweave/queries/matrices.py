"""Queries over the factor matrices ``matrix_m`` and ``matrix_n`` and their product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopweave.jobs.conversions import export_sorted_matrix
from hopweave.matrix import cells, products, solvers, svd
from hopweave.operators import relational
from hopweave.plans.stages import save_stage
from hopweave.queries import inputs, sql
from hopweave.sources.tables import read_table

CELLS_SQL = f"WITH {sql.FACTORS} SELECT i, j, v FROM m"


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left matrix with values at duplicate coordinates summed."""
    entries = cells.usable_entries(read_table(spark, data_dir, "matrix_m"))
    return relational.group_sum(entries, ["i", "j"], "v")


SORTED_ENTRIES_SQL = f"WITH {sql.FACTORS} SELECT i, j, v FROM m_entries ORDER BY i, j"


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid entries of the left matrix, sorted by row and column."""
    entries = cells.usable_entries(read_table(spark, data_dir, "matrix_m"))
    return relational.sort_by_key(entries, ["i", "j"])


SORTED_LAYOUTS_SQL = f"""
WITH {sql.FACTORS}
SELECT *, row_number() OVER (PARTITION BY layout ORDER BY i, j) AS line_no
FROM (SELECT 'rows' AS layout, i, j, v FROM m UNION ALL SELECT 'transposed', j, i, v FROM m)"""


def matrix_sorted_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the left matrix and its transpose as text, sorted by row and column."""
    output_dir = f"{inputs.resolve_work_folder(spark, work_dir)}/matrix"
    return export_sorted_matrix(read_table(spark, data_dir, "matrix_m"), output_dir)


def _profile_sql(side: str) -> str:
    return f"""
SELECT '{side.upper()}' AS side,
       (SELECT count(*) FROM matrix_{side}) - (SELECT count(*) FROM {side}_entries) AS n_ignored,
       (SELECT count(*) FROM {side}_entries) AS n_entries,
       count(*) AS n_cells, count(*) FILTER (v = 0) AS n_zero_cells,
       count(DISTINCT i) AS n_rows, count(DISTINCT j) AS n_cols, max(i) AS max_i, max(j) AS max_j,
       sqrt(sum(v * v)) AS frobenius,
       (SELECT max(s) FROM (SELECT sum(abs(v)) AS s FROM {side} GROUP BY j)) AS norm_1,
       (SELECT max(s) FROM (SELECT sum(abs(v)) AS s FROM {side} GROUP BY i)) AS norm_inf
FROM {side}"""


MATRIX_PROFILE_SQL = (
    f"WITH {sql.FACTORS} {_profile_sql('m')} UNION ALL {_profile_sql('n')}"
)


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each matrix: dimensions, cell counts, invalid and duplicate entries, and norms."""
    matrices = zip("MN", inputs.read_factors(spark, data_dir))
    return relational.union_all(
        *(
            cells.profile_matrix(matrix).select(lit(side).alias("side"), "*")
            for side, matrix in matrices
        )
    )


ELEMENTWISE_SQL = f"""
WITH {sql.FACTORS}
SELECT i, j, coalesce(m.v, 0) + coalesce(n.v, 0) AS v_sum,
       coalesce(m.v, 0) - coalesce(n.v, 0) AS v_diff, m.v * n.v + 0 AS v_product
FROM m FULL JOIN n USING (i, j)"""


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum, difference and product of the two matrices."""
    return cells.compute_elementwise(*inputs.read_factors(spark, data_dir))


FAN_OUT_SQL = f"""
WITH {sql.FACTORS},
counts AS (
  SELECT k, coalesce(a, 0) AS m_cells, coalesce(b, 0) AS n_cells, coalesce(a * b, 0) AS n_terms
  FROM (SELECT j AS k, count(*) AS a FROM m GROUP BY j)
  FULL JOIN (SELECT i AS k, count(*) AS b FROM n GROUP BY i) USING (k))
SELECT *, n_terms / nullif(sum(n_terms) OVER (), 0) AS term_share FROM counts"""


def product_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partial products that each inner index (the join key) would generate."""
    return products.product_fan_out(*inputs.read_factors(spark, data_dir))


def approx_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cells in the matrix product without computing it."""
    return products.approx_product_size(*inputs.read_factors(spark, data_dir))


PRODUCT_TERMS_SQL = f"""
WITH {sql.FACTORS}
SELECT a.i, a.j AS k, b.j, a.v * b.v + 0 AS v FROM m_entries a JOIN n_entries b ON a.j = b.i"""


def partial_products(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save all partial products as a table for downstream jobs to aggregate or inspect."""
    terms = products.partial_products(*inputs.read_factors(spark, data_dir))
    return save_stage(terms, f"{inputs.resolve_work_folder(spark, work_dir)}/terms")


PRODUCT_SQL = f"WITH {sql.PRODUCT} SELECT i, j, v FROM product"


def matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the left matrix by the right matrix."""
    return products.matmul(*inputs.read_factors(spark, data_dir))


PRODUCT_ROW_SUMS_SQL = f"""
WITH {sql.PRODUCT}
SELECT i, coalesce(sum(v), 0) AS v
FROM (SELECT DISTINCT i FROM m) LEFT JOIN product USING (i) GROUP BY i"""


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row checksums of the matrix product without materializing it."""
    return products.product_row_sums(*inputs.read_factors(spark, data_dir))


TOP_CELLS_SQL = f"""
WITH {sql.PRODUCT}
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INT) AS place, j, v
FROM product QUALIFY place <= 5"""


def product_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells by value in each row of the matrix product."""
    return products.top_cells_per_row(matmul(spark, data_dir))


MASKED_PRODUCT_SQL = f"""
WITH {sql.PRODUCT}
SELECT i, j, coalesce(n_terms, 0) AS n_terms, coalesce(product.v, 0) AS v
FROM m LEFT JOIN product USING (i, j)"""


def masked_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product only at coordinates present in the left matrix."""
    m, n = inputs.read_factors(spark, data_dir)
    return products.masked_product(m, n, mask=m)


MIN_PLUS_SQL = f"""
WITH {sql.FACTORS}
SELECT m.i, n.j, m.v + n.v AS cost, m.j AS via FROM m JOIN n ON m.j = n.i
QUALIFY row_number() OVER (PARTITION BY m.i, n.j ORDER BY cost, via) = 1"""


def min_plus_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost two-hop path per index pair, treating matrix values as edge costs."""
    return products.min_plus_product(*inputs.read_factors(spark, data_dir))


CUBE_SQL = f"""
WITH {sql.FACTORS},
square AS (SELECT a.i, b.j, sum(a.v * b.v) AS v FROM n a JOIN n b ON a.j = b.i GROUP BY ALL)
SELECT n.i, square.j, sum(n.v * square.v) AS v FROM n JOIN square ON n.j = square.i GROUP BY ALL"""


def matrix_power(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the cube of the right matrix, saving its square as an intermediate stage."""
    stage_dir = f"{inputs.resolve_work_folder(spark, work_dir)}/powers"
    return products.matrix_power(read_table(spark, data_dir, "matrix_n"), 3, stage_dir)


GRAM_MATRIX_SQL = f"""
WITH {sql.FACTORS}
SELECT x.j AS a, y.j AS b, count(*) AS n_rows, sum(x.v * y.v) AS v
FROM m x JOIN m y ON x.i = y.i AND x.j <= y.j GROUP BY a, b"""


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise dot products of the left matrix's columns."""
    return products.gram_matrix(read_table(spark, data_dir, "matrix_m"))


SIMILAR_COLUMNS_SQL = f"""
WITH gram AS ({GRAM_MATRIX_SQL}),
lengths AS (SELECT a AS j, sqrt(v) AS length FROM gram WHERE a = b),
cosines AS (
  SELECT unnest([a, b]) AS j, unnest([b, a]) AS other_j, v / (x.length * y.length) AS cosine
  FROM gram JOIN lengths x ON x.j = a JOIN lengths y ON y.j = b WHERE a < b AND v > 0)
SELECT j, CAST(row_number() OVER best AS INT) AS place, other_j, cosine FROM cosines
WINDOW best AS (PARTITION BY j ORDER BY round(cosine, 9) DESC, other_j) QUALIFY place <= 5"""


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches by cosine similarity for each column of the left matrix."""
    return products.similar_columns(read_table(spark, data_dir, "matrix_m"))


def least_squares_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression (penalty 100) of the right matrix's row sums on the left matrix."""
    m, n = inputs.read_factors(spark, data_dir)
    return solvers.ridge_solve(m, cells.sum_rows(n), penalty=100.0, tolerance=9e-6)


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five singular values and right singular vectors of the left matrix."""
    return svd.truncated_svd(read_table(spark, data_dir, "matrix_m"))
