"""Sparse integer matrix jobs over ``matrix_a`` and ``matrix_b``: the
product, its partial products, summed cells, per-row/column profiles, the
join keys that drive the product's size, independent blocks, and the dominant
singular vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import matrix as M
from tabulon.operators.aggregate import top_k
from tabulon.operators.components import smallest_reachable
from tabulon.session import cut_lineage, run_dir
from tabulon.sources.sinks import write_key_value
from tabulon.sources.tables import read_table


def _operands(spark: SparkSession, tables: str):
    cols = ["i", "j", "v"]
    return (
        read_table(spark, tables, "matrix_a").select(*[F.col(c).cast("bigint") for c in cols]),
        read_table(spark, tables, "matrix_b").select(*[F.col(c).cast("bigint") for c in cols]),
    )


def matrix_multiply_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """C = A x B; also written as 'i,j<TAB>v' lines."""
    out_dir = out_dir or run_dir(spark, "matrix_multiply")
    a, b = _operands(spark, tables)
    path = f"{out_dir}/product"
    M.multiply(a, b).write.mode("overwrite").parquet(path)
    product = spark.read.parquet(path)
    write_key_value(product, f"{out_dir}/product_text", ["i", "j"], "v")
    return product


def partial_products_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """All partial products; also written as 'i,j<TAB>v' lines for a later summing job."""
    out_dir = out_dir or run_dir(spark, "partial_products")
    a, b = _operands(spark, tables)
    path = f"{out_dir}/pairs"
    M.partial_products(a, b).write.mode("overwrite").parquet(path)
    pairs = spark.read.parquet(path)
    write_key_value(pairs, f"{out_dir}/pairs_text", ["i", "j"], "v")
    return pairs


def matrix_cells_summed(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both matrices with repeated cells summed: matrix, i, j, v, stored."""
    return (
        M.sum_cells(a).select(F.lit("a").alias("matrix"), "*")
        .unionByName(M.sum_cells(b).select(F.lit("b").alias("matrix"), "*"))
    )


def matrix_cells_summed_job(spark: SparkSession, tables: str) -> DataFrame:
    return matrix_cells_summed(*_operands(spark, tables))


def matrix_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows, distinct cells and value sum per row and per column of both matrices, to size joins."""
    a, b = _operands(spark, tables)
    return (
        M.matrix_profile(a).select(F.lit("a").alias("matrix"), "*")
        .unionByName(M.matrix_profile(b).select(F.lit("b").alias("matrix"), "*"))
    )


def join_fanout_report(a: DataFrame, b: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` join keys with the most partial products (ties by k), with
    their share of all partial products."""
    deg = M.key_degrees(a, b)
    total = deg.agg(F.sum("products")).scalar()
    return top_k(deg, n, [F.desc("products"), F.asc("k")]).select(
        "k", "a_rows", "b_rows", "products", (F.col("products").cast("double") / total).alias("share")
    )


def join_fanout_report_job(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return join_fanout_report(*_operands(spark, tables), n)


def matrix_blocks(m: DataFrame) -> DataFrame:
    """The independent block of every row and column: axis, idx and the block's smallest row.

    All rows of a column are linked with its smallest row, so the search for
    connected parts works on rows alone and columns take their smallest row's block.
    """
    cells = m.select("i", "j").distinct()
    columns = cut_lineage(cells.groupBy("j").agg(F.min("i").alias("a")))
    roots = smallest_reachable(cells.join(columns, "j").select("a", F.col("i").alias("b")))
    members = cells.select(F.lit("row").alias("axis"), F.col("i").alias("idx"), F.col("i").alias("node")).distinct().unionByName(
        columns.select(F.lit("col").alias("axis"), F.col("j").alias("idx"), F.col("a").alias("node")))
    return members.join(roots, "node", "left").select("axis", "idx", F.coalesce("root", "node").alias("block"))


def matrix_blocks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Blocks of ``matrix_a`` that can be multiplied or solved on their own."""
    a, _ = _operands(spark, tables)
    return matrix_blocks(a)


def dominant_singular_vector(a: DataFrame, block: int = 8, max_iter: int = 60, tol: float = 1e-10) -> DataFrame:
    """Right singular vector of the largest singular value of A by block
    power (subspace) iteration on A^T A with ``block`` vectors.

    The block is kept as ``block`` columns next to the column index j.  A
    step is two sparse products (join the cells on j, sum per row i; join on
    i, sum per column j), then the block is made orthonormal again: its
    ``block`` x ``block`` Gram matrix is the only thing brought to the driver,
    and the inverse Cholesky factor is applied back as literal linear
    combinations of the columns.  Convergence depends on the gap to the
    (block+1)-th singular value instead of the second, so close leading
    values do not stall it.  A final Rayleigh-Ritz step picks the dominant
    direction inside the block.  The summed cells are saved once and joined
    anew in each step, so that adaptive execution can split a heavy row or
    column over several tasks; each step's block is saved.  Returns j, value
    and sigma; raises an error when ``max_iter`` steps do not settle sigma.
    """
    import numpy as np

    cells = M.sum_cells(a).select("i", "j", F.col("v").cast("double").alias("v"))
    cells = cut_lineage(cells)
    # More vectors than rows or columns would only carry rounding noise.
    block = max(1, min(block, cells.select("j").distinct().count(), cells.select("i").distinct().count()))
    names = [f"_x{c}" for c in range(block)]
    # A fixed pseudo-random start block, a function of (j, column) only.
    start = cells.select("j").distinct().select(
        "j",
        *[
            (F.pmod(F.xxhash64(F.col("j"), F.lit(c)), F.lit(2_000_003)) / F.lit(1_000_001.5) - F.lit(1.0)).alias(n)
            for c, n in enumerate(names)
        ],
    )

    def gram(df: DataFrame, left, right) -> np.ndarray:
        row = df.agg(*[F.sum(F.col(p) * F.col(q)).alias(f"{p}{q}") for p in left for q in right]).first()
        return np.array([[row[f"{p}{q}"] or 0.0 for q in right] for p in left])

    def orthonormal(df: DataFrame) -> DataFrame:
        g = gram(df, names, names)
        # Cholesky of the Gram matrix; tiny eigenvalues are lifted so a
        # rank-deficient block still gives finite columns.
        w, v = np.linalg.eigh((g + g.T) / 2)
        w = np.maximum(w, max(w.max(), 1e-300) * 1e-14)
        inv_sqrt = v @ np.diag(1.0 / np.sqrt(w)) @ v.T
        return df.select("j", *[
            sum((F.col(names[d]) * F.lit(float(inv_sqrt[d][c])) for d in range(block)), F.lit(0.0)).alias(names[c])
            for c in range(block)
        ])

    def apply_ata(x: DataFrame) -> DataFrame:
        y = cells.join(x, "j").groupBy("i").agg(*[F.sum(F.col("v") * F.col(n)).alias(n) for n in names])
        return cells.join(y, "i").groupBy("j").agg(*[F.sum(F.col("v") * F.col(n)).alias(n) for n in names])

    x = cut_lineage(orthonormal(start))
    previous = None
    top = 0.0
    for _ in range(max_iter):
        z = cut_lineage(apply_ata(x))
        g = gram(z, names, names)
        top = float(np.sqrt(max(np.linalg.eigvalsh((g + g.T) / 2).max(), 0.0)))
        x = cut_lineage(orthonormal(z))
        if previous is not None and abs(top - previous) <= tol * max(top, 1e-300):
            break
        previous = top
    else:
        raise RuntimeError(f"the largest singular value did not settle in {max_iter} steps")
    # Rayleigh-Ritz inside the block: H = X^T (A^T A) X.
    z = apply_ata(x).select("j", *[F.col(n).alias(f"_z{c}") for c, n in enumerate(names)])
    h = gram(x.join(z, "j", "left").na.fill(0.0), names, [f"_z{c}" for c in range(block)])
    w, v = np.linalg.eigh((h + h.T) / 2)
    u = v[:, int(np.argmax(w))]
    sigma = float(np.sqrt(max(w.max(), 0.0)))
    vector = sum((F.col(names[d]) * F.lit(float(u[d])) for d in range(block)), F.lit(0.0))
    return x.select("j", vector.alias("value"), F.lit(sigma).alias("sigma"))


def matrix_power_iteration_job(spark: SparkSession, tables: str) -> DataFrame:
    """Dominant right singular vector of ``matrix_a``: j, value, sigma."""
    a, _ = _operands(spark, tables)
    return dominant_singular_vector(a)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MATRIX_MULTIPLY_SQL = """
SELECT a.i AS i, b.j AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM matrix_a a JOIN matrix_b b ON a.j = b.i GROUP BY a.i, b.j
"""

PARTIAL_PRODUCTS_SQL = """
SELECT a.i AS i, a.j AS k, b.j AS j, a.v * b.v AS v FROM matrix_a a JOIN matrix_b b ON a.j = b.i
"""

MATRIX_CELLS_SUMMED_SQL = """
SELECT 'a' AS matrix, i, j, CAST(sum(v) AS BIGINT) AS v, count(*) AS stored FROM matrix_a GROUP BY i, j
UNION ALL
SELECT 'b' AS matrix, i, j, CAST(sum(v) AS BIGINT) AS v, count(*) AS stored FROM matrix_b GROUP BY i, j
"""

MATRIX_PROFILE_SQL = """
SELECT 'a' AS matrix, 'row' AS axis, i AS idx, count(*) AS stored, count(DISTINCT j) AS cells, CAST(sum(v) AS BIGINT) AS total FROM matrix_a GROUP BY i
UNION ALL
SELECT 'a', 'col', j, count(*), count(DISTINCT i), CAST(sum(v) AS BIGINT) FROM matrix_a GROUP BY j
UNION ALL
SELECT 'b', 'row', i, count(*), count(DISTINCT j), CAST(sum(v) AS BIGINT) FROM matrix_b GROUP BY i
UNION ALL
SELECT 'b', 'col', j, count(*), count(DISTINCT i), CAST(sum(v) AS BIGINT) FROM matrix_b GROUP BY j
"""

JOIN_FANOUT_REPORT_SQL = """
WITH d AS (
  SELECT k, a_rows, b_rows, a_rows * b_rows AS products
  FROM (SELECT j AS k, count(*) AS a_rows FROM matrix_a GROUP BY j)
  JOIN (SELECT i AS k, count(*) AS b_rows FROM matrix_b GROUP BY i) USING (k)
)
SELECT k, a_rows, b_rows, products, CAST(products AS DOUBLE) / (SELECT CAST(sum(products) AS DOUBLE) FROM d) AS share
FROM d ORDER BY products DESC, k LIMIT 20
"""
