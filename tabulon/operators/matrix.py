"""Sparse integer matrices stored as (i, j, v) cells.

Every stored row counts: a cell stored twice adds up.  Arithmetic is 64-bit
and an overflow fails the job instead of wrapping, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Heavy join keys: a key whose partial products exceed this many is split.
PRODUCTS_PER_TASK = 1 << 22


def checked_multiply(a: Column, b: Column) -> Column:
    """a * b in 64 bits; raises on overflow."""
    p = F.try_multiply(a, b)
    return F.coalesce(p, F.raise_error(F.lit("64-bit overflow in matrix product")).cast("bigint"))


def checked_sum(c: Column) -> Column:
    """sum(c) in 64 bits; raises on overflow (inputs are never NULL)."""
    s = F.try_sum(c)
    return F.coalesce(s, F.raise_error(F.lit("64-bit overflow in matrix sum")).cast("bigint"))


def exact_sum(c: str) -> Column:
    """sum(c) as 64 bits; raises only if the whole sum does not fit, in whatever order it is added up."""
    s = F.sum(F.col(c).cast("decimal(19,0)"))
    return F.coalesce(s.try_cast("bigint"), F.raise_error(F.lit("64-bit overflow in sum")).cast("bigint"))


def sum_cells(m: DataFrame) -> DataFrame:
    """One row per distinct (i, j): v = sum of its stored values (a 0 stays),
    stored = number of stored rows."""
    return m.groupBy("i", "j").agg(
        checked_sum(F.col("v")).alias("v"), F.count(F.lit(1)).alias("stored")
    )


def key_degrees(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per join key k (a column of A and a row of B): a_rows, b_rows, products."""
    da = a.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("a_rows"))
    db = b.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("b_rows"))
    return da.join(db, "k").withColumn("products", checked_multiply(F.col("a_rows"), F.col("b_rows")))


def _heavy_keys(a: DataFrame, b: DataFrame, products_per_task: int) -> DataFrame:
    """Keys whose fan-out is too big for one task, with the number of pieces
    that each side is cut into: a pair of pieces gives about
    ``products_per_task`` products."""
    side = F.lit(float(products_per_task)) ** 0.5
    a_pieces = F.ceil(F.col("a_rows") / side)
    # A side with few rows stays whole, and the other one is cut finer.
    b_pieces = F.ceil(F.col("b_rows") * F.ceil(F.col("a_rows") / a_pieces) / products_per_task)
    return key_degrees(a, b).filter(F.col("products") > products_per_task).select(
        F.col("k").alias("_hk"), a_pieces.alias("_a_pieces"), b_pieces.alias("_b_pieces"))


def matched_pairs(a: DataFrame, b: DataFrame, products_per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Every pair of an A row (i, k, x) and a B row (k, j, y): i, k, j, x, y.

    A key shared by many cells would make one task produce all its pairs.
    Such keys are found first (a small aggregate) and laid out as a grid: A's
    rows are cut into pieces by a hash of i and B's by a hash of j, and each
    pair of pieces is joined by itself.  Other keys are a grid of one piece.
    The result is the same either way.
    """
    heavy = _heavy_keys(a, b, products_per_task)
    a_pieces, b_pieces = (F.coalesce(c, F.lit(1)) for c in ("_a_pieces", "_b_pieces"))
    every = lambda pieces: F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1))
    a_s = a.join(heavy, a["j"] == heavy["_hk"], "left").select(
        "i", F.col("j").alias("k"), F.col("v").alias("x"),
        F.pmod(F.xxhash64("i"), a_pieces).alias("_a_piece"), every(b_pieces).alias("_b_piece"))
    b_s = b.join(heavy, b["i"] == heavy["_hk"], "left").select(
        F.col("i").alias("k"), "j", F.col("v").alias("y"),
        F.pmod(F.xxhash64("j"), b_pieces).alias("_b_piece"), every(a_pieces).alias("_a_piece"))
    return a_s.join(b_s, ["k", "_a_piece", "_b_piece"]).select("i", "k", "j", "x", "y")


def partial_products(a: DataFrame, b: DataFrame, **kw) -> DataFrame:
    """One row per matched pair: i, k, j, v = x * y (a multiset)."""
    return matched_pairs(a, b, **kw).select(
        "i", "k", "j", checked_multiply(F.col("x"), F.col("y")).alias("v")
    )


def multiply(a: DataFrame, b: DataFrame, **kw) -> DataFrame:
    """C = A x B over stored cells: one row per (i, j) with at least one
    matched pair, sums of 0 included.

    Repeated cells are summed on each side first (sum over pairs of x*y equals
    the product of the per-cell sums), which shrinks the join; partial sums
    of the products are combined per task before the final shuffle.
    """
    sa = sum_cells(a).select("i", "j", "v")
    sb = sum_cells(b).select("i", "j", "v")
    pairs = matched_pairs(sa, sb, **kw)
    return pairs.groupBy("i", "j").agg(
        checked_sum(checked_multiply(F.col("x"), F.col("y"))).alias("v")
    )


def matrix_profile(m: DataFrame) -> DataFrame:
    """Per row (axis 'row', by i) and per column (axis 'col', by j): stored
    rows, distinct cells and value sum."""
    cells = sum_cells(m)
    rows = cells.groupBy(F.col("i").alias("idx")).agg(
        F.sum("stored").alias("stored"), F.count(F.lit(1)).alias("cells"), checked_sum(F.col("v")).alias("total")
    ).withColumn("axis", F.lit("row"))
    cols = cells.groupBy(F.col("j").alias("idx")).agg(
        F.sum("stored").alias("stored"), F.count(F.lit(1)).alias("cells"), checked_sum(F.col("v")).alias("total")
    ).withColumn("axis", F.lit("col"))
    return rows.unionByName(cols).select("axis", "idx", "stored", "cells", "total")
