"""Telling rows apart by their keys without moving the rows.

A set of keys becomes a table of bits of bounded size, which every task gets.
Rows whose bit is not set surely have none of the keys, so they can stay where
they are.  The others, among them a few by chance, take the exact way.  The
more keys there are, the more rows take it; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19  # of 64 bits each


def repeated_keys(df: DataFrame, by: list[str]) -> DataFrame:
    """``key``: hashes of the keys ``by`` that several rows of ``df`` have."""
    return df.groupBy(F.xxhash64(*by).alias("key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")


def split_by_keys(df: DataFrame, by: list[str], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that surely have none of the ``keys``, and all others.

    ``keys`` has the column ``key``, the xxhash64 of the columns ``by``.
    """
    def bit(key):
        return F.pmod(key, F.lit(64 * WORDS))

    marks = keys.select(bit(F.col("key")).alias("_bit")).groupBy(F.expr("_bit div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_bit % 64 as int)))").alias("_bits"))
    placed = df.withColumn("_bit", bit(F.xxhash64(*by)))
    placed = placed.join(F.broadcast(marks), F.expr("_bit div 64 = _word"), "left")
    marked = F.coalesce(F.expr("getbit(_bits, cast(_bit % 64 as int))") == 1, F.lit(False))
    return tuple(placed.filter(rows).drop("_bit", "_word", "_bits") for rows in (~marked, marked))
