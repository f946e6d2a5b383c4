"""Reproducible shuffling into shards by a keyed permutation of row numbers.

Rows are numbered 0 to n - 1 in id order.  A Feistel network over a grid just
large enough for n permutes the numbers; results outside 0 to n - 1 go through
the network again until they fall inside (cycle walking).  Position p of the
shuffled order is slot ``p // shards`` of shard ``p % shards``, so both follow
from the row number alone, and ``row_at`` gives the row number back.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.workers import send_package
from tabulon.session import cut_lineage

ROUNDS = 6
_M = np.uint64


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit number for each x and key."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64) + _M(key * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> _M(30))) * _M(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _M(27))) * _M(0x94D049BB133111EB)
    return x ^ (x >> _M(31))


def _network(x: np.ndarray, wide: int, high: int, seed: int, back: bool) -> np.ndarray:
    """One pass through the network over the grid of ``high`` times ``wide`` cells."""
    sides, sizes = [x // wide, x % wide], (high, wide)
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        turned, other = step % 2, 1 - step % 2
        shift = (_mix(sides[other], seed * ROUNDS + step + 1) % _M(sizes[turned])).astype(np.int64)
        sides[turned] = (sides[turned] + (-shift if back else shift)) % sizes[turned]
    return sides[0] * wide + sides[1]


def permute(numbers, n: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The place of each number in the shuffled order of 0 to n - 1; ``back`` inverts it."""
    x = np.asarray(numbers, np.int64)
    if n < 2:
        return x.copy()
    wide = math.isqrt(n - 1) + 1
    high = -(-n // wide)
    x = _network(x, wide, high, seed, back)
    while (outside := x >= n).any():
        x[outside] = _network(x[outside], wide, high, seed, back)
    return x


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = 0) -> int:
    """The row number that lies in ``slot`` of ``shard``."""
    return int(permute([slot * shards + shard], n, seed, back=True)[0])


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with gapless numbers from 0 in the order of the columns ``order``.

    The rows are sorted over all tasks and saved once; each task then numbers
    its own rows from the total of the tasks before it.
    """
    ids = F.monotonically_increasing_id()  # task number in the upper 31 bits, row in the lower 33
    saved = cut_lineage(df.orderBy(*order).withColumn("_at", ids))
    task = F.shiftright("_at", 33)
    counts = saved.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    # One row per task of the sort.
    return saved.join(F.broadcast(first), task == F.col("_task")).select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_first") + F.col("_at").bitwiseAND(2**33 - 1)).alias(name),
    )


def assign_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    Shard sizes differ by one row at most, whatever the rows hold.  The result
    depends on the row order by ``order``, the number of rows, ``shards`` and
    ``seed`` only; rows equal in ``order`` may swap places.  An empty table
    gives an empty table.
    """
    send_package(df.sparkSession)
    numbered = number_rows(df, order, "_number")
    n = numbered.count()

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    at = F.col("_place")
    return numbered.withColumn("_place", place("_number")).select(
        *[F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")],
        (at % shards).cast("int").alias("shard"),
        ((at - at % shards) / shards).cast("bigint").alias("slot"),
    )


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """The shard and slot of every document, by equal row counts.

    ``size`` is the text's UTF-8 bytes plus 16 for its record; a null text has
    none and the checksum of an empty one.  Only these numbers are shuffled,
    never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).cast("bigint").alias("text_crc32"),
    )
    placed = assign_shards(narrow, ["doc_id", "size", "text_crc32"], shards, seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
