"""How text filters interact: what each removes, in every order of applying them.

A document is removed by the first filter of an order that it fails, so all
that counts is the set of filters it fails.  In the lexicographic list of all
orders, those that begin with the same filters lie side by side.  So the orders
in which a set of failures is removed at a given step are a few intervals of
ranks: the number of documents is added where one begins and taken off where it
ends, and running sums over the ranks give the totals of every order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.workers import send_package

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # percent of words that differ
MOST_CAPITALS = 5  # percent of characters
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
COUNTED = ("docs", "good", "toxic")


def text_failures(text: str | None) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits 0 to 3, and a digest of the text.

    A: fewer than 50 words; B: under 65 % of the words differ; C: over 5 % of the
    characters are capitals A-Z; D: holds one of # $ % & * |.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT * len(words),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > MOST_CAPITALS * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    )
    return sum(f << i for i, f in enumerate(fails)), hashlib.blake2b(raw, digest_size=16).digest()


def removal_intervals(mask: int, count: int = len(FILTERS)) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, rank behind the last) of the orders that remove a document with these failures."""

    def walk(left: tuple[int, ...], step: int, rank: int) -> Iterator[tuple[int, int, int]]:
        each = factorial(len(left) - 1)
        for place, one in enumerate(left):
            start = rank + place * each
            if mask >> one & 1:
                yield step, start, start + each
            elif len(left) > 1:
                yield from walk(left[:place] + left[place + 1 :], step + 1, start)

    return walk(tuple(range(count)), 1, 0)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failures: part, mask, docs, good and toxic.

    ``part`` is the source, empty for null.  Bit 4 of ``mask`` (filter E) is set
    for documents whose text also has a smaller doc_id.  Rows equal in doc_id
    are copies of one another, not earlier texts; a null doc_id comes behind all
    others.  A document counts as good or toxic if any of its labels says so.
    """
    send_package(docs.sparkSession)

    @F.pandas_udf("mask int, digest binary")
    def judge(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_failures(text) for text in column], columns=["mask", "digest"])

    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), judge("text").alias("_j"))
    judged = judged.select("doc_id", "part", "_j.*").join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies of a text differ in part and labels only: few rows for each text, however many copies it has.
    kinds = ["digest", "mask", "part", "good", "toxic"]
    rows = judged.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("rows"))
    first = F.min_by(F.struct("doc_id", "rows"), F.struct(F.col("doc_id").isNull(), "doc_id"))
    texts = rows.groupBy(*kinds).agg(F.sum("rows").alias("rows"), first.alias("first"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.doc_id").eqNullSafe(earliest), F.when(earliest.isNull(), F.col("rows")).otherwise(
        F.col("first.rows"))).otherwise(0)
    texts = texts.withColumn("passing", passing)
    split = texts.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("mask"), F.col("passing").alias("n")),
        F.struct((F.col("mask") + 16).alias("mask"), (F.col("rows") - F.col("passing")).alias("n")),
    )).alias("_s")).select("part", "good", "toxic", "_s.*")
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("docs"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(rows, schema))


def order_totals(counts: DataFrame) -> DataFrame:
    """For every part, order and step what the step's filter does; see ``filter_audit``."""
    spark = counts.sparkSession
    intervals = _small_table(spark, [(mask, *i) for mask in range(1 << len(FILTERS)) for i in removal_intervals(mask)],
                             "mask int, step int, start int, stop int")
    steps = _small_table(spark, [(rank, order, step, letter, FILTERS.index(letter)) for rank, order in enumerate(ORDERS)
                                 for step, letter in enumerate(order, 1)],
                         "rank int, filter_order string, step int, letter string, bit int")
    bits = _small_table(spark, [(mask, bit, mask == 1 << bit) for mask in range(1 << len(FILTERS))
                                for bit in range(len(FILTERS)) if mask >> bit & 1], "mask int, bit int, only boolean")

    # Counts are added where an interval begins and taken off where it ends.
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(intervals, "mask").select("part", "step", *COUNTED, ends.alias("_e")).groupBy(
        "part", "step", F.col("_e.rank").alias("rank")).agg(*[F.sum(F.col(c) * F.col("_e.sign")).alias(c) for c in COUNTED])
    onward = Window.partitionBy("part", "step").orderBy("rank")
    parts = counts.groupBy("part").agg(F.sum("docs").alias("all"))
    grid = parts.select("part", "all", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank")).join(
        steps, "rank")
    removed = grid.join(changes, ["part", "step", "rank"], "left").withColumns(
        {c: F.coalesce(F.sum(c).over(onward), F.lit(0)) for c in COUNTED})

    fails = counts.join(bits, "mask").groupBy("part", "bit").agg(
        F.sum("docs").alias("fails"), F.sum(F.when(F.col("only"), F.col("docs")).otherwise(0)).alias("unique_fails"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return removed.join(fails, ["part", "bit"], "left").select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.coalesce("fails", F.lit(0)) - F.col("docs")).alias("redundant"),
        F.coalesce("unique_fails", F.lit(0)).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What filters A to E remove from each part of ``docs`` in each of their 120 orders.

    One row for each part, order and step, zeros included: documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), removed ones
    that are labelled good or toxic, and ``shapley``, what the filter removes
    summed over all orders.  Null texts are empty; columns other than doc_id,
    text, source, quality and toxic are not used; without documents there are
    no rows.
    """
    return order_totals(failure_counts(docs, labels))
