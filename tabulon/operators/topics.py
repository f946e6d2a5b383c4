"""Topics of texts: latent Dirichlet allocation by variational Bayes.

Texts come as lists of word numbers below a fixed bound, so the table of topics
has a bounded size.  Each round every task infers the topics of its texts, many
at a time, and counts its words by topic; the table moves towards the sums of
these counts.  All texts take part in every round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import send_package

PIECE = 250_000  # words worked on together; a longer text is a piece by itself
MOST_STEPS = 50  # for the topics of a text, which settle sooner as a rule
DELAY, DECAY = 1024, 0.51  # of the steps from one table towards the next, as in online learning
SETTLED = 1e-3  # mean change of a text's word counts by topic


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) of positive numbers: the recurrence up to x + 6, then the asymptotic series."""
    y = x + 6.0
    z = 1 / (y * y)
    series = np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252))
    return np.exp(series - sum(1 / (x + i) for i in range(6)))


def infer(numbers: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By topic (rows) the expected words of each text, prior included, and each word's parts.

    The texts lie one after another in ``numbers``; none is empty.
    """
    k = len(table)
    likely, starts = table[:, numbers], np.cumsum(lengths) - lengths
    counts = np.tile((1 + lengths) / k, (k, 1))
    for _ in range(MOST_STEPS):
        parts = likely * np.repeat(exp_digamma(counts), lengths, axis=1)
        parts /= parts.sum(0)
        new = 1 / k + np.add.reduceat(parts, starts, axis=1)
        change, counts = np.abs(new - counts).mean(), new
        if change < SETTLED:
            break
    return counts, parts


def _pieces(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and lengths of some texts at a time."""
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    cuts = np.flatnonzero(np.diff(ends // PIECE)) + 1
    for part in np.split(np.arange(len(lengths)), cuts):
        if len(part):
            yield numbers[ends[part[0]] - lengths[part[0]] : ends[part[-1]]], lengths[part]


def fit_topics(texts: DataFrame, words: int, k: int, rounds: int, seed: int) -> np.ndarray:
    """Expected counts, prior included, of ``words`` word numbers (columns) in ``k`` topics.

    ``texts`` has the column ``numbers``: a list of integers below ``words``.
    """
    spark = texts.sparkSession
    send_package(spark)
    given = texts.select("numbers").filter(F.size("numbers") > 0)
    names = [f"t{i}" for i in range(k)]
    counts = np.random.default_rng(seed).gamma(100.0, 0.01, (k, words))
    for done in range(1, rounds + 1):
        table = spark.sparkContext.broadcast(_likely(counts))

        def count(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((k, words))
            for batch in batches:
                for numbers, lengths in _pieces(batch.column(0)):
                    for row, parts in zip(seen, infer(numbers, lengths, table.value)[1]):
                        row += np.bincount(numbers, parts, words)
            found = np.flatnonzero(seen.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, seen[:, found])], ["number", *names])

        sums = given.mapInArrow(count, "number bigint, " + ", ".join(f"{n} double" for n in names)).groupBy("number").agg(
            *[F.sum(n).alias(n) for n in names]).toArrow()
        found = np.full((k, words), 1 / k)
        found[:, sums["number"].to_numpy()] += np.array([sums[n].to_numpy() for n in names])
        counts += (DELAY + done) ** -DECAY * (found - counts)
        table.unpersist()
    return counts


def _likely(counts: np.ndarray) -> np.ndarray:
    return exp_digamma(counts) / exp_digamma(counts.sum(1, keepdims=True))


def topic_mixtures(texts: DataFrame, counts: np.ndarray, key: str, key_type: str) -> DataFrame:
    """``key`` and ``mix``, the part of each topic in the text; NULL for a text without words."""
    send_package(texts.sparkSession)
    k, table = len(counts), texts.sparkSession.sparkContext.broadcast(_likely(counts))

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers, lengths in _pieces(batch.column(1)):
                some, mixed = lengths > 0, np.zeros((len(lengths), k))
                if some.any():
                    by_topic = infer(numbers, lengths[some], table.value)[0]
                    mixed[some] = (by_topic / by_topic.sum(0)).T
                found.append(mixed)
            if found:
                sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
                places = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * k)
                mixes = pa.ListArray.from_arrays(places, pa.array(np.concatenate(found).ravel()), mask=pa.array(sizes == 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), mixes], [key, "mix"])

    return texts.select(key, "numbers").mapInArrow(mix, f"`{key}` {key_type}, mix array<double>")
