"""Rows that have no copy stay where they are, and results are exact however many keys there are."""

import pytest
from pyspark.sql import functions as F

from tabulon.operators import sieve
from tabulon.operators.lines import distinct_lines


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_rows_without_the_keys_are_told_apart(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    rows = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id") % 1900).alias("k"), "id")
    alone, others = sieve.split_by_keys(rows, ["k"], sieve.repeated_keys(rows, ["k"]))
    alone, others = [r.id for r in alone.collect()], [r.id for r in others.collect()]
    assert sorted(alone + others) == list(range(2000))
    assert set(others) >= {*range(1, 100), *range(1901, 2000)}
    if words == sieve.WORDS > 1:
        assert len(others) < 210


def test_wide_lines_without_a_copy_are_not_sorted(spark):
    """Made-up lines; two of them landed twice."""
    lines = spark.range(1002).select(
        F.lit("f.csv").alias("src_file"), (F.col("id") % 1000).alias("src_line"), *[F.lit("x").alias(f"c{i}") for i in range(20)])
    parts = distinct_lines(lines)
    assert parts.count() == parts.select("src_line").distinct().count() == 1000
    alone, others = sieve.split_by_keys(lines, ["src_file", "src_line"], sieve.repeated_keys(lines, ["src_file", "src_line"]))
    assert (alone.count(), others.count()) == (998, 4)
