"""Line hygiene for landed survey rows: copies, header lines, non-answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.sieve import repeated_keys, split_by_keys
from tabulon.schema import LINE_KEY, SURVEY_TITLES

WIDE = 20  # columns from which on it pays to look for copies by the key alone first


def is_header(columns) -> Column:
    """True when every column in ``columns`` holds its own title (NULL-safe)."""
    tests = [F.col(c).eqNullSafe(F.lit(SURVEY_TITLES[c])) for c in columns]
    return reduce(lambda a, b: a & b, tests)


def drop_header_lines(df: DataFrame, columns) -> DataFrame:
    """Remove every header line, including headers repeated inside a file."""
    return df.filter(~is_header(columns))


def distinct_lines(df: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per landed line.

    A file line that landed twice appears as identical rows with the same
    (src_file, src_line).  Rows are shuffled and sorted on that key only and
    the first row of each key is kept, so wide rows are never hashed or
    compared column by column.  The key is near-unique: each window holds one
    line's copies and the shuffle is evenly spread whatever the content.
    Callers select only the columns they need and filter rows first, so the
    shuffle carries as little as possible.  Of wide rows only those that may
    have a copy are shuffled; the others stay where they were read.
    """
    key = list(key)
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"line key columns missing: {missing}")
    alone = None
    if len(df.columns) >= WIDE:
        alone, df = split_by_keys(df, key, repeated_keys(df, key))
    copies = Window.partitionBy(*key).orderBy(*key)
    first = df.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
    return alone.unionByName(first) if alone is not None else first


def survey_lines(responses: DataFrame, columns, header=("country", "salary"), where=None) -> DataFrame:
    """Distinct non-header lines restricted to ``columns`` (plus the line key).

    ``where`` is an optional row filter applied before the dedupe; because
    copies of a line are identical it gives the same result as filtering after,
    while shuffling fewer rows.
    """
    df = drop_header_lines(responses, header)
    if where is not None:
        df = df.filter(where)
    return distinct_lines(df.select(*dict.fromkeys(list(columns) + LINE_KEY)))
