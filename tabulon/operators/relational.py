"""Row and column operators over any DataFrame: positional selection,
header and sentinel removal, equality filters, SQL steps, totals, sums and
sorts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import is_answered
from tabulon.operators.matrix import checked_sum


def select_positions(df: DataFrame, positions: dict[int, str], keep=()) -> DataFrame:
    """Columns of a headerless CSV read (``_c0`` .. ``_cN``) picked by
    position and renamed (``{3: "country", 52: "salary"}``), plus the named
    columns in ``keep``."""
    return df.select(*[F.col(f"_c{p}").alias(name) for p, name in positions.items()], *keep)


def drop_header_rows(df: DataFrame, header: dict | None = None) -> DataFrame:
    """Remove every row equal to the header row, repeated headers included.

    ``header`` maps column to title; without it the first row is taken as
    the header (one row fetched to the driver).  NULL-safe comparison, so a
    row with NULLs is never mistaken for the header unless it matches.
    """
    if header is None:
        first = df.first()
        header = {} if first is None else first.asDict()
    if not header:
        return df
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in header.items()])
    return df.filter(~same)


def drop_sentinels(df: DataFrame, sentinels: dict[str, tuple]) -> DataFrame:
    """Remove rows whose column holds one of its non-answer texts exactly
    (``{"salary": ("NA", "0")}``).  NULL is not a sentinel and stays."""
    keep = reduce(lambda a, b: a & b, [is_answered(c, tuple(v)) for c, v in sentinels.items()])
    return df.filter(keep)


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case and spaces matter)."""
    return df.filter(F.col(column) == F.lit(value))


def sql_views(spark: SparkSession, tables: dict[str, DataFrame], steps: list[tuple[str, str]]) -> DataFrame:
    """Run SQL steps over named relations and return the last step.

    Each step is (name, query); a query refers to the input tables and to
    earlier steps as ``{name}``.  The relations are passed to ``spark.sql``
    as DataFrame arguments, so no session-wide view is created or replaced.
    """
    env = dict(tables)
    out = None
    for name, query in steps:
        out = spark.sql(query, **env)
        env[name] = out
    if out is None:
        raise ValueError("no SQL steps")
    return out


def count_total(df: DataFrame, label: str = "Total") -> DataFrame:
    """All rows counted under one label: label, cnt (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(label).alias("label"), "cnt")


def sum_by(df: DataFrame, keys, value: str, name: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per simple or composite key; overflow fails."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(checked_sum(F.col(value).cast("bigint")).alias(name))


def sort_by_key(df: DataFrame, key: str, collation: str | None = None) -> DataFrame:
    """Global ascending sort on a key, NULL last.

    Texts go by code point.  With a ``collation``, such as 'UNICODE' or 'sv', they go
    as readers of that language expect, and by code point where it sees no difference.
    """
    if collation is None:
        return df.orderBy(F.col(key).asc_nulls_last())
    return df.orderBy(F.collate(key, collation).asc_nulls_last(), F.col(key))


def sort_by_count(counts: DataFrame, token: str = "token", cnt: str = "cnt") -> DataFrame:
    """A whole frequency table by descending count, ties by ascending token."""
    return counts.orderBy(F.col(cnt).desc(), F.col(token).asc())
