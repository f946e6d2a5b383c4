"""Grouped summaries, totals and top-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.survey import mean_2dp


def count_by(df: DataFrame, keys, name: str = "cnt") -> DataFrame:
    """Rows per key (NULL is its own key).  Partial counts are combined on
    the map side, so a heavy key costs one row per task in the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_total_row(counts: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Puts a 'Total' row ahead of per-key counts: label, cnt, is_total.

    The total is the sum of the group counts, so the input is scanned once and
    an empty input still yields ('Total', 0).
    """
    groups = counts.select(
        F.col(key).cast("string").alias("label"), F.col(cnt).alias("cnt"), F.lit(False).alias("is_total")
    )
    total = counts.agg(F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint").alias("cnt")).select(
        F.lit("Total").alias("label"), "cnt", F.lit(True).alias("is_total")
    )
    return total.unionByName(groups).orderBy(F.desc("is_total"), F.asc_nulls_last("label"))


def stats_by(df: DataFrame, keys, value: str = "annual") -> DataFrame:
    """num = rows, min/max as double and mean rounded half-up to 2 places;
    the statistics skip NULL values, ``num`` does not.

    The mean is the same to the last digit however the rows are spread: numbers
    of similar size (within a factor of 256) are summed as whole multiples of
    their smallest possible step, which is exact, and only the few sums of a key
    are added as doubles, in order of size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value).cast("double")
    finite = F.abs(v) < float("inf")
    size = F.when(finite, F.coalesce(F.floor(F.log2(F.abs(v)) / 8), F.lit(0)))
    steps = (F.col("_v") * F.pow(F.lit(2.0), 52 - 8 * F.col("_size"))).cast("bigint")
    parts = df.select(*keys, v.alias("_v"), size.alias("_size")).withColumn("_steps", steps)
    sums = parts.groupBy(*keys, "_size").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_v").alias("_values"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.sum(F.col("_steps").cast("decimal(28,0)")).alias("_sum"), F.sum(F.when(F.col("_size").isNull(), F.col("_v"))).alias("_odd"))
    total = F.aggregate(
        F.sort_array(F.collect_list(F.when(F.col("_sum").isNotNull(), F.struct("_size", "_sum")))), F.lit(0.0),
        lambda t, p: t + p["_sum"].cast("double") * F.pow(F.lit(2.0), 8 * p["_size"] - 52))
    return sums.groupBy(*keys).agg(
        F.sum("_rows").alias("num"), F.min("_min").alias("min"), F.max("_max").alias("max"),
        F.round((total + F.coalesce(F.sum("_odd"), F.lit(0.0))) / F.nullif(F.sum("_values"), F.lit(0)), 2).alias("avg"))


def amount_summary(df: DataFrame, keys, value: str = "usd") -> DataFrame:
    """num, min, max (as stored) and rounded mean over non-NULL values."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value)
    return (
        df.filter(v.isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("num"), F.min(v).alias("min"), F.max(v).alias("max"),
             mean_2dp(v.cast("double")).alias("avg"))
    )


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``.  Each task keeps only its own k best
    rows before the merge (TakeOrderedAndProject), so no full sort happens."""
    if k < 0:
        raise ValueError("k must be >= 0")
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Meant for pre-aggregated input (one row per group and item), so a group
    holds at most as many rows as it has distinct items.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when the whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
