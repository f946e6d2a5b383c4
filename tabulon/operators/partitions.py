"""How rows spread over partitions."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_even(df: DataFrame, n: int = 2) -> DataFrame:
    """Spread rows over ``n`` partitions regardless of content (round robin)."""
    return df.repartition(n)


def repartition_by(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """Place all rows of a key in the same partition (hash of the key).

    A layout and diagnosis tool: never put it ahead of a grouped count, which
    would then shuffle raw rows instead of per-task partial counts.
    """
    return df.repartition(n, F.col(key))


def partition_census(df: DataFrame, n: int | None = None) -> DataFrame:
    """One row per partition 0..n-1 with the rows it holds, empty ones as 0.

    ``n`` defaults to the partition count of ``df`` as planned.  The counts are
    taken per task and combined, so no rows move; only n small rows do.
    """
    if n is None:
        n = df.rdd.getNumPartitions()
    counts = (
        df.select(F.spark_partition_id().alias("partition_number"))
        .groupBy("partition_number")
        .agg(F.count(F.lit(1)).alias("number_of_records"))
    )
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_number"))
    return (
        ids.join(counts, "partition_number", "left")
        .select("partition_number", F.coalesce("number_of_records", F.lit(0)).cast("bigint").alias("number_of_records"))
        .orderBy("partition_number")
    )


def timed_count(df: DataFrame) -> tuple[int, float]:
    """Row count of ``df`` and the wall time it took, in milliseconds."""
    start = time.perf_counter()
    rows = df.count()
    return rows, (time.perf_counter() - start) * 1000.0
