"""Heavy keys are split over several tasks, and results stay exact."""

import math

import pytest
from pyspark.sql import functions as F

import tabulon.operators.ranks as ranks_module
from tabulon.operators import matrix as M
from tabulon.operators.ranks import values_at_ranks


def test_heavy_group_spans_several_tasks_in_exact_ranks(spark, monkeypatch):
    saved = []
    original = ranks_module.cut_lineage

    def keep(df):
        out = original(df)
        saved.append(out)
        return out

    monkeypatch.setattr(ranks_module, "cut_lineage", keep)
    # At this size adaptive execution would merge all range partitions into
    # one task; keep them as planned, as they are when the data is large.
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    heavy = spark.range(60000).select(F.lit("big").alias("g"), (F.col("id") * 7 % 60000).cast("double").alias("v"))
    light = spark.range(300).select(F.concat(F.lit("s"), (F.col("id") % 30).cast("string")).alias("g"),
                                    F.col("id").cast("double").alias("v"))
    df = heavy.unionByName(light)
    try:
        medians = values_at_ranks(df, "g", "v", {"median": lambda n: F.ceil(n / 2)})
        got = {(r["g"], r["label"]): r["v"] for r in medians.collect()}
        tasks = saved[0].filter(F.col("g") == "big").select("_pid").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert got[("big", "median")] == math.ceil(60000 / 2) - 1
    assert got[("s3", "median")] == 123.0
    assert tasks >= 2


@pytest.mark.parametrize("a_rows, b_rows", [(2000, 500), (1, 200_000), (200_000, 1)])
def test_heavy_join_key_is_split_into_pieces(spark, a_rows, b_rows):
    one = F.lit(0).cast("long")
    a = spark.range(a_rows).select(F.col("id").alias("i"), one.alias("j"), F.lit(1).cast("long").alias("v"))
    b = spark.range(b_rows).select(one.alias("i"), F.col("id").alias("j"), F.lit(2).cast("long").alias("v"))
    # As above, keep the partitions that adaptive execution would merge at this size.
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = M.matched_pairs(a, b, products_per_task=10_000)
        tasks = pairs.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(t["count"] for t in tasks) == a_rows * b_rows
    assert len(tasks) >= 4
    assert M.multiply(a, b, products_per_task=10_000).agg(F.sum("v")).first()[0] == a_rows * b_rows * 2
