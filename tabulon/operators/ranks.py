"""Exact positions in an ordering without sending a group to one task.

A window ``partitionBy(group).orderBy(value)`` puts each group in a single
task, and a global rank puts everything in one.  Here the rows are instead
range-partitioned on (group, order), which splits a heavy group over several
tasks; each task numbers its own rows, and a small table of per-task totals
(one row per task and group) supplies the offset of every task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import cut_lineage


def ordered_positions(
    df: DataFrame, order: list[Column], group=(), weight: str | None = None
) -> DataFrame:
    """Adds ``rows_before`` and ``group_rows`` to every row.

    ``rows_before`` is the total weight of the rows of the same group that
    sort strictly before this row; ``group_rows`` is the group's total weight.
    Rows must be distinct in (group, order): pre-aggregate ties and pass their
    multiplicity as ``weight``.  NULL is an ordinary group value.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    tagged = (
        df.withColumn("_w", w)
        .orderBy(*[F.col(g).asc_nulls_last() for g in group], *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # One fixed copy, so both branches below see the same task numbering.
    tagged = cut_lineage(tagged)

    totals = tagged.groupBy(*group, "_pid").agg(F.sum("_w").alias("_pt"))
    by_group = Window.partitionBy(*group) if group else Window.partitionBy()
    # Renamed so the join below cannot confuse them with the row-side columns.
    renamed = [f"_g{i}" for i in range(len(group))]
    totals = totals.select(
        *[F.col(g).alias(r) for g, r in zip(group, renamed)],
        F.col("_pid").alias("_tpid"),
        F.coalesce(
            F.sum("_pt").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        F.sum("_pt").over(by_group).alias("group_rows"),
    )
    within = Window.partitionBy(*group, "_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = tagged.withColumn("_in", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    on = [F.col("_pid") == F.col("_tpid")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group, renamed)
    ]
    joined = local.join(totals, reduce(lambda a, b: a & b, on), "inner")
    return joined.select(
        *df.columns,
        (F.col("_off") + F.col("_in")).cast("bigint").alias("rows_before"),
        F.col("group_rows").cast("bigint"),
    )


def values_at_ranks(df: DataFrame, group, value: str, ranks) -> DataFrame:
    """For each group, the value at each requested 1-based rank.

    ``ranks`` maps a label to a Column of ``n`` (the group's count) giving the
    wanted rank, e.g. ``{1: ceil(n/10), ...}``.  Returns group, label, value.
    NULL values are ignored.
    """
    group = [group] if isinstance(group, str) else list(group)
    vc = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    pos = ordered_positions(vc, [F.col(value).asc()], group, "_cnt")
    n = F.col("group_rows")
    lo = F.col("rows_before")
    hi = F.col("rows_before") + F.col("_cnt")
    hits = [
        F.when((lo < r) & (r <= hi), F.struct(F.lit(label).alias("label"), r.alias("rank")))
        for label, r in ((label, f(n)) for label, f in ranks.items())
    ]
    found = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return pos.select(*group, value, n.alias("n"), F.explode(found).alias("_hit")).select(
        *group, F.col("_hit.label").alias("label"), F.col("n"), F.col(value)
    )


def global_rank(df: DataFrame, order: list[Column], ties) -> DataFrame:
    """One row per distinct value of the ``ties`` columns with
    ``rank`` = 1 + number of input rows strictly before it in ``order``, and
    ``_dup`` = how many input rows share it (they share the rank).

    ``order`` must sort on the ``ties`` columns only, so that equal rows are
    exactly the rows equal in ``ties``.
    """
    ties = list(ties)
    grouped = df.groupBy(*ties).agg(F.count(F.lit(1)).alias("_dup"))
    pos = ordered_positions(grouped, order, (), "_dup")
    return pos.select(*ties, (F.col("rows_before") + 1).alias("rank"), "_dup")
