"""Allow and block rules for URLs by a sorted sweep over reversed host names.

A host is written from its last label to its first (``a.example.org`` becomes
``org.example.a.``), so a host and all its subdomains form one interval in
sorted order, and the intervals of rules are nested or apart.  URLs and rule
hosts are sorted together.  Walking through them, the last rule host seen at
each nesting depth is kept: a stack, whose entry is active while the current
key still starts with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import cut_lineage

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    """Rules as a table: host, path prefix, verdict."""
    columns = ("host", "path", "verdict")
    rows = [F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    found = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """Labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path.  The longest fitting rule decides (of equals, the one with
    the longer host, then the verdict first in the alphabet); without one,
    ``rule`` is null and ``verdict`` is ``default``.  Columns of ``pages`` with
    these names are replaced, repeated rows are judged one by one, and an empty
    table of rules leaves every URL to ``default``.

    Rules of one host travel as one list, as fits lists kept by people.  URLs
    are sorted over all tasks with their row's hash as the last sort key, so a
    host with very many pages is split.
    """
    made = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in made]
    host, path = url_parts(F.col(f"`{url}`"))
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("depth"),
        F.concat("host", "path").alias("rule"), "path", "verdict",
    )
    by_host = rules.dropDuplicates().groupBy(host_key(F.col("host")).alias("_key")).agg(
        F.collect_list(rule).alias("_rules"))
    depth = F.size(F.split("_key", r"\.")) - 1
    depths = [r[0] for r in by_host.select(depth).distinct().collect()]  # at most the labels of a host name

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_page"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_key", host_key(F.col("host")))
    entries = by_host.withColumn("_depth", depth).unionByName(rows, allowMissingColumns=True)
    is_url = F.col("host").isNotNull()  # a rule's host sorts before equal URL hosts
    spread = F.xxhash64(F.col("path"), F.to_json("_page"))
    entries = entries.withColumn("_url", is_url).withColumn("_spread", F.when(is_url, spread).otherwise(0))
    # Saved once, so that the sweep and the stacks handed from task to task see the same ranges.
    ranges = cut_lineage(
        entries.repartitionByRange("_key", "_url", "_spread").withColumn("_range", F.spark_partition_id()))

    opened = F.struct("_key", "_rules")
    at_depth = lambda d: F.when(~F.col("_url") & (F.col("_depth") == d), opened)
    stack = [f"_stack{d}" for d in depths]
    if not depths:
        best = F.lit(None).cast("struct<rule:string,verdict:string>")
        swept = ranges
    else:
        # What each range leaves on the stack (one row per range), handed to all later ranges.
        left = ranges.groupBy(F.col("_range").alias("_of")).agg(
            *[F.max_by(at_depth(d), F.when(~F.col("_url") & (F.col("_depth") == d), F.col("_key"))).alias(s)
              for d, s in zip(depths, stack)])
        before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
        handed = left.select("_of", *[F.last(s, ignorenulls=True).over(before).alias(s) for s in stack])
        sweep = Window.partitionBy("_range").orderBy("_key", "_url").rowsBetween(Window.unboundedPreceding, 0)
        swept = ranges.select("*", *[F.last(at_depth(d), ignorenulls=True).over(sweep).alias(f"_seen{d}") for d in depths])
        swept = swept.filter("_url").join(F.broadcast(handed), F.col("_range") == F.col("_of"))
        tops = [F.coalesce(f"_seen{d}", s) for d, s in zip(depths, stack)]
        active = [F.when(F.col("_key").startswith(top["_key"]), top["_rules"]) for top in tops]
        fitting = F.filter(
            reduce(F.concat, [F.coalesce(a, F.array().cast(by_host.schema["_rules"].dataType)) for a in active]),
            lambda r: F.col("path").startswith(r["path"]))
        order = lambda a, b: (
            F.when(a["length"] != b["length"], b["length"] - a["length"])
            .when(a["depth"] != b["depth"], b["depth"] - a["depth"])
            .when(a["verdict"] < b["verdict"], -1).when(a["verdict"] > b["verdict"], 1).otherwise(0))
        best = F.try_element_at(F.array_sort(fitting, order), F.lit(1))
    return swept.filter("_url").withColumn("_best", best).select(
        "_page.*", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
