"""The survey prepared for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans.duckdb_sql import sql
from tabulon.plans.landing import MERGE_RESPONSES_SQL, merge_responses
from tabulon.session import cut_lineage, run_dir
from tabulon.sources.tables import read_table

PERSONAL = ["country", "gender", "age", "formal_education"]  # hidden from the last one on
PUBLISHED = ["dev_type", "salary", "salary_type"]


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, where NULL equals NULL; the right side's keys are dropped."""
    renamed = right.withColumnsRenamed({c: f"_{c}" for c in keys})
    on = F.lit(True)
    for c in keys:
        on = on & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(renamed, on, "left").drop(*[f"_{c}" for c in keys])


def rounds_of_release(people: DataFrame, k: int) -> DataFrame:
    """For each combination of personal answers, how many of them must be hidden
    until at least ``k`` people look the same; NULL where even hiding all is not enough.

    The rounds work on counts: a group that is too small passes its number on to
    the group with one answer less.
    """
    combinations = cut_lineage(people.groupBy(*PERSONAL).agg(F.count(F.lit(1)).alias("left")))
    hidden, waiting = F.lit(None).cast("int"), combinations
    groups = combinations.select(*PERSONAL, F.col("left").alias("n0"))
    for n in range(1, len(PERSONAL) + 1):
        shown = PERSONAL[:len(PERSONAL) - n]
        waiting = waiting.filter(F.col("left") < k).groupBy(*shown).agg(F.sum("left").alias("left"))
        if shown:
            groups = _same(groups, waiting.withColumnRenamed("left", f"n{n}"), shown)
        else:
            groups = groups.withColumn(f"n{n}", F.lit(waiting.first()["left"]).cast("bigint"))
    for n in reversed(range(len(PERSONAL) + 1)):
        hidden = F.when(F.col(f"n{n}") >= k, F.lit(n)).otherwise(hidden)
    return groups.select(*PERSONAL, hidden.alias("hidden"))


def public_release(responses: DataFrame, k: int = 10) -> DataFrame:
    """One row for each respondent, with ``hidden`` NULL for those who must be withheld.

    Every combination of ``hidden`` and the personal answers still shown is
    shared by at least ``k`` people.  No respondent number, file or line is kept.
    """
    people = cut_lineage(merge_responses(responses).select(*PERSONAL, *PUBLISHED))
    released = _same(people, rounds_of_release(people, k), PERSONAL)
    shown = [F.when(F.col("hidden") < len(PERSONAL) - n, F.col(c)).alias(c) for n, c in enumerate(PERSONAL)]
    return released.select("hidden", *shown, *PUBLISHED)


def public_release_job(spark: SparkSession, tables: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Writes the released rows to ``out_dir``/released and the number of respondents
    withheld to ``out_dir``/withheld; returns the released rows."""
    out_dir = out_dir or run_dir(spark, "public_release")
    people = cut_lineage(public_release(read_table(spark, tables, "responses"), k))
    people.filter("hidden is not null").write.mode("overwrite").parquet(f"{out_dir}/released")
    people.agg(F.count_if(F.col("hidden").isNull()).alias("respondents")).write.mode("overwrite").parquet(f"{out_dir}/withheld")
    return spark.read.parquet(f"{out_dir}/released")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUBLIC_RELEASE_SQL = sql("""
WITH m AS (""" + MERGE_RESPONSES_SQL + """),
r0 AS (SELECT *, count(*) OVER (PARTITION BY country, gender, age, formal_education) AS n FROM m),
r1 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY country, gender, age) AS n FROM r0 WHERE n < 10),
r2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY country, gender) AS n FROM r1 WHERE n < 10),
r3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY country) AS n FROM r2 WHERE n < 10),
r4 AS (SELECT * EXCLUDE (n), count(*) OVER () AS n FROM r3 WHERE n < 10)
SELECT 0 AS hidden, country, gender, age, formal_education, dev_type, salary, salary_type FROM r0 WHERE n >= 10
UNION ALL SELECT 1, country, gender, age, NULL, dev_type, salary, salary_type FROM r1 WHERE n >= 10
UNION ALL SELECT 2, country, gender, NULL, NULL, dev_type, salary, salary_type FROM r2 WHERE n >= 10
UNION ALL SELECT 3, country, NULL, NULL, NULL, dev_type, salary, salary_type FROM r3 WHERE n >= 10
UNION ALL SELECT 4, NULL, NULL, NULL, NULL, dev_type, salary, salary_type FROM r4 WHERE n >= 10
""")
