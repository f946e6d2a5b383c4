"""How unequally pay is spread: within countries, and between women and men."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import usd_amount
from tabulon.operators.aggregate import share
from tabulon.operators.lines import survey_lines
from tabulon.operators.ranks import ordered_positions
from tabulon.plans.duckdb_sql import sql
from tabulon.sources.tables import read_table

ALIKE = ["country", "years_coding_prof", "formal_education"]


def income_inequality(responses: DataFrame) -> DataFrame:
    """Gini coefficient of US-dollar pay and the best paid tenth's part of it,
    for each country and for all lines together (``is_total``).

    Equal amounts are counted first and then placed in order over ranges, so a
    country of any size spreads over several tasks.  Sums are exact decimals.
    Without pay there is still the row for all lines, with 0 of them.
    """
    paid = survey_lines(responses, ["country", "converted_salary"]).select("country", usd_amount().alias("usd"))
    amounts = paid.filter("usd is not null").groupingSets([["country", "usd"], ["usd"]], "country", "usd").agg(
        (F.grouping("country") == 1).alias("is_total"), F.count(F.lit(1)).alias("same"))
    amounts = amounts.filter("is_total or country is null or country <> 'NA'")
    placed = ordered_positions(amounts, [F.col("usd").asc()], ["is_total", "country"], "same")
    # An amount x held by the places b+1 to b+c of n adds x * c * (2b + c - n) to the sum over (2i - n - 1) * x.
    parts = placed.selectExpr(
        "is_total", "country", "same", "cast(usd as decimal(18,0)) as usd",
        "cast(2 * rows_before + same - group_rows as decimal(13,0)) as lead",
        "greatest(0, least(same, rows_before + same - group_rows + (group_rows + 9) div 10)) as in_top")
    none = responses.sparkSession.range(1).selectExpr(
        "true as is_total", "cast(null as string) as country", "0L as same", "cast(0 as decimal(18,0)) as usd",
        "cast(0 as decimal(13,0)) as lead", "0L as in_top")
    sums = parts.unionByName(none).groupBy("country", "is_total").agg(
        F.sum("same").alias("lines"),
        F.expr("sum(usd * cast(same as decimal(12,0)))").alias("_sum"),
        F.expr("sum(usd * (cast(same as decimal(12,0)) * lead))").alias("_spread"),
        F.expr("sum(usd * cast(in_top as decimal(12,0)))").alias("_top"))
    whole = F.col("_sum").cast("double")
    return sums.select("country", "is_total", "lines", share(F.col("_spread"), whole * F.col("lines")).alias("gini"),
                       share(F.col("_top"), whole).alias("top_share"))


def adjusted_pay_gap(responses: DataFrame) -> DataFrame:
    """How far women's mean pay lies below men's, plainly and against men alike
    in country, experience and education; country NULL is all countries.

    Lines are summed for each combination of the three answers, so everything
    after the first aggregate works on a table of combinations.
    """
    stated = F.col("gender").isin("Female", "Male")
    for question in ALIKE:
        stated = stated & F.col(question).isNotNull() & (F.col(question) != "NA")
    paid = survey_lines(responses, [*ALIKE, "gender", "converted_salary"], where=stated).withColumn("usd", usd_amount())
    usd, women = F.col("usd").cast("decimal(18,0)"), F.col("gender") == "Female"
    alike = paid.filter("usd is not null").groupBy(*ALIKE).agg(
        F.count_if(women).alias("women"), F.count_if(~women).alias("men"),
        F.coalesce(F.sum(F.when(women, usd)), F.lit(0)).alias("women_usd"),
        F.coalesce(F.sum(F.when(~women, usd)), F.lit(0)).alias("men_usd"))
    matched = (F.col("women") > 0) & (F.col("men") > 0)
    sums = ["women", "men", "women_usd", "men_usd", "matched", "matched_usd", "alike_usd"]
    parts = alike.withColumns({
        "matched": F.when(matched, F.col("women")).otherwise(0),
        "matched_usd": F.when(matched, F.col("women_usd")).otherwise(0),
        "alike_usd": F.when(matched, F.col("women") * share(F.col("men_usd"), F.col("men"))).otherwise(0.0)})
    parts = parts.select(F.explode(F.array("country", F.lit(None))).alias("country"), *sums)
    none = responses.sparkSession.range(1).select(F.lit(None).cast("string").alias("country"), *[F.lit(0).alias(c) for c in sums])
    total = parts.unionByName(none).groupBy("country").agg(*[F.sum(c).alias(c) for c in sums])
    women_mean, men_mean = share(F.col("women_usd"), F.col("women")), share(F.col("men_usd"), F.col("men"))
    return total.filter("matched > 0 or country is null").select(
        "country", "matched", (1 - share(women_mean, men_mean)).alias("raw_gap"),
        (1 - share(F.col("matched_usd"), F.col("alike_usd"))).alias("adjusted_gap"))


def income_inequality_job(spark: SparkSession, tables: str) -> DataFrame:
    return income_inequality(read_table(spark, tables, "responses"))


def adjusted_pay_gap_job(spark: SparkSession, tables: str) -> DataFrame:
    return adjusted_pay_gap(read_table(spark, tables, "responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCOME_INEQUALITY_SQL = sql("""
WITH l AS (SELECT DISTINCT src_file, src_line, country, __USD__ AS usd FROM responses WHERE __H_CS__),
g AS (
  SELECT country, false AS is_total, usd FROM l WHERE usd IS NOT NULL AND __NOT_NA_COUNTRY__
  UNION ALL SELECT NULL, true, usd FROM l WHERE usd IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country, is_total ORDER BY usd) AS i,
         count(*) OVER (PARTITION BY country, is_total) AS n
  FROM g
)
SELECT country, is_total, count(*) AS lines,
       CAST(sum((2 * i - n - 1) * CAST(usd AS HUGEINT)) AS DOUBLE) / nullif(any_value(n) * CAST(sum(usd) AS DOUBLE), 0) AS gini,
       CAST(coalesce(sum(usd) FILTER (i > n - ceil(n / 10)), 0) AS DOUBLE) / nullif(CAST(sum(usd) AS DOUBLE), 0) AS top_share
FROM r GROUP BY country, is_total
""")

ADJUSTED_PAY_GAP_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country, years_coding_prof AS y, formal_education AS e, gender, __USD__ AS usd
  FROM responses
  WHERE __H_CS__ AND gender IN ('Female', 'Male') AND country <> 'NA' AND years_coding_prof <> 'NA' AND formal_education <> 'NA'
),
p AS (SELECT * FROM l WHERE usd IS NOT NULL),
men AS (SELECT country, y, e, avg(usd) AS alike FROM p WHERE gender = 'Male' GROUP BY ALL),
w AS (SELECT p.*, men.alike FROM p LEFT JOIN men USING (country, y, e)),
s AS (
  SELECT country, count(*) FILTER (gender = 'Female' AND alike IS NOT NULL) AS matched,
         1 - avg(usd) FILTER (gender = 'Female') / nullif(avg(usd) FILTER (gender = 'Male'), 0) AS raw_gap,
         1 - avg(usd) FILTER (gender = 'Female' AND alike IS NOT NULL)
           / nullif(avg(alike) FILTER (gender = 'Female' AND alike IS NOT NULL), 0) AS adjusted_gap
  FROM w GROUP BY GROUPING SETS ((country), ())
)
SELECT * FROM s WHERE matched > 0 OR country IS NULL
""")
