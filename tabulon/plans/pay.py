"""Pay made comparable: in US dollars, against the usual pay of a country, and
salaries far outside their country's range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.survey import annual_salary, choice_list, is_answered, usd_amount
from tabulon.operators.lines import survey_lines
from tabulon.operators.ranks import values_at_ranks
from tabulon.plans.analytics import not_na_country
from tabulon.plans.duckdb_sql import choices, sql
from tabulon.schema import HEADER_COUNTRY_SALARY_TYPE
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table


def _utc_day(moment: str):
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def rates_by_day(days: DataFrame, rates: DataFrame) -> DataFrame:
    """The newest rate of each (currency, day) of ``days`` that is not after the day.

    A currency's group holds a row for each of its days, however many answers
    came in on them.
    """
    known = rates.groupBy("currency", F.col("as_of").alias("day")).agg(F.first("usd_per_unit").alias("usd_per_unit"))
    both = days.distinct().join(known, ["currency", "day"], "full")
    rate = F.when(F.col("usd_per_unit").isNotNull(), F.struct(F.col("day").alias("rate_date"), "usd_per_unit"))
    newest = F.last(rate, ignorenulls=True).over(Window.partitionBy("currency").orderBy("day"))
    return both.select("currency", "day", newest.alias("_rate")).select("currency", "day", "_rate.*")


def annual_salaries_usd(responses: DataFrame, rates: DataFrame) -> DataFrame:
    """Every usable salary per year in US dollars, at the rate of the day it was received.

    Lines without a rate stay, with NULL for it and for the amount.
    """
    lines = survey_lines(responses, ["country", "currency_symbol", "salary", "salary_type", "received_at"],
                         header=HEADER_COUNTRY_SALARY_TYPE, where=is_answered("salary"))
    lines = lines.withColumn("day", _utc_day("received_at"))
    days = responses.select(F.col("currency_symbol").alias("currency"), _utc_day("received_at").alias("day"))
    daily = rates_by_day(days.filter("currency is not null"), rates).withColumnRenamed("day", "_day")
    priced = lines.join(daily, (F.col("currency_symbol") == F.col("currency")) & (F.col("day") == F.col("_day")), "left")
    return priced.withColumn("annual", annual_salary()).select(
        "src_file", "src_line", "country", "currency_symbol", "annual", "rate_date",
        (F.col("annual").cast("double") * F.col("usd_per_unit")).alias("annual_usd"))


def role_pay_premium(responses: DataFrame) -> DataFrame:
    """Median pay of each job role relative to the usual (median) pay of the country.

    Leaves the views ``usual_pay`` (country, usual) and ``pay_ratios``
    (src_file, src_line, country, roles, ratio) in the session for further SQL.
    """
    spark = responses.sparkSession
    paid = survey_lines(responses, ["country", "dev_type", "converted_salary"], where=not_na_country() & usd_amount().isNotNull())
    paid = cut_lineage(paid.select("src_file", "src_line", "country", choice_list("dev_type").alias("roles"), usd_amount().alias("usd")))
    usual = values_at_ranks(paid, "country", "usd", {"usual": lambda n: F.ceil(n / 2)})
    usual.select("country", F.col("usd").alias("usual")).createOrReplaceTempView("usual_pay")
    spark.sql(
        "SELECT src_file, src_line, p.country, roles, CAST(usd AS DOUBLE) / usual AS ratio "
        "FROM {paid} p JOIN usual_pay u ON p.country <=> u.country WHERE usual <> 0", paid=paid,
    ).createOrReplaceTempView("pay_ratios")
    ratios = spark.sql("SELECT explode(roles) AS role, ratio FROM pay_ratios")
    return values_at_ranks(ratios, "role", "ratio", {"premium": lambda n: F.ceil(n / 2)}).select(
        "role", F.col("n").alias("lines"), F.col("ratio").alias("premium"))


def salary_outliers(responses: DataFrame, reach: float = 1.5) -> DataFrame:
    """Yearly salaries more than ``reach`` interquartile ranges outside their country's quartiles."""
    lines = survey_lines(responses, ["country", "salary", "salary_type"], where=is_answered("salary") & not_na_country())
    lines = cut_lineage(lines.withColumn("annual", annual_salary()).filter("annual is not null"))
    quartiles = values_at_ranks(lines.select("country", "annual"), "country", "annual",
                                {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)})
    q1, q3 = (F.max(F.when(F.col("label") == q, F.col("annual").cast("double"))) for q in ("q1", "q3"))
    bounds = quartiles.groupBy(F.col("country").alias("_country")).agg(
        (q1 - reach * (q3 - q1)).alias("low"), (q3 + reach * (q3 - q1)).alias("high"))
    annual = F.col("annual").cast("double")
    # NaN bounds (quartiles beyond the 32-bit range) have nothing outside them.
    outside = (~F.isnan("low") & (annual < F.col("low"))) | (~F.isnan("high") & (annual > F.col("high")))
    return lines.join(bounds, F.col("country").eqNullSafe(F.col("_country"))).filter(outside).select(
        "src_file", "src_line", "country", "salary", "salary_type", "annual", "low", "high")


def annual_salaries_usd_job(spark: SparkSession, tables: str) -> DataFrame:
    return annual_salaries_usd(read_table(spark, tables, "responses"), read_table(spark, tables, "exchange_rates"))


def role_pay_premium_job(spark: SparkSession, tables: str) -> DataFrame:
    return role_pay_premium(read_table(spark, tables, "responses"))


def salary_outliers_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_outliers(read_table(spark, tables, "responses"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ANNUAL_SALARIES_USD_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country, currency_symbol, __ANNUAL__ AS annual,
         CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM responses WHERE __H_CST__ AND __USABLE__
), x AS (SELECT DISTINCT currency, as_of, usd_per_unit FROM exchange_rates)
SELECT src_file, src_line, country, currency_symbol, annual, as_of AS rate_date, CAST(annual AS DOUBLE) * usd_per_unit AS annual_usd
FROM l ASOF LEFT JOIN x ON l.currency_symbol = x.currency AND l.day >= x.as_of
""")

ROLE_PAY_PREMIUM_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country, dev_type, __USD__ AS usd FROM responses WHERE __H_CS__ AND __NOT_NA_COUNTRY__
), o AS (
  SELECT country, usd, row_number() OVER (PARTITION BY country ORDER BY usd) AS k, count(*) OVER (PARTITION BY country) AS n
  FROM l WHERE usd IS NOT NULL
), u AS (SELECT country, usd AS usual FROM o WHERE k = (n + 1) // 2 AND usd <> 0),
r AS (
  SELECT unnest(""" + choices("dev_type") + """) AS role, CAST(usd AS DOUBLE) / usual AS ratio
  FROM l JOIN u ON l.country IS NOT DISTINCT FROM u.country WHERE usd IS NOT NULL
), p AS (SELECT role, ratio, row_number() OVER (PARTITION BY role ORDER BY ratio) AS k, count(*) OVER (PARTITION BY role) AS lines FROM r)
SELECT role, lines, ratio AS premium FROM p WHERE k = (lines + 1) // 2
""")

SALARY_OUTLIERS_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country, salary, salary_type, __ANNUAL__ AS annual FROM responses
  WHERE __H_CS__ AND __USABLE__ AND __NOT_NA_COUNTRY__
), o AS (
  SELECT country, CAST(annual AS DOUBLE) AS a, row_number() OVER (PARTITION BY country ORDER BY annual) AS k,
         count(*) OVER (PARTITION BY country) AS n
  FROM l WHERE annual IS NOT NULL
), q AS (
  SELECT country, max(CASE WHEN k = (n + 3) // 4 THEN a END) AS q1, max(CASE WHEN k = (3 * n + 3) // 4 THEN a END) AS q3
  FROM o GROUP BY country
), b AS (SELECT country, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT l.*, low, high FROM l JOIN b ON l.country IS NOT DISTINCT FROM b.country WHERE annual < low OR annual > high
""")
