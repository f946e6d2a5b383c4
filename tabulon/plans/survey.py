"""Core survey reports: usable-salary counts, annual salary summaries, a
one-country extract of job roles, the most common roles in a country, and how
lines spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import annual_salary, is_answered
from tabulon.operators.aggregate import count_by, stats_by, top_k, with_total_row
from tabulon.operators.lines import distinct_lines, drop_header_lines, survey_lines
from tabulon.operators.partitions import partition_census, repartition_by, repartition_even, timed_count
from tabulon.plans.duckdb_sql import round2, sql
from tabulon.plans.tokens import choice_counts
from tabulon.schema import HEADER_COUNTRY_DEV_TYPE, HEADER_COUNTRY_SALARY_TYPE, LINE_KEY
from tabulon.session import cut_lineage, run_dir
from tabulon.sources.sinks import write_csv_report
from tabulon.sources.tables import read_table


def usable_salary_lines(
    responses: DataFrame, columns=("country", "salary", "salary_type"), drop_na_country: bool = False
) -> DataFrame:
    """Distinct non-header lines whose salary is an answer (NULL included;
    only the exact texts 'NA' and '0' are non-answers), on request without
    those of country 'NA'."""
    where = is_answered("salary")
    if drop_na_country:
        where = where & (F.col("country").isNull() | (F.col("country") != "NA"))
    return survey_lines(responses, columns, header=HEADER_COUNTRY_SALARY_TYPE, where=where)


def response_counts(responses: DataFrame) -> DataFrame:
    """Usable salary answers in total and per exact country text.

    Columns label, cnt, is_total; the total comes first, then countries in
    code-point order with NULL last.  Country 'NA' is an ordinary group.
    """
    lines = usable_salary_lines(responses, ["country"])
    return with_total_row(count_by(lines, "country"), "country")


def annual_salaries(responses: DataFrame) -> DataFrame:
    """Per usable line: the salary parsed as a 32-bit float and annualised by
    its pay period (x12 'Monthly', x52 'Weekly', else x1)."""
    lines = usable_salary_lines(responses, ["country", "salary", "salary_type"])
    return lines.select(
        "src_file", "src_line", "country", "salary", "salary_type", annual_salary().alias("annual")
    )


def salary_stats(responses: DataFrame) -> DataFrame:
    """Per country (exact text, NULL a group, 'NA' dropped): usable lines and
    min / max / mean of the annual salary.  Means mix the respondents'
    currencies; see ``currency_mix_by_country``."""
    lines = usable_salary_lines(responses, drop_na_country=True)
    annual = lines.select("country", annual_salary().alias("annual"))
    return stats_by(annual, "country").orderBy(F.asc_nulls_last("country"))


def save_by_country(responses: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Saves the usable salary answers as a table kept together by country, and returns it.

    Spark finds all lines of a country in one of ``buckets`` buckets, so grouping by
    country and joining with tables of the same layout move no rows.  ``table`` is a
    name in the session's catalog that is still free.
    """
    lines = usable_salary_lines(responses)
    lines.repartition(buckets, "country").write.bucketBy(buckets, "country").saveAsTable(table)
    return responses.sparkSession.table(table)


def country_extract(responses: DataFrame, country: str = "China") -> DataFrame:
    """One row per distinct line of ``country`` (exact match) whose job-role
    answer is given: country, jobtype.  Equal rows stay separate; unordered."""
    where = (F.col("country") == country) & is_answered("dev_type")
    lines = survey_lines(responses, ["country", "dev_type"], header=HEADER_COUNTRY_DEV_TYPE, where=where)
    return lines.select("country", F.col("dev_type").alias("jobtype"))


def top_choices_in_country(responses: DataFrame, country: str = "China", k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned job roles among one country's lines
    (ties by token), token and cnt."""
    where = (F.col("country") == country) & F.col("dev_type").isNotNull() & is_answered("dev_type")
    lines = survey_lines(responses, ["dev_type"], header=HEADER_COUNTRY_DEV_TYPE, where=where)
    return top_k(choice_counts(lines, "dev_type"), k, [F.desc("cnt"), F.asc("token")])


def partition_report(
    responses: DataFrame, n: int = 2, timings: dict | None = None, key: str = "country"
) -> DataFrame:
    """Usable lines per partition under two layouts of ``n`` partitions:
    'standard' (round robin) and 'partition' (all lines with the same ``key``
    value, by default the country, together).

    When ``timings`` is a dict, the total count on each layout is timed and
    the milliseconds stored under the strategy name.  The lines are read and
    saved once, and both layouts start from that copy.
    """
    lines = cut_lineage(usable_salary_lines(responses, [key]).select(key))
    layouts = {"standard": repartition_even(lines, n), "partition": repartition_by(lines, key, n)}
    parts = []
    for name, df in layouts.items():
        if timings is not None:
            timings[name] = timed_count(df)[1]
        parts.append(partition_census(df, n).select(F.lit(name).alias("strategy"), "*"))
    return parts[0].unionByName(parts[1])


def response_counts_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "response_counts")
    report = cut_lineage(response_counts(read_table(spark, tables, "responses")))
    write_csv_report(report, f"{out_dir}/response_counts", single_file=True)
    return report


def salary_stats_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "salary_stats")
    report = cut_lineage(salary_stats(read_table(spark, tables, "responses")))
    write_csv_report(report, f"{out_dir}/salary_stats", single_file=True)
    return report


def annual_salaries_job(spark: SparkSession, tables: str) -> DataFrame:
    return annual_salaries(read_table(spark, tables, "responses"))


def country_extract_job(
    spark: SparkSession, tables: str, country: str = "China", out_dir: str | None = None
) -> DataFrame:
    """Writes the extract as country,jobtype CSV with header (in parallel).
    The extract is saved once and both written and returned from that copy
    (CSV cannot tell an empty text from NULL on the way back)."""
    out_dir = out_dir or run_dir(spark, "country_extract")
    extract = cut_lineage(country_extract(read_table(spark, tables, "responses"), country))
    write_csv_report(extract, f"{out_dir}/country_extract")
    return extract


def top_choices_in_country_job(
    spark: SparkSession, tables: str, country: str = "China", k: int = 10
) -> DataFrame:
    return top_choices_in_country(read_table(spark, tables, "responses"), country, k)


def partition_report_job(
    spark: SparkSession, tables: str, n: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Writes the census as CSV and the timing of each layout as a separate
    small CSV (strategy, elapsed_ms)."""
    out_dir = out_dir or run_dir(spark, "partition_report")
    timings: dict = {}
    report = cut_lineage(partition_report(read_table(spark, tables, "responses"), n, timings))
    write_csv_report(report, f"{out_dir}/partition_report", single_file=True)
    timing_rows = report.select("strategy").distinct().select(
        "strategy",
        F.when(F.col("strategy") == "standard", F.lit(timings.get("standard")))
        .otherwise(F.lit(timings.get("partition")))
        .alias("elapsed_ms"),
    )
    write_csv_report(timing_rows, f"{out_dir}/partition_timings", single_file=True)
    return report


def partition_census_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per partition of the survey table as read, empty partitions included."""
    return partition_census(read_table(spark, tables, "responses"))


def survey_reports_job(spark: SparkSession, tables: str, country: str = "China", out_dir: str | None = None) -> DataFrame:
    """Reads the landed survey once and writes the count, salary and
    country-extract reports.

    The distinct usable lines are materialised once (narrow: four columns)
    and all three reports are computed from that copy.  Returns one row per
    report: report, path and rows, counted while they are written.
    """
    out_dir = out_dir or run_dir(spark, "survey_reports")
    responses = read_table(spark, tables, "responses")
    cols = ["country", "dev_type", "salary", "salary_type"]
    base = distinct_lines(responses.select(*cols, *LINE_KEY)).persist()
    usable = drop_header_lines(base, HEADER_COUNTRY_SALARY_TYPE).filter(is_answered("salary"))
    counts = with_total_row(count_by(usable, "country"), "country")
    stats = stats_by(
        usable.filter(F.col("country").isNull() | (F.col("country") != "NA")).select(
            "country", annual_salary().alias("annual")
        ),
        "country",
    ).orderBy(F.asc_nulls_last("country"))
    extract = (
        drop_header_lines(base, HEADER_COUNTRY_DEV_TYPE)
        .filter((F.col("country") == country) & is_answered("dev_type"))
        .select("country", F.col("dev_type").alias("jobtype"))
    )
    reports = {"response_counts": (counts, True), "salary_stats": (stats, True), "country_extract": (extract, False)}
    written = []
    for name, (df, single) in reports.items():
        rows = Observation()
        write_csv_report(df.observe(rows, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}", single_file=single)
        written.append((name, f"{out_dir}/{name}", rows.get["rows"]))
    base.unpersist()
    return spark.createDataFrame(written, "report string, path string, rows bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)

RESPONSE_COUNTS_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country FROM responses WHERE __H_CST__ AND __USABLE__
)
SELECT 'Total' AS label, count(*) AS cnt, true AS is_total FROM l
UNION ALL
SELECT country AS label, count(*) AS cnt, false AS is_total FROM l GROUP BY country
""")

ANNUAL_SALARIES_SQL = sql("""
SELECT DISTINCT src_file, src_line, country, salary, salary_type, __ANNUAL__ AS annual
FROM responses WHERE __H_CST__ AND __USABLE__
""")

SALARY_STATS_SQL = sql("""
WITH l AS (
  SELECT DISTINCT src_file, src_line, country, salary, salary_type FROM responses
  WHERE __H_CST__ AND __USABLE__ AND __NOT_NA_COUNTRY__
), a AS (SELECT country, __ANNUAL__ AS annual FROM l)
SELECT country, count(*) AS num, CAST(min(annual) AS DOUBLE) AS min, CAST(max(annual) AS DOUBLE) AS max,
       """ + round2("avg(CAST(annual AS DOUBLE))") + """ AS avg
FROM a GROUP BY country
""")

COUNTRY_EXTRACT_SQL = sql("""
SELECT country, dev_type AS jobtype FROM (
  SELECT DISTINCT src_file, src_line, country, dev_type FROM responses
  WHERE __H_CD__ AND country = 'China' AND (dev_type IS NULL OR dev_type NOT IN ('NA', '0'))
)
""")
