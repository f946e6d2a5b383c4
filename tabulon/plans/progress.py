"""The survey while answers still come in: what each landed file adds is saved
as a small summary, and any day's totals are counted from summaries alone.

Summaries hold exact line counts and mergeable sketches: HyperLogLog for the
number of different people, frequent items for the most common words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.text import clean_tokens
from tabulon.operators.lines import survey_lines
from tabulon.session import run_dir
from tabulon.sources.tables import read_table
from tabulon.sources.versions import exists

SKETCH_SIZE = 14  # HyperLogLog with 2^14 registers: a standard error under 1 %
TRACKED = 20_000  # words that a summary of frequent words keeps at most

FILE_SUMMARY = "src_file string, day date, lines bigint, people binary"
WORD_SUMMARY = ("landing string, words bigint, "
                "sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>")


def _saved(spark: SparkSession, folder: str, schema: str, *key: str) -> DataFrame:
    """The summaries in ``folder``, one for each ``key`` even if two runs added the same."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).dropDuplicates([*key])


def add_landed_files(spark: SparkSession, store: str, responses: DataFrame) -> None:
    """Saves a summary of each file of ``responses`` that has none in ``store`` yet.

    All lines of a file land together, so a file that comes again adds nothing.
    """
    known = _saved(spark, f"{store}/files", FILE_SUMMARY, "src_file", "day").select("src_file")
    lines = survey_lines(responses.join(known, "src_file", "left_anti"), ["respondent", "received_at"])
    lines.groupBy("src_file", F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("respondent", SKETCH_SIZE).alias("people"),
    ).write.mode("append").parquet(f"{store}/files")


def survey_progress(spark: SparkSession, store: str) -> DataFrame:
    """Lines and people of every day, and people so far, from the saved summaries.

    ``lines`` is exact; the numbers of different people are estimates with a
    standard error under 1 %.  Lines without a respondent count as lines only.
    """
    days = _saved(spark, f"{store}/files", FILE_SUMMARY, "src_file", "day").groupBy("day").agg(
        F.sum("lines").alias("lines"), F.hll_union_agg("people").alias("people"))
    so_far = F.hll_union_agg("people").over(Window.orderBy("day"))  # a row for each day
    return days.select("day", "lines", F.hll_sketch_estimate("people").alias("respondents"),
                       F.hll_sketch_estimate(so_far).alias("respondents_so_far"))


def survey_progress_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Adds the landed files to the summaries in ``out_dir`` and returns the progress by day."""
    store = out_dir or run_dir(spark, "survey_progress")
    add_landed_files(spark, store, read_table(spark, tables, "responses"))
    return survey_progress(spark, store)


# ---------------------------------------------------------------- frequent words


def add_frequent_words(spark: SparkSession, store: str, tokens: DataFrame, tracked: int = TRACKED) -> None:
    """Saves a sketch of the frequent words of each landing that has none in ``store`` yet.

    ``tokens`` has landing and token.  All words of a landing come together.
    """
    known = _saved(spark, f"{store}/words", WORD_SUMMARY, "landing").select("landing")
    tokens.join(known, "landing", "left_anti").groupBy("landing").agg(
        F.count(F.lit(1)).alias("words"), F.expr(f"approx_top_k_accumulate(token, {int(tracked)})").alias("sketch"),
    ).write.mode("append").parquet(f"{store}/words")


def _estimates(sketch: Column | str, k: int) -> Column:
    return F.explode(F.call_function("approx_top_k_estimate", sketch, F.lit(k)))


def frequent_words(spark: SparkSession, store: str, share: float = 0.001, tracked: int = TRACKED) -> DataFrame:
    """Words that make up at least ``share`` of all saved landings: token and est_cnt.

    No old line is read.  A sketch's counts are off by at most 3.5 / ``tracked``
    of all words, and exact while a landing has no more than about ``tracked``
    different ones; words are returned from that much below the threshold on, so
    none above it is missed.
    """
    merged = _saved(spark, f"{store}/words", WORD_SUMMARY, "landing").agg(
        F.sum("words").alias("all"), F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    least = F.col("all") * (share - 3.5 / tracked)
    return merged.filter("all > 0").select("all", _estimates("sketch", min(tracked, int(1 / share) * 2)).alias("w")).filter(
        F.col("w.count") >= least).select(F.col("w.item").alias("token"), F.col("w.count").alias("est_cnt"))


def role_progress(spark: SparkSession, store: str, k: int = 5, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most common job roles of all answers up to each day: day, rank, token, est_cnt."""
    sketches = _saved(spark, f"{store}/words", WORD_SUMMARY, "landing").join(
        _saved(spark, f"{store}/files", FILE_SUMMARY, "src_file", "day").groupBy(
            F.col("src_file").alias("landing")).agg(F.min("day").alias("day")), "landing")
    days = sketches.groupBy("day").agg(F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch"))
    so_far = F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").over(Window.orderBy("day"))
    # Twice as many are asked for, so that equal counts can go by name.
    found = days.withColumn("sketch", so_far).select("day", _estimates("sketch", 2 * k).alias("w"))
    best = Window.partitionBy("day").orderBy(F.desc("w.count"), "w.item")
    return found.select("day", F.row_number().over(best).alias("rank"), F.col("w.item").alias("token"),
                        F.col("w.count").alias("est_cnt")).filter(F.col("rank") <= k)


def role_progress_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Adds the landed files' job roles to the summaries in ``out_dir`` and returns the leading ones by day."""
    store = out_dir or run_dir(spark, "role_progress")
    responses = read_table(spark, tables, "responses")
    add_landed_files(spark, store, responses)
    answers = survey_lines(responses, ["dev_type"], where=F.col("dev_type").isNotNull() & ~F.col("dev_type").isin("NA", "0"))
    add_frequent_words(spark, store, answers.select(F.col("src_file").alias("landing"), F.explode(clean_tokens("dev_type")).alias("token")))
    return role_progress(spark, store)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Exact numbers of people, for comparison with the estimates.
SURVEY_PROGRESS_SQL = """
WITH l AS (
  SELECT DISTINCT src_file, src_line, respondent, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM responses WHERE (country, salary) IS DISTINCT FROM ('Country', 'Salary')
), firsts AS (SELECT respondent, min(day) AS day FROM l WHERE respondent IS NOT NULL GROUP BY respondent)
SELECT day, count(*) AS lines, count(DISTINCT respondent) AS respondents,
       (SELECT count(*) FROM firsts WHERE firsts.day <= l.day) AS respondents_so_far
FROM l GROUP BY day
"""
