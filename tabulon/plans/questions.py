"""What the answers say about each other and about the population."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import choice_list
from tabulon.operators.aggregate import share
from tabulon.operators.lines import survey_lines
from tabulon.plans.duckdb_sql import sql
from tabulon.plans.weights import survey_weights
from tabulon.schema import LINE_KEY, MULTI_SELECT_COLUMNS, SINGLE_CHOICE_COLUMNS
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table


def question_associations(responses: DataFrame, questions=SINGLE_CHOICE_COLUMNS) -> DataFrame:
    """Chi-squared and Cramer's V of every two single-choice questions.

    A line adds one to the count of each pair of its answers; tasks combine
    these counts before the shuffle, so only the tables of answers by answers
    travel.  Pairs of questions without two different answers each have NULLs.
    """
    answers = F.filter(
        F.array(*[F.struct(F.lit(n).alias("q"), F.col(c).alias("text")) for n, c in enumerate(questions)]),
        lambda a: a["text"].isNotNull() & (a["text"] != "NA"))
    given = survey_lines(responses, questions).select(answers.alias("answers"))
    firsts = given.select("answers", F.posexplode("answers").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("answers", F.col("place") + 2, F.size("answers"))).alias("b"))
    cells = cut_lineage(pairs.groupBy(
        F.col("a.q").alias("qa"), F.col("b.q").alias("qb"), F.col("a.text").alias("a"), F.col("b.text").alias("b")
    ).agg(F.count(F.lit(1)).alias("seen")))
    with_a = cells.groupBy("qa", "qb", "a").agg(F.sum("seen").alias("with_a"))
    with_b = cells.groupBy("qa", "qb", "b").agg(F.sum("seen").alias("with_b"))
    lines = with_a.groupBy("qa", "qb").agg(F.sum("with_a").alias("lines"), F.count(F.lit(1)).alias("r"))
    widths = with_b.groupBy("qa", "qb").agg(F.count(F.lit(1)).alias("c"))
    # One row for every two questions, so these tables are small whatever the survey's size.
    names = responses.sparkSession.createDataFrame(
        [(i, j, questions[i], questions[j]) for i, j in combinations(range(len(questions)), 2)],
        "qa int, qb int, question_a string, question_b string")
    sizes = names.join(lines, ["qa", "qb"], "left").join(widths, ["qa", "qb"], "left")
    expected = F.col("with_a").cast("double") * F.col("with_b") / F.col("lines")
    fits = cells.join(with_a, ["qa", "qb", "a"]).join(with_b, ["qa", "qb", "b"]).join(
        F.broadcast(lines.select("qa", "qb", "lines")), ["qa", "qb"]).withColumn("expected", expected)
    fits = fits.groupBy("qa", "qb").agg(
        F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")).alias("_off"),
        F.sum("expected").alias("_expected"), F.count(F.lit(1)).alias("_cells"))
    # Answers never given together miss all that was expected of them.
    unseen = F.when(F.col("_cells") < F.col("r") * F.col("c"), F.greatest(F.col("lines") - F.col("_expected"), F.lit(0.0)))
    varied = (F.col("r") > 1) & (F.col("c") > 1)
    measured = sizes.join(fits, ["qa", "qb"], "left").withColumn(
        "chi2", F.when(varied, F.col("_off") + F.coalesce(unseen, F.lit(0.0))))
    most = F.col("lines") * (F.least("r", "c") - 1)
    return measured.select(
        "question_a", "question_b", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "chi2",
        F.when(varied, (F.col("r") - 1) * (F.col("c") - 1)).alias("df"),
        F.when(varied, F.least(F.sqrt(share(F.col("chi2"), most)), F.lit(1.0))).alias("cramers_v"))


def population_estimates(responses: DataFrame, population: DataFrame, questions=MULTI_SELECT_COLUMNS) -> DataFrame:
    """Share of the population that gives each multi-select answer, with its 95 % margin.

    Every line counts with its survey weight.  The sums of weights and of their
    squares give share and margin, so the lines are read once for all answers.
    """
    weighted = survey_lines(responses, questions).join(survey_weights(responses, population), LINE_KEY)
    answers = weighted.select("weight", F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), choice_list(q).alias("choices")) for q in questions])).alias("a"))
    # The NULL choice stands for all lines that answer the question.
    counted = answers.filter(F.size("a.choices") > 0).select(
        "weight", "a.question", F.explode(F.concat("a.choices", F.array(F.lit(None).cast("string")))).alias("choice"))
    sums = cut_lineage(counted.groupBy("question", "choice").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("weight").alias("w"), F.sum(F.col("weight") ** 2).alias("w2")))
    whole = sums.filter("choice is null").select(
        "question", F.col("lines").alias("all_lines"), F.col("w").alias("all_w"), F.col("w2").alias("all_w2"))
    # One row for each question.
    both = sums.filter("choice is not null").join(F.broadcast(whole), "question")
    everyone = F.col("lines") == F.col("all_lines")
    part = F.when(everyone, F.lit(1.0)).otherwise(F.col("w") / F.col("all_w"))
    others = F.when(everyone, F.lit(0.0)).otherwise(F.greatest(F.col("all_w2") - F.col("w2"), F.lit(0.0)))
    spread = F.col("w2") * (1 - F.col("share")) ** 2 + others * F.col("share") ** 2
    return both.withColumn("share", part).select(
        "question", "choice", "lines", share(F.col("lines"), F.col("all_lines")).alias("sample_share"), "share",
        (1.96 * F.sqrt(spread) / F.col("all_w")).alias("margin"))


def question_associations_job(spark: SparkSession, tables: str) -> DataFrame:
    return question_associations(read_table(spark, tables, "responses"))


def population_estimates_job(spark: SparkSession, tables: str) -> DataFrame:
    return population_estimates(read_table(spark, tables, "responses"), read_table(spark, tables, "population_shares"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

QUESTION_ASSOCIATIONS_SQL = sql(f"""
WITH q AS (SELECT unnest({SINGLE_CHOICE_COLUMNS}) AS question, unnest(range({len(SINGLE_CHOICE_COLUMNS)})) AS n),
l AS (SELECT DISTINCT src_file, src_line, {", ".join(SINGLE_CHOICE_COLUMNS)} FROM responses WHERE __H_CS__),
u AS (
  SELECT src_file, src_line, n, answer
  FROM (UNPIVOT l ON {", ".join(SINGLE_CHOICE_COLUMNS)} INTO NAME question VALUE answer) JOIN q USING (question)
  WHERE answer <> 'NA'
),
o AS (
  SELECT a.n AS qa, b.n AS qb, a.answer AS a, b.answer AS b, count(*) AS seen
  FROM u a JOIN u b ON a.src_file = b.src_file AND a.src_line = b.src_line AND a.n < b.n GROUP BY ALL
),
ra AS (SELECT qa, qb, a, sum(seen) AS na FROM o GROUP BY ALL),
rb AS (SELECT qa, qb, b, sum(seen) AS nb FROM o GROUP BY ALL),
t AS (SELECT qa, qb, sum(seen) AS lines, count(DISTINCT a) AS r, count(DISTINCT b) AS c FROM o GROUP BY ALL),
x AS (
  SELECT qa, qb, sum((coalesce(seen, 0) - na * nb / lines) ** 2 / (na * nb / lines)) AS chi2
  FROM ra JOIN rb USING (qa, qb) JOIN t USING (qa, qb) LEFT JOIN o USING (qa, qb, a, b) GROUP BY ALL
)
SELECT f.question AS question_a, s.question AS question_b, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CASE WHEN least(r, c) > 1 THEN chi2 END AS chi2,
       CASE WHEN least(r, c) > 1 THEN (r - 1) * (c - 1) END AS df,
       CASE WHEN least(r, c) > 1 THEN sqrt(chi2 / (lines * (least(r, c) - 1))) END AS cramers_v
FROM q f JOIN q s ON f.n < s.n LEFT JOIN t ON t.qa = f.n AND t.qb = s.n LEFT JOIN x ON x.qa = f.n AND x.qb = s.n
""")
