"""Weights that make the survey's answers match known shares of the population."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.lines import survey_lines
from tabulon.session import cut_lineage
from tabulon.sources.tables import read_table

QUESTIONS = ("age", "formal_education", "student")
MAX_CELLS = 1_000_000  # combinations of listed answers that are fitted in memory; more are fitted as a table
MAX_TABLE_STEPS = 1_000
MAX_STEPS = 100_000
TOLERANCE = 1e-11


def fit_weights(answers: list[np.ndarray], counts: np.ndarray, shares: list[np.ndarray]) -> np.ndarray:
    """Weight of each combination of answers, by iterative proportional fitting.

    ``answers`` holds, for each question, the combinations' answer numbers;
    ``shares`` the answers' wanted shares.  Raises an error where no positive
    weights give these shares.
    """
    weights = np.ones(len(counts))
    part = counts / counts.sum()
    for _ in range(MAX_STEPS):
        off = 0.0
        for answer, share in zip(answers, shares):
            factor = share / np.bincount(answer, weights * part, len(share))
            off = max(off, np.abs(factor - 1).max())
            weights = weights * factor[answer]
        if off <= TOLERANCE:
            return weights
    raise ValueError("no weights match the population shares")


def fit_weight_table(cells: DataFrame, listed: DataFrame, questions) -> DataFrame:
    """The same fit for any number of combinations: ``cells`` (the answers and
    ``count``) stays distributed, and each step saves it with its new weights."""
    total = cells.agg(F.sum("count")).first()[0]
    cells = cells.select(*questions, (F.col("count") / total).alias("part"), F.lit(1.0).alias("weight"))
    wanted = {}
    for question in questions:
        given = listed.filter(F.col("question") == question).select(F.col("answer").alias(question), "share").join(
            cells.select(question).distinct(), question)
        wanted[question] = cut_lineage(given.withColumn("share", F.col("share") / F.lit(given.agg(F.sum("share")).first()[0])))
    for _ in range(MAX_TABLE_STEPS):
        off = 0.0
        for question in questions:
            sums = cells.groupBy(question).agg(F.sum(F.col("weight") * F.col("part")).alias("now"))
            factors = cut_lineage(sums.join(wanted[question], question).select(question, (F.col("share") / F.col("now")).alias("factor")))
            off = max(off, factors.agg(F.max(F.abs(F.col("factor") - 1))).first()[0])
            cells = cut_lineage(cells.join(factors, question).select(*questions, "part", (F.col("weight") * F.col("factor")).alias("weight")))
        if off <= TOLERANCE:
            return cells.select(*questions, "weight")
    raise ValueError("no weights match the population shares")


def survey_weights(responses: DataFrame, population: DataFrame, questions=QUESTIONS) -> DataFrame:
    """src_file, src_line and weight of every line whose answers all have a population share.

    Lines are counted for each combination of answers, and the weights are
    fitted to these counts: in memory up to MAX_CELLS combinations, and as a
    distributed table beyond.
    """
    spark = responses.sparkSession
    listed = population.filter("share > 0 and share < double('infinity')").filter(F.col("question").isin(*questions))
    listed = listed.groupBy("question", "answer").agg(F.first("share").alias("share"))
    lines = survey_lines(responses, questions)
    for question in questions:
        answers = listed.filter(F.col("question") == question).select(F.col("answer").alias(question))
        lines = lines.join(answers, question, "left_semi")
    lines = cut_lineage(lines.select("src_file", "src_line", *questions))
    counts = cut_lineage(lines.groupBy(*questions).count())
    if counts.count() > MAX_CELLS:
        weights = fit_weight_table(counts, listed, questions)
        return lines.join(weights, list(questions)).select("src_file", "src_line", "weight")
    cells = counts.toPandas()
    if cells.empty:
        return lines.select("src_file", "src_line", F.lit(1.0).alias("weight"))
    given = {q: sorted(set(cells[q])) for q in questions}
    wanted = {(r.question, r.answer): r.share for r in listed.join(
        spark.createDataFrame([(q, a) for q in questions for a in given[q]], "question string, answer string"),
        ["question", "answer"]).collect()}
    shares = [np.array([wanted[q, a] for a in given[q]]) for q in questions]
    numbers = [cells[q].map({a: n for n, a in enumerate(given[q])}).to_numpy() for q in questions]
    cells["weight"] = fit_weights(numbers, cells["count"].to_numpy(float), [s / s.sum() for s in shares])
    weights = spark.createDataFrame(cells[[*questions, "weight"]])
    return lines.join(F.broadcast(weights), list(questions)).select("src_file", "src_line", "weight")


def survey_weights_job(spark: SparkSession, tables: str) -> DataFrame:
    return survey_weights(read_table(spark, tables, "responses"), read_table(spark, tables, "population_shares"))
