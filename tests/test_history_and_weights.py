"""Respondent versions, the archive by country, survey weights and raw CSV records."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators.lines import survey_lines
from tabulon.plans import exported, history, landing, matrices, weights
from tabulon.sources.tables import read_table


@pytest.fixture(scope="module")
def responses(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "responses")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_is_the_same_however_files_land(spark, data_dir, responses, scratch):
    whole = history.respondent_history_job(spark, os.path.join(data_dir, "sf0.001"))
    late = F.pmod(F.xxhash64("src_file"), F.lit(2)) == 0
    target = os.path.join(scratch, "history")
    history.merge_history(spark, target, responses.filter(~late))
    merged = history.merge_history(spark, target, responses.filter(late))
    again = history.merge_history(spark, target, responses.filter(late))
    assert again.inputFiles() == merged.inputFiles()
    assert _rows(merged.select(*whole.columns)) == _rows(whole)
    # Brute force: the versions of each respondent in plain Python.
    kept = [r.asDict() for r in landing.load_responses(responses).collect()]
    expected, groups = [], {}
    for r in sorted(kept, key=lambda r: (r["received_at"], r["src_file"].encode(), r["src_line"])):
        groups.setdefault(r["respondent_id"], []).append(r)
    for who, lines in groups.items():
        for n, r in enumerate(lines):
            changed = [c for c in history.ANSWERS if n and r[c] != lines[n - 1][c]]
            until = lines[n + 1]["received_at"] if n + 1 < len(lines) else None
            expected.append((who, n + 1, r["received_at"], until, changed, r["src_file"], r["src_line"]))
    assert _rows(whole) == sorted(expected, key=repr)


def test_archive_reads_back_and_keeps_odd_countries_apart(spark, responses, scratch):
    odd = responses.withColumn("country", F.when(F.col("src_line") % 5 == 0, None).when(
        F.col("src_line") % 5 == 1, "").when(F.col("src_line") % 5 == 2, "NA").otherwise(F.col("country")))
    expected = survey_lines(odd, landing.LANDED)
    for _ in range(2):
        history.archive_by_country(odd, scratch, max_lines=20)
    assert _rows(history.read_archive(spark, scratch).select(*landing.LANDED)) == _rows(expected.select(*landing.LANDED))
    for country in (None, "", "NA"):
        one = history.read_country(spark, scratch, country)
        assert one.count() == expected.filter(F.col("country").eqNullSafe(F.lit(country))).count() > 20
        assert one.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 20


def test_weights_of_many_combinations_are_fitted_as_a_table(spark, data_dir, responses, monkeypatch):
    population = read_table(spark, os.path.join(data_dir, "sf0.001"), "population_shares")
    monkeypatch.setattr(weights, "TOLERANCE", 1e-4)
    in_memory = {(r.src_file, r.src_line): r.weight for r in weights.survey_weights(responses, population).collect()}
    monkeypatch.setattr(weights, "MAX_CELLS", 3)
    as_table = {(r.src_file, r.src_line): r.weight for r in weights.survey_weights(responses, population).collect()}
    assert as_table == pytest.approx(in_memory, rel=1e-9) and len(as_table) > 100


def test_weights_match_the_population(spark, data_dir, responses):
    population = read_table(spark, os.path.join(data_dir, "sf0.001"), "population_shares")
    weighted = weights.survey_weights(responses, population).join(survey_lines(responses, weights.QUESTIONS), ["src_file", "src_line"])
    rows, shares = weighted.toPandas(), population.dropDuplicates(["question", "answer"]).toPandas()
    assert len(rows) and abs(rows.weight.mean() - 1) < 1e-9
    for question in weights.QUESTIONS:
        wanted = shares[shares.question == question].set_index("answer").share
        got = rows.groupby(question).weight.sum() / rows.weight.sum()
        wanted = wanted[got.index] / wanted[got.index].sum()
        assert np.allclose(got, wanted, atol=1e-9, rtol=0)


def test_impossible_weights_fail():
    answers = [np.array([0, 1]), np.array([0, 1])]  # the two questions always agree
    with pytest.raises(ValueError):
        weights.fit_weights(answers, np.ones(2), [np.array([0.5, 0.5]), np.array([0.3, 0.7])])


def test_csv_records_with_quotes(spark, scratch):
    # Made-up records, some of them deliberately broken.
    records = ['a,"b, ""c""\nd",e', ',,x', '""', 'a,"b"c,d', 'a,"b', 'it"s,ok', '"' + "x" * 100_000 + '",y,z', "  "]
    lines = spark.createDataFrame(list(enumerate(records)), "line_id long, value string")
    got = exported.parse_survey_records(lines, {0: "country", 1: "dev_type", 2: "salary"})
    assert {r.line_id: tuple(r)[1:4] for r in got.filter("outcome = 'loaded'").collect()} == {
        0: ("a", 'b, "c"\nd', "e"), 1: (None, None, "x"), 2: (None, None, None), 5: ('it"s', "ok", None),
        6: ("x" * 100_000, "y", "z")}
    assert {r.line_id: r.record for r in got.filter("outcome = 'rejected'").collect()} == {3: records[3], 4: records[4]}


def test_saved_partial_products_add_up_to_the_product(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    matrices.partial_products_job(spark, tables, out_dir=f"{scratch}/first")
    sums = exported.sum_product_files(spark, f"{scratch}/first/pairs_text", f"{scratch}/second")
    assert _rows(sums.select("i", "j", "v")) == _rows(matrices.matrix_multiply_job(spark, tables).select("i", "j", "v"))
