"""Spread of pay, links between questions, estimates for the population and blocks of a matrix."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.operators.lines import survey_lines
from tabulon.plans import matrices, pay_gaps, questions, weights
from tabulon.schema import MULTI_SELECT_COLUMNS
from tabulon.sources.tables import read_table


@pytest.fixture(scope="module")
def responses(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "responses")


def _blocks(cells):
    """Smallest row of the block of each row and column, by relabelling until nothing changes."""
    block = {("row", i): i for i, _ in cells} | {("col", j): math.inf for _, j in cells}
    moved = True
    while moved:
        moved = False
        for i, j in cells:
            least = min(block["row", i], block["col", j])
            moved |= block["row", i] != least or block["col", j] != least
            block["row", i] = block["col", j] = least
    return {(axis, idx, b) for (axis, idx), b in block.items()}


def test_blocks_of_stored_matrix(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = [tuple(r) for r in matrices.matrix_blocks_job(spark, tables).collect()]
    cells = {(r.i, r.j) for r in read_table(spark, tables, "matrix_a").select("i", "j").collect()}
    assert len(got) == len(set(got)) and set(got) == _blocks(cells)


def test_blocks_of_long_chains_zeros_and_nothing(spark):
    # Two long chains whose numbers jump about, one cell apart from both, and a hub.
    chain = [(n * 37 % 101, n * 53 % 97) for n in range(60)] + [((n + 1) * 37 % 101, n * 53 % 97) for n in range(60)]
    other = [(-n, 1000 + n // 2) for n in range(1, 50)] + [(500, 5000 + n) for n in range(300)]
    cells = chain + other + [(7000, 7000), (7000, 7000)]
    m = spark.createDataFrame([(i, j, 0) for i, j in cells], "i bigint, j bigint, v bigint")
    assert {tuple(r) for r in matrices.matrix_blocks(m).collect()} == _blocks(set(cells))
    assert matrices.matrix_blocks(m.limit(0)).count() == 0


def test_pay_reports_without_any_pay(responses):
    unpaid = responses.withColumn("converted_salary", F.lit("NA"))
    assert [tuple(r) for r in pay_gaps.income_inequality(unpaid).collect()] == [(None, True, 0, None, None)]
    assert [tuple(r) for r in pay_gaps.adjusted_pay_gap(unpaid).collect()] == [(None, 0, None, None)]


def test_inequality_does_not_depend_on_the_unit_of_pay(responses):
    by_unit = []
    for zeros in ("", "000"):
        paid = responses.withColumn("converted_salary", F.concat("converted_salary", F.lit(zeros)))
        by_unit.append({(r.country, r.is_total): (r.gini, r.top_share) for r in pay_gaps.income_inequality(paid).collect()})
    assert by_unit[0].keys() == by_unit[1].keys()
    for key, (gini, top) in by_unit[0].items():
        if gini is not None:
            assert 0 <= gini < 1 and (gini, top) == pytest.approx(by_unit[1][key])


def test_associations_at_their_bounds(responses):
    twin = responses.withColumn("hobby", F.when(F.col("src_line") % 2 == 0, "yes").otherwise("no")).withColumn(
        "student", F.upper("hobby")).withColumn("age", F.lit("one answer")).withColumn("employment", F.lit("NA"))
    found = {(r.question_a, r.question_b): r for r in questions.question_associations(
        twin, ["hobby", "student", "age", "employment"]).collect()}
    assert len(found) == 6
    assert found["hobby", "student"].cramers_v == pytest.approx(1) and found["hobby", "student"].df == 1
    assert found["hobby", "age"].lines > 0 and found["hobby", "age"].chi2 is None
    assert tuple(found["age", "employment"])[2:] == (0, None, None, None)


def test_population_estimates_match_plain_sums(spark, data_dir, responses):
    population = read_table(spark, os.path.join(data_dir, "sf0.001"), "population_shares")
    # Every line gives this answer, so its share is 1 without a margin.
    responses = responses.withColumn("ide", F.lit("Vim"))
    got = {(r.question, r.choice): r for r in questions.population_estimates(responses, population).collect()}
    weighted = weights.survey_weights(responses, population).join(
        survey_lines(responses, MULTI_SELECT_COLUMNS), ["src_file", "src_line"]).collect()
    answering, choosing = defaultdict(list), set()
    for line in weighted:
        for question in MULTI_SELECT_COLUMNS:
            text = line[question]
            chosen = set() if text in (None, "NA", "0") else set(text.split(";")) - {""}
            if chosen:
                answering[question].append((line.weight, chosen))
                choosing |= {(question, choice) for choice in chosen}
    assert got.keys() == choosing
    for (question, choice), row in got.items():
        lines = [(w, choice in chosen) for w, chosen in answering[question]]
        total = sum(w for w, _ in lines)
        part = sum(w for w, x in lines if x) / total
        margin = 1.96 * math.sqrt(sum((w * (x - part)) ** 2 for w, x in lines)) / total
        count = sum(x for _, x in lines)
        assert row.lines == count
        assert (row.sample_share, row.share, row.margin) == pytest.approx((count / len(lines), part, margin), abs=1e-9)
    assert (got["ide", "Vim"].share, got["ide", "Vim"].margin) == (1.0, 0.0)
