"""Pay taken from respondents alike, and the survey made fit for publication."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.operators.lines import survey_lines
from tabulon.plans import donors, landing, release
from tabulon.sources.tables import read_table


@pytest.fixture(scope="module")
def responses(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.001"), "responses")


def test_donors_are_alike_and_serve_equally(responses):
    # One country without any donor, and NULL countries that have some.
    survey = responses.withColumn("country", F.when(F.col("src_line") % 11 == 0, "Nowhere").when(
        F.col("src_line") % 7 != 0, F.col("country"))).withColumn(
        "converted_salary", F.when(F.col("src_line") % 11 != 0, F.col("converted_salary"))).persist()
    filled = donors.impute_pay(survey).collect()
    lines = {(r.src_file, r.src_line): r for r in survey_lines(survey, ["country", "years_coding_prof", "converted_salary"]).collect()}
    assert {(r.src_file, r.src_line) for r in filled} == lines.keys() and len(filled) == len(lines)
    stated = {key: int(r.converted_salary) for key, r in lines.items()
              if r.converted_salary and r.converted_salary.isascii() and r.converted_salary.isdigit() and len(r.converted_salary) < 19}
    possible = defaultdict(set)
    for key in stated:
        both = (lines[key].country, lines[key].years_coding_prof)
        for group in (both, both[:1], ()):
            possible[group].add(key)
    served = defaultdict(Counter)
    for r in filled:
        key, donor = (r.src_file, r.src_line), (r.donor_file, r.donor_line)
        assert r.imputed == (key not in stated)
        if r.imputed:
            assert r.usd == stated[donor]
            served[lines[key].country, lines[key].years_coding_prof][donor] += 1
        else:
            assert (r.usd, *donor) == (stated[key], None, None)
    levels = set()
    for both, times in served.items():
        group = next(g for g in (both, both[:1], ()) if possible[g])
        levels.add(len(group))
        counts = [times[donor] for donor in possible[group]]
        assert times.keys() <= possible[group] and max(counts) - min(counts) <= 1
    assert levels >= {0, 2}
    assert sorted(map(repr, donors.impute_pay(survey.repartition(5)).collect())) == sorted(map(repr, filled))


def test_pay_stays_open_without_a_donor(responses):
    unpaid = donors.impute_pay(responses.withColumn("converted_salary", F.lit("NA")))
    assert unpaid.filter("usd is not null or imputed or donor_file is not null").count() == 0 < unpaid.count()


@pytest.mark.parametrize("k", [2, 30, 10**6])
def test_nobody_stands_out(spark, data_dir, responses, scratch, k):
    released = release.public_release_job(spark, os.path.join(data_dir, "sf0.001"), scratch, k=k)
    alike = released.groupBy("hidden", *release.PERSONAL).count()
    assert alike.filter(F.col("count") < k).count() == 0
    withheld = spark.read.parquet(f"{scratch}/withheld").first().respondents
    assert withheld < k and withheld + released.count() == landing.merge_responses(responses).count()
