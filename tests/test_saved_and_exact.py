"""Saved summaries, means that don't depend on the order of rows, SQL functions, and tables kept by country."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tabulon.functions import sql as sql_rules
from tabulon.functions.survey import annual_salary, parse_amount
from tabulon.functions.text import clean_tokens, split_choices, split_words
from tabulon.operators.aggregate import stats_by
from tabulon.operators.relational import sort_by_key
from tabulon.plans import history, progress
from tabulon.plans import survey as S
from tabulon.sources.tables import read_table
from tests.compare import duck
from tests.rows import header, landed


def test_progress_from_saved_summaries_alone(spark, scratch):
    days = [dt.datetime(2031, 3, d, 23, 30, tzinfo=dt.timezone.utc) for d in (4, 2, 3)]
    files = []
    for n, day in enumerate(days):
        rows = [dict(respondent=str(i), src_file=f"f{n}", src_line=i, received_at=day, dev_type="Analyst;Back-end" if i % 3 else "QA;")
                for i in range(n * 10, n * 10 + 25)]
        rows += [rows[0], header(src_file=f"f{n}", src_line=99, received_at=day),
                 dict(respondent=None, src_file=f"f{n}", src_line=100, received_at=day, dev_type="0")]
        files.append(landed(spark, rows))
    for table in (files[0], files[0].unionByName(files[2]), files[1]):
        progress.add_landed_files(spark, scratch, table)
    got = [tuple(r) for r in progress.survey_progress(spark, scratch).orderBy("day").collect()]
    assert got == [(dt.date(2031, 3, 2), 26, 25, 25), (dt.date(2031, 3, 3), 26, 25, 35), (dt.date(2031, 3, 4), 26, 25, 45)]


def test_progress_matches_exact_numbers(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = {r.day: r for r in progress.survey_progress_job(spark, tables).collect()}
    exact = duck(tables).sql(progress.SURVEY_PROGRESS_SQL).fetchall()
    assert len(got) == len(exact)
    for day, lines, people, so_far in exact:
        assert got[day].lines == lines
        assert abs(got[day].respondents - people) <= max(2, 0.05 * people)
        assert abs(got[day].respondents_so_far - so_far) <= max(2, 0.05 * so_far)


def test_frequent_words_of_merged_sketches(spark, scratch):
    pick, counts = random.Random(7), {}
    for landing in range(4):
        words = [f"w{int(pick.paretovariate(0.6)) % 5000}" for _ in range(20_000)]
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        table = spark.createDataFrame([(str(landing), w) for w in words], "landing string, token string")
        for _ in range(2):  # the same landing again changes nothing
            progress.add_frequent_words(spark, scratch, table, tracked=1000)
    total = sum(counts.values())
    got = {r.token: r.est_cnt for r in progress.frequent_words(spark, scratch, share=0.01, tracked=1000).collect()}
    assert {w for w, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(abs(n - counts[w]) <= 0.0035 * total for w, n in got.items())


def test_leading_roles_by_day(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = progress.role_progress_job(spark, tables).collect()
    last = max(r.day for r in got)
    where = F.col("dev_type").isNotNull() & ~F.col("dev_type").isin("NA", "0")
    lines = S.survey_lines(read_table(spark, tables, "responses"), ["dev_type"], where=where)
    exact = lines.select(F.explode(clean_tokens("dev_type")).alias("token")).groupBy("token").count().orderBy(F.desc("count"), "token")
    assert [(r.token, r.est_cnt) for r in sorted(got, key=lambda r: r.rank) if r.day == last] == [tuple(r) for r in exact.take(5)]


def test_means_do_not_depend_on_the_order_of_rows(spark):
    pick = random.Random(1)
    values = [pick.choice([1, -1]) * pick.random() * 10 ** pick.randrange(-9, 16) for _ in range(4000)]
    values += [0.0, 0.1, 3e38, -3e38, 1e-40, None]
    rows = [("a", v) for v in values] + [("b", float("inf")), ("b", 1.0), ("c", None), (None, 2.5)]
    means = set()
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame(rows, "k string, v double").repartition(seed * 3 + 1)
        got = {r.k: r for r in stats_by(table, "k", "v").collect()}
        means.add(got["a"].avg)
        assert (got["b"].avg, got["c"].avg, got["c"].num, got[None].avg) == (float("inf"), None, 1, 2.5)
    known = [v for v in values if v is not None]
    assert len(means) == 1 and math.isclose(means.pop(), math.fsum(known) / len(known), rel_tol=1e-12)


@pytest.mark.parametrize("table, column", [("responses", "dev_type"), ("role_lines", "value"), ("prose_lines", "value")])
def test_sql_functions_follow_the_same_rules(spark, data_dir, table, column):
    sql_rules.register_sql_functions(spark)
    odd = [("a;;b;",), (";",), ("",), (None,), ("C++;HTML5\r\n R;x y",), (" two  words \n\nx\n",), ("\\u003b'",)]
    texts = read_table(spark, os.path.join(data_dir, "sf0.001"), table).select(F.col(column).alias("t"))
    texts = texts.unionByName(spark.createDataFrame(odd, "t string"))
    same = texts.select(
        F.expr("raw_choices(t)").eqNullSafe(split_choices("t")), F.expr("choices(t)").eqNullSafe(clean_tokens("t")),
        F.expr("words(t)").eqNullSafe(split_words("t"))).distinct().collect()
    assert [tuple(r) for r in same] == [(True, True, True)]


def test_salary_rules_in_sql(spark, data_dir):
    sql_rules.register_sql_functions(spark)
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "responses")
    same = lines.select(F.expr("parse_amount(salary)").eqNullSafe(parse_amount("salary")),
                        F.expr("annual_amount(parse_amount(salary), salary_type)").eqNullSafe(annual_salary())).distinct().collect()
    assert [tuple(r) for r in same] == [(True, True)]


def test_lines_kept_by_country_are_counted_without_moving(spark, data_dir):
    responses = read_table(spark, os.path.join(data_dir, "sf0.001"), "responses")
    kept = S.save_by_country(responses, f"usable_{random.getrandbits(48)}", buckets=4)
    counts = kept.groupBy("country").count()
    plain = S.usable_salary_lines(responses).groupBy("country").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, counts.collect())) == sorted(map(str, plain.collect()))


def test_names_sorted_for_readers(spark):
    names = ["Zambia", "Österreich", "Oman", "angola", "Åland", "Angola", None]
    table = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.n for r in sort_by_key(table, "n").collect()] == ["Angola", "Oman", "Zambia", "angola", "Åland", "Österreich", None]
    assert [r.n for r in sort_by_key(table, "n", "UNICODE").collect()] == [
        "Åland", "angola", "Angola", "Oman", "Österreich", "Zambia", None]


def test_an_archive_written_again_holds_one_version(spark, scratch):
    lines = landed(spark, [dict(country=c) for c in ("Peru", "Togo", "Peru")])
    for _ in range(2):
        path = history.archive_by_country(lines, scratch)
    assert spark.read.parquet(path).count() == history.read_archive(spark, scratch).count() == 3
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(scratch).count()
