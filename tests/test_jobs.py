"""Job-level behaviour: combined reports, reruns and side outputs."""

import os

from tabulon.plans import counts as C
from tabulon.plans import landing as L
from tabulon.plans import survey as S
from tabulon.sources.tables import read_table


def _tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_survey_reports_match_the_single_reports(spark, data_dir, scratch):
    tables = _tables(data_dir)
    summary = {r["report"]: r["rows"] for r in S.survey_reports_job(spark, tables, out_dir=scratch).collect()}
    responses = read_table(spark, tables, "responses")
    assert summary["response_counts"] == S.response_counts(responses).count()
    assert summary["salary_stats"] == S.salary_stats(responses).count()
    assert summary["country_extract"] == S.country_extract(responses).count()
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(
        os.path.join(scratch, "response_counts")
    )
    assert [tuple(r) for r in back.limit(1).collect()] == [("Total", str(S.response_counts(responses).first()["cnt"]), "true")]


def test_load_rerun_leaves_the_table_unchanged(spark, data_dir, scratch):
    tables = _tables(data_dir)
    first = sorted(map(tuple, L.load_responses_job(spark, tables, out_dir=scratch).collect()), key=str)
    second = sorted(map(tuple, L.load_responses_job(spark, tables, out_dir=scratch).collect()), key=str)
    assert first == second
    rejected = spark.read.parquet(os.path.join(scratch, "landed", "outcome=rejected"))
    assert rejected.count() == L.response_rejects_job(spark, tables).count()


def test_merge_rerun_is_idempotent(spark, data_dir, scratch):
    tables = _tables(data_dir)
    first = sorted(map(tuple, L.merge_responses_job(spark, tables, out_dir=scratch).collect()), key=str)
    again = sorted(map(tuple, L.merge_responses_job(spark, tables, out_dir=scratch).collect()), key=str)
    assert first == again


def test_skipped_count_lines_side_table(spark, data_dir, scratch):
    tables = _tables(data_dir)
    parsed = C.load_count_lines_job(spark, tables, out_dir=scratch)
    skipped = spark.read.parquet(os.path.join(scratch, "skipped"))
    total = read_table(spark, tables, "count_lines").count()
    assert parsed.count() + skipped.count() == total
    assert parsed.join(skipped, "line_id").count() == 0


def test_salary_beyond_the_float_range_has_a_bucket(spark, data_dir):
    from pyspark.sql import functions as F
    from tabulon.plans import analytics
    from tabulon.sources.tables import read_table
    one = read_table(spark, f"{data_dir}/sf0.001", "responses").limit(1).withColumn("salary", F.lit("1e39"))
    found = analytics.salary_histogram(one.withColumn("country", F.lit("Spain"))).collect()
    assert [tuple(r) for r in found] == [("Spain", float("inf"), 1)]
