"""Survey reports on a small hand-built table with every edge case."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tabulon.plans import analytics as A
from tabulon.plans import landing as L
from tabulon.plans import survey as S
from tabulon.sources.sinks import write_csv_report
from tests.rows import T0, golden, header, landed


def test_response_counts_golden(spark):
    df = S.response_counts(golden(spark))
    got = [(r["label"], r["cnt"], r["is_total"]) for r in df.collect()]
    assert got == [
        ("Total", 10, True),
        ("China", 3, False),
        ("Korea, Republic of", 2, False),
        ("NA", 1, False),
        ("Peru", 3, False),
        ("Togo", 1, False),
    ]


def test_response_counts_empty_input_gives_zero_total(spark):
    df = S.response_counts(golden(spark).filter(F.lit(False)))
    assert [(r["label"], r["cnt"], r["is_total"]) for r in df.collect()] == [("Total", 0, True)]


def test_response_counts_null_country_is_a_group_sorted_last(spark):
    df = landed(spark, [dict(country=None, salary="5"), dict(country="Zed", salary="5"), dict(country="Total", salary="1")])
    got = [(r["label"], r["cnt"], r["is_total"]) for r in S.response_counts(df).collect()]
    assert got == [("Total", 3, True), ("Total", 1, False), ("Zed", 1, False), (None, 1, False)]


def test_salary_stats_golden(spark):
    got = {r["country"]: (r["num"], r["min"], r["max"], r["avg"]) for r in S.salary_stats(golden(spark)).collect()}
    assert got == {
        "China": (3, 12000.0, 40000.0, 26000.0),
        "Korea, Republic of": (2, 100.0, 100.0, 100.0),
        "Peru": (3, 0.0, 16777216.0, 8388608.0),
        "Togo": (1, None, None, None),
    }


def test_annual_salary_is_32_bit_float_arithmetic(spark):
    df = landed(spark, [
        dict(salary="16777217", salary_type="Yearly"),
        dict(salary=" 4500", salary_type="Monthly"),
        dict(salary="1e5", salary_type="Weekly"),
        dict(salary="12k", salary_type="Yearly"),
        dict(salary="-20", salary_type="monthly"),
        dict(salary="0.1", salary_type="Monthly"),
    ])
    got = {r["salary"]: r["annual"] for r in S.annual_salaries(df).collect()}
    assert got["16777217"] == 16777216.0
    assert got[" 4500"] == 54000.0
    assert got["1e5"] == 5200000.0
    assert got["12k"] is None
    assert got["-20"] == -20.0
    # 0.1f * 12f in float32, not 1.2
    import numpy as np
    assert got["0.1"] == float(np.float32(0.1) * np.float32(12))


def test_country_extract_golden_and_csv(spark, scratch):
    df = S.country_extract(golden(spark))
    got = sorted((r["country"], r["jobtype"]) for r in df.collect())
    assert got == sorted([("China", "Back-end;Analyst"), ("China", "Analyst;Lead (ops, etc.)"), ("China", "Analyst;C++;Back-end;")])
    path = os.path.join(scratch, "extract")
    write_csv_report(df.orderBy("jobtype"), path, single_file=True)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines()[0] == "country,jobtype"
    assert '"Analyst;Lead (ops, etc.)"' in text
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(tuple(r) for r in back.collect()) == got


def test_top_choices_in_country_golden(spark):
    got = [(r["token"], r["cnt"]) for r in S.top_choices_in_country(golden(spark), "China", 10).collect()]
    assert got == [("Analyst", 3), ("Back-end", 2), ("Lead (ops, etc", 1)]


def test_partition_report_golden(spark):
    df = S.partition_report(golden(spark), 2)
    rows = df.collect()
    assert len(rows) == 4
    for strategy in ("standard", "partition"):
        part = [r for r in rows if r["strategy"] == strategy]
        assert sorted(r["partition_number"] for r in part) == [0, 1]
        assert sum(r["number_of_records"] for r in part) == 10


def test_partition_report_laws_with_many_partitions(spark):
    rows = [dict(country=f"c{i % 7}", salary="10") for i in range(1000)]
    df = landed(spark, rows)
    timings = {}
    report = S.partition_report(df, 5, timings).collect()
    assert set(timings) == {"standard", "partition"}
    std = [r["number_of_records"] for r in report if r["strategy"] == "standard"]
    assert len(std) == 5 and sum(std) == 1000 and all(abs(x - 200) <= 100 for x in std)
    per_country = {f"c{i}": sum(1 for j in range(1000) if j % 7 == i) for i in range(7)}
    by_key = df.select("country").repartition(5, "country").select("country", F.spark_partition_id().alias("p")).distinct()
    assert by_key.groupBy("country").count().filter("count > 1").count() == 0
    part = [r["number_of_records"] for r in report if r["strategy"] == "partition"]
    assert sum(part) == 1000 and len(part) == 5
    # Every partition holds whole countries.
    sizes = sorted(per_country.values())
    for x in part:
        assert x == 0 or any(x >= s for s in sizes)


def test_partition_census_lists_empty_partitions(spark):
    from tabulon.operators.partitions import partition_census

    df = spark.range(3).repartition(6)
    got = partition_census(df).collect()
    assert [r["partition_number"] for r in got] == list(range(6))
    assert sum(r["number_of_records"] for r in got) == 3


def test_load_and_rejects_and_merge(spark):
    later = T0 + dt.timedelta(days=2)
    rows = [
        header(),
        dict(respondent="7", salary="100", survey_too_long="No"),
        dict(respondent="7", salary="200", survey_too_long="No", src_file="inbox/f2.csv", src_line=1, received_at=later),
        dict(respondent="7", salary="300", survey_too_long="No", src_file="inbox/f0.csv", src_line=9, received_at=later),
        dict(respondent="test", survey_too_long="No"),
        dict(respondent=" 8", survey_too_long="No"),
        dict(respondent=None, survey_too_long="No"),
        dict(respondent="9", survey_too_long=None),
        dict(respondent="10", survey_too_long="Yes"),
    ]
    df = landed(spark, rows)
    df = df.unionByName(df.filter(F.col("respondent") == "10"))  # a line that landed twice
    loaded = L.load_responses(df).collect()
    assert sorted(r["respondent_id"] for r in loaded) == [7, 7, 7, 10]
    rejects = {r["respondent"]: r["reason"] for r in L.response_rejects(df).collect()}
    assert rejects == {"test": "bad_respondent", " 8": "bad_respondent", None: "bad_respondent", "9": "truncated"}
    merged = {r["respondent_id"]: r for r in L.merge_responses(df).collect()}
    # Latest arrival wins; equal arrivals are decided by the greater file name.
    assert merged[7]["salary"] == "200" and merged[7]["resubmissions"] == 2
    assert merged[10]["resubmissions"] == 0


def test_merge_batches_are_idempotent_and_order_free(spark, scratch):
    later = T0 + dt.timedelta(days=1)
    a = landed(spark, [dict(respondent="1", salary="1", survey_too_long="No"), dict(respondent="2", salary="2", survey_too_long="No")])
    b = landed(spark, [dict(respondent="1", salary="9", survey_too_long="No", src_file="inbox/f9.csv", src_line=1, received_at=later)])
    kept_a, kept_b = L.load_responses(a), L.load_responses(b)

    def final(order, state):
        for i, batch in enumerate(order):
            L.merge_batch(spark, state, batch, i)
        return sorted((r["respondent_id"], r["salary"], r["resubmissions"]) for r in L.current_respondents(spark, state).collect())

    one = final([kept_a, kept_b], os.path.join(scratch, "s1"))
    two = final([kept_b, kept_a], os.path.join(scratch, "s2"))
    again = final([kept_a, kept_b, kept_a, kept_b], os.path.join(scratch, "s3"))
    assert one == two == again == [(1, "9", 1), (2, "2", 0)]
    # Replaying a committed batch id changes nothing.
    L.merge_batch(spark, os.path.join(scratch, "s1"), kept_b, 1)
    assert final([], os.path.join(scratch, "s1")) == one


def test_late_files(spark):
    close = dt.datetime(2031, 3, 30, tzinfo=dt.timezone.utc)
    rows = [
        dict(src_file="early.csv", src_line=1, received_at=close - dt.timedelta(seconds=1), salary="1"),
        dict(src_file="late.csv", src_line=1, received_at=close + dt.timedelta(days=2, hours=23), salary="1"),
        dict(src_file="late.csv", src_line=2, received_at=close + dt.timedelta(days=2, hours=23), salary="2"),
        dict(header(), src_file="late.csv", src_line=3, received_at=close + dt.timedelta(days=2, hours=23)),
        dict(src_file="edge.csv", src_line=1, received_at=close, salary="1"),
    ]
    got = {r["src_file"]: (r["data_lines"], r["days_late"]) for r in L.late_files(landed(spark, rows)).collect()}
    assert got == {"late.csv": (2, 2), "edge.csv": (1, 0)}


def test_salary_rank_ties_share_rank(spark):
    rows = [dict(country=c, salary=s) for c, s in [("A", "10"), ("A", "20"), ("B", "15"), ("B", "15"), ("C", "5"), ("C", "5")]]
    got = {r["country"]: (r["paid"], r["avg"], r["rank"]) for r in A.salary_rank_by_country(landed(spark, rows), 2).collect()}
    assert got == {"A": (2, 15.0, 1), "B": (2, 15.0, 1), "C": (2, 5.0, 3)}


def test_deciles_and_median_on_a_heavy_group(spark):
    import math

    vals = list(range(1, 1001)) + [5] * 300
    rows = [dict(country="Big", salary=str(v)) for v in vals] + [dict(country="One", salary="42")]
    df = landed(spark, rows)
    got = {(r["country"], r["decile"]): r["annual"] for r in A.salary_deciles_by_country(df).collect()}
    s = sorted(vals)
    for d in range(1, 10):
        assert got[("Big", d)] == s[math.ceil(d * len(s) / 10) - 1]
        assert got[("One", d)] == 42.0
    med = {r["country"]: (r["paid"], r["approx_median"]) for r in A.median_salary_by_country(df).collect()}
    assert med["One"] == (1, 42.0)
    lo = sum(1 for v in s if v <= med["Big"][1])
    hi = sum(1 for v in s if v >= med["Big"][1])
    assert lo >= 0.49 * len(s) and hi >= 0.49 * len(s)
