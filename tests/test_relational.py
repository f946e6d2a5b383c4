"""Row and column operators on small hand-built frames."""

from pyspark.sql import functions as F

from tabulon.operators import relational as R
from tabulon.plans import survey as S
from tests.rows import golden


def test_positions_headers_sentinels(spark):
    df = spark.createDataFrame(
        [("x", "Country", "Salary"), ("y", "Peru", "NA"), ("z", None, "5"), ("x", "Country", "Salary"), ("w", "Peru", "0")],
        "_c0 STRING, _c1 STRING, _c2 STRING",
    )
    named = R.select_positions(df, {1: "country", 2: "salary"})
    assert named.columns == ["country", "salary"]
    no_header = R.drop_header_rows(named)  # the first row is the header
    assert no_header.count() == 3
    kept = R.drop_sentinels(no_header, {"salary": ("NA", "0")}).collect()
    assert [(r["country"], r["salary"]) for r in kept] == [(None, "5")]
    assert R.filter_equals(named, "country", "Peru").count() == 2
    assert R.filter_equals(named, "country", "peru").count() == 0


def test_totals_sums_sorts(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("b", 5), (None, 1)], "k STRING, v BIGINT")
    assert [tuple(r) for r in R.count_total(df).collect()] == [("Total", 4)]
    assert [tuple(r) for r in R.count_total(df.filter(F.lit(False))).collect()] == [("Total", 0)]
    assert sorted(map(tuple, R.sum_by(df, "k", "v").collect()), key=str) == sorted([("a", 3), ("b", 7), (None, 1)], key=str)
    assert [r["k"] for r in R.sort_by_key(df, "k").collect()] == ["a", "b", "b", None]
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9)], "token STRING, cnt BIGINT")
    assert [r["token"] for r in R.sort_by_count(counts).collect()] == ["c", "a", "b"]


def test_salaries_with_odd_white_space(spark):
    from tests.rows import landed

    rows = [dict(country="X", salary=s, salary_type="Yearly") for s in [" 4500　", " 7200\t", "1e3", "12k", " "]]
    df = landed(spark, rows)
    assert [tuple(r) for r in S.salary_stats(df).collect()] == [("X", 5, 1000.0, 7200.0, 4233.33)]
