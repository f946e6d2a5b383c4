"""Column functions on hand-built values."""

from pyspark.sql import functions as F

from tabulon.functions.survey import WHITE_SPACE, choice_list, id_number, is_blank, parse_amount, strip_outer_space


def test_blank_and_strip_cover_unicode_white_space(spark):
    values = ["", " ", "\t\n", "a", " a ", "NA", "　", " x", "x ", "\U0001F600", "é"]
    values += [ch * 2 for ch in WHITE_SPACE]
    df = spark.createDataFrame([(v,) for v in values], "v STRING").select(
        "v", is_blank("v").alias("b"), strip_outer_space("v").alias("s")
    )
    for r in df.collect():
        assert r["b"] == (r["v"].strip(WHITE_SPACE) == ""), repr(r["v"])
        assert r["s"] == r["v"].strip(WHITE_SPACE), repr(r["v"])


def test_parse_amount_accepts_only_decimal_numbers(spark):
    cases = {"4500": 4500.0, " 7200 ": 7200.0, "1e5": 100000.0, "-20": -20.0, "+3.5": 3.5, "0.0": 0.0,
             "60,000": None, "n/a": None, "$4000": None, "12k": None, "1,5": None, "": None, "  ": None,
             ".5": None, "1.": None, "-": None, "none": None, "12f": None, "1_000": None}
    df = spark.createDataFrame([(k,) for k in cases], "v STRING").select("v", parse_amount("v").alias("a"))
    assert {r["v"]: r["a"] for r in df.collect()} == cases


def test_id_number_and_choice_list(spark):
    df = spark.createDataFrame([("12",), (" 12",), ("-7",), ("1e3",), ("0012",), ("1234567890123456789",), (None,)], "v STRING")
    got = [r[0] for r in df.select(id_number("v")).collect()]
    assert got == [12, None, None, None, 12, None, None]
    df = spark.createDataFrame([("a;b;a;;c;",), ("NA",), ("0",), (None,), (";;",), (" a;a",)], "v STRING")
    got = [sorted(r[0]) for r in df.select(choice_list("v")).collect()]
    assert got == [["a", "b", "c"], [], [], [], [], [" a", "a"]]
    got = [sorted(r[0]) for r in df.select(choice_list(F.col("v"), ("NA",))).collect()]
    assert got[2] == ["0"]
