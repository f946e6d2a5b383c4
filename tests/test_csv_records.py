"""CSV files read in many pieces give the records that one reader finds."""

import csv
import io
import os
import random

import pytest

from tabulon.plans import exported
from tabulon.sources.csv_records import csv_records


@pytest.fixture()
def small_pieces(spark):
    """Cuts files into pieces of about 200 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0",
             "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _file(rows, end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    return text.getvalue()


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_records_match_a_sequential_reader(spark, scratch, small_pieces):
    pick = random.Random(4)
    parts = ["a", "Peru", ",", '"', "\n", "\n\n", "é語", " ", '""', "x" * 40, "", "\r\n"]
    files = {}
    for n, end in enumerate(["\n", "\r\n", "\n"]):
        rows = [["".join(pick.choices(parts, k=pick.randrange(5))) for _ in range(4)] for _ in range(150)]
        rows[70][2] = "long\n" * 300  # over many pieces
        files[f"f{n}.csv"] = rows
        _write(f"{scratch}/in", f"f{n}.csv", _file(rows, end))
    records = csv_records(spark, f"{scratch}/in")
    got = {}
    for r in records.collect():
        assert r.closed and r.received_at
        got[os.path.basename(r.src_file), r.src_line] = next(csv.reader(io.StringIO(r.value, newline="")), [])
    assert got == {(f, i): row for f, rows in files.items() for i, row in enumerate(rows, 1)}
    assert spark.read.option("lineSep", "\n").text(f"{scratch}/in").rdd.getNumPartitions() > 20


def test_quotes_inside_other_fields_are_text(spark, scratch, small_pieces):
    lines = ['5" pipe,a', 'x,"b', 'c",y', '"d"e"f,"g', '",h', "", 'i"'] * 30
    _write(f"{scratch}/in", "a.csv", "\n".join(lines) + "\n")
    got = [r.value for r in csv_records(spark, f"{scratch}/in").orderBy("src_line").collect()]
    assert got == ['5" pipe,a', 'x,"b\nc",y', '"d"e"f,"g\n",h', "", 'i"'] * 30


def test_a_field_never_closed_is_kept_aside(spark, scratch, small_pieces):
    _write(f"{scratch}/in", "a.csv", "1,2,3\n" * 40 + '4,"5\n' + "6,7,8\n" * 80)
    _write(f"{scratch}/in", "b.csv", "9,9,9\n" * 3)
    rows = csv_records(spark, f"{scratch}/in").collect()
    assert [r.value for r in rows if r.closed].count("1,2,3") == 40
    lost = [r for r in rows if not r.closed]
    assert {r.src_line for r in lost} == {41} and sum(r.value.count("6,7,8") for r in lost) == 80
    assert sum(r.value == "9,9,9" for r in rows) == 3


def test_records_load_alike_from_a_table_and_from_files(spark, scratch, small_pieces):
    def record(country, rest=",".join(["z"] * 48), end=",60000,Yearly,t"):
        return f"a,b,c,{country},d,e,f,g,h,Dev;Ops,{rest[4:]}{end}"

    good = [record(c) for c in ["Peru", '"Korea, Republic of"', '""', "", '"a\nb"', '"say ""hi"""', "Country"]]
    records = [*good, '"Peru"x,1,2,3', record('"Peru"x'), "a,b,c,Togo", " ", "a"] * 3
    table = spark.createDataFrame(list(enumerate(records)), "line_id bigint, value string")
    _write(f"{scratch}/in", "a.csv", "\n".join(records) + "\n")
    columns = ["country", "dev_type", "salary", "salary_type"]
    expected = exported.parse_survey_records(table)
    for _ in range(2):  # a second run takes the place of the first
        got = exported.load_survey_csv_files(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted(map(str, got.select(columns).collect())) == sorted(
            map(str, expected.filter("outcome = 'loaded'").select(columns).collect()))
    assert expected.filter("outcome = 'rejected'").count() == 6
