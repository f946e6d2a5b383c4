"""The jobs over exported files, on small files written by the tests."""

import csv
import io
import os

from tabulon.plans import exports as X
from tests.rows import GOLDEN

WIDTH = 129


def _export_row(values: dict) -> list[str]:
    row = ["NA"] * WIDTH
    for pos, v in values.items():
        row[pos] = v
    return row


def _write_export(path):
    titles = [f"Q{i}" for i in range(WIDTH)]
    for pos, name in {3: "Country", 9: "DevType", 52: "Salary", 53: "SalaryType"}.items():
        titles[pos] = name
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(titles)
    for country, dev, salary, stype in GOLDEN:
        w.writerow(_export_row({3: country, 9: dev, 52: "" if salary is None else salary, 53: stype}))
    w.writerow(titles)  # a header repeated inside the file
    with open(path, "w", encoding="utf-8") as f:
        f.write(buf.getvalue())


def _text(folder):
    return "".join(
        open(os.path.join(folder, f), encoding="utf-8", newline="").read()
        for f in sorted(os.listdir(folder)) if f.startswith("part-")
    )


def test_survey_export_reports(spark, scratch):
    path = os.path.join(scratch, "survey_results_public.csv")
    _write_export(path)
    counts = X.response_counts_export(spark, path, os.path.join(scratch, "counts"))
    assert [(r["label"], r["cnt"]) for r in counts.collect()] == [
        ("Total", 10), ("China", 3), ("Korea, Republic of", 2), ("NA", 1), ("Peru", 3), ("Togo", 1)]
    report = _text(os.path.join(scratch, "counts"))
    assert report.splitlines()[:3] == ["label,cnt,is_total", "Total,10,true", "China,3,false"]
    assert '"Korea, Republic of",2,false' in report
    stats = {r["country"]: (r["num"], r["min"], r["max"], r["avg"])
             for r in X.salary_stats_export(spark, path, os.path.join(scratch, "stats")).collect()}
    assert stats["Peru"] == (3, 0.0, 16777216.0, 8388608.0) and stats["Togo"] == (1, None, None, None)
    extract = X.country_extract_export(spark, path, os.path.join(scratch, "extract"))
    assert extract.count() == 3
    top = [(r["token"], r["cnt"]) for r in X.top_choices_in_country_export(spark, path).collect()]
    assert top == [("Analyst", 3), ("Back-end", 2), ("Lead (ops, etc", 1)]
    part = X.partition_report_export(spark, path, os.path.join(scratch, "parts")).collect()
    assert len(part) == 4 and sum(r["number_of_records"] for r in part) == 20


def test_text_jobs(spark, scratch):
    choices = os.path.join(scratch, "roles.txt")
    with open(choices, "w", encoding="utf-8") as f:
        f.write("Analyst ;Go\nC++;R;123;HTML5\naa;;bb;;\n;aa; R\ncafé!;工程师。\n;;\n\n")
    top = X.top_choices_text(spark, choices, os.path.join(scratch, "c"), os.path.join(scratch, "r"),
                             os.path.join(scratch, "l"), k=3)
    assert [(r["token"], r["cnt"]) for r in top.collect()] == [("", 2), ("aa", 2), (" R", 1)]
    assert _text(os.path.join(scratch, "l")) == "\r".join(["", "aa", " R"]) + "\r"
    ranking = _text(os.path.join(scratch, "r")).split("\n")
    assert ranking[0] == "\t2" and ranking[1] == "aa\t2"
    listing = X.token_listing_text(spark, choices).collect()
    assert len(listing) == 11

    prose = os.path.join(scratch, "prose.txt")
    with open(prose, "w", encoding="utf-8") as f:
        f.write("Red red red.\n a  b\na b  \n")
    wc = {r["token"]: r["cnt"] for r in X.word_count_text(spark, prose, os.path.join(scratch, "wc")).collect()}
    assert wc == {"Red": 1, "red": 1, "red.": 1, "": 2, "a": 2, "b": 2}
    lines = _text(os.path.join(scratch, "wc")).splitlines()
    assert lines == sorted(lines, key=lambda x: x.split("\t")[0].encode())


def test_count_and_matrix_files(spark, scratch):
    counts = os.path.join(scratch, "counts.txt")
    with open(counts, "w", encoding="utf-8") as f:
        f.write("cc\t2\nbb\t10\naa\t2\n工程师\t7\n")
    ranked = X.rank_counts_text(spark, counts, os.path.join(scratch, "rank"), os.path.join(scratch, "labels"), k=3)
    assert [(r["token"], r["rank"]) for r in ranked.orderBy("rank").collect()] == [("bb", 1), ("工程师", 2), ("aa", 3), ("cc", 4)]
    assert _text(os.path.join(scratch, "labels")) == "bb\r工程师\raa\r"

    a = os.path.join(scratch, "a.txt")
    b = os.path.join(scratch, "b.txt")
    with open(a, "w") as f:
        f.write("0,0,1\n0,1,2\n1,0,3\n1,0,1\n2,5,7\n")
    with open(b, "w") as f:
        f.write("0,0,4\n0,1,2\n1,0,5\n1,1,-1\n")
    X.matrix_multiply_text(spark, a, b, os.path.join(scratch, "ab"))
    assert sorted(_text(os.path.join(scratch, "ab")).splitlines()) == ["0,0\t14", "0,1\t0", "1,0\t16", "1,1\t8"]


def test_record_numbers_restart_in_every_file(spark, scratch):
    from tabulon.sources.files import scan_csv, with_line_numbers

    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name, rows in (("a.csv", 3), ("b.csv", 5)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("".join(f'x{i},"multi\nline {i}"\n' for i in range(rows)))
    got = sorted((os.path.basename(r["src_file"]), r["src_line"], r["_c0"])
                 for r in with_line_numbers(scan_csv(spark, folder)).collect())
    assert got == [("a.csv", i + 1, f"x{i}") for i in range(3)] + [("b.csv", i + 1, f"x{i}") for i in range(5)]
