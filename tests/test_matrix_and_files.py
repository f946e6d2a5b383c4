"""Sparse products, saved frequency files and the file readers/writers."""

import os

import pytest

from tabulon.operators import matrix as M
from tabulon.plans import counts as C
from tabulon.plans import matrices as MP
from tabulon.sources import files, sinks


def _cells(spark, triples):
    return spark.createDataFrame(triples, "i BIGINT, j BIGINT, v BIGINT")


A = [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 0, 1), (2, 5, 7)]
B = [(0, 0, 4), (0, 1, 2), (1, 0, 5), (1, 1, -1)]


def test_product_golden(spark):
    a, b = _cells(spark, A), _cells(spark, B)
    got = sorted(tuple(r) for r in M.multiply(a, b).collect())
    assert got == [(0, 0, 14), (0, 1, 0), (1, 0, 16), (1, 1, 8)]
    assert M.partial_products(a, b).count() == 8


def test_identity_law(spark):
    a = _cells(spark, A)
    cols = sorted({j for _, j, _ in A})
    eye = _cells(spark, [(j, j, 1) for j in cols])
    summed = sorted((r["i"], r["j"], r["v"]) for r in M.sum_cells(a).collect())
    assert sorted(tuple(r) for r in M.multiply(a, eye).collect()) == summed


def test_heavy_keys_are_split_with_the_same_result(spark):
    a = _cells(spark, [(i, 0, i % 5 - 2) for i in range(300)] + [(1, 1, 3)])
    b = _cells(spark, [(0, j, j % 3 - 1) for j in range(200)] + [(1, 7, 2)])
    plain = sorted(tuple(r) for r in M.multiply(a, b, products_per_task=10**9).collect())
    split = sorted(tuple(r) for r in M.multiply(a, b, products_per_task=1000).collect())
    assert plain == split
    assert M.partial_products(a, b, products_per_task=1000).count() == 300 * 200 + 1


def test_overflow_fails_instead_of_wrapping(spark):
    a = _cells(spark, [(0, 0, 65536)])
    assert [tuple(r) for r in M.multiply(a, a).collect()] == [(0, 0, 4294967296)]
    big = _cells(spark, [(0, 0, 2**62)])
    with pytest.raises(Exception):
        M.multiply(big, big).collect()


def test_profile_and_cells(spark):
    a = _cells(spark, A)
    prof = {(r["axis"], r["idx"]): (r["stored"], r["cells"], r["total"]) for r in M.matrix_profile(a).collect()}
    assert prof[("row", 1)] == (2, 1, 4)
    assert prof[("col", 0)] == (3, 2, 5)


def test_fanout_report_shares(spark):
    rows = MP.join_fanout_report(_cells(spark, A), _cells(spark, B), 20).collect()
    assert [(r["k"], r["a_rows"], r["b_rows"], r["products"]) for r in rows] == [(0, 3, 2, 6), (1, 1, 2, 2)]
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-12


def test_power_iteration_finds_dominant_vector(spark):
    a = _cells(spark, [(0, 0, 3), (1, 1, 1), (2, 2, 1)])
    got = {r["j"]: r["value"] for r in MP.dominant_singular_vector(a).collect()}
    assert abs(abs(got[0]) - 1.0) < 1e-6 and abs(got[1]) < 1e-3


def _count_lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id BIGINT, value STRING")


def test_saved_counts_golden(spark, scratch):
    lines = _count_lines(spark, ["cc\t2", "bb\t10", "aa\t2", "工程师\t7"])
    ranked = [(r["token"], r["cnt"], r["rank"]) for r in C.rank_saved_counts(lines).collect()]
    assert ranked == [("bb", 10, 1), ("工程师", 7, 2), ("aa", 2, 3), ("cc", 2, 4)]
    assert C.top_saved_counts(lines, 0).count() == 0
    assert C.top_saved_counts(lines, 20).count() == 4
    top3 = C.top_saved_counts(lines, 3)
    sinks.write_labels(top3, os.path.join(scratch, "labels"))
    part = [f for f in os.listdir(os.path.join(scratch, "labels")) if f.startswith("part-")]
    raw = open(os.path.join(scratch, "labels", part[0]), "rb").read()
    assert raw == "bb\r工程师\raa\r".encode("utf-8")


def test_count_line_parsing_rules(spark):
    values = ["a\t1", "\t5", "x\ty\t007", "no tab", "sp 3", "e\t", "s\t+3", "t\t 4", "u\t4 ", "dup\t1", "dup\t1",
              "huge\t99999999999999999999999"]
    lines = _count_lines(spark, values)
    got = {r["line_id"]: (r["token"], r["cnt"]) for r in C.load_count_lines(lines).collect()}
    assert got == {0: ("a", 1), 1: ("", 5), 2: ("x\ty", 7), 9: ("dup", 1), 10: ("dup", 1)}
    skipped = {r["line_id"] for r in C.skipped_count_lines(lines).collect()}
    assert skipped == {3, 4, 5, 6, 7, 8, 11}
    ranks = sorted((r["token"], r["rank"]) for r in C.rank_saved_counts(lines).collect())
    assert ranks == [("", 2), ("a", 3), ("dup", 4), ("dup", 4), ("x\ty", 1)]


def test_file_round_trips(spark, scratch):
    # Matrix lines, extra fields ignored.
    mpath = os.path.join(scratch, "m.txt")
    with open(mpath, "w") as f:
        f.write("0,0,1\n1,2,-3,extra\n")
    assert sorted(tuple(r) for r in files.scan_matrix(spark, mpath).collect()) == [(0, 0, 1), (1, 2, -3)]
    # key<TAB>value: first tab splits; no tab gives an empty value.
    kv = spark.createDataFrame([("0,1", 14), ("2,3", -1)], "k STRING, v BIGINT")
    out = os.path.join(scratch, "kv")
    sinks.write_key_value(kv.orderBy("k"), out, "k", "v")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "0,1\t14\n2,3\t-1\n"
    back = {r["key"]: r["value"] for r in files.scan_key_value(spark, out).collect()}
    assert back == {"0,1": "14", "2,3": "-1"}
    # Saved counts written and read back losslessly.
    counts = spark.createDataFrame([("", 3), ("a b", 4)], "token STRING, cnt BIGINT")
    cpath = os.path.join(scratch, "counts")
    sinks.write_key_value(counts, cpath, "token", "cnt")
    assert sorted(tuple(r) for r in files.scan_counts(spark, cpath).collect()) == [("", 3), ("a b", 4)]


def test_survey_csv_reader(spark, scratch):
    from tabulon.schema import SURVEY_COLUMNS, SURVEY_TITLES

    path = os.path.join(scratch, "export.csv")
    titles = [SURVEY_TITLES[c] for c in SURVEY_COLUMNS]
    row = ["NA"] * len(SURVEY_COLUMNS)
    row[SURVEY_COLUMNS.index("country")] = '"Korea, Republic of"'
    row[SURVEY_COLUMNS.index("dev_type")] = '"Lead ""ops"";\nQA"'
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(titles) + "\n" + ",".join(row) + "\n")
    df = files.read_survey_csv(spark, path)
    got = df.orderBy("src_line").collect()
    assert [r["src_line"] for r in got] == [1, 2]
    assert got[0]["country"] == "Country"
    assert got[1]["country"] == "Korea, Republic of" and got[1]["dev_type"] == 'Lead "ops";\nQA'


def test_rank_expands_repeated_lines_in_chunks(spark):
    values = ["hot\t5"] * 23 + ["a\t9", "z\t5"]
    lines = _count_lines(spark, values)
    got = [(r["token"], r["cnt"], r["rank"]) for r in C.rank_saved_counts(lines, copies_per_chunk=4).collect()]
    assert got == [("a", 9, 1)] + [("hot", 5, 2)] * 23 + [("z", 5, 25)]


def test_singular_vector_matches_numpy(spark, data_dir):
    import duckdb
    import numpy as np

    tables = os.path.join(data_dir, "sf0.001")
    got = {r["j"]: (r["value"], r["sigma"]) for r in MP.matrix_power_iteration_job(spark, tables).collect()}
    rows = duckdb.sql(f"SELECT i, j, sum(v)::DOUBLE FROM '{tables}/matrix_a.parquet' GROUP BY 1, 2").fetchall()
    ii = {v: k for k, v in enumerate(sorted({r[0] for r in rows}))}
    jj = {v: k for k, v in enumerate(sorted({r[1] for r in rows}))}
    m = np.zeros((len(ii), len(jj)))
    for i, j, v in rows:
        m[ii[i], jj[j]] = v
    _, s, vt = np.linalg.svd(m, full_matrices=False)
    vec = np.array([got[j][0] for j in sorted(jj)])
    assert abs(next(iter(got.values()))[1] - s[0]) <= 1e-6 * s[0]
    assert abs(abs(vec @ vt[0]) - 1.0) < 1e-6
