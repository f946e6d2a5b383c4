"""Laws of the approximate, learned and iterative queries, and the streaming
jobs against their batch versions (with a restart half way)."""

import collections
import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

from tabulon.plans import analytics as A
from tabulon.plans import survey as S
from tabulon.plans import landing as L
from tabulon.plans import tokens as T
from tabulon.sources.tables import read_table
from tabulon.streaming import jobs as SJ
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


def _annual_by_country(con):
    q = A._ANNUAL_BY_COUNTRY.strip()
    from tabulon.plans.duckdb_sql import sql

    rows = con.execute(sql(f"WITH {q} SELECT country, annual FROM a WHERE annual IS NOT NULL")).fetchall()
    out = {}
    for c, v in rows:
        out.setdefault(c, []).append(v)
    return out


def test_median_salary_by_country_rank_bounds(spark, tables, con):
    exact = _annual_by_country(con)
    got = {r["country"]: (r["paid"], r["approx_median"]) for r in A.median_salary_by_country_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for c, vals in exact.items():
        vals = sorted(vals)
        paid, med = got[c]
        assert paid == len(vals)
        if paid < 100:
            assert med == vals[math.ceil(paid / 2) - 1]
        else:
            assert sum(v <= med for v in vals) >= 0.49 * paid and sum(v >= med for v in vals) >= 0.49 * paid


def test_approx_salary_quantiles_rank_bounds(spark, tables, con):
    from tabulon.plans.duckdb_sql import sql

    vals = sorted(
        v for (v,) in con.execute(sql(
            "SELECT __ANNUAL__ FROM (SELECT DISTINCT src_file, src_line, salary, salary_type FROM responses "
            "WHERE __H_CS__ AND __USABLE__) WHERE (__ANNUAL__) IS NOT NULL")).fetchall()
    )
    n = len(vals)
    rows = A.approx_salary_quantiles_job(spark, tables).orderBy("q").collect()
    assert [r["q"] for r in rows] == A.QUANTILE_LEVELS
    prev = -math.inf
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.001 * n + 1 for k in ranks)
        assert r["value"] >= prev
        prev = r["value"]


def test_approx_distinct_respondents(spark, tables, con):
    exact = dict(con.execute(
        "SELECT country, count(DISTINCT respondent) FROM (SELECT DISTINCT src_file, src_line, country, respondent "
        "FROM responses WHERE NOT (country IS NOT DISTINCT FROM 'Country' AND salary IS NOT DISTINCT FROM 'Salary') "
        "AND (country IS NULL OR country <> 'NA')) GROUP BY country").fetchall())
    got = {r["country"]: r["approx_respondents"] for r in A.approx_distinct_respondents_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for c, e in exact.items():
        assert abs(got[c] - e) <= (2 if e < 40 else 0.05 * e), c


def _language_sets(con):
    rows = con.execute(
        "SELECT DISTINCT src_file, src_line, language_worked_with FROM responses "
        "WHERE NOT (country IS NOT DISTINCT FROM 'Country' AND salary IS NOT DISTINCT FROM 'Salary')").fetchall()
    sets = []
    for _, _, v in rows:
        if v is None or v == "NA":
            continue
        s = frozenset(p for p in v.split(";") if p)
        if s:
            sets.append(s)
    return sets


def _frequent(sets, min_support):
    n = len(sets)
    need = min_support * n
    freq = {}
    level = [frozenset([x]) for x in {x for s in sets for x in s}]
    while level:
        counts = Counter()
        for s in sets:
            for cand in level:
                if cand <= s:
                    counts[cand] += 1
        kept = {c: k for c, k in counts.items() if k >= need}
        freq.update(kept)
        items = sorted({x for c in kept for x in c})
        size = len(next(iter(kept))) + 1 if kept else 0
        level = [frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in kept for sub in itertools.combinations(c, size - 1))] if kept else []
    return freq, n


def test_language_rank_solves_the_equation(spark, tables):
    co = {(r["lang_a"], r["lang_b"]): r["lines"] for r in A.language_cooccurrence_matrix_job(spark, tables).collect()}
    nodes = sorted({a for a, b in co if a == b})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in co.items():
        if a != b:
            w[idx[a], idx[b]] = c
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    # r = 0.15/n + 0.85 * P^T r, solved directly.
    r = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {x["language"]: x["rank"] for x in A.language_rank_job(spark, tables).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-10


def _split_by_file(spark, tables, table, folder, key):
    """Write one Parquet file per group of ``key`` so a stream sees many arrivals."""
    df = read_table(spark, tables, table)
    df.repartition(6, key).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _land(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for f in names:
        os.link(os.path.join(src, f), os.path.join(dst, f))


def test_streams_match_batch_after_a_restart(spark, tables, scratch):
    staged = os.path.join(scratch, "staged")
    names = _split_by_file(spark, tables, "responses", staged, "src_file")
    inbox = os.path.join(scratch, "inbox")
    _land(staged, inbox, names[:3])
    outs = {k: os.path.join(scratch, k) for k in ("counts", "stats", "hourly", "dedup", "merge")}
    runs = [
        (SJ.response_counts_stream, outs["counts"]),
        (SJ.salary_stats_stream, outs["stats"]),
        (SJ.hourly_arrivals_stream, outs["hourly"]),
        (SJ.dedup_responses_stream, outs["dedup"]),
        (SJ.merge_responses_stream, outs["merge"]),
    ]
    for fn, out in runs:
        fn(spark, inbox, out, max_files_per_trigger=2)
    _land(staged, inbox, names[3:])
    for fn, out in runs:
        fn(spark, inbox, out, max_files_per_trigger=2)

    responses = read_table(spark, tables, "responses")

    def same(a, b):
        cols = b.columns
        assert sorted(map(tuple, a.select(*cols).collect()), key=str) == sorted(map(tuple, b.collect()), key=str)

    same(SJ.read_published(spark, f"{outs['counts']}/report"), S.response_counts(responses))
    same(SJ.read_published(spark, f"{outs['stats']}/report"), S.salary_stats(responses))
    same(SJ.read_published(spark, f"{outs['hourly']}/report"), L.hourly_arrivals(responses))
    dedup = spark.read.parquet(f"{outs['dedup']}/table")
    assert dedup.count() == responses.select("src_file", "src_line").distinct().count()
    same(L.current_respondents(spark, f"{outs['merge']}/target"), L.merge_responses(responses))


def test_token_streams_match_batch(spark, tables, scratch):
    for table, fn, batch in (
        ("role_lines", SJ.top_choices_stream, lambda d: T.top_choices(d, 10)),
        ("prose_lines", SJ.word_count_stream, T.word_counts),
    ):
        staged = os.path.join(scratch, table)
        names = _split_by_file(spark, tables, table, staged, "line_id")
        inbox = os.path.join(scratch, table + "_in")
        _land(staged, inbox, names[:2])
        out = os.path.join(scratch, table + "_out")
        fn(spark, inbox, out, max_files_per_trigger=1)
        _land(staged, inbox, names[2:])
        fn(spark, inbox, out, max_files_per_trigger=1)
        got = sorted(map(tuple, SJ.read_published(spark, f"{out}/report").collect()))
        assert got == sorted(map(tuple, batch(read_table(spark, tables, table)).collect()))
