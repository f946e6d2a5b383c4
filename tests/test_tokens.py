"""Tokenising rules on hand-built lines, and the token jobs against a
brute-force count over whole tables."""

import os
from collections import Counter

import pytest

from tabulon.functions.text import split_choices, clean_tokens, prose_word_pairs, split_words
from tabulon.plans import survey as S
from tabulon.plans import tokens as T
from tests import brute

CHOICE_CASES = [
    ("Analyst ;Go", ["Analyst", "Go"]),
    ("C++;R;123;HTML5", ["HTML"]),
    ("aa;;bb;;", ["aa", "", "bb"]),
    (";aa; R", ["", "aa", " R"]),
    ("café!;工程师。", ["café", "工程师"]),
    (";;", []),
    ("", []),
    ("Lead (ops, etc.)", ["Lead (ops, etc"]),
    ("a\r\nbb\n", ["bb"]),
    ("ab\u2028cd\u2029", ["ab", "cd"]),
    ("xy zz\u0085", ["xy", "zz"]),
    ("\n", [""]),
    ("ab\n\ncd", ["ab", "", "cd"]),
    ("\U0001D400\U0001D401;x\U0001D402", ["\U0001D400\U0001D401", "x\U0001D402"]),
]

WORD_CASES = [
    ("Red red red.", ["Red", "red", "red."]),
    (" a  b", ["", "a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("a\tb", ["a\tb"]),
    ("   ", []),
    ("", [""]),
    ("a b\r\nc\n", ["a", "b", "c"]),
    ("x\n\ny", ["x", "", "y"]),
    ("a b c", ["a b", "c"]),
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


def test_clean_choices_cases(spark):
    df = _one_column(spark, [c for c, _ in CHOICE_CASES]).select("value", clean_tokens("value").alias("t"))
    got = {r["value"]: r["t"] for r in df.collect()}
    for text, expected in CHOICE_CASES:
        assert got[text] == expected, text
        assert brute.clean_tokens(text) == expected, text


def test_raw_choices_keep_everything(spark):
    df = _one_column(spark, ["C++;R; Analyst;;", ";;", "", "a\n;b"]).select("value", split_choices("value").alias("t"))
    got = {r["value"]: r["t"] for r in df.collect()}
    assert got["C++;R; Analyst;;"] == ["C++", "R", " Analyst"]
    assert got[";;"] == [] and got[""] == []
    assert got["a\n;b"] == ["a", "", "b"]


def test_prose_words_cases(spark):
    df = _one_column(spark, [c for c, _ in WORD_CASES]).select("value", split_words("value").alias("t"))
    got = {r["value"]: r["t"] for r in df.collect()}
    for text, expected in WORD_CASES:
        assert got[text] == expected, repr(text)
        assert brute.words(text) == expected, repr(text)


def test_word_pairs_stay_within_lines(spark):
    df = _one_column(spark, ["a b  c\nd e", "solo", ""]).select("value", prose_word_pairs("value").alias("p"))
    got = {r["value"]: [(p["first"], p["second"]) for p in r["p"]] for r in df.collect()}
    assert got["a b  c\nd e"] == [("a", "b"), ("b", "c"), ("d", "e")]
    assert got["solo"] == [] and got[""] == []


def _tables(data_dir, folder):
    path = os.path.join(data_dir, folder)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_choice_jobs_match_brute_force(spark, data_dir, folder, scratch):
    tables = _tables(data_dir, folder)
    rows = brute.read_rows(f"{tables}/role_lines.parquet", ["line_id", "value"])
    counts = Counter(t for _, v in rows for t in brute.clean_tokens(v))

    got = [(r["token"], r["cnt"]) for r in T.top_choices_job(spark, tables, 10, out_dir=scratch).collect()]
    assert got == brute.top(counts, 10)
    assert [(r["token"], r["cnt"]) for r in T.top_choices_job(spark, tables, 0, out_dir=scratch + "/k0").collect()] == []

    listing = {(r["line_id"], r["pos"]): r["token"] for r in T.token_listing_job(spark, tables).collect()}
    expected = {(lid, i + 1): t for lid, v in rows for i, t in enumerate(brute.clean_tokens(v))}
    assert listing == expected

    raw = {(r["line_id"], r["pos"]): r["token"] for r in T.choice_tokens_job(spark, tables).collect()}
    assert raw == {(lid, i + 1): t for lid, v in rows for i, t in enumerate(brute.raw_choices(v))}

    # The label file holds the top tokens in rank order, each followed by CR.
    labels = "".join(
        open(os.path.join(scratch, "labels", f), encoding="utf-8", newline="").read()
        for f in sorted(os.listdir(os.path.join(scratch, "labels")))
        if f.startswith("part-")
    )
    assert labels == "".join(t + "\r" for t, _ in brute.top(counts, 10))


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_jobs_match_brute_force(spark, data_dir, folder, scratch):
    tables = _tables(data_dir, folder)
    rows = brute.read_rows(f"{tables}/prose_lines.parquet", ["line_id", "value"])
    counts = Counter(w for _, v in rows for w in brute.words(v))

    got = {r["token"]: r["cnt"] for r in T.word_count_job(spark, tables, out_dir=scratch).collect()}
    assert got == dict(counts)
    assert sum(got.values()) == sum(len(brute.words(v)) for _, v in rows)

    assert [(r["token"], r["cnt"]) for r in T.top_words_job(spark, tables, 20).collect()] == brute.top(counts, 20)

    toks = {(r["line_id"], r["pos"]): r["token"] for r in T.prose_tokens_job(spark, tables).collect()}
    assert toks == {(lid, i + 1): w for lid, v in rows for i, w in enumerate(brute.words(v))}

    pairs = {(r["first"], r["second"]): r["cnt"] for r in T.word_pair_counts_job(spark, tables).collect()}
    assert pairs == dict(Counter(p for _, v in rows for p in brute.word_pairs(v)))

    n = sum(counts.values())
    phi = 0.001
    heavy = {r["token"]: r["est_cnt"] for r in T.approx_top_words_job(spark, tables, phi).collect()}
    for w, c in counts.items():
        if c > phi * n:
            assert w in heavy
        if c < phi * n / 2:
            assert w not in heavy
    for w, est in heavy.items():
        assert abs(est - counts[w]) <= phi * n / 10


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_choices_in_country_matches_brute_force(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    cols = ["src_file", "src_line", "country", "dev_type"]
    rows = set(brute.read_rows(f"{tables}/responses.parquet", cols))
    counts = Counter()
    for _, _, country, dev in rows:
        if country == "Country" and dev == "DevType":
            continue
        if country == "China" and dev is not None and dev not in ("NA", "0"):
            counts.update(brute.clean_tokens(dev))
    for k in (10, 3, 0):
        got = [(r["token"], r["cnt"]) for r in S.top_choices_in_country_job(spark, tables, "China", k).collect()]
        assert got == brute.top(counts, k)


def test_tokenisers_on_random_texts(spark):
    import random

    rng = random.Random(7)
    alphabet = ["a", "b", "é", "工", "1", "+", ".", ";", " ", " ", "\n", "\r", "\r\n", "\u0085", " ", "\t", "\U0001D400"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, value STRING").select(
        "i", clean_tokens("value").alias("c"), split_choices("value").alias("r"), split_words("value").alias("w"),
        prose_word_pairs("value").alias("p"),
    )
    for row in df.collect():
        t = texts[row["i"]]
        assert row["c"] == brute.clean_tokens(t), repr(t)
        assert row["r"] == brute.raw_choices(t), repr(t)
        assert row["w"] == brute.words(t), repr(t)
        assert [(p["first"], p["second"]) for p in row["p"]] == brute.word_pairs(t), repr(t)
