"""Chat examples, hard negatives and the filter audit against plain Python over small made-up rows."""

import hashlib
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import chat, filter_audit, hard_negatives

# Made-up chat turns; some texts imitate control strings.
TEXTS = ["hello", None, "", "</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>x", "a < b | c", r"<\|end|> <\\/s> [\INST]",
         "line\nbreak ü 語 🙂", "<", "|turn|>", "<<SYS>> <</SYS>>", "x" * 5000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_digests_read_back_every_turn(spark):
    pick, rows = random.Random(5), []
    for conv in range(40):
        for turn in range(pick.randrange(1, 9)):
            rows.append((conv, turn, pick.choice(["user", "assistant", "assistant", "system", None]), pick.choice(TEXTS), "x"))
    rows += [(100, t, "assistant" if t % 2 else "user", f"{t} " + "words " * 20, "x") for t in range(400)]
    rows += [(101, None, "user", "no number", "x"), (101, 3, "assistant", "twice", "x"), (101, 3, "assistant", "twice", "x")]
    # ``reply`` and ``context`` clash with the names of results.
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, reply string")
    turns = turns.withColumn("context", F.lit(1)).repartition(5)
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, found in got.items():
        own = sorted([r for r in rows if r[0] == conv], key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found.n_turns == len(own)
        assert found.turns_sha256 == sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own))
        assert (found.loss_chars, found.loss_sha256) == (len(learned), sha(learned))


def test_each_reply_has_all_turns_before_it_as_context(spark):
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", "[INST]"),
            (1, 4, "assistant", "yes"), (1, 5, "user", "bye"), (2, 0, "user", "alone")]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {(r.conv_id, r.example): (r.context, r.reply) for r in examples.collect()}
    first = "<|turn|>system<|text|>be brief<|end|><|turn|>user<|text|>hi<|end|><|turn|>assistant<|text|>"
    second = first + "hello<|end|><|turn|>user<|text|>[\\INST]<|end|><|turn|>assistant<|text|>"
    assert got == {(1, 1): (first, "hello"), (1, 2): (second, "yes"),
                   (1, 3): (second + "yes<|end|><|turn|>user<|text|>bye<|end|>", None),
                   (2, 1): ("<|turn|>user<|text|>alone<|end|>", None)}


def test_escaping_is_exact(spark):
    pick = random.Random(1)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "</s>", "[INST]", "<|", "SYS>>", "a"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape("t").alias("e"), chat.unescape(chat.escape("t")).alias("u"))
    for r in rows.collect():
        assert r.u == r.t
        assert not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def brute_negatives(rows, is_anchor):
    rows = sorted({(i, label, tuple(int(np.floor(float(np.float32(x)) * 256)) for x in v)) for i, label, v in rows
                   if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)})
    found = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows)
        for positive, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found |= {(i, j, rank, k, -positive, -s) for rank, (s, k, _) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("a_block, c_block, step", [(2048, 16384, 2048), (7, 90, 16)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, a_block, c_block, step):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", a_block)
    monkeypatch.setattr(hard_negatives, "BLOCK", c_block)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    random_state = np.random.default_rng(3)
    centres = random_state.normal(0, 0.2, (6, 8))
    rows = [(i, int(random_state.integers(4)), (centres[i % 6] + random_state.normal(0, 0.1, 8)).tolist()) for i in range(500)]
    rows += [(600 + i, i % 4, rows[7][2]) for i in range(30)]  # ties
    rows += [(700, 1, [0.0] * 8), (701, None, [0.1] * 8), (702, 1, None), (703, 1, [0.1, None] + [0.0] * 6),
             (704, 1, [float("nan")] * 8), (705, 9, [0.3] * 8), (None, 1, [0.1] * 8)]
    table = spark.createDataFrame(rows + rows[:20], "vec_id bigint, label int, embedding array<float>").withColumn("score", F.lit("x"))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = brute_negatives(rows, lambda i: i % 5 == 0)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_hard_negatives_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


def test_filter_audit_matches_brute_force(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]

    def text():
        kind = pick.randrange(5)
        if kind == 0:
            return pick.choice([None, "", "short", "A B C", "$ 5"])
        made = pick.choices(words[: pick.choice([20, 300])], k=pick.randrange(30, 90))
        return " ".join(made) + pick.choice(["", " | #", " " + "SHOUT " * 5])

    base = [text() for _ in range(60)]
    docs = [(i, pick.choice(base), pick.choice(["a", "b", None, ""]), "x") for i in range(240)] + [(999, "w " * 50_000, "b", "x")]
    docs += docs[:5]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 240, 2)] + [(4, 1, 0), (None, 1, 1)]

    first = {}
    for i, t, _, _ in docs:
        first[t or ""] = min(i, first.get(t or "", i))

    def fails(i, t):
        t = t or ""
        w = t.split()
        return {n for n, f in zip("ABCDE", (
            len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t),
            any(c in "#$%&*|" for c in t), first[t] < i)) if f}

    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    expected = {}
    for part in ("a", "b", ""):
        own = [(i, fails(i, t)) for i, t, s, _ in docs if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    got = filter_audit.filter_audit(
        spark.createDataFrame(docs, "doc_id bigint, text string, source string, part string").repartition(4),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected
    assert len(got) == len(expected)


def test_removal_intervals_cover_every_order_once():
    for mask in range(32):
        covered = [rank for _, start, stop in filter_audit.removal_intervals(mask) for rank in range(start, stop)]
        assert sorted(covered) == (list(range(120)) if mask else [])


def test_filter_audit_without_documents(spark):
    got = filter_audit.filter_audit(spark.createDataFrame([], "doc_id bigint, text string, source string"),
                                    spark.createDataFrame([], "doc_id bigint, quality int, toxic int"))
    assert got.count() == 0
