"""Topics are found from words that occur together.  All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from tabulon.operators import topics


def test_exp_digamma():
    """Known values of digamma at 1 and 1/2, and its recurrence."""
    euler = 0.5772156649015329
    assert np.allclose(topics.exp_digamma(np.array([1.0, 0.5])), np.exp([-euler, -euler - 2 * np.log(2)]), rtol=1e-7)
    x = np.array([0.1, 3.0, 400.0])
    assert np.allclose(topics.exp_digamma(x + 1), topics.exp_digamma(x) * np.exp(1 / x), rtol=1e-6)


def _alone(numbers, table):
    """Expected words by topic of one text, and each word's parts, by a plain loop."""
    k = len(table)
    counts = np.full(k, (1 + len(numbers)) / k)
    for _ in range(200):
        parts = np.array([table[:, n] * topics.exp_digamma(counts) for n in numbers])
        parts /= parts.sum(1, keepdims=True)
        counts = 1 / k + parts.sum(0)
    return counts, parts


@pytest.mark.parametrize("piece", [7, topics.PIECE])
def test_texts_read_together_give_what_each_gives_alone(monkeypatch, piece):
    monkeypatch.setattr(topics, "PIECE", piece)
    monkeypatch.setattr(topics, "SETTLED", 0)
    monkeypatch.setattr(topics, "MOST_STEPS", 200)
    random = np.random.default_rng(5)
    table = topics._likely(random.gamma(1.0, 1.0, (3, 12)))
    texts = [random.integers(0, 12, size).tolist() for size in (3, 9, 1, 20, 4, 2)]
    found = [topics.infer(*p, table) for p in topics._pieces(pa.array([[0], *texts])[1:])]
    for got, part in zip((np.concatenate(f, axis=1) for f in zip(*found)), (0, 1)):
        want = [_alone(t, table)[part] for t in texts]
        assert np.allclose(got.T, want if part == 0 else np.concatenate(want), atol=1e-6)


def test_every_word_counts_in_every_round(spark):
    """Over all topics, a word's count moves towards its occurrences, none lost and none twice."""
    texts = [[i % 12] * (i % 5) for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id bigint, numbers array<int>").repartition(3)
    got = topics.fit_topics(rows, 12, 3, 2, seed=1)
    want = np.random.default_rng(1).gamma(100.0, 0.01, (3, 12)).sum(0)
    for done in (1, 2):
        want += (1024 + done) ** -0.51 * (1 + np.bincount(sum(texts, []), minlength=12) - want)
    assert np.allclose(got.sum(0), want, rtol=1e-9)
