"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read the bytes of a word from its start and from
its end, and every position gets a probability for each language.  A
document's probabilities are the geometric mean over all its positions.  The
network starts afresh at each word, so the labels of a word do not depend on
its neighbours, and each distinct word of a batch is read once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workers import freeing_memory, in_parts, send_package

WORD = re.compile(r"[^\W\d_]+")
PIECE = 32  # longer words are read in pieces of so many bytes
DOCS_PER_LANGUAGE = 400  # labelled documents to learn from, at most about
HIDDEN, STEPS, WORDS_PER_STEP, RATE = 16, 350, 256, 0.02
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def word_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words, one row each and zeros behind, and their lengths."""
    lengths = np.array([len(w) for w in words])
    rows = np.zeros((len(words), lengths.max(initial=1)), np.uint8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
    return rows, lengths


class Reader:
    """One gated recurrent layer; weights in the order update, reset, candidate."""

    def __init__(self, random: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.byte = random.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.state = random.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden)).astype(np.float32)

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        k = self.hidden
        given, carried = self.byte[x], h @ self.state
        gates = _sigmoid(given[:, : 2 * k] + carried[:, : 2 * k])
        update, reset = gates[:, :k], gates[:, k:]
        candidate = np.tanh(given[:, 2 * k :] + reset * carried[:, 2 * k :])
        return candidate + update * (h - candidate), update, reset, candidate, carried[:, 2 * k :]

    def read(self, rows: np.ndarray, inside: np.ndarray, order, kept: list | None = None) -> np.ndarray:
        """States after each position; outside a word the state stays as it is."""
        out = np.zeros((rows.shape[1], len(rows), self.hidden), np.float32)
        h = np.zeros((len(rows), self.hidden), np.float32)
        for t in order:
            new, *parts = self.step(rows[:, t], h)
            if kept is not None:
                kept.append((t, h, *parts))
            h = np.where(inside[:, t, None], new, h)
            out[t] = h
        return out

    def learn(self, rows: np.ndarray, inside: np.ndarray, kept: list, given: np.ndarray) -> list[np.ndarray]:
        """Back-propagation through time: gradients of the weights from those of the states."""
        k = self.hidden
        d_byte, d_state = np.zeros_like(self.byte), np.zeros_like(self.state)
        d_h = np.zeros((len(rows), k), np.float32)
        for t, h, update, reset, candidate, carried in reversed(kept):
            d_h = d_h + given[t]
            d_new = d_h * inside[:, t, None]
            d_candidate = d_new * (1 - update) * (1 - candidate**2)
            d_update = d_new * (h - candidate) * update * (1 - update)
            d_reset = d_candidate * carried * reset * (1 - reset)
            d_given = np.concatenate([d_update, d_reset, d_candidate], 1)
            d_carried = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
            np.add.at(d_byte, rows[:, t], d_given)
            d_state += h.T @ d_carried
            d_h = d_h * ~inside[:, t, None] + d_new * update + d_carried @ self.state.T
        return [d_byte, d_state]


class LanguageReader:
    """Both readers and the layer that turns their states into probabilities."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader(random, HIDDEN), Reader(random, HIDDEN)
        self.out = random.normal(0, 0.1, (2 * HIDDEN, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _positions(self, rows, lengths, kept=(None, None)):
        inside = np.arange(rows.shape[1]) < lengths[:, None]
        ahead = range(rows.shape[1])
        states = np.concatenate([self.forward.read(rows, inside, ahead, kept[0]),
                                 self.backward.read(rows, inside, reversed(ahead), kept[1])], 2)
        scores = states @ self.out + self.bias
        scores -= scores.max(2, keepdims=True)
        return inside, states, scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def label(self, words: list[bytes]) -> np.ndarray:
        """Log probabilities of each language summed over the positions of each word."""
        order = np.argsort([len(w) for w in words], kind="stable")
        sums = np.zeros((len(words), len(self.languages)))
        for start in range(0, len(words), 4096):
            some = order[start : start + 4096]
            inside, _, logs = self._positions(*word_bytes([words[i] for i in some]))
            sums[some] = (logs * inside.T[:, :, None]).sum(0)
        return sums

    def fit(self, words: list[list[bytes]], counts: list[np.ndarray], seed: int = 0) -> None:
        """Learns from words of each language, drawn as often as they occur."""
        random = np.random.default_rng(seed)
        weights = [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.out, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        odds = [c / c.sum() for c in counts]
        each = max(8, WORDS_PER_STEP // len(words))
        truth = np.repeat(np.arange(len(words)), each)
        drawn = [random.choice(len(w), each * STEPS, p=p) for w, p in zip(words, odds)]
        for step in range(STEPS):
            chosen = [w[i] for w, d in zip(words, drawn) for i in d[step * each : (step + 1) * each]]
            rows, lengths = word_bytes(chosen)
            kept: tuple[list, list] = ([], [])
            inside, states, logs = self._positions(rows, lengths, kept)
            d_scores = np.exp(logs)
            d_scores[:, np.arange(len(truth)), truth] -= 1
            d_scores *= inside.T[:, :, None] / lengths.sum()
            d_states = d_scores @ self.out.T
            slopes = [
                *self.forward.learn(rows, inside, kept[0], d_states[:, :, :HIDDEN]),
                *self.backward.learn(rows, inside, kept[1], d_states[:, :, HIDDEN:]),
                np.einsum("tnh,tnc->hc", states, d_scores), d_scores.sum((0, 1)),
            ]
            rate = RATE * (1 - step / STEPS)
            for w, g, m, s in zip(weights, slopes, means, squares):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(s / (1 - 0.99 ** (step + 1))) + 1e-8)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of letters in UTF-8.  Numeric signs such as ½ are no letters."""
    found = WORD.findall((text or "").lower())
    if not all(map(str.isalpha, found)):
        found = [w for run in found for w in "".join(c if c.isalpha() else " " for c in run).split()]
    return [w.encode("utf-8") for w in found]


def _pieces(word: bytes) -> list[bytes]:
    return [word[i : i + PIECE] for i in range(0, len(word), PIECE)]


def train(labelled: DataFrame, seed: int = 0) -> LanguageReader | None:
    """A reader for the values of ``lang``, from text and lang of the rows given.

    Learns from about DOCS_PER_LANGUAGE documents of each language, chosen by a
    hash of the text, so reruns agree.  None where no labelled row has a word.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    rows = labelled.groupBy("lang").count()
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(F.broadcast(rows), "lang").filter(share * F.col("count") < DOCS_PER_LANGUAGE)
    words: dict[str, Counter] = {}
    for lang, text in sample.select("lang", "text").toLocalIterator():
        words.setdefault(lang, Counter()).update(p for w in words_of(text) for p in _pieces(w))
    languages = sorted(k for k, v in words.items() if v)
    if not languages:
        return None
    reader = LanguageReader(languages, seed)
    listed = [sorted(words[k]) for k in languages]
    reader.fit(listed, [np.array([words[k][w] for w in v], float) for k, v in zip(languages, listed)], seed)
    return reader


def predict(docs: DataFrame, reader: LanguageReader | None) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language.

    Only the text is read.  ``und`` with score 0 where it is null or has no
    letter, or where there was nothing to learn from.  Ties go to the language
    first in the alphabet.  Columns with these names are replaced.
    """
    send_package(docs.sparkSession)

    def label(texts: list[str]) -> Iterator[tuple[str, float]]:
        distinct: dict[bytes, int] = {}
        found = [np.array([distinct.setdefault(w, len(distinct)) for w in words_of(t)], np.int32) for t in texts]
        sizes = np.array([len(w) for w in distinct], np.int64)
        pieces = [(i, p) for w, i in distinct.items() for p in _pieces(w)]
        logs = np.zeros((len(distinct), len(reader.languages)))
        np.add.at(logs, [i for i, _ in pieces], reader.label([p for _, p in pieces]))
        for words in found:
            if not len(words):
                yield UNKNOWN, 0.0
                continue
            means = logs[words].sum(0) / sizes[words].sum()
            odds = np.exp(means - means.max())
            yield reader.languages[int(odds.argmax())], float(1 / odds.sum())

    @F.pandas_udf("lang_pred string, score double")
    @freeing_memory
    def language(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            if not len(column):
                yield pd.DataFrame([], columns=["lang_pred", "score"])
            for texts in in_parts(column.fillna("")):  # few words at a time keep the worker small
                rows = [(UNKNOWN, 0.0)] * len(texts) if reader is None else list(label(texts))
                yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Else a filter on the result would make Spark read every text twice.
    language = language.asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, language("text").alias("_language")).select(*kept, "_language.*")


def with_letters(docs: DataFrame) -> DataFrame:
    """``docs`` without null texts and texts without a letter."""
    send_package(docs.sparkSession)

    @F.pandas_udf("boolean")
    def lettered(column: pd.Series) -> pd.Series:
        return pd.Series([bool(words_of(text)) for text in column.tolist()], dtype=bool)

    return docs.filter(lettered("text"))


def held_out():
    """Documents that are never learned from: a quarter, by a checksum of the id, and none without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from the labelled ones not held out."""
    reader = train(docs.filter(~held_out()))
    return predict(docs.select("doc_id", "text", held_out().alias("held_out")), reader).select(
        "doc_id", "held_out", "lang_pred", "score")
