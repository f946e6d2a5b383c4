"""Quality rules: text statistics, and divergence from the language's usual text.

References are counted from the whole collection: for every language how often
each character class occurs, and each word that makes up at least a thousandth
of the language's words.  A document is compared with every language by the
Jensen-Shannon distance of the two kinds of histograms, and judged by the one
that is nearest in both together.  Most words are rare, so a text without any
common word is not far by its histogram; it is told by how much of it the
language's common words make up.  Very short documents say too little for a
verdict.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workers import send_package
from tabulon.session import run_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COMMON_SHARE = 0.001  # of a language's words; so there are at most 1000 common words
LEAST_WORDS = 20  # for a verdict by divergence
LEAST_COMMON = 7  # common words that usual text of a document's length has, for a verdict by their part
FARTHEST_CLASSES = 0.28
FARTHEST_WORDS = 0.5
LONG = 100  # words; in shorter texts chance alone moves the histogram of single words that far

# Classes of UTF-8 bytes: other letters count by their first byte.
CLASSES = ["lower", "upper", "digit", "space", "point", "symbol", "other"]
_CLASS_OF = np.full(256, 5)
_CLASS_OF[list(range(97, 123))] = 0
_CLASS_OF[list(range(65, 91))] = 1
_CLASS_OF[list(range(48, 58))] = 2
_CLASS_OF[[9, 10, 11, 12, 13, 32]] = 3
_CLASS_OF[list(b".,;:!?'\"()-")] = 4
_CLASS_OF[192:] = 6
_CLASS_OF[128:192] = 7  # later bytes of a character; not counted


def class_counts(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(_CLASS_OF, counts, 8)[: len(CLASSES)]


def js_distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Square root of the Jensen-Shannon divergence in bits: 0 (equal) to 1 (nothing shared)."""
    if not counts.sum() or not reference.sum():
        return 1.0
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / m), 0).sum() + np.where(q > 0, q * np.log2(q / m), 0).sum()
    return float(np.sqrt(max(0.0, bits / 2)))


def lacks_common_words(common: float, words: int, usual: float) -> bool:
    """Whether ``common`` of ``words`` is far from the part that common words usually make up.

    Far is more than half as far as a text without any common word.
    """
    if words * usual < LEAST_COMMON:
        return False
    reference = np.array([usual, 1 - usual])
    return js_distance(np.array([common, words - common]), reference) > js_distance(np.array([0, 1]), reference) / 2


def repeated_window_words(ids: np.ndarray) -> int:
    """Words that lie in a window of five words occurring at least twice."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    # Windows are numbered exactly: pairs of numbers are renumbered word by word.
    windows = ids[:n]
    for i in range(1, WINDOW):
        _, windows = np.unique(windows * (len(ids) + 1) + ids[i : n + i], return_inverse=True)
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word and class counts of a task's documents by language."""
    for docs in batches:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}
        for lang, text in zip(docs.lang, docs.text):
            data = text.encode("utf-8", "surrogatepass")
            words.setdefault(lang, Counter()).update(data.lower().split())
            classes[lang] = classes.get(lang, 0) + class_counts(data)
        for lang, counter in words.items():
            yield pd.DataFrame({"lang": lang, "word": list(counter), "class": None, "n": list(counter.values())})
            yield pd.DataFrame({"lang": lang, "word": None, "class": CLASSES, "n": classes[lang].astype(np.int64)})


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, dict[bytes, float]]]:
    """For each language of ``docs`` its class counts and the shares of its common words.

    Counts cover every document with a language and a text.  What reaches the
    driver is at most a thousand words per language.
    """
    send_package(docs.sparkSession)
    counted = docs.filter("lang is not null and text is not null").select("lang", "text").mapInPandas(
        _count, "lang string, word binary, class string, n bigint")
    # Saved, as both the words of a language and its common ones are read from it.
    folder = run_dir(docs.sparkSession, "language_references")
    counted.groupBy("lang", "word", "class").agg(F.sum("n").alias("n")).write.parquet(folder)
    totals = docs.sparkSession.read.parquet(folder)
    words = totals.filter("word is not null").groupBy("lang").agg(F.sum("n").alias("words"))
    common = totals.join(words, "lang").filter(
        F.col("class").isNotNull() | (F.col("n") >= F.col("words") * COMMON_SHARE))
    references: dict = {}
    for row in common.collect():
        classes, shares = references.setdefault(row["lang"], (np.zeros(len(CLASSES)), {}))
        if row["class"] is not None:
            classes[CLASSES.index(row["class"])] = row["n"]
        else:
            shares[bytes(row["word"])] = row["n"] / row["words"]
    return references


def quality_rules(docs: DataFrame, references=None) -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    windows.  ``kept`` is false for those, and for documents of at least
    LEAST_WORDS words that lie farther from the nearest language than
    FARTHEST_CLASSES or, if LONG, FARTHEST_WORDS, or that have far from the usual
    part of its common words.  Null texts have no words.  Where no
    document bears a language, nothing is judged by divergence.  Repeated rows
    are judged one by one, and other columns are not used.
    """
    send_package(docs.sparkSession)
    references = language_references(docs) if references is None else references
    names = sorted({w for _, shares in references.values() for w in shares})
    place = {w: i for i, w in enumerate(names)}
    usual = []
    for classes, shares in references.values():
        histogram = np.zeros(len(names) + 1)
        for word, share in shares.items():
            histogram[place[word]] = share
        histogram[-1] = max(0.0, 1 - histogram.sum())  # all other words
        usual.append((classes, histogram))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                text = text or ""
                data = text.encode("utf-8", "surrogatepass")
                words = data.split()
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__  # new words get the next number
                ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                n = len(words)
                repeated = repeated_window_words(ids)
                failed = n < 10 or 100 * repeated > 20 * n
                by_class, by_word, near = None, None, True
                if n >= LEAST_WORDS and usual:
                    histogram = np.zeros(len(names) + 1)
                    for word, times in zip(numbers, np.bincount(ids).tolist()):
                        histogram[place.get(word.lower(), -1)] += times
                    classes = class_counts(data)
                    distances = [(js_distance(classes, c), js_distance(histogram, w)) for c, w in usual]
                    nearest = min(range(len(usual)), key=lambda i: sum(distances[i]))
                    by_class, by_word = distances[nearest]
                    shares = usual[nearest][1]
                    near = (by_class <= FARTHEST_CLASSES and (n < LONG or by_word <= FARTHEST_WORDS)
                            and not lacks_common_words(histogram[:-1][shares[:-1] > 0].sum(), n, 1 - shares[-1]))
                spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
                rows.append((doc_id, n, len(text) - spaces, sum(map(text.count, SYMBOLS)), repeated_lines(text),
                             repeated, failed, near and not failed, by_class, by_word))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
               "kept", "class_distance", "word_distance"]
    kinds = ["string"] + ["bigint"] * 5 + ["boolean"] * 2 + ["double"] * 2
    # Ids pass through Python as text: beside a null, pandas would make floats of them.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        judge, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds))
    ).withColumn("doc_id", F.col("doc_id").cast("bigint"))
