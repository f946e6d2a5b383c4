"""Scoring texts with a hidden Markov language model.

The model draws a latent state for every token and the word from the state.
Every word with OWN_COUNT occurrences in the training texts has a probability
of its own in each state; rarer ones are grouped by how often they occur, and
within a group a word's probability follows its smoothed count.  States are
learned by Baum-Welch: every task sums the expected counts of its own texts,
and the sums make the next model.  The first rounds find the states from the
most common words, with all others in groups; the last one counts every word
by state.  That table of words stays distributed: each part of the texts gets
the rows of its own words.  A text's probability comes from the forward
recursion over all of its tokens.

Words are counted over the whole collection without holding the vocabulary in
one place: texts are stored in parts of bounded size as positions in the
part's own word list, and each list gets the collection's counts back.  The
lists are divided into slices by the words' hashes, and all lists' slices with
the same words meet.  A slice travels as one row of packed numbers, in the
order of its list, so no row is ever made for a single word of a part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.workers import send_package
from tabulon.session import run_dir

END = b""  # the token after the last word
PART_BYTES = 8_000_000  # text of one part; a longer text is a part by itself
SLICE_WORDS = 1_000_000  # listed words that meet in one task
COMMON_SHARE = 0.001  # of all tokens; so at most 1000 common words find the states
OWN_COUNT = 50  # occurrences from which a word has emissions of its own
BANDS = 64  # groups of other words, by powers of two of their count
STATES, ROUNDS = 4, 5
TRAINING_SEGMENT, SEGMENT = 64, 256
BATCH = 2048  # pieces read side by side, few enough for the processor's cache
SCALE_EVERY = 8  # tokens; so many probabilities multiplied stay far above the smallest number


def _numbers() -> defaultdict[bytes, int]:
    """Gives each new word the next number."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each text, and one for each part with its word list."""
    number, rows, places, size = 0, [], _numbers(), 0

    def finish() -> pd.DataFrame:
        part = TaskContext.get().partitionId() << 32 | number
        total, learned = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        for _, held_out, ids in rows:
            times = np.bincount(ids, minlength=len(places))
            total += times
            learned += 0 if held_out else times
        order = np.argsort(-total, kind="stable")  # small numbers for frequent words are stored compactly
        moved = np.empty(len(places), np.uint32)
        moved[order] = np.arange(len(places))
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in places], np.uint64).view(np.int64)
        out = [(part, doc_id, held_out, moved[ids].tobytes(), None, None) for doc_id, held_out, ids in rows]
        out.append((part, None, None, None, hashes[order].tobytes(), learned[order].tobytes()))
        frame = pd.DataFrame(out, columns=["part", "doc_id", "held_out", "tokens", "words", "learned"])
        frame["listed"], frame["trained"] = [0] * len(rows) + [len(places)], [0] * len(rows) + [learned.sum()]
        return frame.astype({"held_out": "boolean"})

    for batch in batches:
        for doc_id, held_out, text in zip(batch.doc_id, batch.held_out, batch.text):
            data = (text or "").encode("utf-8", "surrogatepass")
            words = data.lower().split()
            words.append(END)
            rows.append((doc_id, held_out, np.fromiter(map(places.__getitem__, words), np.uint32, len(words))))
            size += len(data)
            if size >= PART_BYTES:
                yield finish()
                number, rows, places, size = number + 1, [], _numbers(), 0
    if rows:
        yield finish()


def _sliced(words: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a list's words slice by slice, and where each slice begins."""
    own = words % slices
    order = np.argsort(own, kind="stable")
    return order, np.searchsorted(own[order], np.arange(slices + 1))


def _slices(lists: DataFrame, slices: int, columns: list[str]) -> DataFrame:
    """A row for each part and slice, with that slice of the packed ``columns``, the first of which holds the words."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, *packed in batch.itertuples(index=False):
                packed = [_numbers_of(data) for data in packed]
                order, starts = _sliced(packed[0], slices)
                used = np.flatnonzero(np.diff(starts))
                yield pd.DataFrame({"part": part, "slice": used} | {
                    c: [data[order[starts[i] : starts[i + 1]]].tobytes() for i in used] for c, data in zip(columns, packed)})

    return lists.select("part", *columns).mapInPandas(
        cut, "part bigint, slice bigint, " + ", ".join(f"{c} binary" for c in columns))


def _joined_slices(found: pd.DataFrame, column: str, kind=np.int64) -> np.ndarray:
    """The numbers of a part's slices, one slice after another."""
    return _numbers_of(b"".join(found.sort_values("slice")[column]), kind)


def segments(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the pieces that sequences lying one after another are cut into."""
    pieces = -(-lengths // longest)
    first = np.repeat(np.cumsum(lengths) - lengths, pieces)
    turn = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return first + turn * longest, np.minimum(longest, np.repeat(lengths, pieces) - turn * longest)


class MarkovModel:
    """Start, transition and class probabilities of the latent states."""

    def __init__(self, frequencies: np.ndarray, states: int = STATES, seed: int = 0):
        random = np.random.default_rng(seed)
        emit = frequencies * random.uniform(0.5, 1.5, (states, len(frequencies)))
        self.set(np.ones(states), np.eye(states) * 20 * states + 1, emit)

    def set(self, start: np.ndarray, change: np.ndarray, emit: np.ndarray) -> None:
        self.start = (start + 1e-6) / (start + 1e-6).sum()
        self.change = (change + 1e-6) / (change + 1e-6).sum(1, keepdims=True)
        # Half a token for a class not met, such as that of unseen words, shared by the states.
        shares = emit.sum(1, keepdims=True) / emit.sum()
        emit = np.maximum(emit, 0.5 * shares + 1e-9)
        self.emit = emit / emit.sum(1, keepdims=True)

    def _pieces(self, classes: np.ndarray, lengths: np.ndarray, longest: int):
        """The recursion over each piece of the sequences, as a matrix scaled to sum one, and the log of its scale.

        Pieces of all sequences are multiplied out side by side.  The first
        token of a sequence comes from the start probabilities, whatever the state before it.
        """
        k = len(self.start)
        begins, sizes = segments(lengths, longest)
        opening = np.isin(begins, (np.cumsum(lengths) - lengths)[lengths > 0])
        order = np.argsort(-sizes, kind="stable")
        steps, logs = np.empty((len(begins), k, k)), np.zeros(len(begins))
        emit = np.ascontiguousarray(self.emit.T)
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            start, size = begins[some], sizes[some]
            active = np.searchsorted(-size, -np.arange(size[0]), side="left")
            product, log = np.where(opening[some][:, None, None], self.start, self.change), np.zeros(len(some))
            for t, n in enumerate(active):
                now = (product[:n].reshape(-1, k) @ self.change).reshape(n, k, k) if t else product
                now = now * emit[classes[start[:n] + t]][:, None]
                if t % SCALE_EVERY == SCALE_EVERY - 1:
                    scale = now.reshape(n, -1) @ np.ones(k * k)
                    now /= scale[:, None, None]
                    log[:n] += np.log10(scale)
                product[:n] = now
            scale = product.sum((1, 2))
            steps[some], logs[some] = product / scale[:, None, None], log + np.log10(scale)
        return begins, sizes, opening, steps, logs

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Expected counts of starts, transitions and classes (one round of Baum-Welch).

        Sequences are read in pieces side by side; each piece gets the states
        before it and the odds of all that follows it from the other pieces.
        """
        k = len(self.start)
        begins, sizes, opening, steps, _ = self._pieces(classes, lengths, TRAINING_SEGMENT)
        entering, leaving = np.full((len(begins), k), 1 / k), np.ones((len(begins), k))
        pieces = -(-lengths // TRAINING_SEGMENT)
        first = np.cumsum(pieces) - pieces
        longest = np.argsort(-pieces, kind="stable")
        more = [first[longest[: np.searchsorted(-pieces[longest], -turn, side="left")]] + turn
                for turn in range(1, pieces.max(initial=0))]  # pieces that follow another
        for at in more:
            now = np.einsum("ij,ijk->ik", entering[at - 1], steps[at - 1])
            entering[at] = now / now.sum(1, keepdims=True)
        for at in reversed(more):
            now = np.einsum("ijk,ik->ij", steps[at], leaving[at])
            leaving[at - 1] = now / now.sum(1, keepdims=True)

        starts, changes, odds, one = np.zeros(k), np.zeros((k, k)), np.empty((len(classes), k)), np.ones(k)
        order = np.argsort(-sizes, kind="stable")
        emit = np.ascontiguousarray(self.emit.T)
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            start, size, opens = begins[some], sizes[some], opening[some]
            active = np.searchsorted(-size, -np.arange(size[0]), side="left")
            seen = [emit[classes[start[:n] + t]] for t, n in enumerate(active)]
            ahead = [np.where(opens[:, None], self.start, entering[some] @ self.change) * seen[0]]
            for t in range(1, size[0]):
                now = ahead[-1][: active[t]] @ self.change * seen[t]
                ahead.append(now if t % SCALE_EVERY else now / (now @ one)[:, None])
            after = leaving[some]
            behind = after[: active[-1]]
            for t in range(size[0] - 1, -1, -1):
                now = ahead[t] * behind
                now /= (now @ one)[:, None]
                odds[start[: active[t]] + t] = now
                later = seen[t] * behind
                before = ahead[t - 1][: active[t]] if t else entering[some]
                if t == 0:
                    starts += now[opens].sum(0)
                    before, later = before[~opens], later[~opens]
                carried = later @ self.change.T
                scale = np.einsum("ij,ij->i", before, carried)
                changes += self.change * (before.T @ (later / scale[:, None]))
                if t:
                    behind = after[: active[t - 1]].copy()
                    behind[: active[t]] = carried if t % SCALE_EVERY else carried / (carried @ one)[:, None]
        counts = [np.bincount(classes, odds[:, s], emit.shape[0]) for s in range(k)]
        return [starts, changes, np.array(counts)]

    def log10(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log probability of each sequence, by the forward recursion from piece to piece."""
        _, _, _, steps, logs = self._pieces(classes, lengths, SEGMENT)
        pieces = -(-lengths // SEGMENT)
        first = np.cumsum(pieces) - pieces
        state, total = np.full((len(lengths), len(self.start)), 1 / len(self.start)), np.zeros(len(lengths))
        order = np.argsort(-pieces, kind="stable")
        for turn in range(pieces.max(initial=0)):
            some = order[: np.searchsorted(-pieces[order], -turn, side="left")]
            now = np.einsum("ij,ijk->ik", state[some], steps[first[some] + turn])
            scale = now.sum(1)
            state[some] = now / scale[:, None]
            total[some] += np.log10(scale) + logs[first[some] + turn]
        return total


def _numbers_of(data: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(data, kind)


def _band(count: np.ndarray) -> np.ndarray:
    """Groups of words by powers of two of their count; 0 for words never seen."""
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))).astype(np.int64) + 1, 0)


def _training_tokens(part) -> tuple[np.ndarray, np.ndarray]:
    """Kinds of the tokens, and lengths, of a part's texts that are learned from."""
    lengths, learned = _numbers_of(part.lengths), ~_numbers_of(part.held_out, bool)
    return _numbers_of(part.kinds, np.uint32)[np.repeat(learned, lengths)].astype(np.int64), lengths[learned]


def score_texts(docs: DataFrame, held_out, rounds: int = ROUNDS, seed: int = 0) -> DataFrame:
    """Log10 probabilities of every whole text under a unigram and the Markov model.

    Both learn from the rows where the condition ``held_out`` is false or null.  A null
    text is an empty one and consists of the end token.  Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score for every row; other columns are not used.
    """
    spark = docs.sparkSession
    send_package(spark)
    folder = run_dir(spark, "markov_scores")
    # Ids pass through Python as text: beside a null, pandas would make floats of them.
    held_out = F.coalesce(held_out, F.lit(False))
    docs.select(F.col("doc_id").cast("string").alias("doc_id"), held_out.alias("held_out"), "text").mapInPandas(
        _parts, "part bigint, doc_id string, held_out boolean, tokens binary, words binary, learned binary, "
                "listed bigint, trained bigint").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    listed, tokens = parts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("listed", "trained"))).first()
    slices = max(1, -(-listed // SLICE_WORDS))
    least = max(OWN_COUNT, tokens * COMMON_SHARE)

    def count_words(lists: pd.DataFrame) -> pd.DataFrame:
        """The collection's counts for each list of one slice, and a row about the slice's words."""
        words, which = np.unique(_numbers_of(b"".join(lists.words)), return_inverse=True)
        count = np.bincount(which, _numbers_of(b"".join(lists.learned)), len(words)).astype(np.int64)
        ends = np.cumsum([len(w) // 8 for w in lists.words])[:-1]
        seen, common = count > 0, count >= least
        band, mass = _band(count), count + 0.5
        about = {"types": seen.sum(), "common": words[common], "times": count[common],
                 "mass": np.bincount(band, mass * (seen & ~common), BANDS),
                 "rare": np.bincount(band, mass * (seen & (count < OWN_COUNT)), BANDS)}
        return pd.DataFrame({
            "part": [*lists.part, None], "slice": [*lists.slice, None],
            "counts": [*(c.tobytes() for c in np.split(count[which], ends)), None],
        } | {name: [None] * len(lists) + [value] for name, value in about.items()}).astype(
            {"part": "Int64", "slice": "Int64", "types": "Int64"})

    _slices(parts.filter("words is not null"), slices, ["words", "learned"]).groupBy("slice").applyInPandas(
        count_words, "part bigint, slice bigint, counts binary, types bigint, common array<bigint>, times array<bigint>, "
                     "mass array<double>, rare array<double>").write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    about = counts.filter("types is not null")
    types = about.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    # At most 1000 words, as each makes up a thousandth of all tokens.
    common = {r["common"]: (i, r["times"]) for i, r in enumerate(
        about.select(F.explode(F.arrays_zip("common", "times")).alias("w")).select("w.*").orderBy("common").collect())}
    mass, rare = np.zeros(BANDS), np.zeros(BANDS)
    for row in about.select(F.posexplode(F.arrays_zip("mass", "rare")).alias("band", "w")).groupBy("band").agg(
            F.sum("w.mass").alias("mass"), F.sum("w.rare").alias("rare")).collect():
        mass[row["band"]], rare[row["band"]] = row["mass"], row["rare"]
    mass[0] = rare[0] = 0.5  # words never seen
    frequencies = np.concatenate([mass, np.array([c + 0.5 for _, c in common.values()])])
    smoothed = tokens + 0.5 * (types + 1)

    def classify(texts: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        """One row for a part.  Kinds of tokens: bands, then the part's words with emissions of their own."""
        listed = texts.words.notna().to_numpy()
        words = _numbers_of(texts.words[listed].iloc[0])
        count = np.empty(len(words), np.int64)
        count[_sliced(words, slices)[0]] = _joined_slices(counted, "counts")
        band = _band(count)
        own = np.flatnonzero(count >= OWN_COUNT)
        kind, inside = band.astype(np.uint32), np.log10((count + 0.5) / rare[band].clip(0.5))
        kind[own], inside[own] = BANDS + np.arange(len(own)), 0.0
        tied = [BANDS + common[w][0] if w in common else b for w, b in zip(words[own].tolist(), band[own].tolist())]
        base = np.log10((count + 0.5) / smoothed)
        ids = [_numbers_of(t, np.uint32) for t in texts.tokens[~listed]]
        return pd.DataFrame({
            "part": texts.part.iloc[:1].to_numpy(), "doc_ids": [texts.doc_id[~listed].tolist()],
            "held_out": [texts.held_out[~listed].to_numpy(bool).tobytes()],
            "lengths": [np.array([len(i) for i in ids], np.int64).tobytes()],
            "known": [np.array([(count[i] > 0).sum() for i in ids], np.int64).tobytes()],
            "base": [np.array([base[i].sum() for i in ids]).tobytes()],
            "inside": [np.array([inside[i].sum() for i in ids]).tobytes()],
            "kinds": [kind[np.concatenate(ids)].tobytes()], "words": [words[own].tobytes()],
            "tied": [np.concatenate((np.arange(BANDS), np.array(tied, np.int64))).astype(np.int64).tobytes()]})

    counted = counts.filter("part is not null").select("part", "slice", "counts")
    parts.drop("learned", "listed", "trained").groupBy("part").cogroup(counted.groupBy("part")).applyInPandas(
        classify, "part bigint, doc_ids array<string>, held_out binary, lengths binary, known binary, base binary, "
                  "inside binary, kinds binary, words binary, tied binary").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    model = MarkovModel(frequencies, seed=seed)
    k = len(model.start)
    states = [f"s{i}" for i in range(k)]
    learned = texts.select("held_out", "lengths", "kinds", "words", "tied")
    for _ in range(rounds - 1):  # the last round counts single words
        def expect(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            sums = 0
            for batch in batches:
                for part in batch.itertuples():
                    kinds, lengths = _training_tokens(part)
                    sums = sums + np.concatenate([c.ravel() for c in model.expected(_numbers_of(part.tied)[kinds], lengths)])
            if np.ndim(sums):
                yield pd.DataFrame({"place": np.arange(len(sums)), "expected": sums})

        # A row for each state and class: some thousands, whatever the size of the collection.
        flat = np.zeros(k + k * k + model.emit.size)
        for row in learned.mapInPandas(expect, "place int, expected double").groupBy("place").agg(
                F.sum("expected").alias("expected")).collect():
            flat[row["place"]] = row["expected"]
        if not flat.any():
            break
        model.set(flat[:k], flat[k : k + k * k].reshape(k, k), flat[k + k * k :].reshape(k, -1))

    def expect_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Expected counts of starts, transitions and bands, numbered, and of each word by its hash."""
        start, change, emit = model.start, model.change, model.emit
        for batch in batches:
            for part in batch.itertuples():
                tied = _numbers_of(part.tied)
                own = MarkovModel(np.ones(1), k)
                own.start, own.change, own.emit = start, change, emit[:, tied]
                starts, changes, kinds = own.expected(*_training_tokens(part))
                found = pd.DataFrame(np.vstack((starts, changes, kinds.T)), columns=states)
                shared = 1 + k + BANDS
                words = _numbers_of(part.words)
                found["word"] = pd.array(np.concatenate((np.zeros(shared, np.int64), words)), "Int64")
                found.loc[: shared - 1, "word"] = pd.NA
                found["place"] = np.concatenate((np.arange(shared), np.full(len(words), -1)))
                yield found

    learned.mapInPandas(expect_words, ", ".join(f"{s} double" for s in states) + ", word bigint, place int").groupBy(
        "word", "place").agg(*(F.sum(s).alias(s) for s in states)).write.parquet(f"{folder}/expected")
    expected = spark.read.parquet(f"{folder}/expected")
    shared = np.zeros((1 + k + BANDS, k))
    for row in expected.filter("word is null").collect():
        shared[row["place"]] = [row[s] for s in states]
    by_word = expected.filter("word is not null")
    *totals, own_words = by_word.agg(*(F.coalesce(F.sum(s), F.lit(0.0)) for s in states), F.count(F.lit(1))).first()
    bands = shared[1 + k :].T
    totals = np.array(totals) + bands.sum(1)
    # Half a token more for each word and band in use, shared by the states.
    extra = 0.5 * (totals + 1e-6) / (totals + 1e-6).sum()
    used = rare > 0
    whole = totals + extra * (used.sum() + own_words)

    def look_up(lists: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        """The expected counts of the words of each list of one slice."""
        table = table.sort_values("word")
        words, values = table.word.to_numpy(), table[states].to_numpy()
        return pd.DataFrame({"part": lists.part, "slice": lists.slice, "expected": [
            values[np.searchsorted(words, _numbers_of(w))].tobytes() for w in lists.words]})

    def score(texts: pd.DataFrame, emissions: pd.DataFrame) -> pd.DataFrame:
        part = texts.iloc[0]
        words = _numbers_of(part.words)
        emit = np.empty((k, BANDS + len(words)))
        emit[:, :BANDS] = (bands + extra[:, None]) * used
        emit[:, BANDS + _sliced(words, slices)[0]] = _joined_slices(emissions, "expected", np.float64).reshape(-1, k).T + extra[:, None]
        final = MarkovModel(np.ones(1), k)
        final.set(shared[0], shared[1 : 1 + k], np.ones((k, 1)))
        final.emit = emit / whole[:, None]
        lengths = _numbers_of(part.lengths)
        likelihood = final.log10(_numbers_of(part.kinds, np.uint32), lengths)
        return pd.DataFrame({
            "doc_id": part.doc_ids, "held_out": _numbers_of(part.held_out, bool), "n_tokens": lengths,
            "n_known": _numbers_of(part.known), "train_tokens": tokens, "base_score": _numbers_of(part.base, np.float64),
            "score": likelihood + _numbers_of(part.inside, np.float64)})

    table = by_word.select(F.pmod("word", F.lit(slices)).alias("slice"), "word", *states)
    emissions = _slices(texts, slices, ["words"]).groupBy("slice").cogroup(table.groupBy("slice")).applyInPandas(
        look_up, "part bigint, slice bigint, expected binary")
    return texts.drop("tied").groupBy("part").cogroup(emissions.groupBy("part")).applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
               "score double").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of every document; a fifth, by a checksum of the id, is never learned from."""
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
