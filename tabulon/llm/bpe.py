"""Byte-level BPE encoding and decoding with a shared rank queue.

Short pre-tokens are merged one by one, looking for the lowest rank each time.
The longer distinct pre-tokens of a batch are laid out in one linked list of bytes
and merged together.  Candidate merges wait in one bucket per merge rank; a
two-level bitmap marks the buckets in use, and finding its first set bit gives
the next rank.  A bucket holds list positions, and positions whose pair has
changed since they were queued are skipped.  The work is proportional to the
number of merges, also for a pre-token of many megabytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.workers import freeing_memory, send_package

PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for the standard library, which is faster but knows neither
# \p{L} nor \p{N}; equal on texts without characters of UNCOMMON.
_COMMON_PRE_TOKENS = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
)
# Beyond Latin Extended-A, or numbers and separators that \d and \s see differently.
UNCOMMON = re.compile("[^\x00-ſ]|[\x1c-\x1f²³¹¼-¾]")
_ALL_PRE_TOKENS = regex.compile(PRE_TOKENS)

# Bytes of distinct pre-tokens merged in one queue, and encoded pre-tokens remembered.
QUEUE_BYTES = 150_000
REMEMBERED = 250_000
SHORT = 32  # bytes up to which a pre-token is merged without the queue
_GROUP = 8  # ranks per bitmap word: 2 ** _GROUP


def pre_tokens(text: str) -> list[str]:
    """The pieces of ``text`` that are encoded separately; joined they give ``text``."""
    if UNCOMMON.search(text):
        return _ALL_PRE_TOKENS.findall(text)
    return _COMMON_PRE_TOKENS.findall(text)


class RankQueue:
    """List positions in one bucket per rank; ``pop`` gives the lowest rank's bucket.

    Callers append to ``buckets[rank]`` where that bucket exists and ``open`` it
    otherwise.
    """

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def open(self, rank: int, positions: list[int]) -> None:
        self.buckets[rank] = positions
        group = rank >> _GROUP
        self.words[group] = self.words.get(group, 0) | 1 << (rank & (1 << _GROUP) - 1)
        self.top |= 1 << group

    def pop(self) -> tuple[int, list[int]]:
        group = (self.top & -self.top).bit_length() - 1
        word = self.words[group]
        lowest = word & -word
        self.words[group] = word ^ lowest
        if word == lowest:
            self.top ^= 1 << group
        rank = group << _GROUP | lowest.bit_length() - 1
        return rank, self.buckets.pop(rank)


class BytePairEncoder:
    """Encodes and decodes with a table of byte strings and their ranks.

    The ranks must come from byte-pair training (each token is made by merging
    two earlier ones) and hold all 256 single bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the rank table must hold every single byte")
        self.bytes_of = {str(rank): token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.bytes_rank = self.single.tolist()
        self.shift = max(ranks.values()).bit_length()
        self.no_rank = 1 << self.shift
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left << self.shift | right] = rank
        self.byte_pairs = np.array(
            [[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)]
        )
        self.known: dict[str, str] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Reads lines of ``base64(token) rank``."""
        import base64

        with open(path, "rb") as lines:
            rows = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in rows})

    def merge_short(self, piece: bytes) -> list[int]:
        """Token ids of one piece, in time that grows with the square of its length."""
        token = [self.bytes_rank[b] for b in piece]
        pair, shift, none = self.pairs.get, self.shift, self.no_rank
        waits = [pair(left << shift | right, none) for left, right in zip(token, token[1:])]
        while waits:
            rank = min(waits)
            if rank == none:
                break
            at = waits.index(rank)  # leftmost first
            token[at] = rank
            del token[at + 1], waits[at]
            if at < len(waits):
                waits[at] = pair(rank << shift | token[at + 1], none)
            if at:
                waits[at - 1] = pair(token[at - 1] << shift | rank, none)
        return token

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each non-empty piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size = len(data)
        ends = np.cumsum([len(piece) for piece in pieces])
        links = np.arange(size + 1)
        after, before = links[1:].copy(), links[:-1] - 1
        after[ends - 1] = -1
        before[np.concatenate(([0], ends[:-1]))] = -1
        waits = np.full(size, -1)  # the rank that each position's pair waits for
        waits[:-1] = self.byte_pairs[data[:-1], data[1:]]
        waits[after < 0] = -1

        queue = RankQueue()
        order = np.argsort(waits, kind="stable")
        order = order[np.searchsorted(waits[order], 0):]
        ranks, firsts = np.unique(waits[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, firsts[1:])):
            queue.open(rank, positions.tolist())

        # Lists are faster; arrays keep a very long pre-token small.
        hold = list if size <= 4 * QUEUE_BYTES else partial(array, "q")
        token, after, before, waits = (
            hold(x.tolist()) for x in (self.single[data], after, before, waits)
        )
        pair, shift, buckets = self.pairs.get, self.shift, queue.buckets
        while queue.top:
            rank, bucket = queue.pop()
            bucket.sort()  # leftmost first
            for left in bucket:
                if waits[left] != rank:
                    continue  # stale: the pair has changed since it was queued
                right = after[left]
                token[left] = rank
                waits[right] = -1
                following = after[left] = after[right]
                new = -1
                if following >= 0:
                    before[following] = left
                    new = pair(rank << shift | token[following], -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.open(new, [left])
                waits[left] = new
                previous = before[left]
                if previous >= 0:
                    new = waits[previous] = pair(token[previous] << shift | rank, -1)
                    if new >= 0:
                        if new in buckets:
                            buckets[new].append(previous)
                        else:
                            queue.open(new, [previous])
        encoded, start = [], 0
        for end in ends.tolist():
            ids, at = [], start
            while at >= 0:
                ids.append(token[at])
                at = after[at]
            encoded.append(ids)
            start = end
        return encoded

    def _learn(self, pieces: set[str]) -> None:
        """Adds the encodings of ``pieces`` to the remembered ones."""
        waiting, size = [], 0
        for piece in pieces:
            data = piece.encode("utf-8")
            if len(data) <= SHORT:
                self.known[piece] = " ".join(map(str, self.merge_short(data)))
                continue
            waiting.append(piece)
            size += len(piece)
            if size >= QUEUE_BYTES:
                self._learn_now(waiting)
                waiting, size = [], 0
        if waiting:
            self._learn_now(waiting)

    def _learn_now(self, pieces: list[str]) -> None:
        for piece, ids in zip(pieces, self.merge([p.encode("utf-8") for p in pieces])):
            self.known[piece] = " ".join(map(str, ids))

    def encode_batch(self, texts: list[str]) -> list[str]:
        """Each text's token ids in decimal, joined by spaces."""
        split = [pre_tokens(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set()
        for pieces in split:
            new.update(pieces)
        self._learn(new.difference(self.known))
        known = self.known
        return [" ".join([known[piece] for piece in pieces]) for pieces in split]

    def decode(self, ids: str) -> bytes:
        """The bytes that ``ids`` (decimal, joined by spaces) stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(" "))) if ids else b""


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(path: str) -> BytePairEncoder:
    """One encoder for each rank file and Python worker."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder.from_file(path)
    return _encoders[path]


def _slices(texts: list[str], characters: int = 300_000):
    """Runs of texts of about ``characters`` in all, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def add_token_ids(docs: DataFrame, rank_file: str | None = None, text: str = "text", ids: str = "token_ids",
                  decoded: str | None = None, digest: bool = False) -> DataFrame:
    """``docs`` with the token ids of each whole text.

    ``ids`` holds the decimal ids joined by spaces ('' for a null or empty
    text).  With ``decoded``, that column holds the bytes decoded from the ids.
    With ``digest`` both columns hold SHA-256 digests in lowercase hex instead,
    and ``n_tokens`` is added.  Other columns pass through unchanged; columns
    of ``docs`` with the names of new ones are replaced.  The rank file
    (default: byte_bpe_50k.tiktoken in TOKENIZER_DIR) is sent to the executors.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    send_package(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)
    fields = [f"{ids} string"] + ([f"{decoded} {'string' if digest else 'binary'}"] if decoded else [])
    fields += ["n_tokens bigint"] if digest else []

    made = [f.split()[0] for f in fields]

    @F.pandas_udf(", ".join(fields))
    @freeing_memory
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(SparkFiles.get(name))
        for column in columns:
            texts = column.fillna("").tolist()
            if not texts:
                yield pd.DataFrame([], columns=made)
            for start, end in _slices(texts):  # small results keep the worker small
                rows = []
                for numbers in encoder.encode_batch(texts[start:end]):
                    row = [hashlib.sha256(numbers.encode()).hexdigest() if digest else numbers]
                    if decoded:
                        plain = encoder.decode(numbers)
                        row.append(hashlib.sha256(plain).hexdigest() if digest else plain)
                    if digest:
                        row.append(numbers.count(" ") + 1 if numbers else 0)
                    rows.append(row)
                yield pd.DataFrame(rows, columns=made)
        encoder.known.clear()

    # Encoded in a struct first, so that a column of the same name can be replaced.
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    return docs.select(*kept, encode(F.col(f"`{text}`")).alias("_encoded")).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in made], "_encoded.*"
    )


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    return add_token_ids(
        docs.select("doc_id", "text"), rank_file, ids="ids_sha256", decoded="decoded_sha256", digest=True
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
