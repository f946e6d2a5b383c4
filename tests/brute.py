"""Plain-Python statements of the tokenising rules, used as a brute-force
check of the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

CHOICE_BREAKS = re.compile("\r\n|[\n\r\u0085\u2028\u2029]")
PROSE_BREAKS = re.compile("\r\n|[\n\r]")


def lines_of(text: str, breaks, empty_is_line: bool) -> list[str]:
    if text == "":
        return [""] if empty_is_line else []
    parts = breaks.split(text)
    if len(parts) > 1 and parts[-1] == "" and breaks.search(text[-2:]):
        parts.pop()
    return parts


def pieces(line: str, sep: str) -> list[str]:
    if line and set(line) == {sep}:
        return []
    parts = line.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def clean(piece: str):
    if piece == "":
        return ""
    for i in range(len(piece), 1, -1):
        if piece[i - 1].isalpha():
            return piece[:i]
    return None


def raw_choices(text: str) -> list[str]:
    return [p for ln in lines_of(text, CHOICE_BREAKS, False) for p in pieces(ln, ";")]


def clean_tokens(text: str) -> list[str]:
    return [c for c in (clean(p) for p in raw_choices(text)) if c is not None]


def words(text: str) -> list[str]:
    return [w for ln in lines_of(text, PROSE_BREAKS, True) for w in pieces(ln, " ")]


def word_pairs(text: str) -> list[tuple[str, str]]:
    out = []
    for ln in lines_of(text, PROSE_BREAKS, True):
        ws = [w for w in pieces(ln, " ") if w != ""]
        out += list(zip(ws, ws[1:]))
    return out


def read_rows(path: str, columns) -> list[tuple]:
    t = pq.read_table(path, columns=list(columns)).to_pylist()
    return [tuple(r[c] for c in columns) for r in t]


def top(counter: Counter, k: int) -> list[tuple[str, int]]:
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return ranked[:k]
