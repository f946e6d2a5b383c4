"""Splitting text into lines, choices and words.

Two tokenisers are supported, matching how the answer files and prose files
were produced:

* choices: a multi-select answer is split into lines at CRLF, LF, CR, NEL,
  LINE SEPARATOR and PARAGRAPH SEPARATOR, then each line at ';'.  An empty
  text has no line.
* words: prose is split into lines at CRLF, LF or CR, then each line at every
  single space.  An empty text is one empty line.

In both, a final terminator adds no line, trailing empty pieces of a line are
dropped, a line made only of separators yields nothing, and an empty line or
an inner empty piece yields the empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators of multi-select answer files (regex alternation).
CHOICE_LINE_BREAKS = r"\r\n|[\n\r\u0085\u2028\u2029]"
# Line terminators of prose files.
PROSE_LINE_BREAKS = r"\r\n|[\n\r]"
# The characters that can start a terminator, for a quick test.
CHOICE_BREAK_CHARS = "\n\r\u0085\u2028\u2029"
PROSE_BREAK_CHARS = "\n\r"

# Longest prefix of at least two characters that ends in a Unicode letter.
LETTER_PREFIX = r"(?s)^(.+\p{L})"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lines(text, breaks: str, empty_text_is_line: bool, break_chars: str) -> Column:
    """Array of the lines of ``text``; one final terminator starts no line.

    Texts without any terminator character (the common case) are one line
    and skip the regular expressions."""
    text = _col(text)
    body = F.regexp_replace(text, f"(?:{breaks})\\z", "")
    lines = F.split(body, breaks, -1)
    has_break = None
    for ch in break_chars:
        test = text.contains(ch)
        has_break = test if has_break is None else has_break | test
    out = F.when(~has_break, F.array(text)).otherwise(lines)
    if empty_text_is_line:
        return out
    return F.when(text == "", _empty()).otherwise(out)


def line_pieces(line: Column, sep: str) -> Column:
    """Pieces of one line split at the single character ``sep``.

    Trailing empty pieces are dropped and a line of only ``sep`` gives no
    piece; the empty line gives one empty piece.
    """
    pattern = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    body = F.rtrim(line, F.lit(sep))
    return F.when(line == "", F.array(line)).when(body == "", _empty()).otherwise(F.split(body, pattern, -1))


def split_choices(text, sep: str = ";") -> Column:
    """Raw choices of a multi-select answer, in text order, uncleaned."""
    lines = text_lines(text, CHOICE_LINE_BREAKS, empty_text_is_line=False, break_chars=CHOICE_BREAK_CHARS)
    return F.flatten(F.transform(lines, lambda ln: line_pieces(ln, sep)))


def clean_choice(piece: Column) -> Column:
    """Cleaned form of one choice, or NULL when it vanishes.

    The empty piece stays empty; any other piece becomes its longest prefix of
    at least two characters ending in a letter ('HTML5' -> 'HTML'), and
    disappears when there is none ('R', 'C++', '123').
    """
    prefix = F.regexp_extract(piece, LETTER_PREFIX, 1)
    return F.when(piece == "", piece).when(prefix != "", prefix)


def clean_tokens(text, sep: str = ";") -> Column:
    """Cleaned choices of a multi-select answer, in text order."""
    cleaned = F.transform(split_choices(text, sep), clean_choice)
    return F.filter(cleaned, lambda t: t.isNotNull())


def prose_line_words(line: Column) -> Column:
    """Words of one prose line split at single spaces."""
    return line_pieces(line, " ")


def prose_lines(text) -> Column:
    return text_lines(text, PROSE_LINE_BREAKS, empty_text_is_line=True, break_chars=PROSE_BREAK_CHARS)


def split_words(text) -> Column:
    """All words of a prose text, in order, across its lines."""
    return F.flatten(F.transform(prose_lines(text), prose_line_words))


def prose_word_pairs(text) -> Column:
    """Adjacent (first, second) word pairs within each line; empty words are
    dropped first and pairs never span lines."""
    # Each line's words are computed once and bound to the lambda variable.
    per_line = F.transform(prose_lines(text), lambda line: F.filter(prose_line_words(line), lambda w: w != ""))

    def pairs(ws):
        n = F.size(ws)
        zipped = F.zip_with(
            F.slice(ws, 1, n - 1),
            F.slice(ws, 2, n - 1),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        )
        return F.when(n > 1, zipped).otherwise(
            F.array().cast("array<struct<first:string,second:string>>")
        )

    return F.flatten(F.transform(per_line, pairs))
