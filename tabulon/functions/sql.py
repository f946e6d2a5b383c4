"""The survey's rules as SQL functions, for those who work in SQL.

``register_sql_functions`` gives a session these functions, which do the same
as those of ``functions.survey`` and ``functions.text``:

- ``parse_amount(text)``: a salary text as a number, NULL if it isn't one
- ``annual_amount(amount, period)``: an amount per year
- ``raw_choices(text)`` and ``choices(text)``: a multi-select answer as an array,
  as written and cleaned
- ``words(text)``: the words of a prose text

They are plain SQL expressions, so Spark optimises a query with them like any
other and no Python code runs for a row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabulon.functions.survey import DECIMAL_NUMBER, PERIOD_FACTORS, WHITE_SPACE
from tabulon.functions.text import CHOICE_LINE_BREAKS, LETTER_PREFIX, PROSE_LINE_BREAKS


def _text(value: str) -> str:
    """A SQL string of ``value``, written so that no character has a meaning of its own."""
    return "'" + "".join(c if c.isascii() and c.isalnum() else f"\\u{ord(c):04x}" for c in value) + "'"


def _pieces(separator: str, breaks: str) -> str:
    """SQL for the pieces of all lines of ``t``; see ``line_pieces``."""
    lines = f"split(regexp_replace(t, {_text(f'(?:{breaks})' + chr(92) + 'z')}, ''), {_text(breaks)}, -1)"
    bare = f"trim(TRAILING {_text(separator)} FROM l)"
    return (f"flatten(transform({lines}, l -> CASE WHEN l = '' THEN array(l) WHEN {bare} = '' "
            f"THEN CAST(array() AS ARRAY<STRING>) ELSE split({bare}, {_text(separator)}, -1) END))")


def sql_functions() -> dict[str, str]:
    """Signature and definition of each function."""
    trimmed = f"btrim(t, {_text(WHITE_SPACE)})"
    factors = " ".join(f"WHEN {_text(name)} THEN amount * CAST({factor} AS FLOAT)" for name, factor in PERIOD_FACTORS.items())
    raw = f"CASE WHEN t = '' THEN CAST(array() AS ARRAY<STRING>) ELSE {_pieces(';', CHOICE_LINE_BREAKS)} END"
    prefix = f"regexp_extract(p, {_text(LETTER_PREFIX)}, 1)"
    return {
        "parse_amount(t STRING) RETURNS FLOAT":
            f"CASE WHEN {trimmed} RLIKE {_text(DECIMAL_NUMBER)} THEN try_cast({trimmed} AS FLOAT) END",
        "annual_amount(amount FLOAT, period STRING) RETURNS FLOAT": f"CASE period {factors} ELSE amount END",
        "raw_choices(t STRING) RETURNS ARRAY<STRING>": raw,
        "choices(t STRING) RETURNS ARRAY<STRING>":
            f"filter(transform({raw}, p -> CASE WHEN p = '' THEN p WHEN {prefix} <> '' THEN {prefix} END), p -> p IS NOT NULL)",
        "words(t STRING) RETURNS ARRAY<STRING>": _pieces(" ", PROSE_LINE_BREAKS),
    }


def register_sql_functions(spark: SparkSession) -> None:
    """Adds the functions to the session; those of an earlier call are replaced."""
    for signature, definition in sql_functions().items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {definition}")
