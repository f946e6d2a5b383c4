"""Typed views of survey answers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# One to eighteen ASCII digits (always fits a 64-bit integer).
ID_DIGITS = r"^[0-9]{1,18}\z"
# Unicode white space: tab, LF, VT, FF, CR, space, NEL, NBSP, OGHAM SPACE
# MARK, EN QUAD to HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Pay-period factors: the amount is per month, per week, or (anything else) per year.
PERIOD_FACTORS = {"Monthly": 12.0, "Weekly": 52.0}

# Texts that mean "no answer".
NON_ANSWERS = ("NA", "0")

def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c) -> Column:
    """The text without leading and trailing white space (no regex involved)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    """True for a non-NULL text that is empty or only white space.

    The full trim runs only for texts that start with white space; most
    answers start with a letter or digit and stop at the first test."""
    c = _col(c)
    first = F.ascii(c)
    wide_spaces = [ord(ch) for ch in WHITE_SPACE if ord(ch) > 32]
    starts_blank = (first <= 32) | ((first >= min(wide_spaces)) & first.isin(*wide_spaces))
    return (c == "") | (starts_blank & (strip_outer_space(c) == ""))


def parse_amount(c) -> Column:
    """Salary text as a 32-bit float, NULL unless it is a decimal number after
    removing outer white space ('60,000', 'n/a', '$4000', '' give NULL)."""
    s = strip_outer_space(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("float"))


def annualize(amount: Column, period, factors: dict | None = None) -> Column:
    """Yearly amount in 32-bit float arithmetic: the amount times 12 when the
    period is exactly 'Monthly', 52 when exactly 'Weekly', else 1."""
    factors = PERIOD_FACTORS if factors is None else factors
    period = _col(period)
    out = None
    for name, factor in factors.items():
        scaled = amount * F.lit(factor).cast("float")
        out = F.when(period == name, scaled) if out is None else out.when(period == name, scaled)
    return amount if out is None else out.otherwise(amount)


def annual_salary(salary="salary", salary_type="salary_type") -> Column:
    return annualize(parse_amount(salary), salary_type).cast("float")


def id_number(c) -> Column:
    """The text as a number when it is 1 to 18 ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ID_DIGITS), c.cast("bigint"))


def usd_amount(c="converted_salary") -> Column:
    return id_number(c)


def is_answered(c, non_answers=NON_ANSWERS) -> Column:
    """True unless the text is exactly one of the non-answers (NULL counts as answered)."""
    c = _col(c)
    return c.isNull() | ~c.isin(*non_answers)


def choice_list(c, none_values=("NA", "0")) -> Column:
    """Distinct non-empty pieces of a ';'-joined answer, exactly as written.
    NULL and the ``none_values`` give an empty list."""
    c = _col(c)
    pieces = F.array_distinct(F.filter(F.split(c, ";", -1), lambda x: x != ""))
    none = c.isNull()
    if none_values:
        none = none | c.isin(*none_values)
    return F.when(none, _empty()).otherwise(pieces)


def mean_2dp(c) -> Column:
    """Mean rounded half-up to two decimals."""
    return F.round(F.avg(_col(c)), 2)
