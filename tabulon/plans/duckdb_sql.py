"""Shared pieces of the DuckDB reference queries.

Every job that can be stated in SQL has a reference query next to its code
(a ``*_SQL`` constant).  They run on DuckDB over the same Parquet tables,
registered as views under their table names, and the tests compare each job
with its reference.  Templates use ``__NAME__`` markers for the pieces
below.
"""

from __future__ import annotations

import re

PIECES = {
    # Header lines hold the column titles.
    "__H_CS__": "NOT (country IS NOT DISTINCT FROM 'Country' AND salary IS NOT DISTINCT FROM 'Salary')",
    "__H_CST__": (
        "NOT (country IS NOT DISTINCT FROM 'Country' AND salary IS NOT DISTINCT FROM 'Salary' "
        "AND salary_type IS NOT DISTINCT FROM 'SalaryType')"
    ),
    "__H_CD__": "NOT (country IS NOT DISTINCT FROM 'Country' AND dev_type IS NOT DISTINCT FROM 'DevType')",
    "__H_RCS__": (
        "NOT (respondent IS NOT DISTINCT FROM 'Respondent' AND country IS NOT DISTINCT FROM 'Country' "
        "AND salary IS NOT DISTINCT FROM 'Salary')"
    ),
    "__USABLE__": "(salary IS NULL OR salary NOT IN ('NA', '0'))",
    "__NOT_NA_COUNTRY__": "(country IS NULL OR country <> 'NA')",
    "__AMOUNT__": (
        "CASE WHEN regexp_full_match(trim(salary), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        "THEN CAST(trim(salary) AS FLOAT) END"
    ),
    "__ID_OK__": "regexp_full_match(respondent, '[0-9]{1,18}')",
    "__USD__": (
        "CASE WHEN regexp_full_match(converted_salary, '[0-9]{1,18}') THEN CAST(converted_salary AS BIGINT) END"
    ),
}

ANNUAL = (
    "CASE salary_type WHEN 'Monthly' THEN (__AMOUNT__) * CAST(12 AS FLOAT) "
    "WHEN 'Weekly' THEN (__AMOUNT__) * CAST(52 AS FLOAT) ELSE (__AMOUNT__) END"
)


def round2(expr: str) -> str:
    """Half-up rounding to two places through a decimal, as Spark rounds doubles."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 8)), 2) AS DOUBLE)"


def choices(col: str, none=("NA", "0")) -> str:
    """Distinct non-empty ';'-pieces of ``col``; NULL and ``none`` give an empty list."""
    nones = " OR ".join([f"{col} IS NULL"] + [f"{col} = '{v}'" for v in none])
    return (
        f"(CASE WHEN {nones} THEN CAST([] AS VARCHAR[]) "
        f"ELSE list_distinct(list_filter(string_split({col}, ';'), lambda x: x <> '')) END)"
    )


def sql(template: str) -> str:
    """Fill the markers of a reference-query template."""
    out = template.replace("__ANNUAL__", ANNUAL)
    for key, value in PIECES.items():
        out = out.replace(key, value)
    leftover = re.findall(r"__[A-Z_]+__", out)
    if leftover:
        raise ValueError(f"unknown markers {leftover}")
    return out
