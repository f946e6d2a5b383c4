"""Small landed-survey tables built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from tabulon.schema import LANDED_SCHEMA, SURVEY_COLUMNS, SURVEY_TITLES

T0 = dt.datetime(2031, 3, 5, 10, 30, tzinfo=dt.timezone.utc)


def landed(spark, rows, defaults=None):
    """rows: dicts of survey answers plus optional src_file / src_line /
    received_at; missing answers are 'NA'."""
    out = []
    for n, r in enumerate(rows, start=1):
        rec = {c: "NA" for c in SURVEY_COLUMNS}
        rec.update(defaults or {})
        rec.update(r)
        rec.setdefault("src_file", "inbox/f1.csv")
        rec.setdefault("src_line", n)
        rec.setdefault("received_at", T0)
        out.append(tuple(rec[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def header(**kw):
    rec = dict(SURVEY_TITLES)
    rec.update(kw)
    return rec


# The golden survey: the last line repeats the header.
GOLDEN = [
    ("China", "Back-end;Analyst", "1000", "Monthly"),
    ("China", "Analyst;Lead (ops, etc.)", "500", "Weekly"),
    ("China", "Analyst;C++;Back-end;", "40000", "Yearly"),
    ("China", "NA", "NA", "NA"),
    ("China", "0", "0", "Monthly"),
    ("Korea, Republic of", "Analyst", "60,000", "Yearly"),
    ("Korea, Republic of", "Analyst", "100", "NA"),
    ("NA", "Analyst", "700", "Yearly"),
    ("Peru", "Analyst", "0.0", "Yearly"),
    ("Peru", "Analyst", None, "Monthly"),
    ("Peru", "Analyst", "16777217", "Yearly"),
    ("Togo", "Analyst", "n/a", "Weekly"),
]


def golden(spark):
    rows = [dict(country=c, dev_type=d, salary=s, salary_type=t, respondent=str(i + 1), survey_too_long="No")
            for i, (c, d, s, t) in enumerate(GOLDEN)]
    rows.append(header())
    return landed(spark, rows)
