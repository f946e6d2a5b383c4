"""The fields of CSV records, by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.survey import is_blank

# A CSV field: quoted text in which two quotes mean one, or text that does not
# start with a quote.  Possessive, so long fields need no backtracking.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
RECORD = rf"^{FIELD}(?:,{FIELD})*+\z"


def csv_fields(record: Column) -> Column:
    """The fields of a well-formed CSV record as an array of unquoted texts."""
    # With a comma before every field no match is empty.
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parse_records(records: DataFrame, positions: dict[int, str], ids: list[str]) -> DataFrame:
    """The columns at ``positions`` of CSV records in ``value``, beside the columns ``ids``.

    ``outcome`` is 'rejected' for malformed records (a quoted field that is
    never closed, or text after its closing quote), which keep their text in
    ``record``.  Blank records are left out; an empty or missing field is NULL.
    """
    good = F.col("value").rlike(RECORD)
    fields = records.filter(~is_blank("value")).select(
        *ids, F.when(good, csv_fields(F.col("value"))).alias("_f"), F.when(~good, F.col("value")).alias("record"))
    return fields.select(
        *ids, *[F.nullif(F.get("_f", F.lit(i)), F.lit("")).alias(name) for i, name in positions.items()],
        "record", F.when(F.col("record").isNull(), "loaded").otherwise("rejected").alias("outcome"))
