"""Writers for reports and exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv_report(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Comma-separated rows in the DataFrame's order, NULL as an empty field,
    values untrimmed; commas, quotes and line breaks are quoted (RFC 4180).

    ``single_file`` is for small reports only (it funnels rows into one task).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_key_value(df: DataFrame, path: str, keys, value: str) -> None:
    """``key<TAB>value`` lines in the DataFrame's order; a composite key is
    joined with commas."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    line = F.concat(
        F.concat_ws(",", *[F.col(k).cast("string") for k in keys]), F.lit("\t"), F.col(value).cast("string")
    )
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_labels(df: DataFrame, path: str, label: str = "token", line_sep: str = "\r") -> None:
    """Overwrite a label file: each label followed by ``line_sep``, UTF-8, in
    the DataFrame's order.  For bounded results (a top-k list)."""
    (
        df.select(F.col(label).alias("value"))
        .coalesce(1)
        .write.mode("overwrite")
        .option("lineSep", line_sep)
        .text(path)
    )
