"""Readers for the plain files the jobs exchange: survey CSV exports, text
lines, sparse-matrix lines, key/value lines and saved frequency files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.schema import SURVEY_SCHEMA
from tabulon.session import cut_lineage

# token<TAB>count: the token is everything before the last tab, the count is
# one or more ASCII digits ending the line.
COUNT_LINE = r"(?s)^(.*)\t([0-9]+)\z"


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quoted CSV files as all-text columns ``_c0`` .. ``_cN``; nothing is
    inferred or trimmed and the header line arrives as data.  Doubled quotes
    escape a quote and quoted cells may span lines."""
    return (
        spark.read.option("header", False)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Adds ``src_file``, ``src_line`` (1-based record number in its file)
    and ``received_at`` (the file's modification time) to a multi-line CSV
    read.

    Such files are never split: each is read whole, in order, by one task,
    so its records get contiguous increasing ids.  The record number is the
    id minus the file's first id, taken from a small per-file table (one row
    per file).  The tagged rows are saved first: ids depend on how files are
    dealt to tasks, and both sides must see the same ones.  No window gathers a file, so
    a file holding a third of the rows does not end up in one task.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    tagged = cut_lineage(tagged)
    firsts = tagged.groupBy(F.col("src_file").alias("_file")).agg(F.min("_seq").alias("_first"))
    numbered = tagged.join(firsts, tagged["src_file"] == firsts["_file"])
    return numbered.withColumn("src_line", (F.col("_seq") - F.col("_first") + 1).cast("bigint")).drop(
        "_seq", "_file", "_first"
    )


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed survey CSV exports with the declared all-text schema.

    Nothing is inferred, trimmed or typed; the header line arrives as data
    (drop it with ``drop_header_lines``).  Quoted cells may hold commas,
    doubled quotes and line breaks.  Adds the load metadata: ``src_file``,
    ``src_line`` (1-based record number in its file, header included) and
    ``received_at`` (the file's modification time).
    """
    df = (
        spark.read.schema(SURVEY_SCHEMA)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return with_line_numbers(df)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder: ``value``."""
    return spark.read.text(path)


def scan_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``row,col,value`` lines as i, j, v BIGINT; extra fields are ignored and
    a malformed line fails the read."""
    parts = F.split(F.col("value"), ",")
    cells = spark.read.text(path).select(
        *[
            F.coalesce(
                F.get(parts, idx).cast("bigint"),
                F.raise_error(F.concat(F.lit("bad matrix line: "), F.col("value"))).cast("bigint"),
            ).alias(name)
            for idx, name in enumerate(("i", "j", "v"))
        ]
    )
    return cells


def scan_key_value(spark: SparkSession, path: str) -> DataFrame:
    """``key<TAB>value`` lines split at the first tab; no tab gives an empty value."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")
    )


def parse_count_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``token``, ``cnt`` and ``parsed`` to saved frequency-file lines.

    A line parses when it is any text, a tab, then ASCII digits to the end;
    nothing is trimmed or merged.  A count too large for 64 bits does not
    parse.
    """
    v = F.col(value)
    ok = v.rlike(COUNT_LINE)
    cnt = F.regexp_extract(v, COUNT_LINE, 2).try_cast("bigint")
    return lines.select(
        "*",
        F.when(ok, F.regexp_extract(v, COUNT_LINE, 1)).alias("token"),
        F.when(ok, cnt).alias("cnt"),
    ).withColumn("parsed", F.col("cnt").isNotNull())


def scan_counts(spark: SparkSession, path: str) -> DataFrame:
    """A saved ``token<TAB>count`` file as token, cnt; lines that do not parse are skipped."""
    return parse_count_lines(spark.read.text(path)).filter("parsed").select("token", "cnt")
