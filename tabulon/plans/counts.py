"""Saved frequency files (token<TAB>count lines): load them typed, rank
them whole, and keep the top entries with a label file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.aggregate import top_k
from tabulon.operators.ranks import global_rank
from tabulon.session import cut_lineage, run_dir
from tabulon.sources.files import parse_count_lines
from tabulon.sources.sinks import write_key_value, write_labels
from tabulon.sources.tables import read_table


def classify_count_lines(lines: DataFrame) -> DataFrame:
    """line_id, value, token, cnt, parsed for every line of a saved file."""
    return parse_count_lines(lines.select("line_id", "value"))


def load_count_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines as line_id, token, cnt: nothing trimmed or merged."""
    return classify_count_lines(lines).filter("parsed").select("line_id", "token", "cnt")


def skipped_count_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse: line_id, value, reason."""
    reason = (
        F.when(~F.col("value").contains("\t"), "no tab")
        .when(F.col("value").rlike(r"\t[0-9]+\z"), "count out of range")
        .otherwise("count is not digits")
    )
    return classify_count_lines(lines).filter(~F.col("parsed")).select("line_id", "value", reason.alias("reason"))


# Identical lines are expanded back in chunks of at most this many rows.
COPIES_PER_CHUNK = 100_000


def rank_saved_counts(lines: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Every parsed line with rank = 1 + lines with a greater cnt, or the same
    cnt and a smaller token.  Identical lines share a rank.

    Ranks come from the range-partitioned ordering (no single-task window):
    identical lines are counted once as a weighted row and numbered.  They
    are expanded back to one row per line in bounded chunks; the output is
    ordered by (rank, chunk), so even a line repeated a third of the file
    spreads over many tasks.
    """
    parsed = load_count_lines(lines)
    ranked = global_rank(parsed, [F.desc("cnt"), F.asc("token")], ties=["token", "cnt"])
    size = F.lit(copies_per_chunk)
    chunks = ranked.select(
        "token", "cnt", "rank", "_dup",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("_dup") / size).cast("int") - 1)).alias("_chunk"),
    ).orderBy("rank", "_chunk")
    copies = F.least(size, F.col("_dup") - F.col("_chunk") * size).cast("int")
    return chunks.select("token", "cnt", "rank", F.explode(F.array_repeat(F.lit(0), copies)).alias("_c")).select(
        "token", "cnt", "rank"
    )


def top_saved_counts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` parsed lines by cnt descending, token ascending; each
    row is a line, so a token can appear twice.  Ties never extend k."""
    return top_k(load_count_lines(lines), k, [F.desc("cnt"), F.asc("token")]).select("token", "cnt")


def load_count_lines_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Parses ``count_lines``; writes the parsed table and the skipped lines
    (line_id, value, reason) as Parquet side tables."""
    out_dir = out_dir or run_dir(spark, "load_count_lines")
    classified = classify_count_lines(read_table(spark, tables, "count_lines"))
    classified.write.mode("overwrite").partitionBy("parsed").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified").withColumn("parsed", F.col("parsed").cast("boolean"))
    skipped_count_lines(stored.filter(~F.col("parsed")).select("line_id", "value")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/skipped")
    return stored.filter("parsed").select("line_id", "token", "cnt")


def rank_saved_counts_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Ranks ``count_lines`` and writes the ranking as token<TAB>cnt lines in rank order."""
    out_dir = out_dir or run_dir(spark, "rank_saved_counts")
    ranked = rank_saved_counts(read_table(spark, tables, "count_lines"))
    path = f"{out_dir}/ranking"
    ranked.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path).orderBy("rank", "token")
    write_key_value(result, f"{out_dir}/ranking_text", "token", "cnt")
    return result


def top_saved_counts_job(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Top ``k`` lines of ``count_lines``; overwrites a label file with their tokens."""
    out_dir = out_dir or run_dir(spark, "top_saved_counts")
    top = cut_lineage(top_saved_counts(read_table(spark, tables, "count_lines"), k))
    write_labels(top, f"{out_dir}/labels")
    return top


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED = r"""
  SELECT line_id,
         regexp_extract(value, '^(.*)\t([0-9]+)$', 1, 's') AS token,
         TRY_CAST(regexp_extract(value, '^(.*)\t([0-9]+)$', 2, 's') AS BIGINT) AS cnt
  FROM count_lines WHERE regexp_matches(value, '^(.*)\t([0-9]+)$', 's')
"""

LOAD_COUNT_LINES_SQL = "SELECT * FROM (" + _PARSED + ") WHERE cnt IS NOT NULL"

RANK_SAVED_COUNTS_SQL = (
    "SELECT token, cnt, rank() OVER (ORDER BY cnt DESC, token ASC) AS rank FROM ("
    + _PARSED
    + ") WHERE cnt IS NOT NULL"
)

TOP_SAVED_COUNTS_SQL = (
    "SELECT token, cnt FROM (" + _PARSED + ") WHERE cnt IS NOT NULL ORDER BY cnt DESC, token ASC LIMIT 10"
)
