"""Token statistics over multi-select answer lines and prose lines:
choice counts and top-k with their saved files, word counts, token listings,
adjacent word pairs and heavy-hitter words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import split_choices, clean_tokens, prose_word_pairs, split_words
from tabulon.operators.aggregate import count_by, top_k
from tabulon.operators.relational import sort_by_count, sort_by_key
from tabulon.session import cut_lineage, run_dir
from tabulon.sources.sinks import write_key_value, write_labels
from tabulon.sources.tables import read_table


def choice_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every cleaned choice over all lines: token, cnt."""
    return count_by(lines.select(F.explode(clean_tokens(value)).alias("token")), "token")


def top_choices(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The ``k`` most frequent cleaned choices (fewer if fewer exist)."""
    return top_k(choice_counts(lines, value), k, [F.desc("cnt"), F.asc("token")])


def top_choices_job(spark: SparkSession, tables: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Counts cleaned choices of ``role_lines`` and keeps the top ``k``.

    Also writes, under ``out_dir``: ``counts`` (all token<TAB>cnt lines),
    ``ranking`` (the same lines by cnt descending, token ascending) and
    ``labels`` (the top-k tokens in rank order, each followed by CR).
    The counts are saved once (a checkpoint) and feed all three outputs.
    """
    out_dir = out_dir or run_dir(spark, "top_choices")
    counts = cut_lineage(choice_counts(read_table(spark, tables, "role_lines")))
    write_key_value(counts, f"{out_dir}/counts", "token", "cnt")
    write_key_value(sort_by_count(counts), f"{out_dir}/ranking", "token", "cnt")
    top = cut_lineage(top_k(counts, k, [F.desc("cnt"), F.asc("token")]))
    write_labels(top, f"{out_dir}/labels")
    return top


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every word (exact text, '' included): token, cnt."""
    return count_by(lines.select(F.explode(split_words(value)).alias("token")), "token")


def word_count_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Word frequencies of ``prose_lines``, also written as token<TAB>cnt lines in token order."""
    out_dir = out_dir or run_dir(spark, "word_count")
    counts = cut_lineage(word_counts(read_table(spark, tables, "prose_lines")))
    write_key_value(sort_by_key(counts, "token"), f"{out_dir}/word_count", "token", "cnt")
    return counts


def token_listing(lines: DataFrame) -> DataFrame:
    """Every cleaned choice of every line with its 1-based position: line_id, pos, token."""
    return lines.select("line_id", F.posexplode(clean_tokens("value")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token"
    )


def choice_tokens(lines: DataFrame) -> DataFrame:
    """Every raw (uncleaned) choice of every line with its position."""
    return lines.select("line_id", F.posexplode(split_choices("value")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token"
    )


def prose_tokens(lines: DataFrame) -> DataFrame:
    """Every word of every prose line with its position."""
    return lines.select("line_id", F.posexplode(split_words("value")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token"
    )


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of the prose lines (ties by word): token, cnt."""
    return top_k(word_counts(lines), k, [F.desc("cnt"), F.asc("token")])


def word_pair_counts(lines: DataFrame) -> DataFrame:
    """Adjacent non-empty word pairs within a line: first, second, cnt."""
    pairs = lines.select(F.explode(prose_word_pairs("value")).alias("p"))
    return count_by(pairs.select("p.first", "p.second"), ["first", "second"])


def heavy_hitter_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Words whose count reaches ``phi`` of all words: token, est_cnt.

    Counts are exact (per-task partial counts merged by word), which meets
    any error bound; the threshold is phi * N for N the total word count,
    computed as a scalar subquery over the same counts.
    """
    counts = word_counts(lines)
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.filter(F.col("cnt") >= F.lit(phi) * total).select(
        "token", F.col("cnt").alias("est_cnt")
    )


def token_listing_job(spark: SparkSession, tables: str) -> DataFrame:
    return token_listing(read_table(spark, tables, "role_lines"))


def choice_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    return choice_tokens(read_table(spark, tables, "role_lines"))


def prose_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    return prose_tokens(read_table(spark, tables, "prose_lines"))


def top_words_job(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return top_words(read_table(spark, tables, "prose_lines"), k)


def word_pair_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return word_pair_counts(read_table(spark, tables, "prose_lines"))


def approx_top_words_job(spark: SparkSession, tables: str, phi: float = 0.001) -> DataFrame:
    """Words of ``prose_lines`` whose count reaches ``phi`` of all words, with their counts."""
    return heavy_hitter_words(read_table(spark, tables, "prose_lines"), phi)
