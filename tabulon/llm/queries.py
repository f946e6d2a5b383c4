"""Jobs over a folder of tables: each takes (spark, tables folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import bpe, filter_audit, hmm, language, mixing, quality, sharding, shingles, url_rules, vectors
from tabulon.sources.tables import read_table


def similar_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return vectors.similar_vectors(read_table(spark, tables, "embeddings"))


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, with its probability."""
    return language.document_languages(read_table(spark, tables, "documents"))


def page_verdicts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL judged by the allow and block rules."""
    return url_rules.page_verdicts(read_table(spark, tables, "pages"), url_rules.rule_table(spark))


def document_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    return sharding.shard_documents(read_table(spark, tables, "documents"))


def document_scores_job(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document under a unigram and a hidden Markov model."""
    return hmm.document_scores(read_table(spark, tables, "documents"))


def token_digests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return bpe.token_digests(read_table(spark, tables, "documents"))


def mixed_sizes_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mixed_sizes(read_table(spark, tables, "documents"))


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.quality_rules(read_table(spark, tables, "documents"))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return shingles.near_duplicates(read_table(spark, tables, "documents"))


def filter_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source's documents, in every order of applying them."""
    return filter_audit.filter_audit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
