"""The survey kept for later reading: every version of a respondent's answers,
and an archive divided by country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.lines import survey_lines
from tabulon.operators.ranks import ordered_positions
from tabulon.operators.sieve import repeated_keys, split_by_keys
from tabulon.plans.landing import LANDED, load_responses
from tabulon.schema import LINE_KEY, SURVEY_COLUMNS
from tabulon.session import run_dir
from tabulon.sources.tables import read_table
from tabulon.sources.versions import current_version, next_version

ANSWERS = SURVEY_COLUMNS[1:]  # all but the respondent's number
MAX_LINES_PER_FILE = 100_000
HISTORY = ["respondent_id", "version", "valid_from", "valid_to", "changed", *LINE_KEY]


def respondent_history(kept: DataFrame) -> DataFrame:
    """Numbers each respondent's lines in order of arrival, with their period of
    validity and the answers that changed; all survey columns stay.

    Versions are numbered over ranges of the order and neighbours meet by
    their numbers, so no task gathers the lines of one respondent.  Lines that
    are surely a respondent's only one are not moved at all.
    """
    alone, kept = split_by_keys(kept, ["respondent_id"], repeated_keys(kept, ["respondent_id"]))
    unchanged = F.array().cast("array<string>")
    alone = alone.select(
        "respondent_id", F.lit(1).alias("version"), F.col("received_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), unchanged.alias("changed"), *LANDED)
    placed = ordered_positions(kept, [F.col(c).asc() for c in ("received_at", *LINE_KEY)], "respondent_id")
    placed = placed.withColumn("version", (F.col("rows_before") + 1).cast("int")).drop("rows_before", "group_rows")
    before = placed.select("respondent_id", (F.col("version") + 1).alias("version"), F.struct(*ANSWERS).alias("_was"))
    after = placed.select("respondent_id", (F.col("version") - 1).alias("version"), F.col("received_at").alias("valid_to"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_was.{c}")), F.lit(c)) for c in ANSWERS]))
    joined = placed.join(before, ["respondent_id", "version"], "left").join(after, ["respondent_id", "version"], "left")
    return alone.unionByName(joined.select(
        "respondent_id", "version", F.col("received_at").alias("valid_from"), "valid_to",
        F.when(F.col("version") == 1, unchanged).otherwise(changed).alias("changed"), *LANDED))


def merge_history(spark: SparkSession, target: str, responses: DataFrame) -> DataFrame:
    """Adds a landing to the history table in ``target`` and returns the table.

    Lines that the table holds already are left out, so a landing that comes
    again changes nothing; late files take their place in the order.
    """
    lines = load_responses(responses)
    current = current_version(spark, target)
    if current:
        held = spark.read.parquet(current).select("respondent_id", *LANDED)
        fresh = lines.join(held.select(*LINE_KEY), LINE_KEY, "left_anti").select(*held.columns)
        if fresh.isEmpty():
            return spark.read.parquet(current)
        lines = held.unionByName(fresh)
    respondent_history(lines).write.parquet(path := next_version(spark, target))
    return spark.read.parquet(path)


def respondent_history_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every respondent's answers: when it held and what changed."""
    target = out_dir or run_dir(spark, "respondent_history")
    return merge_history(spark, target, read_table(spark, tables, "responses")).select(*HISTORY)


def country_key(country: Column) -> Column:
    """Folder name of a country: any text, the empty one and NULL have different names."""
    return F.coalesce(F.concat(F.lit("c"), F.sha2(country, 256)), F.lit("none"))


def archive_by_country(responses: DataFrame, out_dir: str, max_lines: int = MAX_LINES_PER_FILE) -> str:
    """Writes all survey lines in a folder for each country and returns the archive's path.

    A new run writes a new version, which takes the place of the one before.
    Adaptive execution splits the lines of heavy countries over several tasks.
    """
    path = next_version(responses.sparkSession, out_dir)
    lines = survey_lines(responses, LANDED).withColumn("country_key", country_key(F.col("country")))
    lines.hint("rebalance", F.col("country_key")).write.option("maxRecordsPerFile", max_lines).partitionBy(
        "country_key").parquet(path)
    return path


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The survey lines of the newest archive under ``out_dir``."""
    return spark.read.parquet(current_version(spark, out_dir)).drop("country_key")


def read_country(spark: SparkSession, out_dir: str, country: str | None) -> DataFrame:
    """One country's lines; only its own folder is read."""
    archive = spark.read.parquet(current_version(spark, out_dir))
    return archive.filter(F.col("country_key") == country_key(F.lit(country).cast("string"))).drop("country_key")


def archive_by_country_job(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_lines: int = MAX_LINES_PER_FILE
) -> DataFrame:
    """Archives the survey by country and reports each country's lines and files."""
    path = archive_by_country(read_table(spark, tables, "responses"), out_dir or run_dir(spark, "archive_by_country"), max_lines)
    files = spark.read.parquet(path).groupBy("country", F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_lines"))
    return files.groupBy("country").agg(F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("files"))
