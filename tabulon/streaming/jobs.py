"""Streaming jobs over landed survey files, answer lines and prose lines.

The source is a folder (or file pattern) of Parquet files read with a
declared schema; ``max_files_per_trigger`` bounds each micro-batch.  Copies
of a landed line are dropped with state keyed by (src_file, src_line), kept
for the life of the stream because a copy may land at any time; no row is
ever dropped as late.  Aggregates are kept in state and published with
``foreachBatch``: the report is rebuilt from the complete state and written
as a new version named by the batch id (``read_published`` returns the
newest complete one), so a replayed batch publishes the same result and a
failed write never hides the previous report.

For large state use the RocksDB state store provider
(spark.sql.streaming.stateStore.providerClass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.survey import annual_salary, is_answered
from tabulon.functions.text import clean_tokens, split_words
from tabulon.operators.aggregate import top_k, with_total_row
from tabulon.operators.lines import distinct_lines, drop_header_lines
from tabulon.plans.landing import LANDED, current_respondents, merge_batch, reject_reason
from tabulon.functions.survey import id_number
from tabulon.schema import (
    HEADER_COUNTRY_SALARY,
    HEADER_COUNTRY_SALARY_TYPE,
    HEADER_RESPONDENT_COUNTRY_SALARY,
    LANDED_SCHEMA,
    LINE_KEY,
)
from tabulon.sources.tables import table_path
from tabulon.sources.versions import current_version
from tabulon.session import run_dir
from tabulon.sources.tables import LINES_SCHEMA



def read_stream(spark: SparkSession, folder: str, schema: T.StructType, **kw) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching
    ``path_glob``), at most ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.format("parquet").schema(schema)
    if kw.get("max_files_per_trigger"):
        reader = reader.option("maxFilesPerTrigger", kw["max_files_per_trigger"])
    if kw.get("path_glob"):
        reader = reader.option("pathGlobFilter", kw["path_glob"])
    return reader.load(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start the query with its checkpoint and, for a catch-up run, wait
    until every file present at start has been processed."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _publish(path: str, build):
    """foreachBatch function: rebuild the report from the batch (the full
    aggregate state) and write it as the version of that batch id under ``path``.
    A replayed batch rewrites its own version; earlier versions stay intact,
    so a failure while writing never leaves readers without a report."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{path}/_v{batch_id:012d}")

    return publish


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a report published by a stream."""
    newest = current_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no complete report under {path}")
    return spark.read.parquet(newest)


def _landed_lines(stream: DataFrame, columns, header) -> DataFrame:
    keep = list(dict.fromkeys([*columns, *header, *LINE_KEY]))
    return drop_header_lines(stream.select(*keep), header).dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------- survey


def response_counts_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    """Usable-salary counts, total first, kept current as files land.
    Published to ``out_dir/report``."""
    stream = read_stream(spark, source, LANDED_SCHEMA, **kw)
    usable = _landed_lines(stream.filter(is_answered("salary")), ["country", "salary"], HEADER_COUNTRY_SALARY_TYPE)
    counts = usable.groupBy("country").agg(F.count(F.lit(1)).alias("cnt"))
    def build(b: DataFrame) -> DataFrame:
        return with_total_row(b, "country")

    w = counts.writeStream.outputMode("complete").foreachBatch(_publish(f"{out_dir}/report", build))
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


def salary_stats_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    stream = read_stream(spark, source, LANDED_SCHEMA, **kw)
    where = is_answered("salary") & (F.col("country").isNull() | (F.col("country") != "NA"))
    lines = _landed_lines(stream.filter(where), ["country", "salary", "salary_type"], HEADER_COUNTRY_SALARY_TYPE)
    stats = lines.withColumn("annual", annual_salary()).groupBy("country").agg(
        F.count(F.lit(1)).alias("num"),
        F.min("annual").alias("min"),
        F.max("annual").alias("max"),
        F.avg(F.col("annual").cast("double")).alias("mean"),
    )

    def build(b: DataFrame) -> DataFrame:
        return b.select(
            "country", "num", F.col("min").cast("double"), F.col("max").cast("double"), F.round("mean", 2).alias("avg")
        )

    w = stats.writeStream.outputMode("complete").foreachBatch(_publish(f"{out_dir}/report", build))
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


def hourly_arrivals_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    """Lines and files per UTC hour of arrival.  State is kept per (hour,
    file); a file lands at one instant, so it belongs to one hour."""
    stream = read_stream(spark, source, LANDED_SCHEMA, **kw)
    lines = _landed_lines(stream, ["received_at", "country", "salary"], HEADER_COUNTRY_SALARY)
    per_file = lines.groupBy(F.window("received_at", "1 hour").alias("w"), "src_file").agg(
        F.count(F.lit(1)).alias("n")
    )

    def build(b: DataFrame) -> DataFrame:
        g = b.groupBy("w").agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files"))
        return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "files")

    w = per_file.writeStream.outputMode("complete").foreachBatch(_publish(f"{out_dir}/report", build))
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


def dedup_responses_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    """Appends each landed line once to ``out_dir/table`` (file sink with its
    own commit log, so restarts neither lose nor repeat lines)."""
    stream = read_stream(spark, source, LANDED_SCHEMA, **kw)
    once = stream.select(*LANDED).dropDuplicates(LINE_KEY)
    w = once.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/table")
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


def merge_responses_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    """Upserts every micro-batch into the respondent table under ``out_dir/target``."""
    stream = read_stream(spark, source, LANDED_SCHEMA, **kw)
    state = f"{out_dir}/target"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        df = drop_header_lines(batch.select(*LANDED), HEADER_RESPONDENT_COUNTRY_SALARY)
        kept = df.filter(reject_reason().isNull()).select(id_number("respondent").alias("respondent_id"), *LANDED)
        merge_batch(batch.sparkSession, state, distinct_lines(kept), batch_id)

    w = stream.writeStream.foreachBatch(upsert)
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


# ---------------------------------------------------------------- tokens


def top_choices_stream(spark: SparkSession, source: str, out_dir: str, k: int = 10, **kw):
    stream = read_stream(spark, source, LINES_SCHEMA, **kw)
    counts = stream.select(F.explode(clean_tokens("value")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    def build(b: DataFrame) -> DataFrame:
        return top_k(b, k, [F.desc("cnt"), F.asc("token")])

    w = counts.writeStream.outputMode("complete").foreachBatch(_publish(f"{out_dir}/report", build))
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


def word_count_stream(spark: SparkSession, source: str, out_dir: str, **kw):
    stream = read_stream(spark, source, LINES_SCHEMA, **kw)
    counts = stream.select(F.explode(split_words("value")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    w = counts.writeStream.outputMode("complete").foreachBatch(_publish(f"{out_dir}/report", lambda b: b))
    return _run(w, f"{out_dir}/checkpoint", kw.get("available_now", True))


# ---------------------------------------------------------------- jobs over a tables folder


def _catch_up(spark: SparkSession, tables: str, table: str, job: str, start, result, out_dir: str | None):
    """Run a stream over the table in ``tables`` until it has caught up, then
    return the published result.  The table may be one file or a folder of
    files.  A run with the ``out_dir`` of an earlier one resumes from its
    checkpoint and reads only files that are new."""
    out_dir = out_dir or run_dir(spark, job)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        start(spark, table_path(tables, table), out_dir)
    else:
        start(spark, tables, out_dir, path_glob=f"{table}.parquet")
    return result(spark, out_dir)


def streaming_response_counts_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Usable-salary counts (total first) kept current while survey files land."""
    return _catch_up(
        spark, tables, "responses", "streaming_response_counts", response_counts_stream,
        lambda s, d: read_published(s, f"{d}/report").orderBy(F.desc("is_total"), F.asc_nulls_last("label")), out_dir,
    )


def streaming_salary_stats_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Per-country annual salary summary kept current while survey files land."""
    return _catch_up(
        spark, tables, "responses", "streaming_salary_stats", salary_stats_stream,
        lambda s, d: read_published(s, f"{d}/report").orderBy(F.asc_nulls_last("country")), out_dir,
    )


def hourly_arrivals_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Distinct landed lines and files per UTC hour of arrival, late files included."""
    return _catch_up(
        spark, tables, "responses", "hourly_arrivals", hourly_arrivals_stream,
        lambda s, d: read_published(s, f"{d}/report").orderBy("window_start"), out_dir,
    )


def streaming_dedup_responses_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every landed line passed on once, copies dropped, across batches and restarts."""
    return _catch_up(
        spark, tables, "responses", "streaming_dedup_responses", dedup_responses_stream,
        lambda s, d: s.read.parquet(f"{d}/table"), out_dir,
    )


def streaming_merge_responses_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The one-row-per-respondent table upserted batch by batch as files land."""
    return _catch_up(
        spark, tables, "responses", "streaming_merge_responses", merge_responses_stream,
        lambda s, d: current_respondents(s, f"{d}/target"), out_dir,
    )


def streaming_top_choices_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Top 10 cleaned choices of the answer lines, kept in checkpointed state."""
    return _catch_up(
        spark, tables, "role_lines", "streaming_top_choices", top_choices_stream,
        lambda s, d: read_published(s, f"{d}/report").orderBy(F.desc("cnt"), "token"), out_dir,
    )


def streaming_word_count_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Word frequencies of the prose lines, kept in checkpointed state."""
    return _catch_up(
        spark, tables, "prose_lines", "streaming_word_count", word_count_stream,
        lambda s, d: read_published(s, f"{d}/report"), out_dir,
    )
