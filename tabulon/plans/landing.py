"""Landing survey files: a clean typed table, a quarantine of bad lines, the
one-row-per-respondent table kept current by upserts, and arrival reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.survey import ID_DIGITS, id_number
from tabulon.operators.lines import distinct_lines, drop_header_lines
from tabulon.operators.sieve import repeated_keys, split_by_keys
from tabulon.plans.duckdb_sql import sql
from tabulon.schema import HEADER_COUNTRY_SALARY, HEADER_RESPONDENT_COUNTRY_SALARY, LINE_KEY, SURVEY_COLUMNS
from tabulon.session import run_dir
from tabulon.sources.tables import read_table
from tabulon.sources.versions import exists

LANDED = [*SURVEY_COLUMNS, "src_file", "src_line", "received_at"]
# Survey window close used by the late-file report (UTC).
SURVEY_CLOSE = "2031-03-30 00:00:00"


def reject_reason():
    """Why a landed line is quarantined, NULL when it is loadable:
    'truncated' when the line was cut short (last column NULL), else
    'bad_respondent' when the respondent is not 1 to 18 ASCII digits."""
    good_id = F.coalesce(F.col("respondent").rlike(ID_DIGITS), F.lit(False))
    return F.when(F.col("survey_too_long").isNull(), F.lit("truncated")).when(~good_id, F.lit("bad_respondent"))


def classify_lines(responses: DataFrame) -> DataFrame:
    """Distinct non-header lines with ``respondent_id`` and ``reason``."""
    df = drop_header_lines(responses.select(*LANDED), HEADER_RESPONDENT_COUNTRY_SALARY)
    df = distinct_lines(df)
    return df.select(id_number("respondent").alias("respondent_id"), *LANDED, reject_reason().alias("reason"))


def load_responses(responses: DataFrame) -> DataFrame:
    """The clean table: one row per loadable line, every survey column unchanged."""
    return classify_lines(responses).filter(F.col("reason").isNull()).drop("reason")


def response_rejects(responses: DataFrame) -> DataFrame:
    """Quarantined lines with the reason: src_file, src_line, respondent, reason."""
    return classify_lines(responses).filter(F.col("reason").isNotNull()).select(
        "src_file", "src_line", "respondent", "reason"
    )


def latest_per_respondent(kept: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per respondent_id: the line with the greatest received_at, then
    src_file, then src_line, all columns from that line, and
    ``resubmissions`` = kept lines - 1.

    The winner is a max over a struct led by the ordering fields, a plain
    aggregate that is merged per task before the shuffle, so a respondent
    with very many lines never gathers them in one place.  Lines that are
    surely a respondent's only one are not moved at all.
    """
    order = ["received_at", "src_file", "src_line"]
    rest = [c for c in LANDED if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    w = F.col(weight) if weight else F.lit(1)
    alone, several = split_by_keys(kept, ["respondent_id"], repeated_keys(kept, ["respondent_id"]))
    alone = alone.select("respondent_id", *LANDED, (w.cast("bigint") - 1).alias("resubmissions"))
    g = several.groupBy("respondent_id").agg(F.max(packed).alias("_win"), F.sum(w).cast("bigint").alias("_lines"))
    return alone.unionByName(g.select(
        "respondent_id", *[F.col(f"_win.{c}").alias(c) for c in LANDED], (F.col("_lines") - 1).alias("resubmissions")
    ))


def merge_responses(responses: DataFrame) -> DataFrame:
    return latest_per_respondent(load_responses(responses))


def utc_timestamp(text: str):
    """'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session time zone."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")


def late_files(responses: DataFrame, close: str = SURVEY_CLOSE) -> DataFrame:
    """Files that landed at or after ``close`` (UTC): received_at, data lines
    (distinct non-header lines) and whole days late."""
    close_ts = utc_timestamp(close)
    df = responses.select("src_file", "src_line", "received_at", "country", "salary").filter(
        F.col("received_at") >= close_ts
    )
    header = F.col("country").eqNullSafe("Country") & F.col("salary").eqNullSafe("Salary")
    g = df.groupBy("src_file").agg(
        F.max("received_at").alias("received_at"),
        F.countDistinct(F.when(~header, F.col("src_line"))).alias("data_lines"),
    )
    seconds = F.unix_micros("received_at") - F.unix_micros(close_ts)
    return g.select(
        "src_file", "received_at", "data_lines", F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_late")
    )


def hourly_arrivals(responses: DataFrame) -> DataFrame:
    """Distinct landed lines and files per UTC hour of arrival."""
    df = distinct_lines(
        drop_header_lines(responses.select("src_file", "src_line", "received_at", "country", "salary"), HEADER_COUNTRY_SALARY)
    )
    return arrivals_by_hour(df)


def arrivals_by_hour(lines: DataFrame) -> DataFrame:
    g = lines.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("src_file").alias("files")
    )
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "files")


# ---------------------------------------------------------------- upserts


def _last_commit(spark: SparkSession, state: str) -> Row | None:
    """The newest commit: its ``batch_id`` and the ``pieces`` (batch_id, lines) that make up the table."""
    if not exists(spark, f"{state}/log"):
        return None
    return spark.read.parquet(f"{state}/log").agg(F.max(F.struct("batch_id", "pieces")).alias("last")).first().last


def _read_pieces(spark: SparkSession, state: str, pieces) -> DataFrame:
    return spark.read.parquet(*[f"{state}/table/v={piece.batch_id}" for piece in pieces])


def current_respondents(spark: SparkSession, state: str) -> DataFrame | None:
    """The target table as of the last committed batch (None before the first)."""
    last = _last_commit(spark, state)
    if last is None:
        return None
    saved = _read_pieces(spark, state, last.pieces)
    return saved.drop("lines") if len(last.pieces) == 1 else latest_per_respondent(saved, weight="lines")


def merge_batch(spark: SparkSession, state: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of kept lines into the respondent table under ``state``.

    ``batch`` holds distinct loadable lines (headers, copies and rejects
    removed) with ``respondent_id``.  Batch ids rise.  Lines already merged by an
    earlier batch are ignored, so a replayed batch, or a file that lands again,
    changes nothing; an id up to the last committed one is skipped.

    The table is kept in pieces with one row per respondent each.  A batch
    becomes a piece and takes in the newest pieces that hold no more lines than
    it has gathered, so a small landing leaves the large pieces alone: there are
    at most about log2(lines) pieces, and a line is written again as often at most.
    A commit writes the piece and then appends the list of pieces to a small
    log, so a stop between the two simply repeats the batch.
    """
    last = _last_commit(spark, state)
    if last and batch_id <= last.batch_id:
        return
    fresh = batch.select("respondent_id", *LANDED)
    if last:
        seen = spark.read.parquet(f"{state}/keys").filter(F.col("batch") <= last.batch_id).select(*LINE_KEY)
        fresh = fresh.join(seen, LINE_KEY, "left_anti")
    fresh = fresh.persist()
    fresh.select(*LINE_KEY).write.mode("overwrite").parquet(keys := f"{state}/keys/batch={batch_id}")
    lines = spark.read.schema(fresh.select(*LINE_KEY).schema).parquet(keys).count()
    pieces, taken = list(last.pieces) if last else [], []
    if lines or not pieces:
        while pieces and pieces[-1].lines <= lines:
            taken.append(pieces.pop())
            lines += taken[-1].lines
        candidates = fresh.withColumn("lines", F.lit(1).cast("bigint"))
        if taken:
            candidates = candidates.unionByName(_read_pieces(spark, state, taken).select(*candidates.columns))
        merged = latest_per_respondent(candidates, weight="lines").withColumn("lines", F.col("resubmissions") + 1)
        merged.write.mode("overwrite").parquet(f"{state}/table/v={batch_id}")
        pieces.append(Row(batch_id=batch_id, lines=lines))
    fresh.unpersist()
    listed = F.array(*[F.struct(*[F.lit(piece[c]).cast("bigint").alias(c) for c in ("batch_id", "lines")]) for piece in pieces])
    commit = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), listed.alias("pieces"))
    commit.write.mode("append").parquet(f"{state}/log")


# ---------------------------------------------------------------- jobs


def load_responses_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean table and the quarantine in one pass (a table
    partitioned by outcome) and returns the clean table.  Reruns overwrite
    with the same content."""
    out_dir = out_dir or run_dir(spark, "load_responses")
    classified = classify_lines(read_table(spark, tables, "responses"))
    outcome = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    landed = classified.withColumn("outcome", outcome)
    landed.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/landed")
    # Read with its schema: there may be no loaded line, and so no folder for them.
    stored = spark.read.schema(landed.schema).parquet(f"{out_dir}/landed")
    return stored.filter("outcome = 'loaded'").drop("reason", "outcome")


def response_rejects_job(spark: SparkSession, tables: str) -> DataFrame:
    return response_rejects(read_table(spark, tables, "responses"))


def merge_responses_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Upserts the kept lines into a respondent table under ``out_dir`` (one
    batch per run, numbered after the last one committed) and returns the
    current table."""
    out_dir = out_dir or run_dir(spark, "merge_responses")
    last = _last_commit(spark, out_dir)
    batch_id = last.batch_id + 1 if last else 0
    merge_batch(spark, out_dir, load_responses(read_table(spark, tables, "responses")), batch_id)
    return current_respondents(spark, out_dir)


def late_files_job(spark: SparkSession, tables: str, close: str = SURVEY_CLOSE) -> DataFrame:
    return late_files(read_table(spark, tables, "responses"), close)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_RESPONSES_SQL = sql("""
SELECT DISTINCT CAST(respondent AS BIGINT) AS respondent_id, * FROM responses
WHERE __H_RCS__ AND survey_too_long IS NOT NULL AND __ID_OK__
""")

RESPONSE_REJECTS_SQL = sql("""
SELECT DISTINCT src_file, src_line, respondent,
       CASE WHEN survey_too_long IS NULL THEN 'truncated' ELSE 'bad_respondent' END AS reason
FROM responses
WHERE __H_RCS__ AND (survey_too_long IS NULL OR respondent IS NULL OR NOT __ID_OK__)
""")

MERGE_RESPONSES_SQL = """
WITH k AS (""" + LOAD_RESPONSES_SQL + """),
r AS (
  SELECT *, row_number() OVER (PARTITION BY respondent_id ORDER BY received_at DESC, src_file DESC, src_line DESC) AS rn,
         count(*) OVER (PARTITION BY respondent_id) - 1 AS resubmissions
  FROM k
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

LATE_FILES_SQL = sql("""
SELECT src_file, max(received_at) AS received_at,
       count(DISTINCT CASE WHEN __H_CS__ THEN src_line END) AS data_lines,
       CAST(floor((epoch_us(max(received_at)) - epoch_us(TIMESTAMPTZ '2031-03-30 00:00:00+00')) / 86400000000) AS INTEGER) AS days_late
FROM responses WHERE received_at >= TIMESTAMPTZ '2031-03-30 00:00:00+00'
GROUP BY src_file
""")

HOURLY_ARRIVALS_SQL = sql("""
WITH l AS (SELECT DISTINCT src_file, src_line, received_at FROM responses WHERE __H_CS__),
h AS (SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start, src_file FROM l)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS lines, count(DISTINCT src_file) AS files
FROM h GROUP BY window_start
""")

STREAMING_DEDUP_RESPONSES_SQL = "SELECT DISTINCT * FROM responses"
