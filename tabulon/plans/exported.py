"""Tables loaded from saved text: raw survey exports by column position,
sparse-matrix lines, and the partial products of an earlier matrix job.

Every loader keeps the lines that it cannot read in a side table, so loaded
and rejected lines together are all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.matrix import exact_sum
from tabulon.plans.exports import EXPORT_POSITIONS, numbered_lines
from tabulon.schema import SURVEY_TITLES
from tabulon.session import run_dir
from tabulon.sources.csv_fields import parse_records
from tabulon.sources.csv_records import csv_records
from tabulon.sources.sinks import write_key_value
from tabulon.sources.tables import read_table
from tabulon.sources.versions import next_version

NUMBER = r"[+-]?[0-9]+"
MATRIX_LINE = rf"(?s)^{NUMBER},{NUMBER},{NUMBER}(?:,.*)?\z"
PRODUCT_LINE = rf"^{NUMBER},{NUMBER}\t{NUMBER}\z"


def _is_title_line(columns) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(SURVEY_TITLES[c])) for c in columns])


def parse_survey_records(records: DataFrame, positions: dict[int, str] | None = None) -> DataFrame:
    """The columns at ``positions`` of CSV records in ``value``, by line_id.

    ``outcome`` is 'rejected' for malformed records (a quoted field that is
    never closed, or text after its closing quote), which keep their text in
    ``record``.  Blank records and header lines are left out; an empty or
    missing field is NULL.
    """
    positions = EXPORT_POSITIONS if positions is None else positions
    return parse_records(records, positions, ["line_id"]).filter(~_is_title_line(positions.values()))


def parse_number_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines led by three 64-bit integers as i, j and v, with their ``outcome``."""
    parts = F.split("value", "[,\t]", 4)
    numbers = [F.when(F.col("value").rlike(pattern), F.get(parts, F.lit(n)).try_cast("bigint")).alias(name)
               for n, name in enumerate("ijv")]
    cells = lines.select("line_id", *numbers, "value")
    complete = F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
    return cells.withColumn("outcome", F.when(complete, "loaded").otherwise("rejected"))


def _save(parsed: DataFrame, path: str) -> DataFrame:
    """Writes the lines divided by outcome and returns the loaded ones.

    A rerun writes a new version, which takes the place of the one before.
    """
    path = next_version(parsed.sparkSession, path)
    parsed.write.partitionBy("outcome").parquet(path)
    # Read with the schema: there may be no line at all.
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path).filter("outcome = 'loaded'")


def load_survey_csv_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Country, role and salary answers of a raw survey export, taken by column position.

    Malformed records are kept under ``outcome=rejected`` of the saved table.
    """
    parsed = parse_survey_records(read_table(spark, tables, "survey_csv"))
    loaded = _save(parsed, f"{out_dir or run_dir(spark, 'load_survey_csv')}/records")
    return loaded.drop("record", "outcome")


def load_survey_csv_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same columns from a CSV file or folder, by file and record number.

    Malformed records are kept aside in the same way.
    """
    ids = ["src_file", "src_line"]
    parsed = parse_records(csv_records(spark, path), EXPORT_POSITIONS, ids).filter(~_is_title_line(EXPORT_POSITIONS.values()))
    return _save(parsed, f"{out_dir}/records").drop("record", "outcome")


def load_matrix_lines_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Cells of a sparse matrix saved as 'row,col,value' lines, one for each readable line."""
    parsed = parse_number_lines(read_table(spark, tables, "matrix_lines"), MATRIX_LINE)
    return _save(parsed, f"{out_dir or run_dir(spark, 'load_matrix_lines')}/lines").drop("value", "outcome")


def load_matrix_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same cells from a text file or folder."""
    return _save(parse_number_lines(numbered_lines(spark, path), MATRIX_LINE), f"{out_dir}/lines").drop("value", "outcome")


def sum_products(lines: DataFrame, out_dir: str) -> DataFrame:
    """Sums saved partial products 'i,j<TAB>v' for each cell (i, j).

    Writes the sums as lines of the same form, and keeps lines that cannot be
    read.  A sum beyond 64 bits fails the job.
    """
    cells = _save(parse_number_lines(lines, PRODUCT_LINE), f"{out_dir}/lines")
    cells.groupBy("i", "j").agg(exact_sum("v").alias("v")).write.parquet(path := next_version(lines.sparkSession, f"{out_dir}/sums"))
    sums = lines.sparkSession.read.parquet(path)
    write_key_value(sums, f"{out_dir}/sums_text", ["i", "j"], "v")
    return sums


def sum_saved_products_job(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Second phase of a matrix product: saved partial products summed for each cell."""
    return sum_products(read_table(spark, tables, "product_lines"), out_dir or run_dir(spark, "sum_saved_products"))


def sum_product_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same sums from the text files that ``partial_products_job`` writes."""
    return sum_products(numbered_lines(spark, path), out_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_SURVEY_CSV_SQL = r"""
WITH r AS (
  SELECT line_id, regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM survey_csv
  WHERE trim(value, E' \t\r\n') <> ''
    AND regexp_full_match(value, '(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*')
), u AS (
  SELECT line_id, list_transform(f, lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM r
)
SELECT line_id, f[4] AS country, f[10] AS dev_type, f[53] AS salary, f[54] AS salary_type FROM u
WHERE (f[4], f[10], f[53], f[54]) IS DISTINCT FROM ('Country', 'DevType', 'Salary', 'SalaryType')
"""

LOAD_MATRIX_LINES_SQL = r"""
WITH c AS (
  SELECT line_id, TRY_CAST(split_part(value, ',', 1) AS BIGINT) AS i, TRY_CAST(split_part(value, ',', 2) AS BIGINT) AS j,
         TRY_CAST(split_part(value, ',', 3) AS BIGINT) AS v
  FROM matrix_lines WHERE regexp_full_match(value, '(?s)[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+(,.*)?')
)
SELECT * FROM c WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
"""

SUM_SAVED_PRODUCTS_SQL = r"""
WITH c AS (
  SELECT TRY_CAST(split_part(value, ',', 1) AS BIGINT) AS i,
         TRY_CAST(split_part(split_part(value, ',', 2), chr(9), 1) AS BIGINT) AS j,
         TRY_CAST(split_part(value, chr(9), 2) AS BIGINT) AS v
  FROM product_lines WHERE regexp_full_match(value, '[+-]?[0-9]+,[+-]?[0-9]+\t[+-]?[0-9]+')
)
SELECT i, j, CAST(sum(v) AS BIGINT) AS v FROM c WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL GROUP BY i, j
"""
