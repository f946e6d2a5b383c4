"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabulon.schema import LANDED_SCHEMA

LINES_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
MATRIX_SCHEMA = T.StructType(
    [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.LongType())]
)

# Declared schemas of the tables the jobs read: landed survey rows (all
# answers as text plus load metadata), line files and sparse matrices.
DECLARED = {
    "responses": LANDED_SCHEMA,
    "role_lines": LINES_SCHEMA,
    "prose_lines": LINES_SCHEMA,
    "count_lines": LINES_SCHEMA,
    "matrix_a": MATRIX_SCHEMA,
    "matrix_b": MATRIX_SCHEMA,
}


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one table, with its declared schema when it has one (nothing is
    inferred).  Column selections and filters applied later reach the Parquet
    scan (ReadSchema / PushedFilters), so callers need not prune here."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables, name))
