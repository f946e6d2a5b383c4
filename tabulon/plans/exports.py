"""The jobs over plain exported files instead of tables: a full-width survey
CSV export read by column position, multi-select and prose text files,
saved token<TAB>count files and row,col,value matrix files.  Each reads its
input paths, runs the same DataFrame functions as the table jobs and writes
its outputs to the given paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import matrix as M
from tabulon.operators.aggregate import top_k
from tabulon.operators.relational import sort_by_count, sort_by_key
from tabulon.plans import counts as C
from tabulon.plans import survey as S
from tabulon.plans import tokens as T
from tabulon.sources.csv_fields import parse_records
from tabulon.sources.csv_records import csv_records
from tabulon.sources.files import scan_matrix, scan_text
from tabulon.sources.sinks import write_csv_report, write_key_value, write_labels
from tabulon.session import cut_lineage

# Positions of the columns the reports read from a full survey export
# (129 columns in dictionary order): Country, DevType, Salary, SalaryType.
EXPORT_POSITIONS = {3: "country", 9: "dev_type", 52: "salary", 53: "salary_type"}


def survey_export(spark: SparkSession, path: str, positions: dict[int, str] | None = None) -> DataFrame:
    """A survey CSV export as the named columns the reports use, plus the
    file and record number of each line.  The header line stays in as data;
    empty lines and malformed records are left out."""
    positions = EXPORT_POSITIONS if positions is None else positions
    parsed = parse_records(csv_records(spark, path), positions, ["src_file", "src_line", "received_at"])
    return parsed.filter("outcome = 'loaded'").drop("record", "outcome")


def response_counts_export(spark: SparkSession, path: str, out: str) -> DataFrame:
    report = cut_lineage(S.response_counts(survey_export(spark, path)))
    write_csv_report(report, out, single_file=True)
    return report


def salary_stats_export(spark: SparkSession, path: str, out: str) -> DataFrame:
    report = cut_lineage(S.salary_stats(survey_export(spark, path)))
    write_csv_report(report, out, single_file=True)
    return report


def country_extract_export(spark: SparkSession, path: str, out: str, country: str = "China") -> DataFrame:
    extract = S.country_extract(survey_export(spark, path), country)
    write_csv_report(extract, out)
    return extract


def top_choices_in_country_export(spark: SparkSession, path: str, country: str = "China", k: int = 10) -> DataFrame:
    return S.top_choices_in_country(survey_export(spark, path), country, k)


def partition_report_export(spark: SparkSession, path: str, out: str, n: int = 2) -> DataFrame:
    report = cut_lineage(S.partition_report(survey_export(spark, path), n))
    write_csv_report(report, out, single_file=True)
    return report


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with ``line_id``: unique and increasing in file
    order then line order (not contiguous), taken as the lines are read."""
    return scan_text(spark, path).select(F.monotonically_increasing_id().alias("line_id"), "value")


def top_choices_text(
    spark: SparkSession, path: str, counts_out: str, ranking_out: str, labels_out: str, k: int = 10
) -> DataFrame:
    """Counts cleaned choices of multi-select answer files; writes all
    counts, the full ranking and the top-k label file; returns the top k."""
    counts = cut_lineage(T.choice_counts(scan_text(spark, path)))
    write_key_value(counts, counts_out, "token", "cnt")
    write_key_value(sort_by_count(counts), ranking_out, "token", "cnt")
    top = top_k(counts, k, [F.desc("cnt"), F.asc("token")])
    write_labels(top, labels_out)
    return top


def word_count_text(spark: SparkSession, path: str, out: str) -> DataFrame:
    counts = cut_lineage(T.word_counts(scan_text(spark, path)))
    write_key_value(sort_by_key(counts, "token"), out, "token", "cnt")
    return counts


def token_listing_text(spark: SparkSession, path: str) -> DataFrame:
    return T.token_listing(numbered_lines(spark, path))


def rank_counts_text(spark: SparkSession, path: str, ranking_out: str, labels_out: str, k: int = 10) -> DataFrame:
    """Ranks a saved count file whole and writes the top-k label file."""
    lines = numbered_lines(spark, path)
    ranked = cut_lineage(C.rank_saved_counts(lines))
    write_key_value(ranked.orderBy("rank", "token"), ranking_out, "token", "cnt")
    write_labels(C.top_saved_counts(lines, k), labels_out)
    return ranked


def matrix_multiply_text(spark: SparkSession, a_path: str, b_path: str, out: str) -> DataFrame:
    """Product of two row,col,value files written as 'i,j<TAB>v' lines."""
    product = cut_lineage(M.multiply(scan_matrix(spark, a_path), scan_matrix(spark, b_path)))
    write_key_value(product, out, ["i", "j"], "v")
    return product
