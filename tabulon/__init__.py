"""tabulon: survey, text and sparse-matrix analytics written as Spark DataFrame jobs.

Subpackages:
  sources    readers and writers for tables, CSV exports and text files
  functions  column expressions (tokenising, salary parsing, choice lists)
  operators  DataFrame-to-DataFrame building blocks (dedupe, ranks, top-k,
             partition census, sparse products)
  plans      the jobs: one function per report, each taking DataFrames, plus a
             ``*_job(spark, tables_dir, ...)`` wrapper that reads the tables
  streaming  the incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
