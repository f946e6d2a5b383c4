"""The jobs.  Each module holds DataFrame-level functions (tables in, report
out) and ``*_job(spark, tables_dir, ...)`` wrappers that read the named
Parquet tables from a folder, run the job, write its side outputs under
``out_dir`` (by default a fresh folder under the session's checkpoint folder)
and return the result as a DataFrame."""
