"""Built-in jobs that run on a directory of Parquet tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
also take ``out_dir``. When rerun with the same ``out_dir``, they overwrite, resume or skip existing
output, as documented per job. If omitted, they use a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, the sibling ``<name>_sql`` module has the DuckDB query.
"""
