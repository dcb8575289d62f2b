"""Ready-to-run jobs over a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent
DuckDB reference queries, which the tests use to verify the job results.
"""
