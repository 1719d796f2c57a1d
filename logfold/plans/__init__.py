"""Batch jobs over stored logs.

Each job takes `(spark, data_dir)` and returns its result. Jobs that write output also take `output_dir`,
which defaults to a new directory under `spark.checkpoint.dir`. Each `*_sql` module contains DuckDB
reference queries that the tests compare against the jobs in the corresponding module.
"""
