"""Named jobs: each reads its tables from a data folder and returns a lazy DataFrame.

Every job takes ``(spark, data_dir)``, where `data_dir` holds one Parquet dataset per
table (``<data_dir>/<table>.parquet``). Where plain SQL can state a job's result, the
SQL sits beside the job as a module constant; the test suite runs it in DuckDB over the
same Parquet files and compares.
"""
