"""The shop's analytics jobs.

Each module holds core functions (DataFrames in, DataFrame out, with the
business constants as defaults), ``*_job(spark, data_dir)`` wrappers that read
the logs from ``<data_dir>/<table>.parquet``, and DuckDB reference SQL for the
jobs whose answer can be stated exactly.
"""
