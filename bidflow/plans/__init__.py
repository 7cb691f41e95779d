"""Queries over a data folder, and the batch jobs that write their outputs.

Every query function takes ``(spark, tables_dir)`` and reads the tables stored
as ``<tables_dir>/<name>.parquet``.
"""
