"""Streaming queries over a data folder.

Each runs its stream to the end of what there is, then starts it again from its
checkpoint.  The second run finds nothing new, so the output holds every row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.plans.jobs import FILE_ENRICHED_SCHEMA
from bidflow.sources.tables import BID_FEED, BID_FILE_LINES, Tables
from bidflow.storage import fresh_dir, is_folder
from bidflow.streaming.jobs import (
    line_table_stream,
    read_batch_output,
    read_latest_counts,
    run_enriched_line_stream,
    run_error_count_line_stream,
    run_eur_bid_stream,
)


def _source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of a table: its part files, or the one file that holds it."""
    path = f"{tables_dir}/{table}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{table}.parquet")


def stream_eur_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the bid feed as a stream and convert it to EUR bids."""
    base = fresh_dir(spark, "stream-eur-bids")
    rates = Tables(spark, tables_dir).exchange_rates
    folder, glob = _source(spark, tables_dir, BID_FEED)
    for _ in range(2):
        run_eur_bid_stream(spark, folder, rates, f"{base}/out", f"{base}/checkpoint", glob=glob)
    return spark.read.parquet(f"{base}/out")


def stream_bid_files_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lines of landed bid files as a stream, and parse, convert and enrich their bids."""
    base, t = fresh_dir(spark, "stream-bid-files"), Tables(spark, tables_dir)
    for _ in range(2):
        lines = line_table_stream(spark, *_source(spark, tables_dir, BID_FILE_LINES))
        run_enriched_line_stream(lines, t.exchange_rates, t.motels, f"{base}/out", f"{base}/checkpoint")
    return read_batch_output(spark, f"{base}/out", FILE_ENRICHED_SCHEMA)


def stream_hourly_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the lines of landed bid files as a stream, and keep the error counts per hour and message."""
    base = fresh_dir(spark, "stream-error-counts")
    for _ in range(2):
        lines = line_table_stream(spark, *_source(spark, tables_dir, BID_FILE_LINES))
        run_error_count_line_stream(lines, f"{base}/out", f"{base}/checkpoint")
    return read_latest_counts(spark, f"{base}/out")
