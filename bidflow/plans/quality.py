"""Queries over a data folder: provider errors and raw-row accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import quality as ops
from bidflow.plans.jobs import ERROR_COUNT_SCHEMA, ERRONEOUS_DIR
from bidflow.sources.csv import read_csv_output, write_csv
from bidflow.sources.parallelism import tasks_for
from bidflow.sources.tables import Tables
from bidflow.storage import fresh_dir


def erroneous_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows per raw hour text and message, written as headerless CSV in ``<base>/erroneous``.

    The output base is a new folder under the session's shared folder; the
    returned rows are read back from what was written.
    """
    path = f"{fresh_dir(spark, 'erroneous-counts')}/{ERRONEOUS_DIR}"
    write_csv(ops.erroneous_counts(Tables(spark, tables_dir).bid_feed), path)
    return read_csv_output(spark, path, ERROR_COUNT_SCHEMA)


def error_counts_csv_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error counts written as CSV whose files start with the header line, read back by header."""
    path = fresh_dir(spark, "error-counts-header")
    write_csv(ops.erroneous_counts(Tables(spark, tables_dir).bid_feed), path, header=True)
    return read_csv_output(spark, path, ERROR_COUNT_SCHEMA, header=True)


def motel_error_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows per motel, raw hour and message, as SQL over the ``bids`` session view."""
    return ops.motel_error_counts_sql(spark, Tables(spark, tables_dir).bid_feed)


def daily_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows with a valid hour per day and exact message."""
    return ops.daily_error_counts(Tables(spark, tables_dir).bid_feed)


def hourly_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid hour, the share of raw rows that are provider errors."""
    return ops.hourly_error_rate(Tables(spark, tables_dir).bid_feed)


def bid_row_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, raw rows split into error, priced and NULL-marker rows."""
    return ops.bid_row_balance(Tables(spark, tables_dir).bid_feed)


def bid_date_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw bid date with its output hour text and row count."""
    return ops.bid_date_normalization(Tables(spark, tables_dir).bid_feed)


def error_message_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct error message with its volume, motels hit and time span."""
    return ops.error_message_catalog(Tables(spark, tables_dir).bid_feed)


def motel_error_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per motel, error rows and their share of its raw rows."""
    return ops.motel_error_share(Tables(spark, tables_dir).bid_feed)


def top_error_motels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten motels with the most error rows."""
    return ops.top_error_motels(Tables(spark, tables_dir).bid_feed)


def top_motels_by_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty motels with the most raw rows."""
    return ops.top_motels_by_bids(Tables(spark, tables_dir).bid_feed)


def duplicate_bid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    bids = Tables(spark, tables_dir).bid_feed
    return ops.duplicate_bid_rows(bids, tasks_for(bids))


def bid_error_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row flagged as error or not."""
    return ops.bid_error_flags(Tables(spark, tables_dir).bid_feed)


def approx_distinct_motels_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct motels per valid hour."""
    return ops.approx_distinct_motels_per_hour(Tables(spark, tables_dir).bid_feed)
