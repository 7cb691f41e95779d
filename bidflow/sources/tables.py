"""Readers for the bid, rate, motel and landed-line tables.

Each reader binds its fixed schema; nothing is inferred.  CSV inputs bind
by position (headerless, comma-delimited, permissive); Parquet inputs bind by
column name, so only the columns a query uses are read from storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bidflow.schemas import BID_SCHEMA, LINE_SCHEMA, MOTEL_SCHEMA, RATE_SCHEMA
from bidflow.sources.csv import read_csv_table
from bidflow.sources.parallelism import spread

BID_FEED = "bid_feed"
BID_FILE_LINES = "bid_file_lines"
EXCHANGE_RATES = "exchange_rates"
MOTELS = "motels"

_SCHEMAS = {
    BID_FEED: BID_SCHEMA,
    BID_FILE_LINES: LINE_SCHEMA,
    EXCHANGE_RATES: RATE_SCHEMA,
    MOTELS: MOTEL_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one input with a fixed schema: ``parquet`` binds by name, ``csv`` by position."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    raise ValueError(f"unsupported input format: {fmt}")


def read_bids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw bids: motelId, bidDate, HU (text) and fifteen double prices."""
    return read_table(spark, path, BID_SCHEMA, fmt)


def read_rates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Exchange-rate lines: ValidFrom, CurrencyName, CurrencyCode, ExchangeRate, all text."""
    return read_table(spark, path, RATE_SCHEMA, fmt)


def read_motels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Motel list: motelId, motelName, country, all text.

    A CSV motel file may carry only id and name; missing trailing fields are NULL.
    """
    return read_table(spark, path, MOTEL_SCHEMA, fmt)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed lines: file_name, file_modified, line_no, value."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The tables of one data folder, each stored as ``<folder>/<name>.parquet``.

    Every accessor builds a lazy, schema-bound scan; nothing is read until an
    action runs, and Catalyst prunes columns and pushes filters into each scan.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    @property
    def bid_feed(self) -> DataFrame:
        return self.table(BID_FEED)

    @property
    def spread_bids(self) -> DataFrame:
        """The bid feed over all task slots, for queries that parse every row."""
        return spread(self.bid_feed)

    @property
    def spread_lines(self) -> DataFrame:
        """The landed lines over all task slots, for queries that parse every line."""
        return spread(self.bid_file_lines)

    @property
    def exchange_rates(self) -> DataFrame:
        return self.table(EXCHANGE_RATES)

    @property
    def motels(self) -> DataFrame:
        return self.table(MOTELS)

    @property
    def bid_file_lines(self) -> DataFrame:
        return self.table(BID_FILE_LINES)
