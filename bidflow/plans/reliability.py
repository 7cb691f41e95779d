"""Queries over a data folder: outages, lost bids and alternatives for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import reliability as ops
from bidflow.operators.pricing import converted_bids
from bidflow.sources.tables import Tables


def provider_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motel's unbroken runs of hours in which the provider returned only errors."""
    return ops.provider_outages(Tables(spark, tables_dir).bid_feed)


def bid_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bid row in each target market, counted by what became of it."""
    t = Tables(spark, tables_dir)
    return ops.bid_reconciliation(t.spread_bids, t.exchange_rates, t.motels)


def failed_bid_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest other motel of the country for every hour and market in which a motel has only errors."""
    t = Tables(spark, tables_dir)
    return ops.failed_bid_alternatives(t.bid_feed, converted_bids(t.spread_bids, t.exchange_rates), t.motels)
