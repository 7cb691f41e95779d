"""Queries over a data folder: cleaned and converted bids.

Each function takes the session and the folder holding the tables
(``<folder>/bid_feed.parquet``, ``exchange_rates.parquet``, ...) and returns a
DataFrame.  All are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import pricing
from bidflow.sources.tables import Tables

# Extra factor of the scaled conversion, the same one the rate report applies.
SCALED_FACTOR = 1.025
OTHER_CURRENCY = "GBP"


def eur_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid target-market prices of priced rows, converted to EUR at their hour's rate."""
    t = Tables(spark, tables_dir)
    return pricing.eur_bids(t.spread_bids, t.exchange_rates)


def eur_bids_keep_null_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids that also convert rows whose HU marker is NULL."""
    t = Tables(spark, tables_dir)
    return pricing.eur_bids(t.spread_bids, t.exchange_rates, keep_null_marker=True)


def eur_bids_keep_unrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids that keep valid prices of hours without a usable rate, with a NULL price."""
    t = Tables(spark, tables_dir)
    return pricing.eur_bids(t.spread_bids, t.exchange_rates, keep_unrated=True)


def eur_bids_scaled_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids with the extra factor 1.025 applied before the single rounding."""
    t = Tables(spark, tables_dir)
    return pricing.eur_bids(t.spread_bids, t.exchange_rates, factor=SCALED_FACTOR)


def bids_in_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid target-market bids converted to GBP at its hourly rate."""
    t = Tables(spark, tables_dir)
    return pricing.bids_in_currency(t.spread_bids, t.exchange_rates, OTHER_CURRENCY)


def wide_eur_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per convertible bid with the US, CA and MX EUR prices side by side."""
    t = Tables(spark, tables_dir)
    return pricing.wide_eur_bids(t.spread_bids, t.exchange_rates)


def market_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per convertible bid with two or three markets: cheapest market and price spread."""
    t = Tables(spark, tables_dir)
    return pricing.market_price_spread(t.spread_bids, t.exchange_rates)


def asof_eur_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids converted at the latest usable rate at or before their hour."""
    t = Tables(spark, tables_dir)
    return pricing.asof_eur_bids(t.spread_bids, t.exchange_rates)


def asof_rate_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of converted prices counted by the age in hours of the rate they used."""
    t = Tables(spark, tables_dir)
    return pricing.asof_rate_age_profile(t.spread_bids, t.exchange_rates)


def rate_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid prices with the age of their latest EUR rate, converted if it is at most an hour old."""
    t = Tables(spark, tables_dir)
    return pricing.rate_staleness(t.spread_bids, t.exchange_rates)


def bids_without_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid target-market bids whose hour has no usable EUR rate, with the reason."""
    t = Tables(spark, tables_dir)
    return pricing.bids_without_rate(t.spread_bids, t.exchange_rates)


def invalid_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped target-market prices counted by market and reason."""
    return pricing.invalid_price_report(Tables(spark, tables_dir).bid_feed)


def price_triple_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-error rows counted per raw US, CA, MX price triple."""
    return pricing.price_triple_counts(Tables(spark, tables_dir).bid_feed)


def price_triple_rate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced rows counted per raw price triple and the EUR rate of their hour."""
    t = Tables(spark, tables_dir)
    return pricing.price_triple_rate_counts(t.spread_bids, t.exchange_rates)


def typed_bid_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-error rows as typed bid records with sixteen double prices."""
    return pricing.typed_bid_items(Tables(spark, tables_dir).bid_feed)


def typed_error_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows as typed error records."""
    return pricing.typed_error_items(Tables(spark, tables_dir).bid_feed)
