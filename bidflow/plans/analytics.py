"""Queries over a data folder: price analytics on the converted bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import analytics as ops
from bidflow.operators import market, premiums
from bidflow.operators.pricing import converted_bids
from bidflow.sources.parallelism import tasks_for
from bidflow.sources.tables import Tables


def _converted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Tables]:
    t = Tables(spark, tables_dir)
    return converted_bids(t.spread_bids, t.exchange_rates), t


def cheapest_bid_per_motel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each motel and hour, the cheapest target market and its EUR price."""
    converted, _ = _converted(spark, tables_dir)
    return ops.cheapest_bid_per_motel_hour(converted)


def top3_cheapest_motels_per_hour_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hour and target market, the three cheapest listed motels."""
    converted, t = _converted(spark, tables_dir)
    return ops.top_cheapest_motels(converted, t.motels, k=3)


def hourly_market_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and target market, count, min, max, sum and mean EUR price."""
    converted, _ = _converted(spark, tables_dir)
    return ops.hourly_market_price_stats(converted)


def daily_motel_market_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per motel, day and target market, count, min, max and mean EUR price."""
    converted, _ = _converted(spark, tables_dir)
    return ops.daily_motel_market_prices(converted)


def cheapest_motel_per_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day, the listed motel with the cheapest EUR bid."""
    converted, t = _converted(spark, tables_dir)
    return ops.cheapest_motel_per_country_day(converted, t.motels)


def motel_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each motel's least EUR price per market from one bid hour to its next."""
    converted, t = _converted(spark, tables_dir)
    return ops.motel_price_changes(converted, tasks_for(t.bid_feed))


def motel_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per motel, market and day, the spread and deviation of the motel's hourly least EUR price."""
    converted, t = _converted(spark, tables_dir)
    return ops.motel_price_volatility(converted, tasks_for(t.bid_feed))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile EUR price per target market."""
    converted, _ = _converted(spark, tables_dir)
    return ops.approx_price_quantiles(converted)


def motel_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per traveller market and motel country, the five best-value listed motels."""
    converted, t = _converted(spark, tables_dir)
    return ops.motel_recommendation(converted, t.motels)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids over three times, or under a third of, the motel's median in that market."""
    converted, _ = _converted(spark, tables_dir)
    return market.price_outliers(converted)


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target market's daily price level, 100 on its first day, over motels that bid on neighbouring days."""
    converted, _ = _converted(spark, tables_dir)
    return market.market_price_index(converted)


def motel_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected daily EUR price of every motel and target market for the week after the last bid."""
    converted, _ = _converted(spark, tables_dir)
    return market.motel_price_forecast(converted)


def price_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much dearer each target market and weekday is for the same motel."""
    converted, _ = _converted(spark, tables_dir)
    return premiums.price_premiums(converted)
