"""Queries over a data folder: the motel dimension and enriched bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators import motels as ops
from bidflow.operators import pricing
from bidflow.sources.tables import Tables


def motel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The motel list as a clean id-to-name dimension, one row per motelId."""
    return ops.motel_table(Tables(spark, tables_dir).motels)


def enriched_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids of listed motels with the motel name."""
    t = Tables(spark, tables_dir)
    return ops.enriched_bids(pricing.eur_bids(t.spread_bids, t.exchange_rates), t.motels)


def enriched_bids_keep_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids with the motel name, NULL for unknown motels."""
    t = Tables(spark, tables_dir)
    return ops.enriched_bids(pricing.eur_bids(t.spread_bids, t.exchange_rates), t.motels, how="left")


def bids_unknown_motel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids whose motel is NULL or not listed."""
    t = Tables(spark, tables_dir)
    return ops.unknown_motel_bids(pricing.eur_bids(t.spread_bids, t.exchange_rates), t.motels)


def motels_without_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed motels without any converted target-market bid."""
    t = Tables(spark, tables_dir)
    return ops.motels_without_bids(pricing.converted_bids(t.spread_bids, t.exchange_rates), t.motels)


def motel_market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed motel with its converted bids per target market."""
    t = Tables(spark, tables_dir)
    return ops.motel_market_coverage(pricing.converted_bids(t.spread_bids, t.exchange_rates), t.motels)

