"""What provider failures cost: outages, lost bids and alternatives for travellers.

Every operator first reduces the bids to one row per motel and hour, so that a
motel with a large share of all bids reaches windows and joins as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import hour_text, parse_bid_hour
from bidflow.functions.markers import is_error
from bidflow.functions.numbers import is_valid_price
from bidflow.operators.motels import motel_table
from bidflow.operators.rates import usable_rates
from bidflow.schemas import DEFAULT_CURRENCY, TARGET_MARKETS

# Outcomes of a bid in a market; a bid gets the first that applies.
OUTCOMES = ("error", "null_marker", "bad_date", "bad_price", "no_rate", "unknown_motel", "delivered")


def motel_hours(bids: DataFrame) -> DataFrame:
    """Rows with a motel, a marker and a valid hour, counted: motelId, bid_hour, row_count, error_rows."""
    marked = bids.where("motelId is not null and HU is not null")
    # Counted by date text first, so that each text is parsed once per motel.
    counts = marked.groupBy("motelId", "bidDate").agg(F.count("*").alias("row_count"), F.count_if(is_error("HU")).alias("error_rows"))
    record = F.struct("motelId", parse_bid_hour("bidDate").alias("bid_hour"), "row_count", "error_rows")
    hours = counts.select(F.inline(F.array(record))).where("bid_hour is not null")
    return hours.groupBy("motelId", "bid_hour").agg(F.sum("row_count").alias("row_count"), F.sum("error_rows").alias("error_rows"))


def provider_outages(bids: DataFrame) -> DataFrame:
    """Each motel's unbroken runs of hours in which all its rows are errors.

    Hours without rows neither make nor break an outage.  Columns: motelId,
    start_time and end_time (first and last failed hour), failed_hours,
    error_rows, and recovery_time, the first answered hour after it or null.
    """
    hours = motel_hours(bids).withColumn("answered", F.col("error_rows") < F.col("row_count"))
    # Counted from the end, an answered hour shares its number with the failed hours right before it.
    run = F.count_if("answered").over(Window.partitionBy("motelId").orderBy(F.desc("bid_hour")))
    failed = ~F.col("answered")
    runs = hours.withColumn("run", run).groupBy("motelId", "run").agg(
        F.min(F.when(failed, F.col("bid_hour"))).alias("start"),
        F.max(F.when(failed, F.col("bid_hour"))).alias("end"),
        F.count_if(failed).alias("failed_hours"),
        F.sum(F.when(failed, F.col("error_rows"))).alias("error_rows"),
        F.max(F.when(~failed, F.col("bid_hour"))).alias("recovery"),
    )
    return runs.where("failed_hours > 0").select(
        "motelId", hour_text("start").alias("start_time"), hour_text("end").alias("end_time"),
        "failed_hours", "error_rows", hour_text("recovery").alias("recovery_time"),
    )


def bid_reconciliation(bids: DataFrame, rates: DataFrame, motels: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Every bid row in each target market, counted by what became of it: losa, outcome, price_count.

    The counts of a market add up to the number of bid rows.  Rows are counted
    by motel, hour and valid markets before they meet rates and motels.
    """
    lost = F.when(is_error("HU"), "error").when(F.col("HU").isNull(), "null_marker")
    record = F.struct(lost.alias("lost"), F.when(lost.isNull(), parse_bid_hour("bidDate")).alias("bid_hour"), "motelId", *[is_valid_price(m).alias(m) for m in TARGET_MARKETS])
    rows = bids.select(F.inline(F.array(record)))
    lost = F.coalesce("lost", F.when(F.col("bid_hour").isNull(), "bad_date"))
    # Rows that are lost in all markets need no motel or price.
    kept = [F.when(lost.isNull(), F.col(c)).alias(c) for c in ("motelId", *TARGET_MARKETS)]
    counted = rows.select(lost.alias("lost"), "bid_hour", *kept).groupBy("lost", "bid_hour", "motelId", *TARGET_MARKETS).agg(F.count("*").alias("price_count"))
    known = motel_table(motels).select("motelId", F.lit(True).alias("known"))
    joined = counted.join(usable_rates(rates, currency).select("bid_hour", "rate"), "bid_hour", "left").join(known, "motelId", "left")
    long = joined.unpivot(["lost", "rate", "known", "price_count"], list(TARGET_MARKETS), "losa", "valid")
    outcome = (
        F.when(F.col("lost").isNotNull(), F.col("lost"))
        .when(~F.col("valid"), "bad_price")
        .when(F.col("rate").isNull(), "no_rate")
        .when(F.col("known").isNull(), "unknown_motel")
        .otherwise("delivered")
    )
    return long.groupBy("losa", outcome.alias("outcome")).agg(F.sum("price_count").alias("price_count"))


def failed_bid_alternatives(bids: DataFrame, converted: DataFrame, motels: DataFrame) -> DataFrame:
    """For every listed motel, hour and market with an error and no price: the cheapest other motel of its country.

    Only prices above zero count; ties go to the smaller motelId.  Motels without
    a country, and failed bids without an alternative, are left out.  Columns:
    motelId, bid_time, losa, alternative_id, alternative_name, price_eur.
    """
    listed = motel_table(motels)
    # A motel may have asked zero or less in an hour, which is a price but no alternative.
    above = F.min(F.when(F.col("price_eur") > 0, F.col("price_eur"))).alias("price_eur")
    prices = converted.groupBy("motelId", "bid_hour", "losa").agg(above)
    order = Window.partitionBy("country", "bid_hour", "losa").orderBy("price_eur", "motelId")
    offers = prices.where("price_eur is not null").join(listed.where("country is not null"), "motelId")
    best = offers.withColumn("_place", F.row_number().over(order)).where("_place = 1")
    best = best.select("country", "bid_hour", "losa", F.col("motelId").alias("alternative_id"), F.col("motelName").alias("alternative_name"), "price_eur")
    failed = motel_hours(bids).where("error_rows > 0").join(listed.where("country is not null").select("motelId", "country"), "motelId")
    failed = failed.select("motelId", "country", "bid_hour", F.explode(F.lit(list(TARGET_MARKETS))).alias("losa"))
    failed = failed.join(prices, ["motelId", "bid_hour", "losa"], "left_anti")
    return failed.join(best, ["country", "bid_hour", "losa"]).select(
        "motelId", hour_text("bid_hour").alias("bid_time"), "losa", "alternative_id", "alternative_name", "price_eur"
    )
