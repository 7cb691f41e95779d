"""Price analytics over the converted bids.

All inputs are the hour-keyed converted bids (motelId, bid_hour, losa,
price_eur).  Each query reduces them before any wider operation, with a
map-side-combinable aggregate unless its groups are a motel's single hours:

* "pick the best row of a group" is ``min`` over a struct whose fields are the
  sort keys: a partial aggregate combined in every task before the shuffle,
  so no group is ever gathered whole;
* "top k per group" is a ``row_number`` filter, which Spark plans with a
  partial WindowGroupLimit before the shuffle;
* joins with the motel list happen after the bids are reduced per motel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import day_text, hour_text
from bidflow.operators.motels import motel_table
from bidflow.operators.pricing import market_order
from bidflow.schemas import TARGET_MARKETS
from bidflow.sources.parallelism import deal


def cheapest_bid_per_motel_hour(converted: DataFrame) -> DataFrame:
    """Per (motelId, hour): the cheapest market and its price, ties to US, then CA, then MX."""
    # Plain minima are kept in a hash table; a minimum of structs would sort all bids.
    of_market = [F.min(F.when(F.col("losa") == m, F.col("price_eur"))).alias(m) for m in TARGET_MARKETS]
    least = converted.where(F.col("motelId").isNotNull()).groupBy("motelId", "bid_hour").agg(*of_market)
    least = least.withColumn("price_eur", F.least(*TARGET_MARKETS))
    market = F.coalesce(*[F.when(F.col(m) == F.col("price_eur"), F.lit(m)) for m in TARGET_MARKETS])
    return least.select("motelId", hour_text("bid_hour").alias("bid_time"), market.alias("losa"), "price_eur")


def top_cheapest_motels(converted: DataFrame, motels: DataFrame, k: int = 3) -> DataFrame:
    """Per (hour, market): the ``k`` cheapest known motels by their least price.

    Bids are first reduced to one row per (hour, market, motel); only then are
    they joined with the motel list (dropping unknown motels) and ranked.
    """
    per_motel = converted.groupBy("bid_hour", "losa", "motelId").agg(F.min("price_eur").alias("price_eur"))
    known = per_motel.join(motel_table(motels).select("motelId", "motelName"), "motelId")
    order = Window.partitionBy("bid_hour", "losa").orderBy(F.col("price_eur").asc(), F.col("motelId").asc())
    ranked = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(hour_text("bid_hour").alias("bid_time"), "losa", F.col("rank").cast("int").alias("rank"), "motelId", "motelName", "price_eur")


def _price_summary() -> list:
    return [
        F.count(F.lit(1)).alias("bid_count"),
        F.min("price_eur").alias("min_eur"),
        F.max("price_eur").alias("max_eur"),
        F.sum("price_eur").alias("sum_eur"),
    ]


def hourly_market_price_stats(converted: DataFrame) -> DataFrame:
    """Per (hour, market): count, exact min, max and sum, and the mean as a double."""
    stats = converted.groupBy("bid_hour", "losa").agg(*_price_summary())
    return stats.select(
        hour_text("bid_hour").alias("bid_time"),
        "losa",
        "bid_count",
        "min_eur",
        "max_eur",
        F.col("sum_eur").cast("decimal(38,3)").alias("sum_eur"),
        (F.col("sum_eur").cast("double") / F.col("bid_count")).alias("avg_eur"),
    )


def daily_motel_market_prices(converted: DataFrame) -> DataFrame:
    """Per (motel, day, market): count, exact min and max, and the mean as a double."""
    daily = converted.where(F.col("motelId").isNotNull()).withColumn("bid_day", day_text("bid_hour"))
    stats = daily.groupBy("motelId", "bid_day", "losa").agg(*_price_summary())
    return stats.select(
        "motelId", "bid_day", "losa", "bid_count", "min_eur", "max_eur",
        (F.col("sum_eur").cast("double") / F.col("bid_count")).alias("avg_eur"),
    )


def cheapest_motel_per_country_day(converted: DataFrame, motels: DataFrame) -> DataFrame:
    """Per (country, day): the known motel with the cheapest bid in any target market.

    Ties go to the smaller motelId, then US, CA, MX, then the earlier hour.
    Bids are reduced to the best row per (motel, day) before the motel join.
    """
    key = F.struct(F.col("price_eur"), market_order().alias("o"), F.col("bid_hour"), F.col("losa"))
    per_motel_day = (
        converted.where(F.col("motelId").isNotNull())
        .withColumn("bid_day", day_text("bid_hour"))
        .groupBy("motelId", "bid_day")
        .agg(F.min(key).alias("best"))
    )
    located = per_motel_day.join(motel_table(motels).select("motelId", "motelName", "country"), "motelId").where(F.col("country").isNotNull())
    pick = F.min(
        F.struct(
            F.col("best.price_eur").alias("price_eur"), F.col("motelId"), F.col("best.o").alias("o"),
            F.col("best.bid_hour").alias("bid_hour"), F.col("best.losa").alias("losa"), F.col("motelName"),
        )
    )
    best = located.groupBy("country", "bid_day").agg(pick.alias("b"))
    return best.select(
        "country", "bid_day", F.col("b.motelId").alias("motelId"), F.col("b.motelName").alias("motelName"),
        hour_text("b.bid_hour").alias("bid_time"), F.col("b.losa").alias("losa"), F.col("b.price_eur").alias("price_eur"),
    )


def motel_price_changes(converted: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each motel's least price per market and hour, with the previous hour's price and the change.

    Repeats collapse in the first aggregate, so a window partition holds one
    row per hour of one motel and market: bounded by the time span.  ``tasks``
    tasks share the bids, and then the hours.
    """
    known = converted.where(F.col("motelId").isNotNull()).select("motelId", "losa", "bid_hour", "price_eur")
    per_hour = deal(known, ["motelId", "losa", "bid_hour"], tasks).groupBy("motelId", "losa", "bid_hour").agg(F.min("price_eur").alias("price_eur"))
    per_hour = deal(per_hour, ["motelId", "losa"], tasks)
    order = Window.partitionBy("motelId", "losa").orderBy("bid_hour")
    prev_hour = F.lag("bid_hour").over(order)
    prev_price = F.lag("price_eur").over(order)
    return per_hour.select(
        "motelId", "losa", hour_text("bid_hour").alias("bid_time"), "price_eur",
        hour_text(prev_hour).alias("prev_time"), prev_price.alias("prev_price_eur"),
    ).withColumn("price_change", (F.col("price_eur") - F.col("prev_price_eur")).cast("decimal(30,3)"))


def motel_price_volatility(converted: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per motel, market and day: how much the motel's hourly least EUR price moves.

    Repeats and several bids in one hour collapse to the hour's least price
    first, so a motel with many bids per hour weighs no more than one with a
    single bid.  Columns: hours with a price, least and greatest hourly price
    (exact), their mean (the exact sum over the hours, as a double) and the
    relative range (greatest minus least, over least, as a double; NULL when
    the least price is not positive).

    A motel's bids of one day meet in one of ``tasks`` tasks, where both
    groupings take place.
    """
    day = F.floor(F.col("bid_hour") / 24).alias("day")
    known = converted.where(F.col("motelId").isNotNull()).select("motelId", "losa", day, "bid_hour", "price_eur")
    hourly = deal(known, ["motelId", "losa", "day"], tasks).groupBy("motelId", "losa", "day", "bid_hour").agg(F.min("price_eur").alias("price_eur"))
    daily = hourly.groupBy("motelId", "losa", "day").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("price_eur").alias("min_eur"),
        F.max("price_eur").alias("max_eur"),
        F.sum("price_eur").alias("sum_eur"),
    )
    spread_eur = (F.col("max_eur") - F.col("min_eur")).cast("double")
    relative = F.when(F.col("min_eur") > 0, spread_eur / F.col("min_eur").cast("double"))
    return daily.select(
        "motelId", "losa", day_text(F.col("day") * 24).alias("bid_day"), "hours", "min_eur", "max_eur",
        (F.col("sum_eur").cast("double") / F.col("hours")).alias("avg_eur"),
        relative.alias("relative_range"),
    )


def approx_price_quantiles(converted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per market (mergeable summaries)."""
    q = F.percentile_approx(F.col("price_eur").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return converted.groupBy("losa").agg(q.alias("q")).select(
        "losa", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def motel_recommendation(converted: DataFrame, motels: DataFrame, k: int = 5, min_bids: int = 10) -> DataFrame:
    """Recommend motels to travellers from each target market, per motel country.

    For a traveller paying in a target market (``losa``) who looks for a motel
    in a given country, the ``k`` known motels with the lowest average EUR bid,
    among motels with at least ``min_bids`` converted bids in that market so a
    single lucky price cannot top the list.  Ties go to more bids, then the
    smaller motelId.  Each row also carries the motel's cheapest bid there.
    """
    per_motel = (
        converted.where(F.col("motelId").isNotNull())
        .groupBy("motelId", "losa")
        .agg(F.count(F.lit(1)).alias("bid_count"), F.sum("price_eur").alias("sum_eur"), F.min("price_eur").alias("min_eur"))
        .where(F.col("bid_count") >= min_bids)
        .withColumn("avg_eur", F.bround(F.col("sum_eur") / F.col("bid_count"), 3).cast("decimal(29,3)"))
    )
    located = per_motel.join(motel_table(motels).select("motelId", "motelName", "country"), "motelId").where(F.col("country").isNotNull())
    order = Window.partitionBy("losa", "country").orderBy(F.col("avg_eur").asc(), F.col("bid_count").desc(), F.col("motelId").asc())
    ranked = located.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "losa", "country", F.col("rank").cast("int").alias("rank"), "motelId", "motelName", "bid_count", "avg_eur", "min_eur"
    )


__all__ = [
    "approx_price_quantiles",
    "cheapest_bid_per_motel_hour",
    "cheapest_motel_per_country_day",
    "daily_motel_market_prices",
    "hourly_market_price_stats",
    "motel_price_changes",
    "motel_price_volatility",
    "motel_recommendation",
    "top_cheapest_motels",
]
