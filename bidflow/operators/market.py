"""How prices behave across motels, days and markets: outliers, an index, premiums and a forecast.

All take hour-keyed converted bids (motelId, bid_hour, losa, price_eur).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import hour_text
from bidflow.storage import stored

OUTLIER_FACTOR = 3
FORECAST_DAYS = 7
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def exact_medians(prices: DataFrame, keys: list[str], value: str = "price_eur") -> DataFrame:
    """The keys and ``median_eur``, the exact median of a decimal column; the mean of the middle two for an even number.

    The rows of each whole euro are counted first.  That shows between which
    prices the middle lies, and only those are counted singly and put in order,
    so no task ever holds the rows of a group: at most one row per whole euro,
    then one per thousandth.  ``prices`` is read twice.
    """
    prices = prices.select(*keys, value, F.floor(value).alias("whole"))
    wholes = prices.groupBy(*keys, "whole").agg(F.count("*").alias("n"))
    below = Window.partitionBy(*keys).orderBy("whole")
    group = Window.partitionBy(*keys)
    wholes = wholes.select(*keys, "whole", "n", (F.sum("n").over(below) - F.col("n")).alias("before"), F.sum("n").over(group).alias("rows"))
    # The middle rows, counted from 1: one for an odd number of rows, two for an even one.
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    # Stored, so that its size is known and the prices stay in place for the join unless it is large.
    wholes = stored(wholes.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n"), "middle-euros")
    inside = Window.partitionBy(*keys, "whole").orderBy(value)
    near = prices.join(wholes, [*keys, "whole"]).groupBy(*keys, "whole", "before", "rows", value).agg(F.count("*").alias("n"))
    near = near.withColumn("upto", F.col("before") + F.sum("n").over(inside))
    middle = near.where((F.col("upto") - F.col("n") < high) & (F.col("upto") >= low))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).cast("decimal(30,4)").alias("median_eur"))


def price_outliers(converted: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Bids whose price is over ``factor`` times, or under a ``factor``-th of, the motel's median in that market.

    Columns: motelId, bid_time, losa, price_eur, median_eur.  Bids without a
    motel are left out; repeated bids repeat.
    """
    known = converted.where("motelId is not null").select("motelId", "bid_hour", "losa", "price_eur")
    # Stored, so that its size is known and the bids stay in place for the join unless it is large.
    medians = stored(exact_medians(known, ["motelId", "losa"]), "motel-medians")
    judged = known.join(medians, ["motelId", "losa"])
    usual = (F.col("price_eur") * factor >= F.col("median_eur")) & (F.col("price_eur") <= F.col("median_eur") * factor)
    return judged.where(~usual).select("motelId", hour_text("bid_hour").alias("bid_time"), "losa", "price_eur", "median_eur")


def motel_days(converted: DataFrame) -> DataFrame:
    """Mean positive price of every motel, market and day: motelId, losa, bid_day (days since 1970), price, n."""
    days = converted.where("motelId is not null and price_eur > 0").withColumn("bid_day", F.floor(F.col("bid_hour") / 24).cast("int"))
    days = days.groupBy("motelId", "losa", "bid_day").agg(F.sum("price_eur").alias("total"), F.count("*").alias("n"))
    return days.select("motelId", "losa", "bid_day", (F.col("total").cast("double") / F.col("n")).alias("price"), "n")


def market_price_index(converted: DataFrame) -> DataFrame:
    """Each market's price level per day, 100 on its first day: losa, bid_day, price_index, matched_motels.

    From one day with bids to the next, the index follows the geometric mean of
    the price changes of motels that have a price on both, so it doesn't move
    when motels come and go.  It stays where no motel has both.
    """
    days = motel_days(converted)
    # One row per market and day: a calendar's length.
    calendar = days.select("losa", "bid_day").distinct()
    calendar = calendar.withColumn("previous_day", F.lag("bid_day").over(Window.partitionBy("losa").orderBy("bid_day")))
    own = Window.partitionBy("motelId", "losa").orderBy("bid_day")
    changes = days.select(
        "losa", "bid_day", F.lag("bid_day").over(own).alias("previous_day"), (F.log("price") - F.log(F.lag("price").over(own))).alias("change")
    )
    matched = changes.where("previous_day is not null").join(calendar, ["losa", "bid_day", "previous_day"], "left_semi")
    steps = matched.groupBy("losa", "bid_day").agg(F.avg("change").alias("step"), F.count("*").alias("matched_motels"))
    level = F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("losa").orderBy("bid_day"))
    return calendar.join(steps, ["losa", "bid_day"], "left").select(
        "losa", F.date_from_unix_date("bid_day").cast("string").alias("bid_day"),
        (F.exp(level) * 100).alias("price_index"), F.coalesce("matched_motels", F.lit(0)).alias("matched_motels"),
    )


def weekday(day: Column) -> Column:
    """0 for Monday to 6 for Sunday, of a number of days since 1970-01-01, a Thursday."""
    return F.pmod(day + 3, F.lit(7)).cast("int")


def motel_price_forecast(converted: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """The expected mean price of every motel and market on each day after the last one with bids.

    A price is a motel's own level in the market times a factor for the weekday.
    All motels share the factors, as few have enough bids of their own to tell
    weekdays apart.  A factor is the median over motels of the weekday's mean
    price to the motel's median; a level is the motel's median once its prices
    are divided by the factors.  Medians keep single absurd prices out of both.
    Columns: motelId, losa, forecast_day, forecast_eur.
    """
    own = ["motelId", "losa"]
    day = F.floor(F.col("bid_hour") / 24)
    prices = converted.where("motelId is not null").select(*own, day.alias("day"), weekday(day).alias("weekday"), "price_eur")
    # Converted once, as every step below reads them.
    prices = stored(prices, "forecast-prices")
    middle = exact_medians(prices, own).where("median_eur > 0")
    means = prices.groupBy(*own, "weekday").agg((F.sum("price_eur").cast("double") / F.count("*")).alias("mean"))
    ratio = F.col("mean") / F.col("median_eur").cast("double")
    factors = means.join(middle, own).groupBy("weekday").agg(F.percentile_approx(ratio, 0.5, 10000).alias("factor"))
    # At most seven rows.
    factors = F.broadcast(stored(factors.where("factor > 0"), "weekday-factors"))
    factor = F.coalesce("factor", F.lit(1.0))
    even = prices.join(factors, "weekday", "left").withColumn("even_eur", (F.col("price_eur").cast("double") / factor).cast("decimal(29,3)"))
    levels = exact_medians(even, own, "even_eur")
    last = prices.agg(F.max("day")).scalar()
    ahead = levels.withColumn("last", last).select(*own, "median_eur", F.explode(F.sequence(F.col("last") + 1, F.col("last") + days)).alias("day"))
    return ahead.withColumn("weekday", weekday(F.col("day"))).join(factors, "weekday", "left").select(
        *own, F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("forecast_day"),
        (F.col("median_eur").cast("double") * factor).alias("forecast_eur"),
    )
