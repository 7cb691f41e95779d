"""Bid cleaning and currency conversion.

The plan for every converted-bid query is the same narrow pipeline:

1. keep priced rows (HU lacks the error marker) with a valid bid hour,
   projecting only motelId, the hour and the target-market prices, so the
   Parquet scan reads six of eighteen columns and pushes the HU filter down;
2. join the hourly rate mapping on the LONG hour key.  The mapping has one
   row per hour of the rate span, so Catalyst plans a broadcast hash join
   whenever its estimated size is under the broadcast threshold, and a
   sort-merge join otherwise, with no hint that could outgrow memory;
3. unpivot the target markets into rows (an ``Expand``, no shuffle) and drop
   invalid prices;
4. convert in exact decimals with half-even rounding to 3 places.

Only step 2 can move data, and with the broadcast plan the bids are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.functions.dates import hour_text, parse_bid_hour
from bidflow.functions.markers import is_error, is_priced
from bidflow.functions.numbers import convert_price, is_valid_price, parse_price_text, price_reason
from bidflow.operators.rates import carried_rates, hourly_rate_values, usable_rates
from bidflow.schemas import DEFAULT_CURRENCY, MARKETS, TARGET_MARKETS


def market_order(losa: Column | str = "losa", markets: tuple[str, ...] = TARGET_MARKETS) -> Column:
    """Tie-break position of a market code: US 0, CA 1, MX 2."""
    losa = F.col(losa) if isinstance(losa, str) else losa
    expr = None
    for i, market in enumerate(markets):
        expr = F.when(losa == market, F.lit(i)) if expr is None else expr.when(losa == market, F.lit(i))
    return expr


def any_valid_price(markets: tuple[str, ...] = TARGET_MARKETS) -> Column:
    """True when at least one of the market price columns holds a valid price."""
    cond = F.lit(False)
    for market in markets:
        cond = cond | is_valid_price(market)
    return cond


def hourly_bids(
    bids: DataFrame, markets: tuple[str, ...] = TARGET_MARKETS, keep_null_marker: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Priced rows with a valid hour: the ``keep`` columns, motelId, bid_hour and the market prices.

    The HU test is pushed into the scan.  The hour is parsed inside a generator (``inline`` of a one-record array) so that it is parsed once per
    row: filters on ``bid_hour``, including the not-NULL filter Catalyst
    infers for the rate join, stay above it instead of repeating the parse.
    """
    record = F.struct(*[F.col(c) for c in keep], F.col("motelId"), parse_bid_hour("bidDate").alias("bid_hour"), *[F.col(m) for m in markets])
    priced = bids.where(is_priced("HU", keep_null_marker=keep_null_marker))
    return priced.select(F.inline(F.array(record))).where(F.col("bid_hour").isNotNull())


def unpivot_markets(df: DataFrame, ids: list[str], markets: tuple[str, ...] = TARGET_MARKETS, valid_only: bool = True) -> DataFrame:
    """One row per input row and market: the ids, ``losa`` and ``price_usd``.

    With ``valid_only`` the rows with a missing, NaN, infinite or too large
    price are dropped.
    """
    long = df.unpivot(ids, list(markets), "losa", "price_usd")
    return long.where(is_valid_price("price_usd")) if valid_only else long


def converted_bids(
    bids: DataFrame,
    rates: DataFrame,
    currency: str = DEFAULT_CURRENCY,
    factor: float | None = None,
    keep_null_marker: bool = False,
    keep_unrated: bool = False,
    markets: tuple[str, ...] = TARGET_MARKETS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Converted target-market bids keyed by hour.

    Columns: the ``keep`` columns, motelId, bid_hour, bid_time, losa,
    price_eur.  ``keep_unrated`` keeps valid prices of hours without a usable
    rate, with a NULL price; ``keep_null_marker`` treats rows with a NULL HU
    as priced.  Unused columns are pruned by Catalyst.
    """
    hourly = hourly_bids(bids, markets, keep_null_marker, keep).where(any_valid_price(markets))
    joined = hourly.join(usable_rates(rates, currency), "bid_hour", "left" if keep_unrated else "inner")
    if keep_unrated:
        joined = joined.withColumn("bid_time", F.coalesce(F.col("bid_time"), hour_text("bid_hour")))
    long = unpivot_markets(joined, [*keep, "motelId", "bid_hour", "bid_time", "rate"], markets)
    return long.select(
        *keep, "motelId", "bid_hour", "bid_time", "losa", convert_price("price_usd", "rate", factor).alias("price_eur")
    )


def eur_bids(
    bids: DataFrame,
    rates: DataFrame,
    currency: str = DEFAULT_CURRENCY,
    factor: float | None = None,
    keep_null_marker: bool = False,
    keep_unrated: bool = False,
) -> DataFrame:
    """Clean bids converted at their hour's rate: motelId, bid_time, losa, price_eur.

    One row per priced row with a valid hour and per valid target-market
    price, when the hour has exactly one rate value; repeated input rows
    repeat.  ``price_eur`` is DECIMAL(29,3), rounded half to even.
    """
    converted = converted_bids(bids, rates, currency, factor, keep_null_marker, keep_unrated)
    return converted.select("motelId", "bid_time", "losa", "price_eur")


def bids_in_currency(bids: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Valid target-market bids converted to another currency of the rate file."""
    converted = converted_bids(bids, rates, currency)
    return converted.select(
        "motelId", "bid_time", "losa", F.lit(currency).alias("currency"),
        F.col("price_eur").alias("price_local"),
    )


def wide_eur_bids(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """One row per convertible bid with the three target prices side by side (NULL when invalid)."""
    hourly = hourly_bids(bids).where(any_valid_price())
    joined = hourly.join(usable_rates(rates, currency), "bid_hour")
    return joined.select(
        "motelId",
        "bid_time",
        *[convert_price(m, "rate").alias(f"{m.lower()}_eur") for m in TARGET_MARKETS],
    )


def market_price_spread(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per convertible bid with two or three markets: the cheapest market and the price spread.

    Computed on the wide row, so the markets of one bid never need to be
    grouped back together after an unpivot.
    """
    wide = wide_eur_bids(bids, rates, currency)
    prices = [F.col(f"{m.lower()}_eur") for m in TARGET_MARKETS]
    count = sum((p.isNotNull().cast("int") for p in prices), F.lit(0))
    least = F.least(*prices)
    cheapest = None
    for market, price in zip(TARGET_MARKETS, prices):
        cheapest = F.when(price == least, F.lit(market)) if cheapest is None else cheapest.when(price == least, F.lit(market))
    return wide.where(count >= 2).select(
        "motelId",
        "bid_time",
        cheapest.alias("cheapest_losa"),
        (F.greatest(*prices) - least).cast("decimal(30,3)").alias("spread_eur"),
        count.alias("market_count"),
    )


def asof_rated_bids(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Valid target-market prices with the latest usable rate at or before their hour, null where there is none.

    Columns: motelId, bid_hour, rate_hour, rate, losa, price_usd.  The lookup is
    an equi-join on the hour with the carried rates; bids after the last usable
    hour look that one up.  No bid is compared with more than one rate row.
    """
    carried = carried_rates(usable_rates(rates, currency))
    last_hour = carried.agg(F.max("bid_hour")).scalar()
    hourly = hourly_bids(bids).where(any_valid_price()).withColumn("looked_up", F.least("bid_hour", last_hour))
    joined = hourly.join(carried.withColumnRenamed("bid_hour", "looked_up"), "looked_up", "left")
    return unpivot_markets(joined, ["motelId", "bid_hour", "rate_hour", "rate"])


def asof_converted_bids(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Bids converted at the latest usable rate at or before their hour: motelId, bid_hour, rate_hour, losa, price_eur."""
    rated = asof_rated_bids(bids, rates, currency).where("rate is not null")
    return rated.select("motelId", "bid_hour", "rate_hour", "losa", convert_price("price_usd", "rate").alias("price_eur"))


def rate_staleness(bids: DataFrame, rates: DataFrame, max_age_hours: int = 1, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Every valid target-market price with the age of its latest usable rate, converted only if that is not too old.

    Columns: motelId, bid_time, losa, rate_time, rate_age_hours, accepted and
    price_eur, which is null unless accepted.  Without any rate at or before the
    hour, rate_time and rate_age_hours are null and the price isn't accepted.
    """
    age = F.col("bid_hour") - F.col("rate_hour")
    accepted = F.coalesce(age <= max_age_hours, F.lit(False))
    return asof_rated_bids(bids, rates, currency).select(
        "motelId", hour_text("bid_hour").alias("bid_time"), "losa", hour_text("rate_hour").alias("rate_time"), age.alias("rate_age_hours"),
        accepted.alias("accepted"), F.when(accepted, convert_price("price_usd", "rate")).alias("price_eur"),
    )


def asof_eur_bids(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Bids converted at the latest usable rate at or before their hour, with the rate's hour.

    Columns: motelId, bid_time, losa, price_eur, rate_time.
    """
    return asof_converted_bids(bids, rates, currency).select(
        "motelId", hour_text("bid_hour").alias("bid_time"), "losa", "price_eur", hour_text("rate_hour").alias("rate_time")
    )


def asof_rate_age_profile(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """How old the as-of rate is: converted prices counted per whole hour between bid and rate hour.

    Age 0 means the bid's own hour had a usable rate; larger ages show how far
    back the as-of conversion had to look, which tells whether it is safe to
    convert bids whose hour has no rate.
    """
    ages = asof_converted_bids(bids, rates, currency).select((F.col("bid_hour") - F.col("rate_hour")).alias("rate_age_hours"))
    return ages.groupBy("rate_age_hours").agg(F.count(F.lit(1)).alias("price_count"))


def bids_without_rate(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Valid target-market bids whose hour has no usable rate, with ``rate_status``.

    ``conflict`` when the hour carries two or more rate values, else ``missing``.
    Together with the converted bids these cover every valid price.
    """
    hourly = hourly_bids(bids).where(any_valid_price())
    joined = hourly.join(hourly_rate_values(rates, currency), "bid_hour", "left").where(F.col("rate").isNull())
    status = F.when(F.col("conflict"), F.lit("conflict")).otherwise(F.lit("missing"))
    long = unpivot_markets(joined.withColumn("rate_status", status), ["motelId", "bid_hour", "rate_status"])
    return long.select("motelId", hour_text("bid_hour").alias("bid_time"), "losa", "price_usd", "rate_status")


def invalid_price_report(bids: DataFrame) -> DataFrame:
    """Dropped target-market prices of priced rows, counted by market and reason."""
    priced = bids.where(is_priced("HU")).select(*TARGET_MARKETS)
    long = unpivot_markets(priced, [], valid_only=False)
    return (
        long.select("losa", price_reason("price_usd").alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("losa", "reason")
        .agg(F.count(F.lit(1)).alias("price_count"))
    )


def price_triple_counts(bids: DataFrame) -> DataFrame:
    """Priced rows counted per raw (US, CA, MX) triple; NULL = NULL and NaN = NaN."""
    return bids.where(is_priced("HU")).groupBy(*TARGET_MARKETS).agg(F.count(F.lit(1)).alias("bid_count"))


def price_triple_rate_counts(bids: DataFrame, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Priced rows with a usable hourly rate, counted per raw price triple and rate."""
    joined = hourly_bids(bids).join(usable_rates(rates, currency).select("bid_hour", "rate"), "bid_hour")
    return joined.groupBy(*TARGET_MARKETS, "rate").agg(F.count(F.lit(1)).alias("bid_count"))


def typed_bid_items(bids: DataFrame) -> DataFrame:
    """Non-error rows as typed records: MotelID, date and all sixteen prices as doubles."""
    return bids.where(is_priced("HU")).select(
        F.col("motelId").alias("MotelID"),
        F.col("bidDate").alias("date"),
        parse_price_text("HU").alias("HU"),
        *MARKETS[1:],
    )


def typed_error_items(bids: DataFrame) -> DataFrame:
    """Error rows as typed records: MotelID, date, error."""
    return bids.where(is_error("HU")).select(
        F.col("motelId").alias("MotelID"), F.col("bidDate").alias("date"), F.col("HU").alias("error")
    )
