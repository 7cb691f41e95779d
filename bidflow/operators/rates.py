"""Exchange-rate operators: the hourly rate mapping, the rate report and rate checks.

The rate input has one line per currency and hour, so it grows with the time
span, not with the bid volume.  Every operator here reduces it by hour (and
currency) first; the bid-side joins then meet a table of at most one row per
hour, which Catalyst broadcasts when its estimated size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import hour_text, parse_bid_hour
from bidflow.functions.numbers import bround_double, parse_double_text, parse_exact_rate
from bidflow.schemas import DEFAULT_CURRENCY, RATE_DECIMAL, RATE_REPORT_FACTOR

# Hours of a block in which rates are put in order, about six weeks.
BLOCK_HOURS = 1024

RATE_COLUMNS = ("ValidFrom", "CurrencyName", "CurrencyCode", "ExchangeRate")


def rate_candidates(rates: DataFrame, currency: str | None = DEFAULT_CURRENCY) -> DataFrame:
    """Numeric rate values per valid hour: CurrencyCode, bid_hour, and the rate as exact as it was given.

    With ``currency`` set, only lines whose code equals it exactly; with None,
    every line with a non-NULL code.
    """
    code = F.col("CurrencyCode")
    keep = code.isNotNull() if currency is None else (code == F.lit(currency))
    return (
        rates.where(keep)
        .select("CurrencyCode", parse_bid_hour("ValidFrom").alias("bid_hour"), parse_exact_rate("ExchangeRate").alias("rate"))
        .where(F.col("bid_hour").isNotNull() & F.col("rate").isNotNull())
    )


def hourly_rate_values(rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Per hour of one currency: whether its numeric values conflict, and the value when single.

    Equal numbers in other text ('0.9045', '0.90450') are one value.  An hour
    has exactly one value when its least and greatest values are equal, so a
    single min/max aggregate (one shuffle) decides it; a conflict hour has no
    usable rate, nor has one whose value does not fit DECIMAL(18,6).
    Columns: bid_hour, conflict, rate.
    """
    return (
        rate_candidates(rates, currency)
        .groupBy("bid_hour")
        .agg(F.min("rate").alias("lo"), F.max("rate").alias("hi"))
        .select("bid_hour", (F.col("lo") != F.col("hi")).alias("conflict"), F.when(F.col("lo") == F.col("hi"), F.col("lo").try_cast(RATE_DECIMAL)).alias("rate"))
    )


def usable_rates(rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """One row per hour with exactly one rate value: bid_hour, rate and the hour's text bid_time.

    The text is formatted here, once per hour, so that a join with the bids
    carries it to every bid instead of formatting it per bid.
    """
    usable = hourly_rate_values(rates, currency).where(F.col("rate").isNotNull())
    return usable.select("bid_hour", "rate", hour_text("bid_hour").alias("bid_time"))


def rate_table(rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The hourly USD rate mapping as text hours: bid_time, rate."""
    return usable_rates(rates, currency).select("bid_time", "rate")


def rate_report(rates: DataFrame, factor: float = RATE_REPORT_FACTOR) -> DataFrame:
    """Each distinct rate line with ``usd_convertion`` = bround(rate * factor, 3) in doubles.

    Lines compare as exact text (NULLs equal), so '0.9045' and '0.90450' are
    two lines.  A rate that is not a number gives NULL.
    """
    return rates.select(*RATE_COLUMNS).distinct().withColumn(
        "usd_convertion", bround_double(parse_double_text("ExchangeRate") * F.lit(float(factor)), 3)
    )


def rate_report_preview(rates: DataFrame, rows: int = 20, factor: float = RATE_REPORT_FACTOR) -> DataFrame:
    """A repeatable preview: the first ``rows`` report lines in ascending order, NULLs first."""
    report = rate_report(rates, factor)
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in report.columns]).limit(rows)


def rate_line_mapping(rates: DataFrame, factor: float = RATE_REPORT_FACTOR) -> DataFrame:
    """Every rate line as (ValidFrom, scaled_rate): the rate times ``factor``, unrounded."""
    return rates.select("ValidFrom", (parse_double_text("ExchangeRate") * F.lit(float(factor))).alias("scaled_rate"))


def rate_lines_from_text(lines: DataFrame, factor: float = RATE_REPORT_FACTOR, value: str = "value") -> DataFrame:
    """Rate lines read as plain text (``spark.read.text``): (ValidFrom, scaled_rate).

    Splits each line on commas without regard to quoting, takes the first
    field as the hour text and the fourth as the rate, which is read as a
    double and multiplied by ``factor``, unrounded.  A missing or non-numeric
    fourth field gives NULL instead of failing the job.
    """
    fields = F.split(F.col(value), ",", -1)
    return lines.select(F.get(fields, 0).alias("ValidFrom"), (parse_double_text(F.get(fields, 3)) * F.lit(float(factor))).alias("scaled_rate"))


def rate_conflicts(rates: DataFrame) -> DataFrame:
    """Currency hours with two or more distinct numeric rate values; an extreme of 10^12 or more is shown as NULL."""
    return (
        rate_candidates(rates, None)
        .groupBy("CurrencyCode", "bid_hour")
        .agg(
            F.count_distinct("rate").alias("value_count"),
            F.min("rate").try_cast(RATE_DECIMAL).alias("min_rate"),
            F.max("rate").try_cast(RATE_DECIMAL).alias("max_rate"),
        )
        .where(F.col("value_count") >= 2)
        .select("CurrencyCode", hour_text("bid_hour").alias("bid_time"), "value_count", "min_rate", "max_rate")
    )


def rate_gaps(spark: SparkSession, rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Hours without a usable rate between the first and the last usable hour.

    ``gap_status`` is ``conflict`` when the hour has two or more values, else
    ``missing``.  The hour grid is a distributed ``spark.range``; only its two
    bounds pass through the driver.
    """
    hourly = hourly_rate_values(rates, currency)
    usable = hourly.where(F.col("rate").isNotNull())
    bounds = usable.agg(F.min("bid_hour").alias("lo"), F.max("bid_hour").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bid_time string, gap_status string")
    grid = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "bid_hour")
    gaps = grid.join(usable.select("bid_hour"), "bid_hour", "left_anti").join(hourly, "bid_hour", "left")
    status = F.when(F.col("conflict"), F.lit("conflict")).otherwise(F.lit("missing"))
    return gaps.select(hour_text("bid_hour").alias("bid_time"), status.alias("gap_status"))


def last_rate_before(usable: DataFrame) -> DataFrame:
    """Each hour with a usable rate, and the one before it: bid_hour, rate, bid_time, previous_hour, previous_rate.

    Hours are put in order within blocks.  A block's first hour takes the last
    one of an earlier block, so only one row per block meets in one place.
    """
    usable = usable.withColumn("block", F.floor(F.col("bid_hour") / BLOCK_HOURS))
    ends = usable.groupBy("block").agg(F.max("bid_hour").alias("last_hour"), F.max_by("rate", "bid_hour").alias("last_rate"))
    blocks = Window.orderBy("block")
    ends = ends.select("block", F.lag("last_hour").over(blocks).alias("last_hour"), F.lag("last_rate").over(blocks).alias("last_rate"))
    inside = Window.partitionBy("block").orderBy("bid_hour")
    return usable.join(ends, "block").select(
        "bid_hour", "rate", "bid_time",
        F.coalesce(F.lag("bid_hour").over(inside), "last_hour").alias("previous_hour"),
        F.coalesce(F.lag("rate").over(inside), "last_rate").alias("previous_rate"),
    )


def carried_rates(usable: DataFrame) -> DataFrame:
    """Every hour from the first usable rate to the last, with the newest rate by then: bid_hour, rate_hour, rate."""
    hours = last_rate_before(usable)
    # An hour fills the gap behind the one before it; the last hour fills none.
    gap = F.sequence("previous_hour", F.col("bid_hour") - 1)
    behind = hours.where("previous_hour is not null").select(F.explode(gap).alias("bid_hour"), F.col("previous_hour").alias("rate_hour"), F.col("previous_rate").alias("rate"))
    last = usable.agg(F.max("bid_hour").alias("bid_hour"), F.max_by("rate", "bid_hour").alias("rate")).where("bid_hour is not null")
    return behind.unionByName(last.select("bid_hour", F.col("bid_hour").alias("rate_hour"), "rate"))


def rate_hourly_change(rates: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Each usable hour with the previous usable hour's rate and the change."""
    return last_rate_before(usable_rates(rates, currency)).select(
        "bid_time",
        "rate",
        hour_text("previous_hour").alias("prev_time"),
        F.col("previous_rate").alias("prev_rate"),
        (F.col("rate") - F.col("previous_rate")).cast("decimal(19,6)").alias("rate_change"),
    )
