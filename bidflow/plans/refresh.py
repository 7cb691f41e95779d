"""Jobs that keep a table right as bid files land, late, twice or in any order.

Both keep their table in a :class:`~bidflow.daily_store.DailyStore`: a run takes
the files that no earlier run took and rewrites only the days these touch.
Call them again after a stop; no file is lost or counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.daily_store import CONTENT, DailyStore, first_of_content
from bidflow.functions.dates import day_text, hour_text
from bidflow.operators.pricing import converted_bids, hourly_bids, unpivot_markets
from bidflow.schemas import TARGET_MARKETS
from bidflow.sources.lines import parse_bid_lines
from bidflow.sources.tables import Tables
from bidflow.storage import fresh_dir

PRICE_SCHEMA = (
    "motelId string, bid_day string, losa string, bid_count bigint, min_eur decimal(29,3), max_eur decimal(29,3), sum_eur decimal(38,3)"
)
HISTORY_SCHEMA = (
    "motelId string, losa string, bid_hour bigint, bid_day string, file_modified timestamp_ntz, file_name string, line_no bigint, price_usd double"
)
BID_COLUMNS = ("motelId", "bidDate", "HU", *TARGET_MARKETS)


def _days(df: DataFrame) -> list[str]:
    """The days in ``bid_day``; a calendar has few, however many rows there are."""
    return [row.bid_day for row in df.select("bid_day").distinct().collect()]


def daily_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily price table: motelId, bid_day, losa, bid_count, min_eur, max_eur, avg_eur."""
    mean = (F.col("sum_eur").cast("double") / F.col("bid_count")).alias("avg_eur")
    return _price_store(spark, table_path).read().select("motelId", "bid_day", "losa", "bid_count", "min_eur", "max_eur", mean)


def _price_store(spark: SparkSession, path: str) -> DailyStore:
    return DailyStore(spark, path, PRICE_SCHEMA, "bid_day")


def refresh_daily_prices(spark: SparkSession, lines: DataFrame, rates: DataFrame, table_path: str) -> bool:
    """Add the bids of newly landed files to the daily price table; returns whether there were any files.

    ``lines`` are all landed lines (file_name, file_modified, line_no, value).
    Files with the same lines count once, whenever they land.  Prices are
    converted at the rates given to the run that takes their file.
    """

    def correct(new: DataFrame, known: DataFrame, current) -> DataFrame | None:
        counted = first_of_content(new).join(known.select(*CONTENT), CONTENT, "left_anti")
        bids = parse_bid_lines(lines.join(counted.select("file_name"), "file_name", "left_semi"), keep=(), columns=BID_COLUMNS)
        prices = converted_bids(bids, rates).where("motelId is not null").withColumn("bid_day", day_text("bid_hour"))
        added = prices.groupBy("motelId", "bid_day", "losa").agg(
            F.count("*").alias("bid_count"), F.min("price_eur").alias("min_eur"), F.max("price_eur").alias("max_eur"),
            F.sum("price_eur").cast("decimal(38,3)").alias("sum_eur"),
        )
        path = fresh_dir(spark, "added-prices")
        added.write.parquet(path)
        added = spark.read.schema(PRICE_SCHEMA).parquet(path)
        days = _days(added)
        if not days:
            return None
        return current(days).unionByName(added).groupBy("motelId", "bid_day", "losa").agg(
            F.sum("bid_count").alias("bid_count"), F.min("min_eur").alias("min_eur"), F.max("max_eur").alias("max_eur"),
            F.sum("sum_eur").cast("decimal(38,3)").alias("sum_eur"),
        )

    return _price_store(spark, table_path).refresh(lines, correct)


def price_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Every price with the time for which it was the newest known: motelId, losa, bid_time, valid_from, valid_to, price_usd."""
    hour = Window.partitionBy("motelId", "losa", "bid_hour").orderBy("file_modified")
    last = Window.partitionBy("motelId", "losa", "bid_hour", "file_modified").orderBy(F.desc("file_name"), F.desc("line_no"))
    asked = _history_store(spark, table_path).read().withColumn("_place", F.row_number().over(last)).where("_place = 1")
    versions = asked.withColumn("_before", F.lag("price_usd").over(hour)).where(~F.col("price_usd").eqNullSafe(F.col("_before")))
    return versions.select(
        "motelId", "losa", hour_text("bid_hour").alias("bid_time"), F.col("file_modified").alias("valid_from"),
        F.lead("file_modified").over(hour).alias("valid_to"), "price_usd",
    )


def _history_store(spark: SparkSession, path: str) -> DailyStore:
    return DailyStore(spark, path, HISTORY_SCHEMA, "bid_day")


def refresh_price_history(spark: SparkSession, lines: DataFrame, table_path: str) -> bool:
    """Add the USD prices of newly landed files to the price history; returns whether there were any files.

    Of files with the same lines, the one that landed first counts.  When it
    comes to light after its copy, it takes the copy's place.  Of bids for the same motel,
    market and hour that landed at the same time, the last by file name and line
    number counts.  The store keeps every bid, also where the price does not
    change, because a late file may put another price between two equal ones.
    """

    def correct(new: DataFrame, known: DataFrame, current) -> DataFrame | None:
        same = known.join(new.select(*CONTENT), CONTENT, "left_semi")
        counted = first_of_content(new.unionByName(same))
        replaced = same.join(counted, "file_name", "left_anti").select("file_name")
        counted = counted.join(known, "file_name", "left_anti").select("file_name")
        keep = ("file_name", "line_no", "file_modified")
        bids = parse_bid_lines(lines.join(counted, "file_name", "left_semi"), keep=keep, columns=BID_COLUMNS)
        prices = unpivot_markets(hourly_bids(bids, keep=keep).where("motelId is not null"), [*keep, "motelId", "bid_hour"])
        path = fresh_dir(spark, "added-history")
        prices.withColumn("bid_day", day_text("bid_hour")).write.parquet(path)
        added = spark.read.schema(HISTORY_SCHEMA).parquet(path)
        days = _days(added)
        if not days:
            return None
        # A file takes its copy's place on the same days, as their lines are equal.
        return current(days).join(replaced, "file_name", "left_anti").unionByName(added)

    return _history_store(spark, table_path).refresh(lines, correct)


# The runs of the jobs over a data folder end at these parts of the landing period.
RUN_ENDS = (1 / 3, 2 / 3, 1.0)


def _landings(lines: DataFrame) -> list[DataFrame]:
    """The lines visible to each of a few runs over the landing period."""
    first, last = lines.agg(F.min("file_modified"), F.max("file_modified")).first()
    if first is None:
        return []
    ends: list[datetime] = [first + (last - first) * part for part in RUN_ENDS]
    return [lines.where(F.col("file_modified") <= F.lit(end.isoformat()).cast("timestamp_ntz")) for end in ends]


def daily_price_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily price job three times while the bid files land, and return its table."""
    t, path = Tables(spark, tables_dir), fresh_dir(spark, "daily-prices")
    for lines in _landings(t.spread_lines):
        refresh_daily_prices(spark, lines, t.exchange_rates, path)
    return daily_prices(spark, path)


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the price history job three times while the bid files land, and return its table."""
    path = fresh_dir(spark, "price-history")
    for lines in _landings(Tables(spark, tables_dir).spread_lines):
        refresh_price_history(spark, lines, path)
    return price_history(spark, path)
