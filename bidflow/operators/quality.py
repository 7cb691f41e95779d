"""Provider-error accounting on the raw bids.

Error rows carry a message containing ``ERROR`` (case-sensitive) in HU.  All
counts here are plain aggregations: Spark combines them map-side before the
shuffle, so a motel or hour that holds a large share of the rows adds one
partial row per task, not one per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import day_text, hour_text, parse_bid_hour
from bidflow.functions.markers import error_flag, is_error, is_priced
from bidflow.schemas import BID_FIELDS
from bidflow.sources.parallelism import deal

# The error count per motel, raw hour and message, as SQL over the bid view ``{view}``.
MOTEL_ERROR_COUNTS_SQL = """
SELECT motelId, bidDate, HU, count(*) AS error_count
FROM {view}
WHERE HU LIKE '%ERROR%'
GROUP BY motelId, bidDate, HU
"""


def erroneous_counts(bids: DataFrame) -> DataFrame:
    """Error rows counted per raw bidDate text and full message: bidDate, HU, error_count."""
    return bids.where(is_error("HU")).groupBy("bidDate", "HU").agg(F.count(F.lit(1)).alias("error_count"))


def erroneous_counts_regex(bids: DataFrame, pattern: str = "ERROR") -> DataFrame:
    """The same count with an unanchored regular-expression test of HU."""
    return bids.where(F.col("HU").rlike(pattern)).groupBy("bidDate", "HU").agg(F.count("HU").alias("error_count"))


def motel_error_counts_sql(spark: SparkSession, bids: DataFrame, view: str = "bids") -> DataFrame:
    """Error counts per motel, raw hour and message, expressed in SQL over a session view."""
    bids.createOrReplaceTempView(view)
    return spark.sql(MOTEL_ERROR_COUNTS_SQL.format(view=view))


def daily_error_counts(bids: DataFrame) -> DataFrame:
    """Error rows with a valid hour counted per day and exact message.

    Rows are counted per raw date text and message first, so each distinct
    text is parsed once.
    """
    per_text = erroneous_counts(bids)
    per_hour = per_text.select(parse_bid_hour("bidDate").alias("bid_hour"), "HU", "error_count").where(F.col("bid_hour").isNotNull())
    return (
        per_hour.withColumn("bid_day", day_text("bid_hour"))
        .groupBy("bid_day", "HU")
        .agg(F.sum("error_count").alias("error_count"))
    )


def hourly_error_rate(bids: DataFrame) -> DataFrame:
    """Per valid hour: all rows, error rows and the error share."""
    per_date = bids.groupBy("bidDate").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count(F.when(is_error("HU"), 1)).alias("error_rows")
    )
    per_hour = (
        per_date.select(parse_bid_hour("bidDate").alias("bid_hour"), "total_rows", "error_rows")
        .where(F.col("bid_hour").isNotNull())
        .groupBy("bid_hour")
        .agg(F.sum("total_rows").alias("total_rows"), F.sum("error_rows").alias("error_rows"))
    )
    return per_hour.select(
        hour_text("bid_hour").alias("bid_time"),
        "total_rows",
        "error_rows",
        (F.col("error_rows") / F.col("total_rows")).alias("error_share"),
    )


def bid_row_balance(bids: DataFrame) -> DataFrame:
    """Per valid hour (NULL for invalid dates): error, priced, NULL-marker and total rows."""
    per_date = bids.groupBy("bidDate").agg(
        F.count(F.when(is_error("HU"), 1)).alias("error_rows"),
        F.count(F.when(is_priced("HU"), 1)).alias("priced_rows"),
        F.count(F.when(F.col("HU").isNull(), 1)).alias("null_marker_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    parts = ("error_rows", "priced_rows", "null_marker_rows", "total_rows")
    per_hour = (
        per_date.select(parse_bid_hour("bidDate").alias("bid_hour"), *parts)
        .groupBy("bid_hour")
        .agg(*[F.sum(c).alias(c) for c in parts])
    )
    return per_hour.select(hour_text("bid_hour").alias("bid_time"), *parts)


def bid_date_normalization(bids: DataFrame) -> DataFrame:
    """Every distinct raw bidDate with its ``yyyy-MM-dd HH:00`` hour (NULL if invalid) and row count.

    Counting first means each distinct text is parsed once, not once per row.
    """
    counts = bids.groupBy("bidDate").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("bidDate", hour_text(parse_bid_hour("bidDate")).alias("bid_time"), "row_count")


def error_message_catalog(bids: DataFrame) -> DataFrame:
    """Per distinct error message: rows, distinct motels and the first and last valid hour."""
    errors = bids.where(is_error("HU")).select("HU", "motelId", parse_bid_hour("bidDate").alias("bid_hour"))
    return errors.groupBy("HU").agg(
        F.count(F.lit(1)).alias("error_rows"),
        F.count_distinct("motelId").alias("motel_count"),
        hour_text(F.min("bid_hour")).alias("first_bid_time"),
        hour_text(F.max("bid_hour")).alias("last_bid_time"),
    )


def motel_error_share(bids: DataFrame) -> DataFrame:
    """Per motel: all rows, error rows and their share."""
    return (
        bids.where(F.col("motelId").isNotNull())
        .groupBy("motelId")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count(F.when(is_error("HU"), 1)).alias("error_rows"))
        .withColumn("error_share", F.col("error_rows") / F.col("total_rows"))
    )


def top_motels(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    """The ``k`` motels with the highest count, ranked 1..k (count descending, motelId ascending).

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top k and only those rows meet in the final merge.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col("motelId").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col("motelId").asc()))
    return top.select(rank.alias("rank"), "motelId", count_col)


def top_error_motels(bids: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` motels with the most error rows."""
    counts = (
        bids.where(F.col("motelId").isNotNull() & is_error("HU"))
        .groupBy("motelId")
        .agg(F.count(F.lit(1)).alias("error_rows"))
    )
    return top_motels(counts, "error_rows", k)


def top_motels_by_bids(bids: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` motels with the most raw rows, errors and NULL markers included."""
    counts = bids.where(F.col("motelId").isNotNull()).groupBy("motelId").agg(F.count(F.lit(1)).alias("row_count"))
    return top_motels(counts, "row_count", k)


def duplicate_bid_rows(bids: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows that occur more than once across all 18 columns, with their number of copies.

    Copies meet by motel and date in one of ``tasks`` tasks.
    """
    return deal(bids, ["motelId", "bidDate"], tasks).groupBy(*BID_FIELDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def bid_error_flags(bids: DataFrame) -> DataFrame:
    """Every row with ``is_error`` (False for a NULL HU)."""
    return bids.select("motelId", "bidDate", "HU", error_flag("HU").alias("is_error"))


def approx_distinct_motels_per_hour(bids: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct motels per valid hour, from mergeable HyperLogLog sketches.

    Sketches are built per raw bidDate text (combined map-side), so each
    distinct text is parsed once instead of every row; the sketches of texts
    naming the same hour are then unioned.  ``lg_config_k`` = 14 gives about
    0.8% relative standard error.
    """
    per_text = (
        bids.where(F.col("motelId").isNotNull())
        .groupBy("bidDate")
        # Sketches skip empty text, so every id gets a letter.
        .agg(F.hll_sketch_agg(F.concat(F.lit("m"), "motelId"), lg_config_k).alias("sketch"))
    )
    per_hour = (
        per_text.select(parse_bid_hour("bidDate").alias("bid_hour"), "sketch")
        .where(F.col("bid_hour").isNotNull())
        .groupBy("bid_hour")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return per_hour.select(hour_text("bid_hour").alias("bid_time"), F.hll_sketch_estimate("sketch").alias("motel_estimate"))
