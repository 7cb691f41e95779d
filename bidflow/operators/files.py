"""Operators on landed bid files: per-file audit, lateness and resent-file detection.

Each works on the line table (file_name, file_modified, line_no, value) and
aggregates per file or per line number; no file's lines are ever collected
into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import epoch_seconds_ntz, hour_text, parse_bid_hour
from bidflow.functions.markers import is_error
from bidflow.operators.pricing import hourly_bids, unpivot_markets
from bidflow.sources.lines import bind_fields, is_data_line, with_fields
from bidflow.storage import shared_dir, stored

# Copy lists up to this many rows are broadcast to the lines.
BROADCAST_ROLES = 1_000_000


def file_ingest_audit(lines: DataFrame) -> DataFrame:
    """Per file: landing time, lines, parsed rows, error rows and the span of valid bid hours."""
    tagged = with_fields(lines)
    data = is_data_line()
    hu = bind_fields()[2]
    hour = F.when(data, parse_bid_hour(bind_fields()[1]))
    per_file = tagged.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(data, 1)).alias("data_rows"),
        F.count(F.when(data & is_error(hu), 1)).alias("error_rows"),
        F.min(hour).alias("min_hour"),
        F.max(hour).alias("max_hour"),
    )
    return per_file.select(
        "file_name", "file_modified", "line_count", "data_rows", "error_rows",
        hour_text("min_hour").alias("min_bid_time"), hour_text("max_hour").alias("max_bid_time"),
    )


def lateness_profile(parsed: DataFrame) -> DataFrame:
    """Lines counted per whole hour of delay between the bid hour's end and the file landing.

    ``parsed`` holds parsed bid rows with their ``file_modified``; the delay
    is negative when the file landed before its hour ended.
    """
    hour = parse_bid_hour("bidDate")
    delay = epoch_seconds_ntz("file_modified") - (hour + 1) * 3600
    return (
        parsed.where(hour.isNotNull())
        .select(F.floor(delay / 3600).cast("long").alias("lateness_hours"))
        .groupBy("lateness_hours")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def late_bid_corrections(parsed: DataFrame) -> DataFrame:
    """Bids that landed after another bid for the same motel, market and hour, and whether they lower its least price.

    ``parsed`` holds parsed bid rows with their file_name, line_no and
    file_modified.  Bids that landed at the same time are not late for each
    other.  Columns: file_name, line_no, losa, motelId, bid_time, price_usd,
    earlier_usd (the least earlier price) and changes_cheapest.
    """
    landing = ("file_name", "line_no", "file_modified")
    prices = unpivot_markets(hourly_bids(parsed, keep=landing).where("motelId is not null"), [*landing, "motelId", "bid_hour"])
    prices = stored(prices, "landed-prices")
    # One row per landing time before anything is put in order, so that an hour with very many bids stays small.
    key = ["motelId", "bid_hour", "losa"]
    before = Window.partitionBy(*key).orderBy("file_modified").rowsBetween(Window.unboundedPreceding, -1)
    landings = prices.groupBy(*key, "file_modified").agg(F.min("price_usd").alias("least"))
    late = landings.withColumn("earlier_usd", F.min("least").over(before)).where("earlier_usd is not null").drop("least")
    return prices.join(late, [*key, "file_modified"]).select(
        "file_name", "line_no", "losa", "motelId", hour_text("bid_hour").alias("bid_time"), "price_usd", "earlier_usd",
        (F.col("price_usd") < F.col("earlier_usd")).alias("changes_cheapest"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files that repeat an earlier file line for line: file_name, original_file_name, line_count.

    1. One pass over the lines gives each file its line count and an order-free
       fingerprint of its (line_no, value) pairs.
    2. Files with equal count and fingerprint form a group; the original is the
       earliest file (ties to the smaller name).  This works on one row per file.
       The file-level pairs are checkpointed to the shared folder.
    3. A second pass keeps only the lines of group members, tags each with the
       member it is compared for, and checks every line number against the
       original's.  A group of n copies costs n - 1 comparisons, and a
       fingerprint collision can never report a false copy.
    """
    line_hash = F.xxhash64(F.col("line_no"), F.col("value"))
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(line_hash).alias("fp1"),
        F.sum(F.hash(F.col("value"), F.col("line_no")).cast("decimal(38,0)")).alias("fp2"),
        F.max("file_modified").alias("file_modified"),
    )
    groups = Window.partitionBy("line_count", "fp1", "fp2")
    ranked = files.select(
        "file_name", "line_count",
        F.min(F.struct("file_modified", "file_name")).over(groups)["file_name"].alias("original_file_name"),
        F.count(F.lit(1)).over(groups).alias("members"),
    )
    shared_dir(lines.sparkSession)
    pairs = ranked.where((F.col("members") >= 2) & (F.col("file_name") != F.col("original_file_name"))).checkpoint()
    # Each line of a member or of its original, tagged with the member it is compared for.
    roles = pairs.select(F.col("file_name").alias("source"), F.col("file_name").alias("member"), F.lit(True).alias("is_member")).unionByName(
        pairs.select(F.col("original_file_name").alias("source"), F.col("file_name").alias("member"), F.lit(False).alias("is_member"))
    )
    # Two rows per copy: broadcast while small, so no line is shuffled by file name.
    if roles.count() <= BROADCAST_ROLES:
        roles = F.broadcast(roles)
    tagged = lines.select(F.col("file_name").alias("source"), "line_no", "value").join(roles, "source")
    per_line = tagged.groupBy("member", "line_no").agg(
        F.count(F.when(F.col("is_member"), 1)).alias("m"),
        F.count(F.when(~F.col("is_member"), 1)).alias("o"),
        F.first(F.when(F.col("is_member"), F.col("value")), ignorenulls=True).alias("mv"),
        F.first(F.when(~F.col("is_member"), F.col("value")), ignorenulls=True).alias("ov"),
    )
    same = per_line.where((F.col("m") == 1) & (F.col("o") == 1) & F.col("mv").eqNullSafe(F.col("ov")))
    matched = same.groupBy("member").agg(F.count(F.lit(1)).alias("matched"))
    return (
        pairs.join(matched, pairs["file_name"] == matched["member"])
        .where(F.col("matched") == F.col("line_count"))
        .select("file_name", "original_file_name", "line_count")
    )
