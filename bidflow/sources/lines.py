"""Parse landed bid-file lines into bid records, and quarantine the bad ones.

A landed line is meant to be a headerless, comma-separated bid record.  The
parser is built only from Spark's string functions (one split per line, one
regular expression per field), so it runs on every executor without Python.
Landed files are read split into blocks and numbered without a shuffle.

Rules: a trailing carriage return and a leading byte-order mark are removed;
blank lines and header lines (first field exactly ``motelId``) are skipped;
fields split on every comma and a field wholly wrapped in double quotes loses
them; fields bind by position to the bid schema, missing ones are NULL and
extra ones ignored; empty text is NULL; a price that is not a decimal number,
NaN or Infinity (optional sign, surrounding white space allowed) is NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.functions.dates import parse_bid_hour
from bidflow.schemas import BID_FIELDS, ERROR_MARKER, MARKETS
from bidflow.storage import qualified_path, shared_dir

BOM = "\ufeff"
HEADER_FIRST_FIELD = "motelId"
FIELD_COUNT = len(BID_FIELDS)

# Order of quarantine reasons; a line gets the first that applies.
QUARANTINE_REASONS = ("blank", "header", "no_motel", "bad_date", "short", "long", "bad_number")


def clean_line(value: Column | str = "value") -> Column:
    """Line text without a trailing carriage return and a leading byte-order mark."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.regexp_replace(value, "\r\\z", ""), f"^{BOM}", "")


# A price field: optional wrapping quotes (the closing one must match the
# opening one), surrounding white space, then a decimal, NaN or Infinity.
QUOTED_PRICE = r'^("?)\s*([+-]?(?:\d+\.?\d*|\.\d+|NaN|Infinity))\s*\1\z'


def unquote(field: Column) -> Column:
    """Drop the double quotes of a field wholly wrapped in them."""
    return F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")


def _text_field(field: Column) -> Column:
    return F.nullif(unquote(field), F.lit(""))


def price_field(field: Column) -> Column:
    """The double a (possibly quoted) price field spells, else NULL; one regular expression per field."""
    return F.regexp_extract(field, QUOTED_PRICE, 2).try_cast("double")


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_line`` (cleaned text) and ``_fields`` (its comma-split fields)."""
    cleaned = lines.withColumn("_line", clean_line(value))
    return cleaned.withColumn("_fields", F.split(F.col("_line"), ",", -1))


def is_data_line(line: Column | None = None, fields: Column | None = None) -> Column:
    """Neither blank nor a header line (defaults: the ``_line`` and ``_fields`` columns)."""
    line = F.col("_line") if line is None else line
    fields = F.col("_fields") if fields is None else fields
    return (line != "") & (F.get(fields, 0) != HEADER_FIRST_FIELD)


def bind_fields(fields: Column | None = None) -> list[Column]:
    """The eighteen bid columns bound by position from a field array (default ``_fields``)."""
    fields = F.col("_fields") if fields is None else fields
    cols = [
        _text_field(F.get(fields, 0)).alias("motelId"),
        _text_field(F.get(fields, 1)).alias("bidDate"),
        _text_field(F.get(fields, 2)).alias("HU"),
    ]
    for i, market in enumerate(MARKETS[1:], start=3):
        cols.append(price_field(F.get(fields, i)).alias(market))
    return cols


def parse_bid_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), columns: tuple[str, ...] = BID_FIELDS
) -> DataFrame:
    """One bid row per data line, with the identifying columns in ``keep`` first, then those of the bid in ``columns``.

    The parsed record comes out of a generator (``inline`` of a one-record
    array), so each field is parsed exactly once per line: Catalyst cannot push
    later filters on parsed fields (valid hour, valid price) below it, where
    they would repeat the whole parse inside the filter.
    """
    parsed = with_fields(lines).where(is_data_line())
    bid = dict(zip(BID_FIELDS, bind_fields()))
    record = F.struct(*[F.col(c) for c in keep], *[bid[c] for c in columns])
    return parsed.select(F.inline(F.array(record)))


def _bad_price_field(field: Column) -> Column:
    return (unquote(field) != "") & ~field.rlike(QUOTED_PRICE)


def quarantine_reason(line: Column | None = None, fields: Column | None = None) -> Column:
    """First reason why a cleaned line is not a clean data line, else NULL."""
    line = F.col("_line") if line is None else line
    fields = F.col("_fields") if fields is None else fields
    count = F.size(fields)
    third = F.get(fields, 2)
    prices = F.slice(fields, 4, FIELD_COUNT - 3)
    bad_number = F.exists(prices, _bad_price_field)
    return (
        F.when(line == "", F.lit("blank"))
        .when(F.get(fields, 0) == HEADER_FIRST_FIELD, F.lit("header"))
        .when(F.get(fields, 0) == "", F.lit("no_motel"))
        .when(parse_bid_hour(F.regexp_replace(F.get(fields, 1), '"', "")).isNull(), F.lit("bad_date"))
        .when((count < FIELD_COUNT) & ~F.coalesce(third.contains(ERROR_MARKER), F.lit(False)), F.lit("short"))
        .when(count > FIELD_COUNT, F.lit("long"))
        .when(bad_number, F.lit("bad_number"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not clean data lines: file_name, line_no, reason and the raw value."""
    tagged = with_fields(lines).withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "value")


# A block table up to this many rows (one per file split) is broadcast to the lines.
BROADCAST_BLOCKS = 500_000


def landed_text(reader) -> DataFrame:
    """Text lines with the file and block Spark read them from: value, path, block, mtime.

    Lines split on ``\\n`` only, so a carriage return stays part of its line.
    Large files split into blocks across tasks.
    """
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").load().select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )


def number_lines(text: DataFrame, folder: str) -> DataFrame:
    """Give split-read text lines their file name (relative to ``folder``) and 1-based line numbers.

    One pass counts the lines of every file block and, per file, the lines in
    its earlier blocks; that block table (one row per split) is checkpointed
    to the shared folder.  A second pass adds each line's offset within its
    block.  No line is shuffled: the block table is broadcast when it has at
    most ``BROADCAST_BLOCKS`` rows, and joined normally beyond that.
    """
    shared_dir(text.sparkSession)
    # Within a block, rows keep file order, so the id orders them; it is computed
    # from the scan's partitioning, which both passes share.
    text = text.withColumn("seq", F.monotonically_increasing_id())
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        text.groupBy("path", "block")
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .select("path", "block", "first_seq", "before")
        .checkpoint()
    )
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    numbered = text.join(blocks, ["path", "block"])
    return numbered.select(
        relative_name(F.col("path"), qualified_path(text.sparkSession, folder)).alias("file_name"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros("mtime") / F.lit(1_000_000).cast("decimal(7,0)"))).alias(
            "file_modified"
        ),
        (F.col("before") + F.col("seq") - F.col("first_seq") + 1).cast("long").alias("line_no"),
        "value",
    )


def relative_name(path: Column, folder: str) -> Column:
    """The name under ``folder`` (with its scheme) of a file that Spark names by an encoded address."""
    bare = F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")
    root = re.sub("^file:/+", "file:/", folder.rstrip("/")) + "/"
    return F.when(bare.startswith(root), F.substring(bare, len(root) + 1, 1 << 20)).otherwise(bare)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files under ``folder``: file_name (relative path), file_modified (UTC), line_no, value.

    Files are read split into blocks, so a very large file spreads over many
    tasks; a final line terminator does not start an extra line and an empty
    file has no lines.
    """
    return number_lines(landed_text(spark.read.format("text").option("path", folder)), folder)
