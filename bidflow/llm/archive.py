"""A content-addressed web archive: payload bytes stored once, record headers stored apart.

``write_archive`` stores two Parquet tables in one folder.  ``payloads`` holds
every distinct payload once, under its SHA-256 digest.  ``records`` holds the
exact header bytes of every WARC record and the digest of its payload.
``read_archive`` joins them back into the original records and checks every
payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are cheaper to repeat than to refer to.
MIN_REVISIT_BYTES = 1000
WARC_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _one_line(value: Column) -> Column:
    """Header values end at a line break, so line breaks in them are percent-encoded."""
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = WARC_DATE) -> None:
    """Write one WARC record per page to a new folder.

    Of the pages with equal payloads of at least 1000 bytes, the one with the
    largest id becomes a ``response`` record and the others ``revisit`` records
    that refer to it.  All others are ``response`` records.  A null payload is
    empty, a null address an empty one.  Rows that repeat an id are separate
    records.  ``date`` is the capture time in the headers.
    """
    payload = F.encode(F.coalesce(pages[html_col].cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"), F.coalesce(pages[url_col].cast("string"), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")

    captures = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    kept = captures.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept_id"))
    # A repeated id has several records of the same kind.
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_uri(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        _one_line(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: "), _record_uri(F.col("kept_id")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string"),
        F.lit("\r\n\r\n"),
        http,
    )
    (
        captures.join(kept, "digest", "left")
        .select("digest", F.encode(header, "UTF-8").alias("header"))
        .write.option("compression", "zstd")
        .parquet(f"{path}/records")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``header`` and ``payload`` bytes, and the header fields ``page_id``, ``record_type``, ``refers_to``, ``payload_sha1``.

    The record as a WARC file has it is the header, followed by the payload
    for responses and by two line breaks.  Revisits carry the payload of the
    record that they refer to.  Reading fails if a payload no longer matches
    its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    payloads = payloads.select("digest", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a stored payload is damaged"))).alias("payload"))
    text = F.decode("header", "UTF-8")

    def field(pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{pattern}", 1), F.lit(""))

    return (
        spark.read.parquet(f"{path}/records")
        .join(payloads, "digest")
        .select(
            "header",
            "payload",
            field(r"WARC-Record-ID: <urn:page:(-?\d+)>").cast("long").alias("page_id"),
            field(r"WARC-Type: (\w+)").alias("record_type"),
            field(r"WARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"),
            field(r"WARC-Payload-Digest: sha1:(\w+)").alias("payload_sha1"),
        )
    )
