"""Parsing and quarantine of landed bid-file lines, on lines made up for the test."""

from __future__ import annotations

import datetime

from bidflow.operators.files import file_ingest_audit, lateness_profile, resent_files
from bidflow.sources.lines import parse_bid_lines, quarantine_lines

LANDED = datetime.datetime(2016, 2, 5, 7, 20)

# Made-up landed lines: a BOM and CR, a header, quoted ids, short error lines,
# junk numbers, extra fields, a blank line and a bad date.
LINES = [
    ("a.csv", 1, "﻿motelId,bidDate,HU,UK,NL,US,MX,AU,CA,CN,KR,BE,I,JP,IN,HN,GY,DE\r"),
    ("a.csv", 2, '"0000001",06-05-02-2016,1.00,1,1, 2.07,1.35,1,0.87,1,1,1,1,1,1,1,1,1\r'),
    ("a.csv", 3, "0000002,06-05-02-2016,ERROR_NO_BIDS\r"),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "0000003,6-5-2-2016,1.00,1,1,abc,NaN,1,-Infinity,1,1,1,1,1,1,1,1,1"),
    ("a.csv", 10, "0000007,6-5-2-2016,1.00,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1,extra"),
    ("a.csv", 6, ",06-05-02-2016,1.00,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1"),
    ("a.csv", 7, "0000004,24-05-02-2016,1.00,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1"),
    ("a.csv", 8, "0000005,06-05-02-2016,1.00,1,1,2.5"),
    ("a.csv", 9, "0000006,06-05-02-2016,,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1,1"),
]


def _lines(spark, rows=LINES, landed=LANDED):
    data = [(f, landed, n, v) for f, n, v in rows]
    return spark.createDataFrame(data, "file_name string, file_modified timestamp_ntz, line_no bigint, value string")


def test_parse_binds_by_position(spark):
    rows = {r.line_no: r for r in parse_bid_lines(_lines(spark)).collect()}
    assert sorted(rows) == [2, 3, 5, 6, 7, 8, 9, 10]
    assert rows[2].motelId == "0000001" and rows[2].US == 2.07 and rows[2].CA == 0.87
    assert rows[3].HU == "ERROR_NO_BIDS" and rows[3].UK is None and rows[3].DE is None
    assert rows[5].US is None and rows[5].MX != rows[5].MX and rows[5].CA == float("-inf")
    assert rows[6].motelId is None
    assert rows[8].US == 2.5 and rows[8].MX is None
    assert rows[9].HU is None
    assert rows[10].DE == 1.0


def test_quarantine_reasons(spark):
    reasons = {r.line_no: r.reason for r in quarantine_lines(_lines(spark)).collect()}
    assert reasons == {
        1: "header", 4: "blank", 5: "bad_number", 6: "no_motel", 7: "bad_date", 8: "short", 9: "long", 10: "long",
    }


def test_file_audit_and_lateness(spark):
    audit = file_ingest_audit(_lines(spark)).first()
    assert (audit.line_count, audit.data_rows, audit.error_rows) == (10, 8, 1)
    assert (audit.min_bid_time, audit.max_bid_time) == ("2016-02-05 06:00", "2016-02-05 06:00")
    parsed = parse_bid_lines(_lines(spark), keep=("file_name", "line_no", "file_modified"))
    # Landed 07:20, the 06:00 hour ended 07:00: 20 minutes late is 0 whole hours.
    assert [tuple(r) for r in lateness_profile(parsed).collect()] == [(0, 7)]


def test_resent_files_need_every_line_equal(spark):
    base = [("b.csv", 1, "x"), ("b.csv", 2, "y")]
    copy = [("b-resend.csv", 1, "x"), ("b-resend.csv", 2, "y")]
    near = [("c.csv", 1, "x"), ("c.csv", 2, "z")]
    early = _lines(spark, base, datetime.datetime(2016, 1, 1, 1))
    late = _lines(spark, copy + near, datetime.datetime(2016, 1, 1, 2))
    got = [tuple(r) for r in resent_files(early.unionByName(late)).collect()]
    assert got == [("b-resend.csv", "b.csv", 2)]


def test_only_one_trailing_carriage_return_and_whole_quotes_go(spark):
    from pyspark.sql import functions as F

    from bidflow.sources.lines import clean_line, price_field, unquote

    values = ["a\r\r", "a\r", '"x"', '"x"\r', '"a\rb"', '"', '""', ' "1.5"', '"1.5"\r', '" 2 "']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(clean_line("v").alias("c"), unquote(F.col("v")).alias("u"), price_field(F.col("v")).alias("p")).collect()
    assert [r.c for r in rows] == ["a\r", "a", '"x"', '"x"', '"a\rb"', '"', '""', ' "1.5"', '"1.5"', '" 2 "']
    assert [r.u for r in rows] == ["a\r\r", "a\r", "x", '"x"\r', "a\rb", '"', "", ' "1.5"', '"1.5"\r', " 2 "]
    assert [r.p for r in rows] == [None, None, None, None, None, None, None, None, None, 2.0]
