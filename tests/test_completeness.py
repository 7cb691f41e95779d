"""No row is lost to old file dates, session zones, part files, line breaks or empty text."""

from __future__ import annotations

import os
import time

import pytest

from bidflow.operators.quality import approx_distinct_motels_per_hour
from bidflow.plans.cleaning import eur_bids
from bidflow.plans.files import bid_lines_scan, incremental_file_load
from bidflow.sources.csv import read_csv_output, write_csv
from bidflow.sources.lines import read_landed_files
from bidflow.streaming.jobs import read_latest_counts, run_error_count_stream
from bidflow.streaming.queries import stream_eur_bids
from support import data_dir


def test_files_dated_long_ago_are_counted_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    now = time.time()
    for name, age in (("new", 0), ("old", 10 * 86400), ("older", 400 * 86400)):
        path = os.path.join(landing, f"{name}.csv")
        with open(path, "w") as f:
            f.write(f"0000001,01-02-03-2016,ERROR_{name}\n")
        os.utime(path, (now - age, now - age))
    for _ in range(2):
        run_error_count_stream(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint")
    assert {r.HU: r.error_count for r in read_latest_counts(spark, f"{scratch}/out").collect()} == {"ERROR_new": 1, "ERROR_old": 1, "ERROR_older": 1}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_incremental_load_reads_everything_in_any_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert incremental_file_load(spark, data_dir("sf0.001")).count() == bid_lines_scan(spark, data_dir("sf0.001")).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_landed_files_keep_their_names_and_times(spark, scratch, zone):
    names = ["my file ü.csv", "a+b%20c.csv", "sub dir/x.csv"]
    for name in names:
        path = os.path.join(scratch, "land ing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("line\n")
        os.utime(path, (86400, 86400))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = read_landed_files(spark, f"{scratch}/land ing").selectExpr("file_name", "string(file_modified) as at").collect()
        assert {r.file_name: r.at for r in got} == dict.fromkeys(names, "1970-01-02 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_stream_reads_a_table_of_part_files(spark, scratch):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/bid_feed.parquet").repartition(3).write.parquet(f"{scratch}/bid_feed.parquet")
    os.symlink(f"{source}/exchange_rates.parquet", f"{scratch}/exchange_rates.parquet")
    expected = sorted(map(str, eur_bids(spark, source).collect()))
    assert sorted(map(str, stream_eur_bids(spark, scratch).collect())) == expected
    assert sorted(map(str, stream_eur_bids(spark, source).collect())) == expected


@pytest.mark.parametrize("header", [False, True])
def test_csv_output_keeps_line_breaks_and_empty_text(spark, scratch, header):
    rows = [("a\r\nb", 1), ("a\rb", 2), ("a\nb", 3), ("", 4), (None, 5), ('say "x", y', 6), (" z ", 7)]
    write_csv(spark.createDataFrame(rows, "name string, n int").coalesce(1), f"{scratch}/csv", header=header)
    assert sorted(map(tuple, read_csv_output(spark, f"{scratch}/csv", "name string, n int", header=header).collect()), key=lambda r: r[1]) == rows


def test_an_empty_motel_id_counts_as_a_motel(spark):
    bids = spark.createDataFrame([("", "01-02-03-2016"), ("a", "01-02-03-2016"), (None, "01-02-03-2016")], "motelId string, bidDate string")
    assert [r.motel_estimate for r in approx_distinct_motels_per_hour(bids).collect()] == [2]
