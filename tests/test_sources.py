"""Round trips through the delimited sources and sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bidflow.operators.rates import rate_line_mapping, rate_lines_from_text
from bidflow.operators.quality import erroneous_counts
from bidflow.schemas import RATE_SCHEMA
from bidflow.sources.csv import read_csv_output, read_text_lines, write_csv
from bidflow.sources.tables import Tables
from support import data_dir, normalize


def test_rate_text_lines_match_rate_columns(spark, scratch):
    rates = Tables(spark, data_dir("odd")).exchange_rates
    plain = rates.where(~rates.CurrencyName.contains(",") | rates.CurrencyName.isNull())
    path = os.path.join(scratch, "rates_text")
    plain.write.mode("errorifexists").options(sep=",", quote="", emptyValue="", nullValue="").csv(path)
    got = rate_lines_from_text(read_text_lines(spark, path))
    assert normalize(tuple(r) for r in got.collect()) == normalize(tuple(r) for r in rate_line_mapping(plain).collect())


def test_csv_sink_round_trip_keeps_odd_text(spark, scratch):
    bids = Tables(spark, data_dir("odd")).bid_feed
    counts = erroneous_counts(bids)
    path = os.path.join(scratch, "erroneous")
    write_csv(counts, path)
    back = read_csv_output(spark, path, "bidDate string, HU string, error_count bigint")
    # CSV writes NULL as an empty field; every other value, spaces and quotes included, comes back unchanged.
    assert normalize(tuple(r) for r in back.collect()) == normalize(tuple(r) for r in counts.collect())


def test_large_tasks_write_several_csv_files(spark, scratch):
    """A file is read back by one task, so its size must not grow with the task that wrote it."""
    path = os.path.join(scratch, "numbers")
    write_csv(spark.range(2_500_000).coalesce(1), path)
    files = read_csv_output(spark, path, "id bigint").groupBy(F.input_file_name()).agg(F.count("*").alias("n"), F.sum("id").alias("ids")).collect()
    assert sorted(f.n for f in files) == [500_000, 1_000_000, 1_000_000]
    assert sum(f.ids for f in files) == 2_500_000 * 2_499_999 // 2


def test_csv_rates_bind_by_position(spark, scratch):
    path = os.path.join(scratch, "rates.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("06-05-02-2016,Euro,EUR,0.803\n07-05-02-2016,Euro\n08-05-02-2016,Euro,EUR,0.9,extra\n")
    from bidflow.sources.csv import read_csv_table

    rows = [tuple(r) for r in read_csv_table(spark, path, RATE_SCHEMA).collect()]
    assert rows == [
        ("06-05-02-2016", "Euro", "EUR", "0.803"),
        ("07-05-02-2016", "Euro", None, None),
        ("08-05-02-2016", "Euro", "EUR", "0.9"),
    ]


def test_landed_files_read_back_as_numbered_lines(spark, scratch):
    from bidflow.sources.lines import read_landed_files

    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "bids", "2016"))
    # Made-up landed files: one ends with a line terminator, one does not and has a blank line and CRs.
    with open(os.path.join(root, "bids", "2016", "a.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write("l1\nl2\n")
    with open(os.path.join(root, "bids", "b.csv"), "w", encoding="utf-8", newline="") as handle:
        handle.write("m1\r\n\r\nm3")
    rows = sorted((r.file_name, r.line_no, r.value) for r in read_landed_files(spark, root).collect())
    assert rows == [
        ("bids/2016/a.csv", 1, "l1"), ("bids/2016/a.csv", 2, "l2"),
        ("bids/b.csv", 1, "m1\r"), ("bids/b.csv", 2, "\r"), ("bids/b.csv", 3, "m3"),
    ]


def test_landed_files_split_into_blocks_keep_their_line_numbers(spark, scratch):
    from bidflow.sources.lines import read_landed_files

    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    # Made-up lines of uneven length, so that block boundaries fall inside lines.
    texts = {f"f{k}.csv": [f"{k},{i}," + "x" * (i % 17) for i in range(1, 301)] for k in range(3)}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("\r\n".join(lines) + ("\r\n" if name != "f2.csv" else ""))
    previous = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_landed_files(spark, root)
        assert got.rdd.getNumPartitions() > 3
        rows = {(r.file_name, r.line_no): r.value for r in got.collect()}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    want = {}
    for name, lines in texts.items():
        for i, line in enumerate(lines, start=1):
            want[(name, i)] = line + ("\r" if name != "f2.csv" or i < len(lines) else "")
    assert rows == want
