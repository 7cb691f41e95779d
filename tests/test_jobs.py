"""Writing jobs: exactly-once incremental loads, restartable streams, partitioned output."""

from __future__ import annotations

import os
from pyspark.sql import functions as F

from bidflow.operators.pricing import eur_bids
from bidflow.plans.incremental import load_new_files, read_loaded_table
from bidflow.plans.jobs import write_daily_folders
from bidflow.sources.lines import parse_bid_lines
from bidflow.sources.tables import Tables
from bidflow.streaming.jobs import run_eur_bid_stream
from support import data_dir, normalize


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_incremental_load_is_exactly_once(spark, scratch):
    lines = Tables(spark, data_dir("sf0.001")).bid_file_lines
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table = os.path.join(scratch, "typed")
    load_new_files(spark, lines.where(F.col("file_name") == names[0]), table)
    # A run that stopped midway leaves a folder without a commit marker; it must be ignored.
    os.makedirs(os.path.join(table, "run-00000000000000000001-crashed"))
    load_new_files(spark, lines, table)
    load_new_files(spark, lines, table)
    got = read_loaded_table(spark, table)
    assert _rows(got) == _rows(parse_bid_lines(lines))


def test_incremental_load_survives_a_lost_ledger_entry(spark, scratch):
    lines = Tables(spark, data_dir("sf0.001")).bid_file_lines
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table = os.path.join(scratch, "typed")
    run = load_new_files(spark, lines.where(F.col("file_name") == names[0]), table)
    # Simulate a stop between the data commit and the ledger write: the ledger entry has no commit marker.
    os.remove(os.path.join(table, "_loaded_files", os.path.basename(run), "_SUCCESS"))
    load_new_files(spark, lines, table)
    assert _rows(read_loaded_table(spark, table)) == _rows(parse_bid_lines(lines))


def test_stream_restarts_without_repeating_rows(spark, scratch):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    for _ in range(2):
        run_eur_bid_stream(spark, folder, t.exchange_rates, out, checkpoint, glob="bid_feed.parquet")
    assert _rows(spark.read.parquet(out)) == _rows(eur_bids(t.bid_feed, t.exchange_rates))


def test_daily_folders_hold_their_own_days(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    path = os.path.join(scratch, "daily")
    eur = eur_bids(t.bid_feed, t.exchange_rates)
    write_daily_folders(eur, path)
    folders = [d for d in os.listdir(path) if d.startswith("bid_day=")]
    assert len(folders) == eur.select(F.substring("bid_time", 1, 10)).distinct().count()
    one = sorted(folders)[0]
    day_rows = spark.read.parquet(os.path.join(path, one))
    assert day_rows.where(~F.col("bid_time").startswith(one.split("=", 1)[1])).count() == 0


def test_bid_files_job_reads_landed_files_like_the_line_table(spark, scratch):
    from bidflow.plans.jobs import bid_files_job

    folder = data_dir("sf0.001")
    lines = Tables(spark, folder).bid_file_lines
    landing = os.path.join(scratch, "landing")
    for name, group in _group_lines(lines.collect()).items():
        target = os.path.join(landing, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(value + "\n" for _, value in sorted(group)))
    rates, motels = f"{folder}/exchange_rates.parquet", f"{folder}/motels.parquet"
    from_table = bid_files_job(spark, f"{folder}/bid_file_lines.parquet", rates, motels, os.path.join(scratch, "t"), "parquet")
    from_files = bid_files_job(spark, landing, rates, motels, os.path.join(scratch, "f"), "parquet", lines_format="files")
    assert _rows(from_files) == _rows(from_table)


def _group_lines(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row.file_name, []).append((row.line_no, row.value))
    return groups


def test_enriched_stream_replays_a_batch_without_repeating_it(spark, scratch):
    from bidflow.plans.jobs import FILE_ENRICHED_SCHEMA, enriched_from_bids
    from bidflow.streaming.jobs import read_batch_output, run_enriched_file_stream

    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    landing = os.path.join(scratch, "landing")
    groups = _group_lines(t.bid_file_lines.collect())
    names = sorted(groups)[:2]
    for name in names:
        target = os.path.join(landing, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(value + "\n" for _, value in sorted(groups[name])))
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    run_enriched_file_stream(spark, landing, t.exchange_rates, t.motels, out, checkpoint, max_files_per_trigger=1)
    # Simulate a stop after the last batch wrote its output but before the stream committed it.
    commits = sorted(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    run_enriched_file_stream(spark, landing, t.exchange_rates, t.motels, out, checkpoint, max_files_per_trigger=1)
    got = read_batch_output(spark, out, FILE_ENRICHED_SCHEMA)
    lines = t.bid_file_lines.where(F.col("file_name").isin(names))
    want = enriched_from_bids(parse_bid_lines(lines), t.exchange_rates, t.motels, keep=("file_name", "line_no"))
    assert len(commits) == 2
    assert len([d for d in os.listdir(out) if d.startswith("batch-")]) == 2
    assert _rows(got) == _rows(want)
