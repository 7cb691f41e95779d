"""Queries over a data folder: landed bid files and the jobs that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.operators import files as ops
from bidflow.plans.incremental import load_new_files, read_loaded_table
from bidflow.schemas import TARGET_MARKETS
from bidflow.sources.lines import parse_bid_lines, quarantine_lines
from bidflow.sources.tables import Tables
from bidflow.storage import fresh_dir

# Landing snapshots used to replay the file arrivals in three batch runs.
LOAD_RUN_FRACTIONS = (1 / 3, 2 / 3, 1.0)


def bid_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed permissively into the 18-column bid schema, one row per data line."""
    return parse_bid_lines(Tables(spark, tables_dir).spread_lines)


def bid_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not clean data lines, written with their reason to their own output."""
    path = f"{fresh_dir(spark, 'bid-lines')}/quarantine"
    quarantine_lines(Tables(spark, tables_dir).spread_lines).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line counts, parsed rows, error rows and the span of bid hours."""
    return ops.file_ingest_audit(Tables(spark, tables_dir).spread_lines)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines per whole hour of delay between their bid hour and their file landing."""
    parsed = parse_bid_lines(Tables(spark, tables_dir).spread_lines, keep=("file_modified",), columns=("bidDate",))
    return ops.lateness_profile(parsed)


def late_bid_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids that landed after another bid for the same motel, market and hour."""
    keep = ("file_name", "line_no", "file_modified")
    parsed = parse_bid_lines(Tables(spark, tables_dir).spread_lines, keep=keep, columns=("motelId", "bidDate", "HU", *TARGET_MARKETS))
    return ops.late_bid_corrections(parsed)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return ops.resent_files(Tables(spark, tables_dir).bid_file_lines)


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the file landings in three batch runs of the incremental loader, then a rerun.

    Run i sees the files landed up to the i-th third of the landing period;
    the final rerun finds nothing new.  Returns the resulting typed bid table.
    """
    lines = Tables(spark, tables_dir).spread_lines
    span = lines.agg(F.min("file_modified").alias("lo"), F.max("file_modified").alias("hi")).first()
    table_path = fresh_dir(spark, "typed-bids")
    if span is None or span["lo"] is None:
        return read_loaded_table(spark, table_path)
    lo, hi = span["lo"], span["hi"]
    for fraction in (*LOAD_RUN_FRACTIONS, 1.0):
        cutoff = lo + (hi - lo) * fraction
        load_new_files(spark, lines.where(F.col("file_modified") <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")), table_path)
    return read_loaded_table(spark, table_path)
