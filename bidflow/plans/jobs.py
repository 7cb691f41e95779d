"""The batch jobs: bids, rates and motels in; error counts and enriched bids out.

``motel_bids_job`` is the whole job over bid records; ``bid_files_job`` is the
same job fed by landed bid-file lines.  Both check every output folder before
writing anything, so a rerun against existing output fails without adding to
it, and both write through Spark's job committer, so a lost executor only
re-runs its tasks.  Run from a shell with::

    python -m bidflow.plans.jobs bids BIDS MOTELS RATES OUTPUT_BASE [--format csv|parquet]
    python -m bidflow.plans.jobs files LANDING RATES MOTELS OUTPUT_BASE [--format ...] [--lines-format files|table]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.operators.motels import enrich
from bidflow.operators.pricing import converted_bids, eur_bids
from bidflow.operators.quality import erroneous_counts
from bidflow.schemas import TARGET_MARKETS
from bidflow.sources.csv import read_csv_output, write_csv
from bidflow.sources.lines import parse_bid_lines, read_landed_files
from bidflow.sources.parallelism import spread
from bidflow.sources.tables import Tables, read_bids, read_lines, read_motels, read_rates
from bidflow.storage import fresh_dir, path_exists

ERRONEOUS_DIR = "erroneous"
AGGREGATED_DIR = "aggregated"

ERROR_COUNT_SCHEMA = "bidDate string, HU string, error_count bigint"
ENRICHED_SCHEMA = "motelId string, motelName string, bid_time string, losa string, price_eur decimal(29,3)"
FILE_ENRICHED_SCHEMA = "file_name string, line_no bigint, " + ENRICHED_SCHEMA
DAILY_SCHEMA = "motelId string, bid_time string, losa string, price_eur decimal(29,3), bid_day string"


def _require_new(spark: SparkSession, *paths: str) -> None:
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists: {', '.join(taken)}")


def enriched_from_bids(bids: DataFrame, rates: DataFrame, motels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Converted target-market bids of known motels with their names (``keep`` columns first)."""
    converted = converted_bids(bids, rates, keep=keep)
    eur = converted.select(*keep, "motelId", "bid_time", "losa", "price_eur")
    return enrich(eur, motels).select(*keep, "motelId", "motelName", "bid_time", "losa", "price_eur")


def write_job_outputs(spark: SparkSession, errors: DataFrame, enriched: DataFrame, output_base: str) -> tuple[str, str]:
    """Write error counts and enriched bids as headerless CSV in ``<base>/erroneous`` and ``<base>/aggregated``."""
    base = output_base.rstrip("/")
    erroneous, aggregated = f"{base}/{ERRONEOUS_DIR}", f"{base}/{AGGREGATED_DIR}"
    _require_new(spark, erroneous, aggregated)
    write_csv(errors, erroneous)
    write_csv(enriched, aggregated)
    return erroneous, aggregated


def motel_bids_job(
    spark: SparkSession, bids_path: str, motels_path: str, rates_path: str, output_base: str, input_format: str = "csv"
) -> DataFrame:
    """Run the whole batch job and return the written enriched bids.

    Reads the three inputs with their fixed schemas, writes the hourly error
    counts to ``<base>/erroneous`` and the enriched EUR bids to
    ``<base>/aggregated`` (headerless CSV), and returns the enriched bids as
    read back from the written folder.
    """
    bids = read_bids(spark, bids_path, input_format)
    rates = read_rates(spark, rates_path, input_format)
    motels = read_motels(spark, motels_path, input_format)
    _, aggregated = write_job_outputs(spark, erroneous_counts(bids), enriched_from_bids(spread(bids), rates, motels), output_base)
    return read_csv_output(spark, aggregated, ENRICHED_SCHEMA)


def bid_files_job(
    spark: SparkSession,
    lines_path: str,
    rates_path: str,
    motels_path: str,
    output_base: str,
    input_format: str = "parquet",
    lines_format: str = "table",
) -> DataFrame:
    """The whole job fed by landed bid files; returns the written enriched bids with their line ids.

    With ``lines_format="table"``, ``lines_path`` is a Parquet table of landed
    lines (file_name, file_modified, line_no, value); with ``"files"`` it is a
    landing folder of the delivered text files themselves.  A file delivered
    twice under two names counts twice.
    """
    if lines_format == "table":
        lines = spread(read_lines(spark, lines_path))
    elif lines_format == "files":
        lines = read_landed_files(spark, lines_path)
    else:
        raise ValueError(f"unsupported lines format: {lines_format}")
    errors = erroneous_counts(parse_bid_lines(lines, keep=(), columns=("bidDate", "HU")))
    bids = parse_bid_lines(lines, columns=("motelId", "bidDate", "HU", *TARGET_MARKETS))
    rates = read_rates(spark, rates_path, input_format)
    motels = read_motels(spark, motels_path, input_format)
    enriched = enriched_from_bids(bids, rates, motels, keep=("file_name", "line_no"))
    _, aggregated = write_job_outputs(spark, errors, enriched, output_base)
    return read_csv_output(spark, aggregated, FILE_ENRICHED_SCHEMA)


def run_motel_bids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job over a data folder, writing to a new folder under the shared folder."""
    folder = tables_dir.rstrip("/")
    return motel_bids_job(
        spark, f"{folder}/bid_feed.parquet", f"{folder}/motels.parquet", f"{folder}/exchange_rates.parquet",
        fresh_dir(spark, "motel-bids-job"), input_format="parquet",
    )


def run_bid_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bid-file job over a data folder, writing to a new folder under the shared folder."""
    folder = tables_dir.rstrip("/")
    return bid_files_job(
        spark, f"{folder}/bid_file_lines.parquet", f"{folder}/exchange_rates.parquet", f"{folder}/motels.parquet",
        fresh_dir(spark, "bid-files-job"),
    )


def write_daily_folders(eur: DataFrame, path: str) -> None:
    """Write EUR bids as a Parquet table with one folder per bid day.

    Bids are brought together by day first, so a small day is one file; a large
    day is split over several tasks.
    """
    eur.withColumn("bid_day", F.substring("bid_time", 1, 10)).hint("rebalance", "bid_day").write.mode("errorifexists").partitionBy("bid_day").parquet(path)


def eur_bids_daily_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR bids written as a table partitioned by bid day, read back whole."""
    t = Tables(spark, tables_dir)
    path = fresh_dir(spark, "eur-bids-daily")
    write_daily_folders(eur_bids(t.spread_bids, t.exchange_rates), path)
    return spark.read.schema(DAILY_SCHEMA).parquet(path)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``bids`` runs the job over bid records, ``files`` over landed bid files."""
    parser = argparse.ArgumentParser(description="Count bid errors and write EUR bids enriched with motel names.")
    commands = parser.add_subparsers(dest="command", required=True)
    bids = commands.add_parser("bids", help="bid records, motels and rates in; error counts and enriched bids out")
    bids.add_argument("bids")
    bids.add_argument("motels")
    bids.add_argument("rates")
    bids.add_argument("output_base")
    bids.add_argument("--format", default="csv", choices=("csv", "parquet"), help="format of the three inputs")
    landed = commands.add_parser("files", help="landed bid files, rates and motels in; the same two outputs")
    landed.add_argument("lines", help="a landing folder of bid files, or a Parquet table of their lines")
    landed.add_argument("rates")
    landed.add_argument("motels")
    landed.add_argument("output_base")
    landed.add_argument("--format", default="csv", choices=("csv", "parquet"), help="format of rates and motels")
    landed.add_argument("--lines-format", default="files", choices=("files", "table"))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("motel-bids").getOrCreate()
    try:
        if args.command == "bids":
            motel_bids_job(spark, args.bids, args.motels, args.rates, args.output_base, args.format)
        else:
            bid_files_job(spark, args.lines, args.rates, args.motels, args.output_base, args.format, args.lines_format)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
