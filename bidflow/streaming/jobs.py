"""Structured Streaming versions of the bid jobs.

Every stream keeps its progress in a checkpoint folder: the file source logs
which files each micro-batch took, so a stopped query resumes with the next
unseen file and never takes a file twice.  Outputs are exactly-once:

* the EUR-bid stream uses the file sink, which commits each batch in its
  metadata log;
* the enriched landed-file stream writes each micro-batch to a folder named by
  its batch id and skips a batch that already has a committed folder, so a
  batch replayed after a stop is neither lost nor written twice;
* the error-count stream keeps its running counts in the checkpoint's state
  store and writes the full counts of each batch to a new folder.

Rates and motels are static inputs joined to the stream.  Their files are
listed when the stream starts, so corrections appear from the next run on.  Streams run with
``availableNow``: each run processes what has landed, in micro-batches of
``max_files_per_trigger`` files, then stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidflow.operators.pricing import eur_bids
from bidflow.operators.quality import erroneous_counts
from bidflow.plans.jobs import enriched_from_bids
from bidflow.schemas import BID_SCHEMA, LINE_SCHEMA, TARGET_MARKETS
from bidflow.sources.lines import landed_text, number_lines, parse_bid_lines
from bidflow.storage import committed_subfolders

# Files are read however long ago they were dated; by default Spark skips those
# dated a week before the newest one.
MAX_FILE_AGE = "36500d"

COUNT_SCHEMA = "bidDate string, HU string, error_count bigint"


def landed_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines of files landing under ``landing_dir``, oldest file first.

    Columns: value and the file, block and position each line was read from
    (see :func:`bidflow.sources.lines.number_lines` for turning them into
    file names and line numbers inside a micro-batch).
    """
    reader = spark.readStream.format("text").option("path", landing_dir).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landed_text(reader)


def bid_record_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Bid records from Parquet files landing in ``folder`` (matching ``glob``), with the fixed schema."""
    reader = spark.readStream.schema(BID_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def line_table_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Numbered lines of landed files from a table that other jobs append Parquet files to.

    The files need no landing folder then, and the lines of a very large one
    spread over as many tasks as its Parquet files have row groups.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", glob).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run_available(writer, checkpoint: str, output: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(output) if output is not None else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folders(spark: SparkSession, output_dir: str) -> dict[int, str]:
    """The first committed folder of every batch id under ``output_dir``."""
    chosen: dict[int, str] = {}
    for path in committed_subfolders(spark, output_dir):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("batch-"):
            chosen.setdefault(int(name.split("-")[1]), path)
    return chosen


def run_enriched_file_stream(
    spark: SparkSession, landing_dir: str, rates: DataFrame, motels: DataFrame, output_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Parse, convert and enrich every newly landed file, one output folder per micro-batch.

    Inside each micro-batch the lines get their file names and line numbers
    (a batch holds whole files), then go through :func:`run_enriched_line_stream`.
    """
    stream = landed_line_stream(spark, landing_dir, max_files_per_trigger)
    run_enriched_line_stream(stream, rates, motels, output_dir, checkpoint_dir, lambda batch: number_lines(batch, landing_dir))


def run_enriched_line_stream(
    stream: DataFrame, rates: DataFrame, motels: DataFrame, output_dir: str, checkpoint_dir: str,
    numbered: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> None:
    """Take each micro-batch of numbered lines through the batch job's conversion and enrichment.

    Read the result with :func:`read_batch_output`.
    """
    spark, base = stream.sparkSession, output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _batch_folders(spark, base):
            return
        lines = numbered(batch)
        enriched = enriched_from_bids(parse_bid_lines(lines, columns=("motelId", "bidDate", "HU", *TARGET_MARKETS)), rates, motels, keep=("file_name", "line_no"))
        enriched.write.mode("errorifexists").parquet(f"{base}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    _run_available(stream.writeStream.foreachBatch(write_batch), checkpoint_dir)


def read_batch_output(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All committed micro-batch folders written by :func:`run_enriched_file_stream`, each batch once."""
    folders = list(_batch_folders(spark, output_dir.rstrip("/")).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def run_error_count_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = 1
) -> None:
    """Keep the error counts up to date as files land; see :func:`run_error_count_line_stream`."""
    run_error_count_line_stream(landed_line_stream(spark, landing_dir, max_files_per_trigger), output_dir, checkpoint_dir)


def run_error_count_line_stream(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Keep the error counts per raw hour and message up to date as lines arrive.

    The running counts live in the checkpoint's state store (no watermark, so
    no row is dropped as late; the state holds one row per hour and message).
    Each micro-batch writes the full current counts to a new folder
    ``<output>/batch-<id>-<attempt>`` unless that batch id is already
    committed (a replay after a stop); readers take the last committed batch,
    so nothing is ever overwritten.
    """
    counts = erroneous_counts(parse_bid_lines(stream, keep=(), columns=("bidDate", "HU")))
    spark, base = stream.sparkSession, output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _batch_folders(spark, base):
            return
        batch.write.mode("errorifexists").parquet(f"{base}/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    _run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint_dir)


def read_latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts of the last committed micro-batch of :func:`run_error_count_stream`."""
    batches = _batch_folders(spark, output_dir.rstrip("/"))
    if not batches:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(batches[max(batches)])


def run_eur_bid_stream(
    spark: SparkSession, bids_dir: str, rates: DataFrame, output_dir: str, checkpoint_dir: str, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Convert bid records to EUR target-market bids as their files land, appending to a Parquet folder."""
    converted = eur_bids(bid_record_stream(spark, bids_dir, glob, max_files_per_trigger), rates)
    _run_available(converted.writeStream.format("parquet").outputMode("append"), checkpoint_dir, output_dir)

