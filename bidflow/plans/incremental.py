"""Exactly-once incremental loading of landed bid files into the typed bid table.

The table is a folder of run folders.  Each run writes the parsed rows of the
files not loaded before into a new run folder; Spark's job commit drops a
``_SUCCESS`` marker there only when every task has finished, so a run that
stops midway leaves a folder that readers ignore and whose files the next run
loads again.

Which files are loaded is read from a ledger (one row per file) that each run
writes after its data, from the file names of that committed data.  A run
that stops between the two writes has committed data but no ledger entry;
the next run then adds the file names of that run's own data, so no file is
loaded twice and none is skipped.  A file without data lines (blank or header
only) adds no rows and is simply looked at again by the next run.

Files must land complete (written elsewhere, then moved into the landing
folder), as a run takes every line visible when it starts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.sources.lines import parse_bid_lines
from bidflow.storage import committed_subfolders

LEDGER_DIR = "_loaded_files"
# Loaded-file lists up to this many names are broadcast to the landed lines.
BROADCAST_FILE_NAMES = 1_000_000

TYPED_LINE_SCHEMA = (
    "file_name string, line_no bigint, motelId string, bidDate string, HU string, UK double, NL double, US double, "
    "MX double, AU double, CA double, CN double, KR double, BE double, I double, JP double, IN double, HN double, "
    "GY double, DE double"
)


def _run_name() -> str:
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _data_runs(spark: SparkSession, table_path: str) -> list[str]:
    return [p for p in committed_subfolders(spark, table_path) if p.rstrip("/").rsplit("/", 1)[-1].startswith("run-")]


def read_loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed bid table: the rows of every committed run."""
    runs = _data_runs(spark, table_path)
    if not runs:
        return spark.createDataFrame([], TYPED_LINE_SCHEMA)
    return spark.read.schema(TYPED_LINE_SCHEMA).parquet(*runs)


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Names of the files already loaded.

    Normally read from the ledger alone (one row per file).  A committed run
    whose ledger entry is missing (it stopped between the two writes) adds the
    file names of its own data, so the ledger never has to be complete.
    """
    base = table_path.rstrip("/")
    ledger_runs = committed_subfolders(spark, f"{base}/{LEDGER_DIR}")
    ledgered = {p.rstrip("/").rsplit("/", 1)[-1] for p in ledger_runs}
    unledgered = [p for p in _data_runs(spark, base) if p.rstrip("/").rsplit("/", 1)[-1] not in ledgered]
    names = spark.createDataFrame([], "file_name string")
    if ledger_runs:
        names = names.unionByName(spark.read.schema("file_name string").parquet(*ledger_runs))
    if unledgered:
        names = names.unionByName(spark.read.schema(TYPED_LINE_SCHEMA).parquet(*unledgered).select("file_name"))
    return names.distinct()


def load_new_files(spark: SparkSession, lines: DataFrame, table_path: str) -> str:
    """Append the parsed rows of files not loaded before; returns the new run folder.

    ``lines`` holds the landed lines visible now (file_name, line_no, value, ...).
    """
    base = table_path.rstrip("/")
    loaded = loaded_files(spark, base)
    # One row per file: broadcast while small, so a file holding most of the
    # lines is never gathered into one task by a shuffle on its name.
    if loaded.count() <= BROADCAST_FILE_NAMES:
        loaded = F.broadcast(loaded)
    new_lines = lines.join(loaded, "file_name", "left_anti")
    run = _run_name()
    run_path = f"{base}/{run}"
    parse_bid_lines(new_lines).write.mode("errorifexists").parquet(run_path)
    # The ledger lists exactly the files of the committed run, read back from it
    # (one column), so a file landing meanwhile is never recorded unloaded.
    written = spark.read.schema(TYPED_LINE_SCHEMA).parquet(run_path).select("file_name").distinct()
    written.withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{base}/{LEDGER_DIR}/{run}")
    return run_path
