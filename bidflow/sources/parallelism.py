"""How many tasks share the rows of a table: before CPU-heavy per-row work, and before grouping by many keys."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

# A scan with fewer partitions than this (and than the task slots) is spread.
SPREAD_BELOW_PARTITIONS = 64
# Rows of a table that one task groups, when they are dealt by key.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table that is stored in only a handful of pieces, ahead of per-row parsing.

    For fresh table scans only: counting the partitions of anything later would
    run the steps before it.

    Files that cannot be split (one row group, one gzip file) leave all
    parsing and conversion to as many tasks as there are files.  An input with
    fewer partitions than the task slots and than 64 is spread across the
    slots: at most 64 such partitions are cheap to move, and the CPU-bound
    parsing then uses the whole cluster.  A larger input already runs in many
    tasks and is returned unchanged, so this never reshuffles a big input.
    Filters and column pruning below this point still reach the scan.
    Queries that only aggregate do not need it: their scan task combines rows
    map-side, and an extra shuffle would cost more than it spreads.
    Streaming inputs are returned unchanged (each micro-batch is planned
    on its own).
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(slots, SPREAD_BELOW_PARTITIONS):
        return df
    return df.repartition(slots)


def tasks_for(table: DataFrame) -> int:
    """How many tasks to deal a table's rows to, so that none gets many more than ``ROWS_PER_TASK``; at least one per task slot.

    For fresh table scans only: Parquet files tell their row counts without being read.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, ceil(table.count() / ROWS_PER_TASK))


def deal(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Rows with equal keys in one task, for grouping by these keys and any others when most groups are small.

    Spark otherwise groups the rows of each input piece before it moves them,
    which holds nearly all of them in memory and saves little.  Without
    ``tasks``, Spark chooses their number.
    """
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
