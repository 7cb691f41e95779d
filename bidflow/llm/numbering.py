"""Gapless row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidflow.storage import fresh_dir


def number_rows(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """All rows with ``name``, their number from 0 without gaps, in the given order if there is one.

    Ranges of rows are sorted in separate tasks and written to the session's
    shared folder.  Only one count per task is summed up in one place.  Rows that
    are equal in ``order`` are numbered in any order; however many they are, they
    spread over tasks.
    """
    path = fresh_dir(df.sparkSession, "numbered")
    if order:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        df = df.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    # The id has the task in its upper bits and counts the task's rows in the lower 33.
    df.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    task = F.shiftright("_place", 33)
    counts = written.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_task", before.alias("_before"))
    numbered = written.withColumn("_task", task).join(starts, "_task")
    return numbered.withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_task", "_place", "_before")
