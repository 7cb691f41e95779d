"""A table that is corrected in place, day by day, as input files arrive late or twice.

The rows of each day lie in a folder of their own.  A run writes new folders
for the days that its files touch, and a list of those files.  Then it creates
one small commit file, which names the folder of every day.  Only that file
makes the run count: after a stop at any moment before it, readers and the next
run see the table as it was.  Two runs at the same time can't both commit.

    _commits/000000000003     the current folder of every day, and the file lists
    run-.../days/day=...      the rows of a day, as of that run
    run-.../files             files that the run took, with a print of their content

Folders that no commit names any more stay until someone deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidflow.storage import create_text, file_names, read_text

FILE_SCHEMA = "file_name string, file_modified timestamp_ntz, line_count bigint, print_a bigint, print_b bigint"
CONTENT = ["line_count", "print_a", "print_b"]
# So many file lists are read one by one before a run joins them into one.
MOST_LISTS = 50


@dataclass
class Commit:
    """The state after a run: the run that last wrote each day, and the runs whose file lists count."""

    number: int = 0
    days: dict[str, str] = field(default_factory=dict)
    lists: list[str] = field(default_factory=list)


class DailyStore:
    """The table under ``path``, whose rows have the columns of ``schema`` and belong to the day in ``day_col`` (text)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day_col: str):
        self.spark, self.path, self.schema, self.day_col = spark, path.rstrip("/"), schema, day_col

    def latest(self) -> Commit:
        numbers = [name for name in file_names(self.spark, f"{self.path}/_commits") if name.isdigit()]
        if not numbers:
            return Commit()
        return Commit(int(numbers[-1]), **json.loads(read_text(self.spark, f"{self.path}/_commits/{numbers[-1]}")))

    def read(self, days: list[str] | None = None, commit: Commit | None = None) -> DataFrame:
        """The current rows, of all days or of some."""
        current = (commit or self.latest()).days
        folders = [f"{self.path}/{current[day]}/days/day={day}" for day in sorted(current) if days is None or day in days]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def files(self, commit: Commit | None = None) -> DataFrame:
        """The files that were taken so far."""
        lists = [f"{self.path}/{run}/files" for run in (commit or self.latest()).lists]
        return self.spark.read.schema(FILE_SCHEMA).parquet(*lists) if lists else self.spark.createDataFrame([], FILE_SCHEMA)

    def refresh(self, lines: DataFrame, correct: Callable[[DataFrame, DataFrame, Callable[[list[str]], DataFrame]], DataFrame | None]) -> bool:
        """Take the files of ``lines`` that no earlier run took; returns whether there were any.

        ``correct`` gets the new files, those taken before, and a function that
        reads the current rows of given days.  It returns the whole new content
        of every day that it changes, or None.
        """
        before = self.latest()
        run = f"run-{before.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        known = self.files(before)
        # Catalyst sends the names to the lines only while their size allows it.
        found = file_prints(lines.join(known.select("file_name"), "file_name", "left_anti"))
        found.write.parquet(f"{self.path}/{run}/files")
        new = self.spark.read.schema(FILE_SCHEMA).parquet(f"{self.path}/{run}/files")
        if new.isEmpty():
            return False
        days, lists = dict(before.days), [*before.lists, run]
        changed = correct(new, known, lambda days: self.read(days, before))
        if changed is not None:
            # A day comes together in few files, a large one in several.
            dealt = changed.withColumn("day", F.col(self.day_col)).hint("rebalance", "day")
            dealt.write.partitionBy("day").parquet(f"{self.path}/{run}/days")
            written = file_names(self.spark, f"{self.path}/{run}/days")
            days |= {name.removeprefix("day="): run for name in written if name.startswith("day=")}
        if len(lists) > MOST_LISTS:
            joined = f"{run}-files"
            self.files(Commit(lists=lists)).coalesce(8).write.parquet(f"{self.path}/{joined}/files")
            lists = [joined]
        create_text(self.spark, f"{self.path}/_commits/{before.number + 1:012d}", json.dumps({"days": days, "lists": lists}))
        return True


def file_prints(lines: DataFrame) -> DataFrame:
    """Every file with its number of lines and 128 bits that tell its content from others', whatever its name."""
    once, again = F.xxhash64("line_no", "value"), F.xxhash64(F.lit("again"), "value", "line_no")
    return lines.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"), F.count("*").alias("line_count"),
        F.bit_xor(once).alias("print_a"), F.bit_xor(again).alias("print_b"),
    )


def first_of_content(files: DataFrame) -> DataFrame:
    """Of files with equal content, the one that landed first, ties by name."""
    order = Window.partitionBy(*CONTENT).orderBy("file_modified", "file_name")
    return files.withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place")
