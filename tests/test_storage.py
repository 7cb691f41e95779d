"""Shared-folder helpers and the few-partition spreading rule."""

from __future__ import annotations

import os

from bidflow.sources.parallelism import ROWS_PER_TASK, SPREAD_BELOW_PARTITIONS, spread, tasks_for
from bidflow.storage import committed_subfolders, fresh_dir, path_exists, scratch_discarded, shared_dir


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/x-")
    assert not path_exists(spark, a)


def test_scratch_is_deleted_and_nothing_else(spark):
    kept = fresh_dir(spark, "x")
    with scratch_discarded(spark):
        gone = fresh_dir(spark, "x")
        for path in (kept, gone):
            spark.range(3).write.parquet(path)
    assert path_exists(spark, kept) and not path_exists(spark, gone)


def test_committed_subfolders_need_a_success_marker(spark, scratch):
    spark.range(3).write.parquet(os.path.join(scratch, "done"))
    os.makedirs(os.path.join(scratch, "half"))
    found = [p.rstrip("/").rsplit("/", 1)[-1] for p in committed_subfolders(spark, scratch)]
    assert found == ["done"]
    assert committed_subfolders(spark, os.path.join(scratch, "missing")) == []


def test_spread_only_few_partition_inputs(spark):
    slots = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == slots
    many = spark.range(100).repartition(max(slots, SPREAD_BELOW_PARTITIONS))
    assert spread(many) is many


def test_spread_leaves_streams_alone(spark, scratch):
    stream = spark.readStream.schema("value string").text(scratch)
    assert spread(stream) is stream


def test_tasks_grow_with_the_rows(spark):
    slots = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == slots
    assert tasks_for(spark.range(ROWS_PER_TASK * slots * 3 + 1)) == slots * 3 + 1
