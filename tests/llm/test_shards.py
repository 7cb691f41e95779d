"""Shuffling into shards: a permutation at every size, the same whatever the layout of the table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidflow.llm.numbering import number_rows
from bidflow.llm.shards import permuted, shuffled, write_shards


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 1000, 1025])
def test_every_place_is_taken_once(spark, n):
    moved = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, seed=3)).collect()]
    assert sorted(moved) == list(range(n))
    assert n < 1000 or sum(abs(a - b) == 1 for a, b in zip(moved, moved[1:])) < 10


def test_large_row_numbers_stay_inside(spark):
    n = (1 << 40) + 7
    moved = [r[0] for r in spark.range(n - 500, n).select(permuted(F.col("id"), n)).collect()]
    assert len(set(moved)) == 500 and all(0 <= at < n for at in moved) and max(moved) - min(moved) > n / 2


def test_shards_do_not_depend_on_the_layout(spark, scratch):
    # Nulls, repeated rows and columns named like the operator's own.
    rows = [(i if i % 7 else None, f"text {i}" if i % 5 else None, i) for i in range(130)] + [(3, "text 3", 3)] * 60
    df = spark.createDataFrame(rows, "doc_id long, text string, _number int")
    order = ["doc_id", "text"]
    placed = shuffled(df.drop("_number"), order, shards=8)
    again = shuffled(df.drop("_number").orderBy(F.rand(1)).repartition(5), order, shards=8)
    key = lambda r: (str(r[0]), str(r[1]), *r[2:])
    got = sorted(placed.collect(), key=key)
    assert got == sorted(again.collect(), key=key)
    assert got != sorted(shuffled(df.drop("_number"), order, shards=8, seed=1).collect(), key=key)
    slots = {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {23, 24}
    write_shards(placed, f"{scratch}/shards")
    assert len([d for d in os.listdir(f"{scratch}/shards") if d.startswith("shard=")]) == 8
    assert spark.read.parquet(f"{scratch}/shards").count() == 190
    assert shuffled(df.limit(0), order).count() == 0


def test_numbers_are_gapless(spark):
    df = spark.range(100).repartition(7).withColumn("x", F.col("id") % 3)
    assert sorted(r.n for r in number_rows(df, "n").collect()) == list(range(100))
    ordered = [(r.n, r.x) for r in number_rows(df, "n", ["x"]).orderBy("n").collect()]
    assert [n for n, _ in ordered] == list(range(100)) and [x for _, x in ordered] == sorted(x for _, x in ordered)
