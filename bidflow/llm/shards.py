"""Reproducible shuffling of a table into shards, by a permutation that can be computed for any row number.

A Feistel network permutes all numbers of an even number of bits.  Numbers that
fall outside the table are permuted again until they fall inside, which makes
it a permutation of the row numbers.  The result says in which shard and slot a
row lies, so a reader can find any row, or resume anywhere, without a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidflow.llm.numbering import number_rows

ROUNDS = 6
SHARDS = 40


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place from 0 to ``n - 1`` that a number from 0 to ``n - 1`` is moved to; no two share one."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = (1 << half) - 1

    def mixed(both: Column, step: Column) -> Column:
        right = both.bitwiseAND(low)
        return F.shiftleft(right, half).bitwiseOR(F.shiftright(both, half).bitwiseXOR(F.xxhash64(right, step, F.lit(seed)).bitwiseAND(low)))

    def once(both: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), both, mixed)

    def walked(both: Column, doublings: int) -> Column:
        """``both`` after up to ``2 ** doublings`` more permutations, of which those that start inside the table are left out."""
        if not doublings:
            return once(both)
        return F.aggregate(F.array(F.lit(1), F.lit(2)), both, lambda at, _: F.when(at < n, at).otherwise(walked(at, doublings - 1)))

    # A walk comes back to the table before it has seen every number there is.
    return walked(once(number), 2 * half)


def shuffled(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (from 0) and ``slot`` (their place in it, gapless from 0), as if dealt from a shuffled deck.

    Rows are numbered in the given order, so the same rows, number of shards and
    seed give the same result however the table is stored.  Rows that are equal
    in ``order`` may change places.  Numbers of rows differ by at most one
    between shards; with fewer rows than shards, some stay empty.
    """
    numbered = number_rows(df, "_number", order)
    place = permuted(F.col("_number"), numbered.count(), seed)
    placed = numbered.withColumn("_place", place)
    return placed.withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)}).drop("_number", "_place")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, in files that follow each other by slot; large shards take several tasks."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
