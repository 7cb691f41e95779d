"""Groups of similar texts: banded signatures name candidates, an exact comparison decides, links join into groups.

A text is a set of shingles and has several keys; texts that share a key meet
in a bucket, where every member is compared with the one of least id.  That
settles groups of similar texts with one comparison for each.  Members of
buckets that it does not settle, such as texts around a common passage, meet
again by their rarest shingles.  Two sets of which 0.8 is common share one of
the rarest of either, which a common passage is not.  Each text first meets the
most typical one there, which joins most copies of a template, edited in places
of their own, into one group.  Of the pairs that are left between groups, most
pairs below the threshold are told by sketches of their sets alone, so few are
left to compare and no similar one is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.llm.components import connected_components
from bidflow.llm.hashing import mix
from bidflow.llm.workers import release_tool
from bidflow.storage import discard, fresh_dir, scratch_discarded, shuffles_discarded


# Similar texts share at least this part of the shingles that either has.
SIMILARITY = 0.8
# 64-bit words of a sketch.
SKETCH_WORDS = 8


def similar_groups(
    items: DataFrame,
    shingles_of: Callable[[str], np.ndarray],
    keys_of: Callable[[str], np.ndarray],
    similar: Callable[[str, str], bool],
) -> DataFrame:
    """``id`` and ``group_id`` (the least id of the group) of every distinct id of ``items`` (``id`` long, ``text``).

    ``shingles_of`` gives distinct values; texts for which ``similar`` holds must
    have ``SIMILARITY`` of them in common.  Equal texts always share a group and
    count as one text from then on.  A null text counts as empty.  Rows without
    an id are left out; rows that repeat an id must repeat its text.  No items
    give no rows.
    """
    spark, path = items.sparkSession, fresh_dir(items.sparkSession, "similar")
    texts = items.filter("id is not null").select("id", F.coalesce("text", F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool()
        for batch in batches:
            keys = [keys_of(text.as_py()).view(np.int64) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.list_(pa.int64()))], ["id", "digest", "keys"])

    digested = texts.select("id", F.unhex(F.md5("text")).alias("digest"), "text")
    digested.mapInArrow(sign, "id long, digest binary, keys array<long>").write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    firsts = signed.groupBy("digest").agg(F.min("id").alias("first"))
    copies = signed.select("id", "digest").distinct().join(firsts, "digest").select("id", "first")

    members = signed.join(firsts, (signed["digest"] == firsts["digest"]) & (signed["id"] == firsts["first"]), "left_semi")
    groups = linked_groups(members.select("id", F.explode("keys").alias("key")), texts, shingles_of, similar)
    groups = groups.withColumnRenamed("id", "first")
    return copies.join(groups, "first", "left").select("id", F.coalesce("component", "first").alias("group_id"))


def linked_groups(
    keys: DataFrame, texts: DataFrame, shingles_of: Callable[[str], np.ndarray], similar: Callable[[str, str], bool]
) -> DataFrame:
    """``id`` and ``component`` (the least id) of all texts that are similar to others.

    ``keys`` has ``id`` and ``key`` once for each key of a text, ``texts`` has
    ``id`` and ``text``; both may repeat rows.  Texts that share no key with
    another one are never moved.
    """
    with shuffles_discarded(keys.sparkSession):
        return _linked_groups(keys, texts, shingles_of, similar)


def _linked_groups(
    keys: DataFrame, texts: DataFrame, shingles_of: Callable[[str], np.ndarray], similar: Callable[[str, str], bool]
) -> DataFrame:
    spark, path = keys.sparkSession, fresh_dir(keys.sparkSession, "linked")
    head = F.first("id").over(Window.partitionBy("key").orderBy("id"))
    keys.withColumn("head", head).filter("id > head").distinct().write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    # Written first, so that Catalyst knows their size and sends few ids to the texts instead of moving all texts.
    members.select(F.explode(F.array("id", "head")).alias("id")).distinct().write.parquet(f"{path}/involved")
    texts.join(spark.read.parquet(f"{path}/involved"), "id", "left_semi").dropDuplicates(["id"]).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    _compare_sparingly(members.select("id", "head").distinct(), texts, similar).write.parquet(f"{path}/compared")
    compared = spark.read.parquet(f"{path}/compared")
    groups = connected_components(compared.filter("similar").select(F.col("id").alias("a"), F.col("head").alias("b")))

    # A bucket is settled unless members other than its head are in different groups, as those were not compared.
    grouped = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    unsettled = members.join(mixed.select("key"), "key", "left_semi").select("id").distinct()
    linked = f"{fresh_dir(spark, 'links')}/linked"
    with scratch_discarded(spark):
        pairs = _pairs_by_rarest_shingles(texts.join(unsettled, "id", "left_semi"), groups, shingles_of, similar)
        _compare(pairs, texts, similar).filter("similar").write.parquet(linked)
    links = spark.read.parquet(linked).select(F.col("id").alias("a"), F.col("head").alias("b"))
    groups = connected_components(links.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    discard(spark, path)
    return groups


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the shingles fall on each of 512 places, as eight 64-bit words.

    Shingles that two sets have in common cancel out, so their sketches differ
    in no more places than the sets have shingles apart.
    """
    places = (mix(shingles.astype(np.uint64)) >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(places.astype(np.int64), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _pairs_by_rarest_shingles(
    texts: DataFrame, groups: DataFrame, shingles_of: Callable[[str], np.ndarray], similar: Callable[[str, str], bool] | None = None
) -> DataFrame:
    """``id`` and ``head`` of all pairs that may be similar and are not in one group yet.

    All shingles are put in one order, from rare to frequent.  Sets of ``m`` and
    ``n`` shingles that are similar have ``s * (m + n) / (1 + s)`` in common, so
    at the first common one each has at least so many to come, and their
    sketches differ in no more places than the rest of both.

    With ``similar``, each text is first compared with the most typical one that
    it shares a shingle with.  Those that are similar are among the pairs, and
    groups that they link count as one.
    """
    spark, path = texts.sparkSession, fresh_dir(texts.sparkSession, "shingles")
    sketched = [f"sketch_{i}" for i in range(SKETCH_WORDS)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool()
        for batch in batches:
            shingles = [shingles_of(text.as_py()) for text in batch.column(1)]
            words = np.array([sketch(own) for own in shingles], np.int64).reshape(-1, SKETCH_WORDS).T
            lists = pa.array([own.view(np.int64) for own in shingles], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, *map(pa.array, words)], ["id", "shingles", *sketched])

    def common(both: Column) -> Column:
        return F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)

    texts.select("id", "text").mapInArrow(split, ", ".join(["id long, shingles array<long>", *[f"{c} long" for c in sketched]])).write.parquet(f"{path}/all")
    whole = spark.read.parquet(f"{path}/all")
    shingles = whole.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    shared = shingles.join(shingles.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1"), "key")
    components = whole.select("id", *sketched).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    shared = shared.select("id", "n", "times", "key").repartition("id").sortWithinPartitions("id")
    rarest = shared.mapInArrow(_rarest, "key long, id long, n long, to_come long, typical long")
    rarest.join(components, "id").write.parquet(f"{path}/rarest")
    rarest = spark.read.parquet(f"{path}/rarest")

    def between_groups(rows: DataFrame) -> DataFrame:
        """Rows whose shingle occurs in several groups."""
        mixed = rows.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
        return rows.join(mixed.select("key"), "key", "left_semi")

    def meeting(rows: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs of different groups that share a shingle and may be similar."""
        others = others.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "to_come", "typical", "component", *sketched)])
        both = F.col("n") + F.col("other_n")
        apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in sketched), F.lit(0))
        return (
            rows.join(others, "key")
            .filter("component != other_component")
            .filter(F.least("to_come", "other_to_come") >= common(both))
            .filter(apart <= both - 2 * common(both))
        )

    if similar:
        columns = F.struct("id", "n", "to_come", "typical", "component", *sketched)
        centres = rarest.groupBy("key").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.max_by(columns, F.struct("typical", "id")).alias("centre")
        )
        centres = centres.filter("least < most").select("key", "centre.*")
        nearest = meeting(rarest, centres).groupBy("id").agg(F.max(F.struct("other_typical", "other_id")).alias("centre"))
        _compare(nearest.select("id", F.col("centre.other_id").alias("head")), texts, similar).filter("similar").write.parquet(f"{path}/central")
        links = spark.read.parquet(f"{path}/central").select("id", "head")
        # Few groups are linked, so only those are looked up.
        own, other = components.select("id", F.col("component").alias("a")), components.select(F.col("id").alias("head"), F.col("component").alias("b"))
        merged = connected_components(links.join(own, "id").join(other, "head").select("a", "b")).toDF("component", "merged")
        rarest = rarest.join(merged, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")
    longer = between_groups(rarest)
    # The shorter set of a pair has even more in common, which leaves fewer shingles to look up.
    shorter = longer.filter(F.col("to_come") >= common(F.col("n") * 2))
    pairs = meeting(longer, shorter).filter("struct(other_n, other_id) < struct(n, id)").select("id", F.col("other_id").alias("head")).distinct()
    return pairs.unionByName(links) if similar else pairs


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, ``id``, ``n``, ``times`` and ``key``, at which a similar text can be met first.

    Rows come text by text.  ``to_come`` counts the text's shingles from the
    frequent end, as shingles of one text only come first and meet nobody.
    ``typical`` sums up how often those occur: a text is typical if others have
    much of it too.
    """
    release_tool()
    held: list[np.ndarray] = []

    def chosen() -> pa.RecordBatch:
        ids, n, times, keys = np.concatenate(held, axis=1)
        order = np.lexsort((-keys, -times, ids))
        ids, n, times, keys = ids[order], n[order], times[order], keys[order]
        first = np.searchsorted(ids, ids)
        sums = np.cumsum(times)
        to_come, typical = np.arange(1, len(ids) + 1) - first, sums - (sums - times)[first]
        stay = to_come >= np.ceil(n * SIMILARITY - 1e-6)
        return pa.RecordBatch.from_arrays([pa.array(c[stay]) for c in (keys, ids, n, to_come, typical)], ["key", "id", "n", "to_come", "typical"])

    for batch in batches:
        rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
        # The last text may go on in the next batch.
        last = int(np.searchsorted(rows[0], rows[0][-1:])[0]) if batch.num_rows else 0
        if last or (held and batch.num_rows and held[-1][0, -1] != rows[0, 0]):
            held.append(rows[:, :last])
            yield chosen()
            held = []
        if batch.num_rows:
            held.append(rows[:, last:])
    if held:
        yield chosen()


def _compare(pairs: DataFrame, texts: DataFrame, similar: Callable[[str, str], bool]) -> DataFrame:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_tool()
        for batch in batches:
            verdicts = [similar(a.as_py(), b.as_py()) for a, b in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(verdicts, pa.bool_())], ["id", "head", "similar"])

    heads = texts.select(F.col("id").alias("head"), F.col("text").alias("head_text"))
    joined = pairs.join(texts, "id").join(heads, "head").select("id", "head", "text", "head_text")
    return joined.mapInArrow(judge, "id long, head long, similar boolean")


def _compare_sparingly(pairs: DataFrame, texts: DataFrame, similar: Callable[[str, str], bool]) -> DataFrame:
    """Verdicts on all pairs, without comparing texts that are linked already.

    Each text first meets only the least of its heads, which links most of a
    large group.  Pairs that are then in one group count as similar; the others
    are compared.
    """
    spark, path = pairs.sparkSession, fresh_dir(pairs.sparkSession, "compared")
    _compare(pairs.groupBy("id").agg(F.min("head").alias("head")), texts, similar).write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    groups = connected_components(first.filter("similar").select(F.col("id").alias("a"), F.col("head").alias("b")))
    rest = (
        pairs.join(first, ["id", "head"], "left_anti")
        .join(groups.withColumnRenamed("component", "own"), "id", "left")
        .join(groups.select(F.col("id").alias("head"), F.col("component").alias("other")), "head", "left")
        .select("id", "head", (F.coalesce("own", "id") == F.coalesce("other", "head")).alias("similar"))
    )
    rest.write.parquet(f"{path}/rest")
    rest = spark.read.parquet(f"{path}/rest")
    return first.unionByName(rest.filter("similar")).unionByName(_compare(rest.filter("not similar").drop("similar"), texts, similar))
