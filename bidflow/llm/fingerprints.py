"""Document fingerprints that follow edits, by Order MinHash in Spark's own functions.

A text is its five-word runs, each numbered by how often it occurred before.
A random order over the numbered runs deals them into 64 classes.  Of each
class the two least runs are selected, put back into the order of the text and
hashed as a tuple.  The 64 tuple hashes are the fingerprint, so texts agree in a
place if they share both runs in the same order.

The work stays inside each row: hashes and positions travel as one number, high
bits first, so sorting an array of numbers sorts by hash and then by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.storage import fresh_dir

RUN_WORDS = 5
# Hexadecimal digits of one place; an unused place is dots.
DIGITS = 8
PLACES = 64
SPACES = " \t\n\x0b\f\r"

# Positions take the low 30 bits.  ``once(x, f)`` is written as a transform of a
# one-element array, which computes x once however often f uses it.
_FINGERPRINT = f"""
transform(array(transform(split({{text}}, '[{SPACES}]+'), word -> xxhash64(word))), words ->
transform(array(sort_array(transform(
    sequence(1, greatest(size(words) - {RUN_WORDS - 1}, 1)),
    i -> (xxhash64(slice(words, i, {RUN_WORDS})) & -1073741824L) | i
))), runs ->
transform(array(sort_array(transform(runs, (run, i) ->
    (xxhash64(
        shiftright(run, 30),
        IF(i > 0 AND shiftright(runs[greatest(i - 1, 0)], 30) = shiftright(run, 30),
           -- How many equal runs stand before this one, by halving steps.
           aggregate(transform(sequence(29, 0, -1), bit -> shiftleft(1, bit)), 0, (before, step) ->
               IF(i - before - step >= 0 AND shiftright(runs[greatest(i - before - step, 0)], 30) = shiftright(run, 30), before + step, before)),
           0)
    ) & -1073741824L) | (run & 1073741823L)
))), numbered ->
transform(array(filter(numbered, (run, i) ->
    i < 2 OR shiftrightunsigned(numbered[greatest(i - 2, 0)], 58) != shiftrightunsigned(run, 58)
)), least ->
transform(array(map_from_entries(filter(transform(least, (run, i) -> IF(
    i > 0 AND shiftrightunsigned(least[greatest(i - 1, 0)], 58) = shiftrightunsigned(run, 58),
    NULL,
    struct(
        cast(shiftrightunsigned(run, 58) as int) as place,
        transform(array(get(least, i + 1)), next -> CASE
            WHEN next IS NULL OR shiftrightunsigned(next, 58) != shiftrightunsigned(run, 58) THEN xxhash64(shiftright(run, 30))
            WHEN (next & 1073741823L) > (run & 1073741823L) THEN xxhash64(shiftright(run, 30), shiftright(next, 30))
            ELSE xxhash64(shiftright(next, 30), shiftright(run, 30))
        END)[0] as tuple
    )
)), entry -> entry IS NOT NULL))), tuples ->
    array_join(transform(sequence(0, {PLACES - 1}), place ->
        coalesce(right(lower(lpad(hex(tuples[place]), 16, '0')), {DIGITS}), '{"." * DIGITS}')), '')
)[0])[0])[0])[0])[0]
"""


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Adds the fingerprint of ``text_col`` as ``name``: 64 places of 8 characters.

    Equal texts have equal fingerprints, and so have texts that differ in white
    space only.  A null text counts as empty.  A text of fewer than five words
    is one run.  All rows and columns stay.
    """
    trimmed = f"btrim(coalesce(`{text_col}`, ''), '{SPACES}')"
    return df.withColumn(name, F.expr(_FINGERPRINT.format(text=trimmed)))


def likeness(a: str, b: str) -> Column:
    """Estimated share of numbered runs that two fingerprints' texts have in common, from 0 to 1.

    Two texts agree in a place if they share both of its runs, so the share of
    runs is the square root of the share of places.
    """
    unused = "." * DIGITS
    places = F.sequence(F.lit(0), F.lit(PLACES - 1))

    def place(column: str, i: Column) -> Column:
        return F.substring(F.col(column), i * DIGITS + 1, F.lit(DIGITS))

    def count(test) -> Column:
        return F.size(F.filter(places, test))

    used = count(lambda i: (place(a, i) != unused) | (place(b, i) != unused))
    same = count(lambda i: (place(a, i) != unused) & (place(a, i) == place(b, i)))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.sqrt(same / F.greatest(used, F.lit(1))))


def next_ids(ids: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` and ``next_id``: the next smaller id, and the largest after the smallest.  Null ids are left out.

    Ids are dealt out by range, so only the edges of the ranges meet in one place.
    """
    spark, path = ids.sparkSession, fresh_dir(ids.sparkSession, "order")
    ranged = ids.select(id_col).filter(F.col(id_col).isNotNull()).distinct().repartitionByRange(id_col)
    ranged.withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    edges = ranged.groupBy("part").agg(F.max(id_col).alias("largest"))
    below, whole = Window.orderBy(F.desc("part")), Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = edges.select("part", F.coalesce(F.lead("largest").over(below), F.max("largest").over(whole)).alias("after"))
    inside = F.lead(id_col).over(Window.partitionBy("part").orderBy(F.desc(id_col)))
    return ranged.withColumn("inside", inside).join(edges, "part").select(id_col, F.coalesce("inside", "after").alias("next_id"))
