"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are sets of eight-character shingles.  MinHash keys bring similar lines
together, the exact Jaccard similarity decides, and linked lines form groups of
which the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.hashing import mix, run_hashes
from bidflow.llm.similar import SIMILARITY, linked_groups
from bidflow.llm.workers import release_tool
from bidflow.storage import discard, fresh_dir, shuffles_discarded, stored

SHINGLE_CHARS = 8
SPACES = " \t\n\x0b\f\r"
# Lines that share 0.8 of their shingles agree in one of ten keys of four least
# shingles with a chance of over 0.99.
BANDS, ROWS = 10, 4
_ORDERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 1 << 16
_BANDS = mix(np.arange(201, 201 + BANDS, dtype=np.uint64))


def line_shingles(line: str) -> np.ndarray:
    """Hashes of the distinct eight-character shingles; a shorter line is one shingle."""
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.unique(run_hashes(chars, min(SHINGLE_CHARS, max(1, len(chars)))))


def line_keys(lines: pa.Array) -> pa.Array:
    """MinHash keys of many lines at once; a line of fewer than eight characters is like no other and has none."""
    lengths = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    long = np.flatnonzero(lengths >= SHINGLE_CHARS)
    starts = (np.cumsum(lengths) - lengths)[long]
    ends = starts + lengths[long] - SHINGLE_CHARS + 1
    shingles = np.append(run_hashes(chars, SHINGLE_CHARS) >> np.uint64(32), np.uint64(0)).astype(np.uint32)
    keys = np.empty((len(long), BANDS), np.uint64)
    at = 0
    while at < len(long):
        # Whole lines, together about as much as stays in a processor's cache.
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK)))
        block = shingles[starts[at] : ends[upto - 1] + 1]
        # Every other stretch is a line's shingles; those between run over the ends of lines.
        edges = np.stack([starts[at:upto], ends[at:upto]], axis=1).ravel() - starts[at]
        least = np.stack([np.minimum.reduceat(block * order, edges)[::2] for order in _ORDERS], axis=1)
        keys[at:upto] = mix((least.reshape(-1, BANDS, ROWS) * _PLACES).sum(axis=2, dtype=np.uint64) + _BANDS)
        at = upto
    counts = np.where(lengths >= SHINGLE_CHARS, BANDS, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_tool()
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), line_keys(batch.column(1))], ["id", "keys"])


# The last two, as most comparisons share a line with the one before.
_recent_shingles = lru_cache(maxsize=2)(line_shingles)


def similar_lines(a: str, b: str) -> bool:
    """Whether the lines share at least 0.8 of their shingles."""
    one, other = _recent_shingles(a), _recent_shingles(b)
    if min(len(one), len(other)) < SIMILARITY * max(len(one), len(other)):
        return False
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common >= SIMILARITY * (len(one) + len(other) - common)


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every group of similar lines cut down to its first line in the corpus.

    Adds ``n_lines_removed``.  The first line is that of the smallest id, then
    the highest up in the text.  Lines of white space are never removed.  All
    documents stay, even if no line of theirs does; a null text stays null.
    Rows with a null id come first and, like rows that repeat an id, are
    told apart by their text.  Lines end at ``\\n``.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "lines")
    text, order = F.col(text_col), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    # Taken from whole documents first, so that no line carries its document's text along.
    split = df.filter(text.isNotNull()).select(order.alias("at"), F.split(text, "\n").alias("lines"))
    lines = split.select("at", F.posexplode("lines").alias("line_no", "text")).filter(F.ltrim("text", F.lit(SPACES)) != "")
    lines = lines.select(F.xxhash64("text").alias("id"), F.struct("at", "line_no").alias("place"), "text")
    texts = lines.select("id", "text")
    keys = texts.mapInArrow(_sign, "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    groups = linked_groups(keys, texts, line_shingles, similar_lines)
    with shuffles_discarded(spark):
        lines.select("id", "place").write.parquet(path)
        places = spark.read.parquet(path)
        # Only lines with a second one like them, near or equal, need to be looked up.
        firsts = places.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("times"))
        firsts = firsts.join(groups, "id", "left").withColumn("group_id", F.coalesce("component", "id"))
        firsts = firsts.filter("times > 1 or component is not null")
        kept = firsts.groupBy("group_id").agg(F.min("place").alias("kept"))
        repeated = stored(firsts.join(kept, "group_id").select("id", "kept"), "repeated-lines")
        removed = places.join(repeated, "id").filter("place != kept").select("place.*")
        removed = stored(removed.groupBy("at").agg(F.sort_array(F.collect_set("line_no")).alias("_removed")), "removed-lines")
    discard(spark, path)
    stay = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_removed", i))
    return (
        df.withColumn("_at", order)
        .join(removed.withColumnRenamed("at", "_removed_at"), F.col("_at") == F.col("_removed_at"), "left")
        .withColumn(text_col, F.when(F.col("_removed").isNull(), text).otherwise(F.array_join(stay, "\n")))
        .withColumn("n_lines_removed", F.coalesce(F.size("_removed"), F.lit(0)))
        .drop("_at", "_removed_at", "_removed")
    )
