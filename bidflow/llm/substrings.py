"""Removal of repeated byte strings, by intervals of a Burrows-Wheeler transform.

Segments that may hold repeats stand end to end, each with its own end mark.  In
the sorted order of all suffixes, the common prefix of neighbours is found
without comparing them: intervals of suffixes with a common prefix are extended
backwards by one byte, breadth first, and every new border gets the length
reached so far.  The extension stops at the minimum length, so borders that have
none by then separate suffixes that share at least that much.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.hashing import utf8
from bidflow.llm.repeats import Entries, Rule, covered, repeated_windows
from bidflow.storage import shuffles_discarded, stored

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
# Segments are transformed in batches of about this size.
BATCH_BYTES = 100_000


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order.

    ``ends`` has, for every place, that of its segment's end mark.  End marks
    sort before all bytes and among themselves by place, so no two suffixes
    are equal and none is compared beyond its own segment.
    """
    n, place = len(data), np.arange(len(data))
    marks = ends == place
    # Seven symbols of nine bits make the first key.
    key = np.zeros(n, np.int64)
    symbols = np.where(marks, 0, data.astype(np.int64) + 1)
    for step in range(7):
        at = np.minimum(place + step, ends)
        key = key << 9 | symbols[at]
    order = np.argsort(key, kind="stable")
    rank, reach = np.empty(n, np.int64), 7
    while True:
        ranked = key[order]
        fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
        if reach == 7:
            rank[marks] = np.arange(marks.sum())
            fresh[: marks.sum()] = True
        if fresh.all():
            return order
        key = rank * n + rank[np.minimum(place + reach, ends)]
        order = np.argsort(key)
        reach *= 2


def short_borders(order: np.ndarray, data: np.ndarray, marks: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` bytes with the one before it in sorted order."""
    n = len(order)
    # The transform: the symbol before each suffix.  End marks are never extended to.
    before = order - 1
    symbol = np.where(marks[before], -1, data[before].astype(np.int16))
    by_symbol = np.argsort(symbol, kind="stable")
    moved = np.empty(n, np.int64)  # the row of the suffix that is one symbol longer
    moved[by_symbol] = np.arange(n)
    ranked = symbol[by_symbol]
    last, following = np.full(n, -1), np.full(n, n)
    same = ranked[1:] == ranked[:-1]
    last[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]

    border = np.zeros(n, bool)
    heads = np.where(marks[order], -1 - np.arange(n), data[order].astype(np.int64))
    low = np.flatnonzero(np.concatenate([[True], heads[1:] != heads[:-1]]))
    high = np.append(low[1:], n)
    border[low] = True
    for _ in range(1, length):
        # Rows of all intervals end to end; a symbol's first and last row in an interval bound the extended one.
        sizes = high - low
        rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        real = symbol[rows] >= 0
        starts = np.sort(moved[rows[real & (last[rows] < np.repeat(low, sizes))]])
        stops = np.sort(moved[rows[real & (following[rows] >= np.repeat(high, sizes))]])
        new = ~border[starts]
        low, high = starts[new], stops[new] + 1
        if not len(low):
            break
        border[low] = True
    return border


def compare_segments(entries: Entries) -> np.ndarray:
    """Marks the windows of segments that also start in an earlier document, or earlier in the same one."""
    ends = np.cumsum(entries.sizes)
    windows = entries.sizes - WINDOW_BYTES + 1
    offsets = np.cumsum(windows) - windows
    marks = np.zeros(int(windows.sum()), bool)
    # Equal windows have equal anchors, so a batch ends between two anchors.
    order = np.argsort(entries.anchors, kind="stable")
    anchors = entries.anchors[order]
    total = np.cumsum(entries.sizes[order])
    at = 0
    while at < len(order):
        upto = int(np.searchsorted(total, total[at] + BATCH_BYTES, side="right"))
        upto = int(np.searchsorted(anchors, anchors[max(upto - 1, at)], side="right"))
        batch = order[at:upto]
        at = upto
        sizes = entries.sizes[batch]
        own_ends = np.cumsum(sizes + 1) - 1
        end_of = np.repeat(own_ends, sizes + 1)
        is_mark = end_of == np.arange(len(end_of))
        data = np.zeros(len(end_of), np.uint8)
        data[~is_mark] = entries.values[np.repeat(ends[batch] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())]
        suffixes = suffix_order(data, end_of)
        border = short_borders(suffixes, data, is_mark, WINDOW_BYTES)
        # A class of equal windows lies between two borders; its earliest window is no repeat.
        which = np.repeat(np.arange(len(batch)), sizes + 1)[suffixes]
        start = suffixes - (own_ends - sizes)[which]
        rank = np.lexsort((entries.starts[batch][which] + start, entries.documents[batch][which], np.cumsum(border)))
        again = rank[~border]  # borders stand first in the sorted classes as in the rows
        usable = start[again] < windows[batch][which[again]]
        again = again[usable]
        marks[offsets[batch][which[again]] + start[again]] = True
    return marks


RULE = Rule(WINDOW_BYTES, ANCHOR_BYTES, True, utf8, compare_segments)


def repeated_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``id_col``, ``n_bytes``, ``spans``, ``kept``, ``kept_parts`` and ``text_md5`` of every document.

    ``spans`` are start and end of each removed run of bytes, ``kept`` the other
    bytes.  ``kept_parts`` are start (from 1) and length, in characters, of the
    runs that stay when characters that lie only partly in a span stay too.
    ``text_md5`` is a digest of the whole text.

    A byte is removed if it lies in 100 bytes of UTF-8 that also start earlier:
    in a document with a smaller id, or before in the same document.  Repeats
    may overlap.  The input decides, not what is left of it.  Null texts are
    empty.  Rows that repeat an id count as documents in the order of their
    texts, a null id as the smallest.  ``limits`` are those of ``repeated_windows``.
    """

    def rows(ids: list, texts: list[str], values: list[np.ndarray], marks: list[np.ndarray]) -> pa.Table:
        spans, kept, kept_parts = [], [], []

        def runs(flags: np.ndarray) -> list[list[int]]:
            """Start and end of each run of true values."""
            return np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))).reshape(-1, 2).tolist()

        for data, own in zip(values, marks):
            gone = covered(own, len(data), WINDOW_BYTES)
            spans.append([{"start": s, "end": e} for s, e in runs(gone)])
            kept.append(data[~gone].tobytes())
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            whole = np.minimum.reduceat(gone, heads) if len(heads) else gone
            kept_parts.append([{"start": s + 1, "length": e - s} for s, e in runs(~whole)])
        part = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "id": pa.array(ids, pa.int64()),
                "n_bytes": pa.array([len(v) for v in values], pa.int64()),
                "spans": pa.array(spans, span),
                "kept": pa.array(kept, pa.binary()),
                "kept_parts": pa.array(kept_parts, part),
                "text_md5": pa.array([hashlib.md5(v.tobytes()).hexdigest() for v in values], pa.string()),
            }
        )

    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, kept_parts array<struct<start: int, length: int>>, text_md5 string"
    return repeated_windows(df, RULE, rows, schema, id_col, text_col, **limits).withColumnRenamed("id", id_col)


def drop_repeated_strings(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the characters that lie wholly in repeated strings; all rows and other columns stay.

    Null texts stay null.  Rows that are equal in id and text keep the same text.
    """
    kept = F.aggregate("kept_parts", F.lit(0), lambda n, part: n + part["length"])
    found = repeated_strings(df, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_md5").alias("_md5"), "kept_parts", kept.alias("n"), (F.size("spans") > 0).alias("cut")
    )
    # Of equal rows the first keeps most.  Only where documents are cut is written, so texts that stay don't move unless many are cut.
    found = found.groupBy("_id", "_md5").agg(F.max_by("kept_parts", "n").alias("_parts"), F.min("cut").alias("cut")).filter("cut").drop("cut")
    with shuffles_discarded(df.sparkSession):
        found = stored(found, "cut-texts")
    same = df[id_col].cast("long").eqNullSafe(F.col("_id")) & (F.md5(F.coalesce(df[text_col], F.lit(""))) == F.col("_md5"))
    rest = F.array_join(F.transform("_parts", lambda part: F.substring(F.col(text_col), part["start"], part["length"])), "")
    text = F.when(F.col(text_col).isNull() | F.col("_parts").isNull(), F.col(text_col)).otherwise(rest)
    return df.join(found, same, "left").withColumn(text_col, text).drop("_id", "_md5", "_parts")
