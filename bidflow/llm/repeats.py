"""Finding every repeat of a minimum length in a corpus, without comparing all texts with all others.

A text is a row of values, words or bytes, and a repeat is a window of fixed
length that also starts elsewhere.  Every window has an anchor, its least run of
``anchor`` values, which depends on nothing outside the window.  Neighbouring
windows with the same anchor form a segment.  Equal windows have equal anchors,
so only segments with the same anchor need to meet.

Documents are read in chapters, ranges of ids that fit into one task:

1. Every chapter sends the hashes of its distinct segments to blocks, by anchor.
2. A block tells which segments an earlier chapter has too, and which share an
   anchor with a different segment.
3. Only the latter are sent in full.  Each block compares them window by window.
4. Every chapter marks the windows that repeat an earlier one.

An anchor with very many different segments would fill a block.  Its windows are
dealt out by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.hashing import run_hashes, window_minima, word_hashes
from bidflow.llm.workers import release_tool
from bidflow.storage import fresh_dir

CHAPTER_BYTES = 16_000_000
# Different segments of one anchor that a block compares with each other.
CROWD = 1000
_NEW, _SEEN, _COMPARE, _CROWDED = 0, 1, 2, 3


@dataclass(frozen=True)
class Entries:
    """Segments to compare: their values end to end, and where each comes from."""

    values: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    documents: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat, and how to find repeats among segments.

    ``values`` turns a text into its values.  ``compare`` marks, for segments
    end to end, each window that repeats an earlier one.  ``within``: whether a
    repeat inside one document counts.
    """

    window: int
    anchor: int
    within: bool
    values: Callable[[str], np.ndarray]
    compare: Callable[[Entries], np.ndarray]


class _Chapter:
    """The documents of one chapter in the order of their ids, and their segments."""

    def __init__(self, rule: Rule, table: pa.Table):
        release_tool()
        rows = sorted(zip(table["id"].to_pylist(), table["text"].to_pylist(), range(table.num_rows)), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
        self.ids = [r[0] for r in rows]
        self.texts = [r[1] or "" for r in rows]
        # Rows that repeat an id are one document where only other documents count.
        fresh = [i == 0 or not (rule.within is False and self.ids[i] == self.ids[i - 1]) for i in range(len(rows))]
        self.order = np.cumsum(fresh)
        self.values = [rule.values(text) for text in self.texts]
        anchors, hashes, starts, counts, rows_of = [], [], [], [], []
        for i, values in enumerate(self.values):
            keys = run_hashes(values, rule.anchor)
            at = window_minima(keys, rule.window - rule.anchor + 1)
            if not len(at):
                continue
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            count = np.diff(np.append(first, len(at)))
            anchors.append(keys[at[first]])
            hashes.append(word_hashes(values, first, first + count + rule.window - 1))
            starts.append(first)
            counts.append(count)
            rows_of.append(np.full(len(first), i))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        self.anchors, hashes = join(anchors, np.uint64), join(hashes, np.uint64)
        self.starts, self.counts, self.rows = join(starts, np.int64), join(counts, np.int64), join(rows_of, np.int64)
        self.hashes, self.first, self.kind = np.unique(hashes, return_index=True, return_inverse=True)

    def block(self, blocks: int) -> np.ndarray:
        """The block of every distinct segment."""
        return _block(self.anchors[self.first], blocks)


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)


def _grouped(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Where each value stands, in ascending order; one sort serves all values."""
    if not len(keys):
        return {}
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return dict(zip(ranked[firsts].tolist(), np.split(order, firsts[1:])))


def _packed(**columns) -> dict:
    """One row; arrays travel as bytes."""
    return {k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in columns.items()}


def _column(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def repeated_windows(
    df: DataFrame,
    rule: Rule,
    result: Callable[[list, list[str], list[np.ndarray], list[np.ndarray]], pa.Table],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chapter_bytes: int = CHAPTER_BYTES,
    crowd: int = CROWD,
) -> DataFrame:
    """Mark the windows of every text that repeat an earlier one, and build rows from the marks.

    ``result`` gets the ids, texts, values and marks of a chapter's documents
    and returns rows of ``schema``.  Earlier means a smaller id.  Null ids
    come first.  Null texts are empty.
    """
    spark = df.sparkSession
    rows = df.select(df[id_col].cast("long").alias("id"), df[text_col].alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chapters = max(1, -(-size // chapter_bytes))
    blocks = 2 * chapters
    shares = [i / chapters for i in range(1, chapters)]
    cuts = rows.agg(F.percentile_approx("id", shares, 100 * chapters)).first()[0] if shares else []
    bounds = np.array(sorted(set(cuts or [])), np.int64)

    @F.pandas_udf("int")
    def chapter_of(ids: pd.Series) -> pd.Series:
        place = np.searchsorted(bounds, ids.fillna(np.iinfo(np.int64).min).to_numpy(np.int64), side="left")
        return pd.Series(place.astype(np.int32))

    texts = rows.withColumn("chapter", chapter_of("id"))

    def announce(table: pa.Table) -> pa.Table:
        chapter = _Chapter(rule, table)
        number, block = table["chapter"][0].as_py(), chapter.block(blocks)
        anchors = chapter.anchors[chapter.first]
        out = [
            _packed(block=b, chapter=number, anchors=anchors[own], hashes=chapter.hashes[own])
            for b, own in _grouped(block).items()
        ]
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("chapter", pa.int32()), ("anchors", pa.binary()), ("hashes", pa.binary())]))

    def sort_out(table: pa.Table) -> pa.Table:
        table = table.sort_by("chapter")
        each = _column(table, "hashes", np.uint64)
        hashes, anchors = np.concatenate(each), np.concatenate(_column(table, "anchors", np.uint64))
        states = np.full(len(hashes), _SEEN, np.uint8)
        owners = np.unique(hashes, return_index=True)[1]  # the first of equals is in the earliest chapter
        _, which, times = np.unique(anchors[owners], return_inverse=True, return_counts=True)
        states[owners] = np.select([times[which] == 1, times[which] <= crowd], [_NEW, _COMPARE], _CROWDED)
        parts = np.split(states, np.cumsum([len(x) for x in each])[:-1])
        return pa.table({"chapter": table["chapter"], "block": table["block"], "states": pa.array([p.tobytes() for p in parts], pa.binary())})

    path = fresh_dir(spark, "repeats")
    announced = texts.groupBy("chapter").applyInArrow(announce, "block long, chapter int, anchors binary, hashes binary")
    announced.groupBy("block").applyInArrow(sort_out, "chapter int, block long, states binary").write.parquet(path)
    states = spark.read.parquet(path)

    def segment_states(chapter: _Chapter, answers: pa.Table) -> np.ndarray:
        out, places = np.zeros(len(chapter.first), np.uint8), _grouped(chapter.block(blocks))
        for b, own in zip(answers["block"].to_pylist(), _column(answers, "states", np.uint8)):
            out[places[b]] = own
        return out

    def to_compare(chapter: _Chapter, state: np.ndarray) -> dict[int, np.ndarray]:
        """By block, the distinct segments that it compares in full."""
        chosen = np.flatnonzero(state == _COMPARE)
        return {b: chosen[own] for b, own in _grouped(chapter.block(blocks)[chosen]).items()}

    def flat(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """All places start, start + 1, ... of ranges, end to end."""
        return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

    def window_places(chapter: _Chapter, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document row and start of every window of the chosen distinct segments."""
        at = chapter.first[chosen]
        return np.repeat(chapter.rows[at], chapter.counts[at]), flat(chapter.starts[at], chapter.counts[at])

    def crowded_windows(chapter: _Chapter, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, start = window_places(chapter, np.flatnonzero(state == _CROWDED))
        hashes = np.empty(len(row), np.uint64)
        for r, own in _grouped(row).items():
            hashes[own] = run_hashes(chapter.values[r], rule.window)[start[own]]
        return row, start, hashes

    sent = "block long, chapter int, crowded boolean, {0}".format(", ".join(f"{c} binary" for c in ("items", "sizes", "anchors", "documents", "starts")))
    sent_schema = pa.schema([("block", pa.int64()), ("chapter", pa.int32()), ("crowded", pa.bool_()), *[(c, pa.binary()) for c in ("items", "sizes", "anchors", "documents", "starts")]])

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return sent_schema.empty_table()
        chapter, number, out = _Chapter(rule, table), table["chapter"][0].as_py(), []
        state = segment_states(chapter, answers)
        for b, chosen in to_compare(chapter, state).items():
            at = chapter.first[chosen]
            sizes = chapter.counts[at] + rule.window - 1
            values = [chapter.values[r][s : s + n] for r, s, n in zip(chapter.rows[at], chapter.starts[at], sizes)]
            documents = (number << 32) + chapter.order[chapter.rows[at]]
            out.append(_packed(block=b, chapter=number, crowded=False, items=np.concatenate(values), sizes=sizes, anchors=chapter.anchors[at], documents=documents, starts=chapter.starts[at]))
        row, start, hashes = crowded_windows(chapter, state)
        to, none = _block(hashes, blocks), np.empty(0)
        for b, own in _grouped(to).items():
            out.append(_packed(block=b, chapter=number, crowded=True, items=hashes[own], sizes=none, anchors=none, documents=(number << 32) + chapter.order[row[own]], starts=start[own]))
        return pa.Table.from_pylist(out, sent_schema)

    def answer(table: pa.Table) -> pa.Table:
        release_tool()
        out = []
        kind = rule.values("").dtype
        for crowded in (False, True):
            own = table.filter(pa.compute.equal(table["crowded"], crowded))
            if not own.num_rows:
                continue
            documents, starts = _column(own, "documents", np.int64), _column(own, "starts", np.int64)
            if crowded:
                windows = [len(x) for x in documents]
                marks = _later(np.concatenate(_column(own, "items", np.uint64)), np.concatenate(documents), np.concatenate(starts), rule.within)
            else:
                sizes = _column(own, "sizes", np.int64)
                windows = [int((x - rule.window + 1).sum()) for x in sizes]
                marks = rule.compare(
                    Entries(np.concatenate(_column(own, "items", kind)), np.concatenate(sizes), np.concatenate(_column(own, "anchors", np.uint64)), np.concatenate(documents), np.concatenate(starts))
                )
            parts = np.split(marks, np.cumsum(windows)[:-1])
            out += [(c, b, crowded, p.astype(np.uint8).tobytes()) for c, b, p in zip(own["chapter"].to_pylist(), own["block"].to_pylist(), parts)]
        chapter, block, crowded, marks = zip(*out)
        return pa.table({"chapter": pa.array(chapter, pa.int32()), "block": pa.array(block, pa.int64()), "crowded": pa.array(crowded), "states": pa.array(marks, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result([], [], [], [])
        chapter = _Chapter(rule, table)
        told = answers.filter(pa.compute.is_null(answers["crowded"]))
        state = segment_states(chapter, told)
        marks = [np.zeros(max(0, len(v) - rule.window + 1), bool) for v in chapter.values]
        offsets = np.concatenate([[0], np.cumsum([len(m) for m in marks])])
        every = np.concatenate(marks)
        crowded_row, crowded_start, hashes = crowded_windows(chapter, state)
        segments, windows = to_compare(chapter, state), _grouped(_block(hashes, blocks))
        for crowded in (False, True):
            own = answers.filter(pa.compute.equal(answers["crowded"], crowded))
            for b, found in zip(own["block"].to_pylist(), _column(own, "states", np.uint8)):
                row, start = (crowded_row[windows[b]], crowded_start[windows[b]]) if crowded else window_places(chapter, segments[b])
                every[offsets[row] + start] |= found.astype(bool)
        # A later copy of a segment repeats all of it; a copy in the same document may share the first one's marks.
        first = chapter.first[chapter.kind]
        here = np.arange(len(chapter.kind))
        same = here == first if rule.within else chapter.order[chapter.rows] == chapter.order[chapter.rows[first]]
        whole = ~same | (state[chapter.kind] == _SEEN)
        every[offsets[np.repeat(chapter.rows[whole], chapter.counts[whole])] + flat(chapter.starts[whole], chapter.counts[whole])] = True
        share = same & ~whole & (here != first)
        source = offsets[np.repeat(chapter.rows[first[share]], chapter.counts[share])] + flat(chapter.starts[first[share]], chapter.counts[share])
        every[offsets[np.repeat(chapter.rows[share], chapter.counts[share])] + flat(chapter.starts[share], chapter.counts[share])] |= every[source]
        return result(chapter.ids, chapter.texts, chapter.values, np.split(every, offsets[1:-1]))

    compared = texts.groupBy("chapter").cogroup(states.groupBy("chapter")).applyInArrow(send, sent)
    compared = compared.groupBy("block").applyInArrow(answer, "chapter int, block long, crowded boolean, states binary")
    answers = states.withColumn("crowded", F.lit(None).cast("boolean")).unionByName(compared)
    return texts.groupBy("chapter").cogroup(answers.groupBy("chapter")).applyInArrow(finish, schema)


def _later(hashes: np.ndarray, documents: np.ndarray, starts: np.ndarray, within: bool) -> np.ndarray:
    """Marks each value that an earlier place has too."""
    order = np.lexsort((starts, documents, hashes))
    ranked = hashes[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    head = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    marks = np.empty(len(hashes), bool)
    marks[order] = ~first if within else documents[order] != documents[head]
    return marks


def covered(marks: np.ndarray, length: int, window: int) -> np.ndarray:
    """Which of ``length`` values lie in a marked window."""
    steps = np.zeros(length + 1, np.int32)
    steps[: len(marks)] += marks
    steps[window : window + len(marks)] -= marks
    return np.cumsum(steps[:length]) > 0
