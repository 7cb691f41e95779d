"""Packing tokenised documents into sequences of fixed capacity, by best fit in a hierarchy of groups.

Each group of items is packed on its own, the longest first, each into the
fullest sequence that still holds it.  Nearly full sequences are final.  The
others go on as items themselves: they meet the leftovers of other groups in
the next round, over fewer groups, until one group packed all that was left.

Where too many sequences stay open for one group, as with many documents of
just over half a sequence, best fit runs on how many there are of each length.
That plan depends on the capacity only, however large the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.numbering import number_rows
from bidflow.llm.workers import kept_tool
from bidflow.storage import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1
CAPACITY = 4096
# Items packed together in one group.
GROUP_ITEMS = 200_000
# Pieces packed together while they are tokenised.
BLOCK_BYTES = 32 << 20
CACHED_WORDS = 300_000
# A word of Latin letters and at most one mark after it splits into just these two.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file in a tokenizer folder, which defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, reusing the ids of words that came before.

    Such a tokenizer never merges across white space, so the ids of a text are
    those of its words, one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.library.model)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) > CACHED_WORDS:
                self.parts = {"": b""}
            ids = np.array(self.letters.encode(part, add_special_tokens=False).ids, np.uint32).tobytes()
            self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        simple = _SIMPLE.fullmatch(word)
        if simple:
            return self._part(simple[1].lower()) + self._part(simple[2])
        return np.array(self.library.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def ids(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        words = text.split()
        new = {w for w in words if w not in self.words}
        if new:
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words = {}
                new = set(words)
            self.words.update((w, self._word(w)) for w in new)
        return b"".join(map(self.words.__getitem__, words))


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return kept_tool(WordTokenizer, path)


def token_pieces(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The token ids of every document and its end mark, cut into pieces of at most ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers).  Only documents longer than ``capacity`` have more than one
    piece.  A null or empty text is its end mark alone.  Null and repeated ids
    are kept; other columns are ignored.
    """
    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return rows.mapInArrow(_cut(tokenizer, capacity), _piece_schema(df, id_col)).withColumnRenamed("id", id_col)


def _piece_schema(df: DataFrame, id_col: str) -> str:
    return f"id {df.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary"


def _cut(tokenizer: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns ids and texts into pieces."""
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = word_tokenizer(tokenizer)
        end = np.uint32(END_OF_TEXT).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                row, piece, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    own = tool.ids(text or "") + end
                    for n, lo in enumerate(range(0, len(own), step)):
                        row.append(i)
                        piece.append(n)
                        start.append(lo // 4)
                        ids.append(own[lo : lo + step])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row, pa.int32())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    return cut


def packed_tokens(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``token_pieces``, each with its place: ``sequence_id`` and ``offset``, as ``pack`` gives them.

    Blocks of pieces are packed in the task that tokenises them, so the token
    ids of nearly full sequences are written once and never shuffled.  Only the
    other sequences meet those of other blocks.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "pieces")
    cut = _cut(tokenizer, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, opened = [], 0, 0
        for batch in cut(batches):
            block.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                opened = yield from _pack_block(block, capacity, opened)
                block, size = [], 0
        if block:
            yield from _pack_block(block, capacity, opened)

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    placed = rows.mapInArrow(place, f"{_piece_schema(df, id_col)}, bin long, offset long, final boolean")
    # Below the numbers that pack() gives.
    sequence = F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("bin")
    placed.withColumn("sequence_id", sequence).drop("bin").write.parquet(path)
    placed = spark.read.parquet(path)
    left = placed.filter("not final").withColumnRenamed("sequence_id", "key")
    bins = pack(left.groupBy("key").agg(F.sum("length").alias("length")), capacity)
    bins = bins.select("key", "sequence_id", F.col("offset").alias("before"))
    moved = left.join(bins, "key").withColumn("offset", F.col("before") + F.col("offset"))
    columns = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return placed.filter("final").select(columns).unionByName(moved.select(columns)).withColumnRenamed("id", id_col)


def _pack_block(block: list[pa.RecordBatch], capacity: int, opened: int) -> Generator[pa.RecordBatch, None, int]:
    """The pieces with their places in sequences numbered from ``opened``, and whether those are nearly full; returns the next number."""
    lengths = np.concatenate([batch.column(3).to_numpy() for batch in block])
    bins, fills = best_fit(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = starts - starts[np.searchsorted(bins[order], bins[order])]
    final, at = _nearly_full(fills, capacity)[bins], 0
    for batch in block:
        own = slice(at, at + batch.num_rows)
        places = [pa.array(opened + bins[own]), pa.array(offsets[own]), pa.array(final[own])]
        yield pa.RecordBatch.from_arrays([*batch.columns, *places], [*batch.schema.names, "bin", "offset", "final"])
        at = own.stop
    return opened + len(fills)


def _nearly_full(fills: np.ndarray, capacity: int) -> np.ndarray:
    """Whether under a 256th of a sequence is free."""
    return capacity - fills < capacity // 256


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item, and the fill of each bin: longest items first, each into the fullest bin that holds it."""
    bins, fills = np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            fills[at] += length
        else:
            at = len(fills)
            fills.append(length)
        room = capacity - fills[at]
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
        bins[i] = at
    return bins, np.array(fills, np.int64)


@dataclass(frozen=True)
class Plan:
    """Where items go that are numbered from the longest to the shortest: stretches of them take one sequence each, in order.

    Stretch ``i`` starts at item ``items[i]`` and goes to ``offsets[i]`` of the
    sequences from ``sequences[i]`` on.
    """

    items: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


def best_fit_by_length(counts: dict[int, int], capacity: int) -> Plan:
    """The same packing as ``best_fit``, from the number of items of each length alone."""
    open_at: dict[int, list[tuple[int, int]]] = {}  # free room: first sequence and number of sequences
    stretches, item, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_at if r >= length), default=0)
            if room:
                first, many = open_at[room].pop()
                used = min(left, many)
                if used < many:
                    open_at[room].append((first + used, many - used))
                if not open_at[room]:
                    del open_at[room]
                places, room = [room], room - length
            else:
                # A new sequence takes as many of these items as it holds before the next one is opened.
                each = min(left, capacity // length)
                first, used = opened, left // each
                opened += used
                places, room = [capacity - i * length for i in range(each)], capacity - each * length
            for free in places:
                stretches.append((item, first, capacity - free))
                item += used
            left -= used * len(places)
            if room:
                open_at.setdefault(room, []).append((first, used))
    return Plan(*np.array(stretches, np.int64).reshape(-1, 3).T)


def pack(items: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Assign every item to a sequence: adds ``sequence_id`` and ``offset`` to the items.

    ``items`` has a ``length`` from 1 to ``capacity`` and any other columns;
    columns named like the two new ones are replaced.  Items of a sequence lie
    one after another from offset 0 without gaps.  Ties and repeated rows are
    separate items.  No items give no sequences.

    Each round is written to the session's shared folder before the next one
    reads it, so an item's place never depends on a task that ran twice.
    """
    spark, items = items.sparkSession, items.drop("sequence_id", "offset")
    members = F.array(F.struct(*[F.col(f"`{c}`") for c in items.columns]))
    folder = fresh_dir(spark, "packing")
    items.select(F.col("length").cast("long").alias("fill"), members.alias("items")).write.parquet(f"{folder}/0")
    open_bins = spark.read.parquet(f"{folder}/0")
    item_type = open_bins.schema["items"].dataType.simpleString()
    schema = f"group long, bin long, fill long, final boolean, items {item_type}, offsets array<bigint>"
    groups, level, done = -(-open_bins.count() // group_items), 0, []
    key = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    while groups:
        level += 1
        packed = (
            open_bins.select(key.alias("group"), "fill", "items")
            .groupBy("group")
            .applyInArrow(_pack_group(capacity, groups == 1), schema)
        )
        packed.write.parquet(f"{folder}/{level}")
        packed = spark.read.parquet(f"{folder}/{level}")
        done.append(packed.filter("final").withColumn("level", F.lit(level)))
        open_bins, before = packed.filter("not final"), groups
        groups = -(-open_bins.count() // group_items)
        if 2 * groups > before > 1:
            done.append(_pack_by_length(open_bins, capacity).withColumn("level", F.lit(level + 1)))
            break
        # Whole groups of leftovers meet.
        key = F.floor(F.col("group") * groups / before)
    if not done:
        return items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).limit(0)
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionByName(more)
    placed = bins.select(
        # Groups hold fewer than 2^24 sequences; the step by length has a single group, 0, and may use its bits.
        (F.shiftleft(F.col("level").cast("long"), 57) + F.shiftleft("group", 24) + F.col("bin")).alias("sequence_id"),
        F.inline(F.arrays_zip(F.col("items").alias("item"), F.col("offsets").alias("offset"))),
    )
    return placed.select("item.*", "sequence_id", "offset")


def _pack_by_length(open_bins: DataFrame, capacity: int) -> DataFrame:
    """Final sequences from open ones, each of which stays in its task and learns its place from a plan of bounded size."""
    counts = dict(open_bins.groupBy("fill").count().collect())  # at most one row per length up to the capacity
    plan = best_fit_by_length(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            at = np.searchsorted(plan.items, numbers, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(plan.sequences[at] + numbers - plan.items[at]), pa.array(plan.offsets[at]), *batch.columns[1:]],
                ["bin", "at", "fill", "items", "offsets"],
            )

    numbered = number_rows(open_bins.select((-F.col("fill")).alias("order"), "fill", "items", "offsets"), "number", ["order"])
    item_type = open_bins.schema["items"].dataType.simpleString()
    placed = numbered.select("number", "fill", "items", "offsets").mapInArrow(
        place, f"bin long, at long, fill long, items {item_type}, offsets array<bigint>"
    )
    offsets = F.transform("offsets", lambda offset: offset + F.col("at"))
    return placed.select(F.lit(0).cast("long").alias("group"), "bin", "fill", F.lit(True).alias("final"), "items", offsets.alias("offsets"))


def _pack_group(capacity: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one group; a sequence is final when under a 256th of it is free, or in the last round."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bins, fills = best_fit(table["fill"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        held = table["items"].combine_chunks().take(pa.array(order))
        # The items of a bin's rows, end to end, are the items of the bin.
        counts = np.zeros(len(fills), np.int64)
        np.add.at(counts, bins, table["items"].combine_chunks().value_lengths().to_numpy())
        firsts = np.concatenate([[0], np.cumsum(counts)])
        flat = held.flatten()
        ends = np.cumsum(flat.field("length").to_numpy())
        starts = ends - flat.field("length").to_numpy()
        places = starts - np.repeat(starts[firsts[:-1]], counts)
        offsets = pa.array(firsts, pa.int32())
        return pa.table(
            {
                "group": pa.array(np.full(len(fills), table["group"][0].as_py()), pa.int64()),
                "bin": pa.array(np.arange(len(fills)), pa.int64()),
                "fill": pa.array(fills),
                "final": pa.array(_nearly_full(fills, capacity) | last),
                "items": pa.ListArray.from_arrays(offsets, flat),
                "offsets": pa.ListArray.from_arrays(offsets, pa.array(places)),
            }
        )

    return run
