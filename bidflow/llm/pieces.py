"""Encoding with a SentencePiece BPE model, keeping for every piece the bytes of the source text it stands for.

A model first normalises a text and then cuts it into pieces.  Normalisation
replaces, at each position, the longest prefix listed in the model's compiled
character map; :class:`CharacterMap` reads that map and records, for every
normalised byte, where it came from.  Piece lengths then project each piece to
a span of source bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidflow.llm.workers import kept_tool

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_UNITS = 300_000
# A word with the spaces before it.  No piece of a model that splits by white
# space holds a space after another character, so units encode independently.
_UNIT = re.compile(r" +[^ ]*")


def model_path(tokenizer_dir: str | None = None) -> str:
    """The model file in a tokenizer folder, which defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class CharacterMap:
    """Longest-prefix replacement with a model's compiled character map (a double-array trie and its replacements)."""

    def __init__(self, compiled: bytes):
        self.units, self.texts = np.empty(0, np.uint32), b""
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self.units = np.frombuffer(compiled[4 : 4 + size], np.uint32)
            self.texts = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        found = None
        node = self._offset(0)
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units):
                break
            unit = int(self.units[node])
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._offset(node)
            if unit >> 8 & 1:
                text = int(self.units[node]) & 0x7FFFFFFF
                found = end + 1 - at, self.texts[text : self.texts.index(b"\0", text)]
        return found

    def _offset(self, node: int) -> int:
        unit = int(self.units[node])
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and for each of its bytes, and its end, the source byte offset it starts from."""
        data = text.encode("utf-8")
        if not len(self.units):
            return text, np.arange(len(data) + 1)
        out, source, at = bytearray(), [], 0
        while at < len(data):
            hit = self.longest(data, at)
            if hit is None:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                out += data[at : at + size]
                source.extend(range(at, at + size))
            else:
                size, new = hit
                out += new
                source.extend([at] * len(new))
            at += size
        return out.decode("utf-8"), np.array([*source, len(data)], np.int64)


class PieceEncoder:
    """Encodes texts exactly as the library does, reusing the ids of words that came before."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as f:
            content = f.read()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        spec = sentencepiece_model_pb2.ModelProto.FromString(content)
        norm, trainer = spec.normalizer_spec, spec.trainer_spec
        self.map = CharacterMap(norm.precompiled_charsmap)
        pieces = [p.piece for p in spec.pieces]
        self.is_byte = np.array([p.type == p.BYTE for p in spec.pieces])
        self.lengths = np.where(self.is_byte, 1, [len(p.encode("utf-8")) for p in pieces])
        self.plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        self.by_unit = (
            self.plain
            and trainer.byte_fallback
            and not trainer.treat_whitespace_as_suffix
            and not any(SPACE in p.lstrip(SPACE) for p in pieces)
            and not any(p.type == p.USER_DEFINED for p in spec.pieces)
        )
        self.cache: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if not text:
            return np.empty(0, np.int32)
        if not self.by_unit or SPACE in text or len(self.map.units):
            return np.array(self.library.encode(text), np.int32)
        units = _UNIT.findall(" " + text)
        new = {u for u in units if u not in self.cache}
        if new:
            if len(self.cache) + len(new) > CACHED_UNITS:
                self.cache.clear()
                new = set(units)
            fresh = list(new)
            for unit, ids in zip(fresh, self.library.encode([u[1:] for u in fresh], num_threads=1)):
                # The library leaves an empty text without pieces; here it is the space itself.
                self.cache[unit] = np.array(ids or self.library.piece_to_id([SPACE]), np.int32).tobytes()
        return np.frombuffer(b"".join(map(self.cache.__getitem__, units)), np.int32)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte in ``text`` of every piece.

        The space put before the text has no source, so the first piece starts
        at 0 and a piece that is only this space is empty.
        """
        if not self.plain:
            raise ValueError("offsets need a model that keeps white space and adds a leading space")
        mapped, source = self.map.normalise(text)
        # Escaped spaces take three bytes where the text has one.
        data = np.frombuffer((" " + mapped).encode("utf-8"), np.uint8)
        width = np.where(data == 32, 3, 1)
        origin = np.repeat(np.concatenate([[0], source[:-1]]), width)
        origin = np.append(origin, source[-1])
        ends = np.cumsum(self.lengths[ids])
        if len(ids) and ends[-1] != len(origin) - 1:
            raise ValueError("pieces do not cover the text")
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return origin[starts], origin[ends]


def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker."""
    return kept_tool(PieceEncoder, path)


def encode_with_offsets(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, piece ids, the source byte span of each piece, and the text decoded from the ids.

    Returns ``id_col``, ``ids``, ``starts``, ``ends`` (arrays of equal length)
    and ``decoded``.  A null text counts as empty and gives empty arrays and
    an empty text; null and repeated ids are kept; other columns are ignored.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, starts, ends, decoded = [], [], [], []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    own = tool.ids(text)
                    start, end = tool.spans(text, own)
                    ids.append(own)
                    starts.append(start.astype(np.int32))
                    ends.append(end.astype(np.int32))
                    decoded.append(tool.library.decode(own.tolist()))
                numbers = [pa.array(x, pa.list_(pa.int32())) for x in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *numbers, pa.array(decoded, pa.string())], ["id", "ids", "starts", "ends", "decoded"]
                )

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    schema = f"id {id_type}, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
