"""Removal of passages that repeat an earlier document, by relative Lempel-Ziv parsing.

Each segment is cut greedily into factors, the longest matches with the indexed
text of earlier documents.  A factor of at least 13 words is a repeated passage.
The window across its end is checked next, so no window between two factors is
missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bidflow.llm.hashing import run_hashes, utf8, word_bounds, word_hashes
from bidflow.llm.repeats import Entries, Rule, covered, repeated_windows

WINDOW_WORDS = 13
ANCHOR_WORDS = 6


def word_values(text: str) -> np.ndarray:
    data = utf8(text)
    return word_hashes(data, *word_bounds(data))


def relative_factors(words: list[int], keys: list[int], start: int, end: int, index: dict[int, tuple[int, int]], window: int = WINDOW_WORDS) -> list[tuple[int, int]]:
    """Start and length of the factors of ``words[start:end]`` that have at least ``window`` words.

    ``index`` maps the key of a window to a place in ``words`` and the end of
    the reference text there.
    """
    factors, at = [], start
    while at + window <= end:
        found = index.get(keys[at])
        if found is None:
            at += 1
            continue
        source, limit = found
        length = window
        while at + length < end and source + length < limit and words[at + length] == words[source + length]:
            length += 1
        factors.append((at, length))
        at += length - window + 1
    return factors


def compare_segments(entries: Entries) -> np.ndarray:
    """Marks the windows of segments that an earlier document's segment has too."""
    keys = run_hashes(entries.values, WINDOW_WORDS).tolist()
    words = entries.values.tolist()
    ends = np.cumsum(entries.sizes)
    begins = ends - entries.sizes
    marks = np.zeros(len(words), bool)
    index: dict[int, tuple[int, int]] = {}
    waiting: list[tuple[int, int]] = []
    document = None
    for i in np.argsort(entries.documents, kind="stable").tolist():
        start, end = int(begins[i]), int(ends[i])
        if entries.documents[i] != document:
            # A document joins the reference when all of it has been parsed.
            for lo, hi in waiting:
                for at in range(lo, hi - WINDOW_WORDS + 1):
                    index.setdefault(keys[at], (at, hi))
            document, waiting = entries.documents[i], []
        for at, length in relative_factors(words, keys, start, end, index):
            marks[at : at + length - WINDOW_WORDS + 1] = True
        waiting.append((start, end))
    valid = np.ones(len(words), bool)
    for back in range(1, WINDOW_WORDS):
        valid[ends - back] = False
    return marks[valid]


RULE = Rule(WINDOW_WORDS, ANCHOR_WORDS, False, word_values, compare_segments)


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word is removed if it lies in 13 consecutive words that also stand in a
    document with a smaller id.  The input decides, not what is left of it.
    The kept words are joined by one space.  Null texts are empty.  Rows that
    repeat an id count as one document, a null id as the smallest.  ``limits`` are those of ``repeated_windows``.
    """

    def rows(ids: list, texts: list[str], values: list[np.ndarray], marks: list[np.ndarray]) -> pa.Table:
        out = []
        for text, words, own in zip(texts, values, marks):
            gone = covered(own, len(words), WINDOW_WORDS)
            data = utf8(text)
            starts, ends = word_bounds(data)
            raw = data.tobytes()
            kept = b" ".join([raw[s:e] for s, e in zip(starts[~gone].tolist(), ends[~gone].tolist())])
            out.append((len(words), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
        n_words, n_removed, kept = zip(*out) if out else ((), (), ())
        return pa.table({"id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    schema = "id long, n_words long, n_removed long, kept_text string"
    return repeated_windows(df, RULE, rows, schema, id_col, text_col, **limits).withColumnRenamed("id", id_col)
