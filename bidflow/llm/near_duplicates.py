"""Near-duplicate documents by Order MinHash and banded alignment.

A document is its sequence of five-word shingles, each labelled with how often
it occurred before.  An Order MinHash key keeps the shingles that are least
under one random order and hashes them in the order of the text, so it agrees
for texts with much the same shingles in much the same order.  Texts that agree
in a key are aligned: their longest common run of shingles in order, within a
band around the diagonal, must make 0.8 of all shingles that either text has.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.hashing import mix, run_hashes, utf8, word_bounds, word_hashes
from bidflow.llm.similar import SIMILARITY, similar_groups

SHINGLE_WORDS = 5
# Keys per text and least shingles per key.  Texts that share 0.8 of their
# shingles agree in one of 48 keys of ten with a chance of over 0.99; texts that
# share a third agree with one of under 0.001.
KEYS, LEAST = 48, 10
# Short texts have too few shingles for that; up to 50 they also get 16 keys of three.
SHORT_KEYS, SHORT_LEAST, SHORT_TEXT, LONG_TEXT = 16, 3, 50, 40
_ORDERS = mix(np.arange(1, KEYS + 1, dtype=np.uint64)) | np.uint64(1)
_PLACES = mix(np.arange(101, 101 + LEAST, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word shingles in order, each distinct by its occurrence number."""
    data = utf8(text)
    words = word_hashes(data, *word_bounds(data))
    shingles = run_hashes(words, min(SHINGLE_WORDS, max(1, len(words))))
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    if fresh.all():
        return shingles
    at = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(occurrence > 0, mix(shingles + occurrence * _ORDERS[0]), shingles)


def order_minhash(shingles: np.ndarray, keys: int, least: int) -> np.ndarray:
    """One key per random order: the ``least`` smallest shingles, hashed in the order of the text."""
    least = min(least, len(shingles))
    if least == 0:
        return np.empty(0, np.uint64)
    out = []
    rows = max(1, 1_000_000 // len(shingles))
    for at in range(0, keys, rows):
        ranks = shingles * _ORDERS[at : min(at + rows, keys), None]
        ranks ^= ranks >> np.uint64(32)
        chosen = np.sort(np.argpartition(ranks, least - 1, axis=1)[:, :least], axis=1)
        out.append((shingles[chosen] * _PLACES[:least]).sum(axis=1, dtype=np.uint64))
    return mix(np.concatenate(out) + _ORDERS[:keys] + np.uint64(least))


def document_keys(text: str) -> np.ndarray:
    """All keys of a text; a text without words has none."""
    shingles = labelled_shingles(text)
    long = order_minhash(shingles, KEYS, LEAST) if len(shingles) >= LONG_TEXT else np.empty(0, np.uint64)
    short = order_minhash(shingles, SHORT_KEYS, SHORT_LEAST) if len(shingles) <= SHORT_TEXT else np.empty(0, np.uint64)
    return np.concatenate([long, short])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order, as a share of all shingles of either text; 0 if it is below ``least`` for certain.

    ``least`` bounds how far aligned shingles may drift apart, which is the
    band.  Labels make every shingle unique within its text, so the longest
    alignment is the longest increasing run of matching places.
    """
    total = len(a) + len(b)
    if total == 0:
        return 1.0
    band = int(total * (1 - least) / (1 + least)) + 1
    if abs(len(a) - len(b)) > band:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if near.sum() < least * (total - near.sum()):
        return 0.0
    places = at_b[near][np.argsort(at_a[near])]
    if (places[1:] > places[:-1]).all():
        aligned = len(places)
    else:
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned)


# The last two, as most comparisons share a text with the one before.
_recent_shingles = lru_cache(maxsize=2)(labelled_shingles)


def near_duplicate(a: str, b: str) -> bool:
    return aligned_similarity(_recent_shingles(a), _recent_shingles(b)) >= SIMILARITY


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``group_id``, the least id of the document's group of near duplicates; alone, its own id.

    Documents without words are copies of each other if their texts are equal.
    A null text counts as empty.  Documents without an id are left out.
    """
    items = df.select(df[id_col].cast("long").alias("id"), df[text_col].alias("text"))
    return similar_groups(items, labelled_shingles, document_keys, near_duplicate).withColumnRenamed("id", id_col)


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id; documents without an id stay."""
    groups = near_duplicate_groups(df, id_col, text_col)
    later = groups.filter(F.col(id_col) != F.col("group_id")).select(F.col(id_col).alias("_later"))
    return df.join(later, df[id_col].cast("long") == later["_later"], "left_anti")
