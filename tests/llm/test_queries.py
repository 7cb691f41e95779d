"""Whole corpus queries over small tables against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from bidflow.llm import queries
from bidflow.llm.fingerprints import DIGITS, with_fingerprint

SCHEMA = "doc_id long, text string, lang string"


def likeness(a: str, b: str) -> float:
    """Root of the share of equal places among those that either fingerprint uses."""
    places = [(a[i : i + DIGITS], b[i : i + DIGITS]) for i in range(0, len(a), DIGITS)]
    used = [(x, y) for x, y in places if "." not in x or "." not in y]
    return 1.0 if a == b else (sum(x == y for x, y in used) / len(used)) ** 0.5


def test_edited_texts_take_their_end_from_the_next_document(spark, scratch):
    # Made-up texts, with copies, a missing and an empty one, and one shorter than the part it should give.
    rng = random.Random(2)
    long = [" ".join(rng.choices(["río", "straße", "日本", "🙂", "a", "bridge", "old", "town"], k=k)) for k in (90, 200, 31, 2000)]
    texts = dict(zip([7, -3, 12, 900, 41, 40, 3, 5], [*long, long[0], None, "", "ab"]))
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    order = sorted(texts, reverse=True)
    edited = {}
    for i, after in zip(order, order[1:] + order[:1]):
        own, other = texts[i] or "", texts[after] or ""
        cut = len(own) // 3
        edited[i] = own[: len(own) - cut] + other[:cut], after
    plain = spark.createDataFrame([(i, t) for i, (t, _) in edited.items()], "doc_id long, text string")
    prints = {r.doc_id: r.p for r in with_fingerprint(plain, "text", "p").collect()}
    rows = {r.doc_id: r for r in queries.edit_fingerprints(spark, scratch).collect()}
    assert set(rows) == set(texts)
    for i, row in rows.items():
        text, after = edited[i]
        assert row.n_chars == len(texts[i] or "")
        assert row.edited_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.edited_fingerprint == prints[i]
        assert row.near_edited == pytest.approx(likeness(row.fingerprint, prints[i]))
        assert row.near_next == pytest.approx(likeness(row.fingerprint, rows[after].fingerprint))
    assert rows[7].fingerprint == rows[41].fingerprint


def test_fingerprints_of_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.edit_fingerprints(spark, scratch).count() == 0
