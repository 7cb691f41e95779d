"""Hard negatives and whitening of made-up vectors, against plain Python and numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidflow.llm.negatives import hard_negatives
from bidflow.llm.products import product
from bidflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, block int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (130, 64, 201), (0, 5, 3), (40, 0, 40), (64, 129, 64)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 25), 1 << 25, shape[:2]), rng.integers(-(1 << 25), 1 << 25, shape[1:])
    assert (product(a, b) == a @ b).all()
    large = np.full((40, 40), 1 << 28)  # sums of entries are exact up to 64 bits
    assert (product(large, large) == 40 * (1 << 56)).all()


def _rows(seed: int, n: int, width: int) -> list[tuple]:
    """Invented vectors with nulls, ties, copies and a label that holds a third of them."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        vector = [rng.choice([-0.5, 0.0, 0.25, 0.3, 0.5, 1.0]) for _ in range(width)]
        if i % 3 == 0:
            vector = [0.5] * width
        label = 0 if i % 3 == 1 else rng.randrange(4)
        rows.append((i - 5, vector, label, "x", 1, 2))
    rows[7] = (2, None, 1, "x", 1, 2)
    rows[8] = (3, [None] * width, 1, None, None, None)
    rows[11] = (6, [float("nan")] * width, 1, "x", 1, 2)
    rows[12] = (7, [float("inf")] * width, 1, "x", 1, 2)
    rows[13] = (8, rows[13][1], None, "x", 1, 2)
    return rows


def _integers(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def test_hard_negatives_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr("bidflow.llm.negatives.ANCHOR_ROWS", 7)
    monkeypatch.setattr("bidflow.llm.negatives.CANDIDATE_ROWS", 50)
    rows = _rows(3, 400, 5)
    rows += [(None, [1.0] * 5, 1, "x", 1, 2), (900, [0.5] * 3, 1, "x", 1, 2), rows[20]]
    vectors = {r[0]: (_integers(r[1]), r[2]) for r in rows if r[0] is not None and r[2] is not None and _integers(r[1])}
    expected = set()
    for anchor in (i for i in vectors if i % 10 == 0):
        own, label = vectors[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (v, other) in vectors.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            expected |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(df, F.lit(False)).count() == 0


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr("bidflow.llm.whitening.BLOCK_ROWS", 16)
    rows = _rows(4, 300, 6) + [(900, [0.5] * 4, 1, "x", 1, 2)]
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    integers = {r[0]: (_integers(r[1]) + [0, 0])[:6] for r in rows if _integers(r[1])}
    fit = np.array(sorted({tuple(v) for v in integers.values()}))
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert found.n == len(fit) and found.sums == fit.sum(axis=0).tolist()
    assert np.allclose(found.explained, variances[::-1][:4] / variances.sum())
    assert found.identity_error < 1e-9
    got = {r.vec_id: r for r in found.rows.collect()}
    assert {i: r.integers for i, r in got.items()} == integers and set(found.rows.columns) == {*spark.createDataFrame(rows, SCHEMA).columns, "integers", "whitened"}
    ids = sorted(got)
    ours = np.array([got[i].whitened for i in ids])
    theirs = (np.array([integers[i] for i in ids]) - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    signs = np.sign((ours * theirs).sum(axis=0))
    assert np.allclose(ours, theirs * signs)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None)], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whiten(same).rows.collect()] == [[None, None]] * 2
    line = spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(abs(r.whitened[0]) for r in whiten(line).rows.collect()) == pytest.approx([1, 1])
    assert {r.whitened[1] for r in whiten(line).rows.collect()} == {None}
    assert whiten(same.limit(0)).rows.count() == 0 and whiten(same.filter("vec_id = 3")).rows.count() == 0
