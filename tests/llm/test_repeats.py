"""Repeated passages and byte strings equal a brute-force search, whatever the limits."""

from __future__ import annotations

import random
import re

import pytest

from bidflow.llm.passages import drop_repeated_passages
from bidflow.llm.substrings import drop_repeated_strings, repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts that share passages of many lengths, with odd rows between them."""
    rng = random.Random(7)
    words = ["a", "the", "été", "straße", "日本語", "tion", "under", "x", "of", "🙂"]
    shared = [" ".join(rng.choices(words, k=k)) for k in (12, 13, 14, 40, 200)]
    texts: list[str | None] = [None, "", " \n\t ", "ab" * 300, "ab" * 300, "z" * 99, "z" * 100, "z" * 101, "one"]
    for _ in range(60):
        own = lambda: " ".join(str(rng.random()) for _ in range(rng.randint(0, 9)))
        texts.append("\n".join([own(), rng.choice(shared), own(), rng.choice(shared), own()]))
    texts.append(texts[-1])
    rng.shuffle(texts)
    return list(zip(rng.sample(range(-50, 900), len(texts)), texts))


@pytest.fixture(scope="module")
def rows():
    return corpus()


LIMITS = [{}, {"chapter_bytes": 3000}, {"chapter_bytes": 3000, "crowd": 1}]


@pytest.mark.parametrize("limits", LIMITS)
def test_passages(spark, rows, limits):
    first: dict[tuple, int] = {}
    split = {i: WORD.findall(text or "") for i, text in rows}
    for i, words in split.items():
        for at in range(len(words) - 12):
            key = tuple(words[at : at + 13])
            first[key] = min(first.get(key, i), i)
    expected = {}
    for i, words in split.items():
        gone = {j for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < i for j in range(at, at + 13)}
        expected[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as chapter", "3 as block")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(df, **limits).collect()}
    assert got == expected


@pytest.mark.parametrize("limits", LIMITS)
def test_byte_strings(spark, rows, limits):
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at : at + 100])
        expected[i] = len(data), len(gone), bytes(b for j, b in enumerate(data) if j not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {}
    for r in repeated_strings(df, **limits).collect():
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
        got[r.doc_id] = r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)
    assert got == expected


def test_repeated_and_missing_ids_keep_their_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (None, text), (1, text), (1, "short"), (1, None), (2, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    cut = drop_repeated_strings(df).collect()
    assert len(cut) == len(rows)
    assert [r.text for r in cut if r.doc_id is None] == [text, text]
    assert sorted(str(r.text) for r in cut if r.doc_id == 1) == ["", "None", "short"]
    assert [r.text for r in cut if r.doc_id == 2] == [""]
    passages = drop_repeated_passages(spark.createDataFrame([(1, text), (1, text), (2, text)], df.schema)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in passages) == [(1, 0), (1, 0), (2, 60)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(df).count() == 0
    assert drop_repeated_strings(df).count() == 0
