"""Near duplicates, repeated lines and fingerprints on made-up texts."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from bidflow.llm.components import connected_components
from bidflow.llm.fingerprints import likeness, next_ids, with_fingerprint
from bidflow.llm.lines import drop_repeated_lines, line_shingles, similar_lines
from bidflow.llm.near_duplicates import aligned_similarity, drop_near_duplicates, labelled_shingles, near_duplicate_groups
from bidflow.llm.similar import _pairs_by_rarest_shingles, _rarest


def text(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (200, 200), (None, 3), (5, None), (1, 0)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_alignment_follows_order():
    words = text(1, 300)
    a = labelled_shingles(" ".join(words))
    assert aligned_similarity(a, a) == 1
    changed = words[:150] + ["new"] + words[151:]
    assert aligned_similarity(a, labelled_shingles(" ".join(changed))) == (296 - 5) / (296 + 5)
    assert aligned_similarity(a, labelled_shingles(" ".join(words[150:] + words[:150]))) == 0


def test_near_duplicate_groups(spark):
    rows, expected = [], {}
    for group in range(30):
        words = text(group, 30 + 40 * group)
        for copy in range(3):
            own = list(words)
            if copy == 1:
                own[0] = "changed"
            if copy == 2:
                own.append("added")
            rows.append((3 * group + copy, " ".join(own)))
            expected[3 * group + copy] = 3 * group
    # Odd rows: equal texts without words are copies of each other; short texts differ.
    rows += [(900, None), (901, ""), (902, "one two"), (903, "one three"), (904, "one two"), (None, "lost")]
    expected |= {900: 900, 901: 900, 902: 902, 903: 903, 904: 902}
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as key", "3 as head")
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(df).collect()} == expected
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert {r.doc_id for r in left.collect()} == {*expected.values(), None}
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_edited_copies_match_brute_force(spark):
    """A cloud of copies with few or many changed words: many pairs lie just above or below the threshold."""
    words, rng, rows = text(20, 80), random.Random(21), []
    for i in range(150):
        own = list(words)
        for at in rng.sample(range(80), rng.randint(0, 7)):
            own[at] = f"new{i}x{at}"
        rows.append((i, " ".join(own[: rng.choice([80, 80, 75])])))
    rows += [(200 + i, " ".join(words[:50] + text(30 + i, 30))) for i in range(40)]  # a common passage alone links nobody
    shingles, expected = {i: labelled_shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(shingles, 2):
        if aligned_similarity(shingles[a], shingles[b]) >= 0.8 and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = {i: low if g == high else g for i, g in expected.items()}
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.group_id for r in got.collect()} == expected


def test_pairs_below_the_threshold_are_not_compared(spark):
    """Lines around one template, each changed in places of its own: about 0.7 alike, and only planted copies are similar."""
    words, rng, rows = text(40, 60), random.Random(41), []
    for i in range(60):
        own = list(words)
        for at in rng.sample(range(60), 3):
            own[at] = f"{'xyz'[i % 3]}{at}"
        rows.append((i, " ".join(own)))
    rows += [(100 + i, line + " x") for i, line in rows[:10]]
    sets = {i: set(line_shingles(line).tolist()) for i, line in rows}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    similar, far = {p for p, s in alike.items() if s >= 0.8}, {p for p, s in alike.items() if s < 0.72}
    assert len(similar) > 10 and len(far) > 300
    none = spark.createDataFrame([], "id long, component long")
    pairs = _pairs_by_rarest_shingles(spark.createDataFrame(rows, "id long, text string"), none, line_shingles)
    pairs = {tuple(sorted((r.id, r.head))) for r in pairs.collect()}
    assert similar <= pairs
    assert len(far & pairs) < len(far) / 20


def test_a_typical_line_joins_edited_copies(spark):
    """Made-up copies of one line, each changed in places of its own: one comparison each leaves no pairs between them."""
    words, rng, rows = text(50, 80), random.Random(51), [(0, " ".join(text(50, 80)))]
    for i in range(1, 60):
        own = list(words)
        for at in rng.sample(range(80), 2):
            own[at] = f"{'xyz'[i % 3]}{at}"
        rows.append((i, " ".join(own)))
    none = spark.createDataFrame([], "id long, component long")
    pairs = _pairs_by_rarest_shingles(spark.createDataFrame(rows, "id long, text string"), none, line_shingles, similar_lines)
    pairs = [(r.id, r.head) for r in pairs.collect()]
    assert len(pairs) < 2 * len(rows)
    links = [p for p in pairs if similar_lines(rows[p[0]][1], rows[p[1]][1])]
    groups = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in groups.collect()} == {i: 0 for i, _ in rows}


def test_rarest_shingles_of_texts_that_go_over_batches():
    """Made-up counts: wherever batches end, each text keeps the same fifth of its shingles, and those that are more frequent count as to come."""
    rng, rows, expected = random.Random(61), [], set()
    for i, n in enumerate([1, 40, 7, 300, 5]):
        own = [(rng.randint(2, 9), key) for key in rng.sample(range(-1000, 1000), n)]
        rows += [(i, n, times, key) for times, key in own]
        own.sort(reverse=True)
        expected |= {(key, i, n, at + 1, sum(t for t, _ in own[: at + 1])) for at, (_, key) in enumerate(own) if 10 * (at + 1) >= 8 * n}
    table = pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "n", "times", "key"])
    for size in (1, 41, 48, 1000):
        got = [tuple(r.values()) for batch in _rarest(iter(table.to_batches(size))) for r in batch.to_pylist()]
        assert len(got) == len(expected) and set(got) == expected


def test_repeated_lines(spark):
    line = " ".join(text(5, 30))
    other = " ".join(text(6, 30))
    rows = [
        (2, f"{line}!\n\nonly here\n{other}"),
        (1, f"first\n{line}\n{line}\n"),
        (3, None),
        (4, ""),
        (5, f"{other}\n\n"),
    ]
    # Columns named like those that the operator works with stay as they are.
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "2 as line_no", "3 as id", "4 as place")
    left = drop_repeated_lines(df)
    assert left.columns == [*df.columns, "n_lines_removed"] and drop_repeated_lines(df.limit(0)).count() == 0
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in left.collect()}
    assert got == {
        1: (f"first\n{line}\n", 1),
        2: (f"\nonly here\n{other}", 1),
        3: (None, 0),
        4: ("", 0),
        5: ("\n", 1),
    }


def test_fingerprints(spark):
    words = text(8, 400)
    repeated = ["same words again and"] * 50
    rows = [
        (1, " ".join(words)), (2, "\n" + "  ".join(words) + " "), (3, " ".join(words[:300] + text(9, 100))), (4, " ".join(text(10, 400))),
        (5, None), (6, ""), (7, "one"), (8, " ".join(repeated)), (9, " ".join(repeated[:25])),
    ]
    prints = with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string"), "text", "print")
    pairs = prints.crossJoin(prints.select(F.col("doc_id").alias("other"), F.col("print").alias("other_print")))
    like = {(r[0], r[1]): r[2] for r in pairs.select("doc_id", "other", likeness("print", "other_print")).collect()}
    assert like[1, 2] == 1 and like[5, 6] == 1 and like[7, 7] == 1
    assert 0.4 < like[1, 3] < 0.8
    assert like[1, 4] == 0 and like[6, 7] == 0
    assert 0 < like[8, 9] < 1  # occurrence numbers tell 50 repeats from 25


def test_next_ids(spark):
    ids = spark.createDataFrame([(i,) for i in (5, 9, 1, -3, None, 9)], "doc_id long")
    assert dict(next_ids(ids, "doc_id").collect()) == {9: 5, 5: 1, 1: -3, -3: 9}
