"""Encoding, packing, length histograms and quality rules against the tokenizer libraries and direct counts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bidflow.llm.lengths import length_histogram, ranks_path, token_counts, tokens_within
from bidflow.llm.packing import best_fit, best_fit_by_length, pack, token_pieces, tokenizer_path, word_tokenizer
from bidflow.llm.pieces import SPACE, CharacterMap, encode_with_offsets, encoder, model_path
from bidflow.llm.quality import quality_verdicts, script, text_counts, token_entropy

ODD = [None, "", " ", "  two  spaces ", "a\tb\r\nc", "naïve Straße 日本語 🙂", f"x{SPACE}y", "\0<s></s>", "It's 12.5%!", "<|endoftext|> ΑΣ é", "word " * 5000]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").selectExpr("*", "'en' as lang", "1 as id", "2 as ids", "3 as length")


def test_pieces_equal_the_library_and_cover_the_text(texts):
    library = encoder(model_path()).library
    for row in encode_with_offsets(texts, model_path()).collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        assert row.starts[1:] == row.ends[:-1]
        assert not row.ids or (row.starts[0] == 0 and row.ends[-1] == len(text.encode()))


def test_character_map_equals_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = CharacterMap(spec.precompiled_charsmap)
    for text in ("ﬁnd ｶﾞ ㍿", "é Å ½ 𝒜", "plain", "㌀x"):
        mapped, source = own.normalise(text)
        assert mapped == library.normalize(text).replace(SPACE, " ").strip()
        assert len(source) == len(mapped.encode()) + 1 and source[-1] == len(text.encode())


def test_packing(texts):
    library = word_tokenizer(tokenizer_path()).library
    pieces = token_pieces(texts, tokenizer_path(), capacity=512)
    whole: dict[int, list] = {}
    for row in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, np.uint32).tolist()
        assert row.length == len(ids) <= 512 and row.start == len(whole.get(row.doc_id, []))
        whole.setdefault(row.doc_id, []).extend(ids)
    assert whole == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(ODD)}


def sequence_count(packed, lengths, capacity=100):
    """Checks that all items are there and lie gapless in their sequences, and counts those."""
    assert sorted((r.doc_id, r.length) for r in packed) == lengths
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for items in sequences.values():
        end = 0
        for offset, length in sorted(items):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


# Groups of a few items leave more room than one group of all.
@pytest.mark.parametrize(("group_items", "excess"), [(200_000, 1.03), (30, 1.1)])
def test_sequences_are_full_and_gapless(spark, group_items, excess):
    lengths = [(i, 1 + i * i % 97) for i in range(600)]
    items = spark.createDataFrame(lengths, "doc_id long, length long").selectExpr("*", "'old' as offset")
    packed = pack(items, capacity=100, group_items=group_items).collect()
    assert sequence_count(packed, lengths) <= excess * sum(n for _, n in lengths) / 100 + 1


def test_sequences_that_stay_open_are_not_gathered(spark):
    # Two of the long items never fit together, and short ones are few.
    lengths = [(i, 51 + i % 20) for i in range(500)] + [(500 + i, 30 + i % 5) for i in range(40)]
    packed = pack(spark.createDataFrame(lengths, "doc_id long, length long"), capacity=100, group_items=30).collect()
    assert sequence_count(packed, lengths) == 500


def test_best_fit_by_length_equals_best_fit():
    rng = np.random.default_rng(4)
    for high in (5, 40, 70, 100):
        lengths = -np.sort(-rng.integers(1, high + 1, 700))
        plan = best_fit_by_length(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 100)
        numbers = np.arange(len(lengths))
        at = np.searchsorted(plan.items, numbers, side="right") - 1
        sequences, offsets = plan.sequences[at] + numbers - plan.items[at], plan.offsets[at]
        fills = np.bincount(sequences, lengths)
        assert sorted(fills) == sorted(best_fit(lengths, 100)[1])
        order = np.lexsort((offsets, sequences))
        ends = (offsets + lengths)[order]
        same = np.diff(sequences[order]) == 0
        assert (offsets[order][1:] == np.where(same, ends[:-1], 0)).all()


def test_packing_nothing(spark):
    empty = pack(spark.createDataFrame([], "doc_id long, length long"))
    assert empty.columns == ["doc_id", "length", "sequence_id", "offset"] and empty.count() == 0


def test_length_histogram(spark, texts):
    lengths = [0, 3, 3, 2000, 5000, 5000, 5000, 7]
    rows = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    for row in rows.collect():
        longer = [n for n in lengths if n >= row.n_tokens]
        assert row.n_documents == lengths.count(row.n_tokens)
        assert (row.documents_at_least, row.tokens_at_least) == (len(longer), sum(longer))
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.share_within == sum(n <= row.n_tokens for n in lengths) / len(lengths)
    assert tokens_within(rows, 100) == sum(min(n, 100) for n in lengths)
    assert length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0
    counts = dict(token_counts(texts, ranks_path()).collect())
    assert counts[0] == counts[1] == 0 and counts[10] >= 5000


def test_text_counts():
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for text in ("", " \n", "a b c a b c", "# é\n# é\n\n \nx|y <z>", "same\nsame\nsame", "a b c d\na b c e a b c"):
        words = word.findall(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if word.search(line)]
        expected = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)
        assert text_counts(text) == (expected if words else (0,) * 5)


def test_quality_keeps_prose_and_drops_soup(spark):
    words = "the committee met to discuss how new bridges over rivers would change traffic in old towns before winter and after spring floods".split()
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words, k=120)), None) for i in range(150)]
    rows += [(900, " ".join(f"%%{i}##&&" for i in range(80)), "en"), (901, None, None), (902, "too short", "en")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model_path()).collect()}
    assert len(got) == len(rows)
    assert not got[900].base_failed and not got[900].kept
    assert got[901].base_failed and got[902].base_failed
    assert all(got[i].kept for i in range(150))


def prose(rng, words, n=120):
    return " ".join(rng.choices(words.split(), k=n))


ENGLISH = "the committee met to discuss how new bridges over rivers would change traffic in old towns before winter and after spring floods"
SPANISH = "el comité se reunió para discutir cómo los nuevos puentes sobre ríos cambiarían el tráfico en pueblos antiguos antes del invierno"


def kept_ids(spark, rows):
    return {r.doc_id for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model_path()).collect() if r.kept}


@pytest.mark.parametrize("edited", [False, True])
def test_copies_do_not_narrow_the_usual_range(spark, edited):
    rng = random.Random(5)
    rows = [(i, prose(rng, ENGLISH, rng.randint(60, 400)), "en") for i in range(150)]
    copied = rows[0][1].split()
    for i in range(150, 750):
        copy = list(copied)
        if edited:
            copy[rng.randrange(len(copy))] = "again"
        rows.append((i, " ".join(copy), "en"))
    assert kept_ids(spark, rows) == set(range(750))


@pytest.mark.parametrize("few", [1, 5, 99, 100])
def test_few_documents_of_a_language_are_not_held_to_another(spark, few):
    rng = random.Random(7)
    rows = [(i, prose(rng, ENGLISH), "en") for i in range(300)] + [(300 + i, prose(rng, SPANISH), "es") for i in range(few)]
    assert kept_ids(spark, rows) == set(range(300 + few))


def test_script_is_that_of_most_letters():
    assert script("Maria: καλημέρα σε όλους") == "GREEK"
    assert script("12 %, Ω is a letter") == "LATIN"
    assert script("12 %") == ""


def test_token_entropy_does_not_depend_on_length():
    assert token_entropy(np.arange(50, dtype=np.int32)) == token_entropy(np.arange(5000, dtype=np.int32)) == 1
    assert token_entropy(np.zeros(77, np.int32)) == pytest.approx(0)
    ids = np.random.default_rng(1).integers(0, 100, 20_000).astype(np.int32)
    assert token_entropy(ids[:1000]) == pytest.approx(token_entropy(ids), abs=0.01)


def test_words_between_bars_are_dropped(spark):
    rng = random.Random(9)
    words = (ENGLISH + " " + SPANISH).split()
    rows = [(i, prose(rng, " ".join(words), rng.randint(120, 2000)), "en") for i in range(200)]
    # Made-up junk: isolated words, as in the navigation of a web page.
    rows += [(200 + i, " | ".join(rng.choices(words, k=150)), "en") for i in range(10)]
    assert kept_ids(spark, rows) == set(range(200))
