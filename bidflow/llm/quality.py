"""Document quality from plain text rules and from how a public vocabulary splits the text.

Ordinary prose of a language needs a steady number of tokens.  Symbol soup,
lists of isolated words, shouting, wrong encodings and other junk need more or
fewer, fall back to single bytes, or repeat few tokens.  Three measures show
this: characters per token, the share of byte tokens, and token entropy.  The
usual range of each is taken from all documents of the same language, or of
the same script where the language is not given.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.llm.hashing import run_hashes, utf8, word_bounds, word_hashes
from bidflow.llm.pieces import encoder
from bidflow.storage import fresh_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Tokens over which entropy is taken.  A text that passes the base rule has as many.
STRETCH = MIN_WORDS
SYMBOLS = b"#*$%&|<>"
# How many interquartile ranges beyond the quartiles a measure may lie.
FENCE = 4.0
# Text of any language that the vocabulary covers has at least this token entropy; covered means fewer byte tokens than this share.
LEAST_ENTROPY = 0.6
COVERED = 0.1
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# How far from its median a measure may always lie: a share of the median for the first, absolute for the two shares.
MARGINS = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.02}
# The entropy of short texts varies more: its margin grows by this over the root of their tokens.
SHORT_TEXT = 0.4
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of three words."""
    return _counts_and_run(text)[0]


def _counts_and_run(text: str) -> tuple[tuple[int, int, int, int, int], int]:
    """The counts of a text, and the least hash of its runs of three words, which most of its near copies share."""
    data = utf8(text)
    starts, ends = word_bounds(data)
    n = len(starts)
    if n == 0:
        return (0, 0, 0, 0, 0), 0
    # Every character has one byte that is not a continuation byte.
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = int((heads[ends] - heads[starts]).sum())
    symbols = int(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    runs = run_hashes(word_hashes(data, starts, ends), REPEAT_WINDOW)
    repeated = least = 0
    if len(runs):
        least = int(runs.min().astype(np.int64))
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        inside = np.zeros(n + 1, np.int64)
        again = np.flatnonzero(times[which] > 1)
        np.add.at(inside, again, 1)
        np.add.at(inside, again + REPEAT_WINDOW, -1)
        repeated = int((np.cumsum(inside) > 0).sum())
    return (n, chars, symbols, len(lines) - len(set(lines)), repeated), least


def script(text: str) -> str:
    """The script of most letters, by their Unicode names; empty without letters."""
    scripts: Counter[str] = Counter()
    for letter, times in Counter(text).items():
        if letter.isalpha():
            scripts[unicodedata.name(letter, "").partition(" ")[0]] += times
    return max(scripts, key=lambda name: (scripts[name], name), default="")


def token_entropy(ids: np.ndarray) -> float:
    """Mean entropy of stretches of 50 tokens, as a share of the most they can have.

    Entropy over a whole text depends mostly on its length; over equal
    stretches, texts of all lengths compare.  The last stretch ends with the
    text and may overlap the one before.  A shorter text is one stretch.
    """
    size = min(len(ids), STRETCH)
    starts = np.append(np.arange(0, len(ids) - size, size), len(ids) - size)
    tokens = ids[starts[:, None] + np.arange(size)] + (np.arange(len(starts))[:, None] << 32)
    times = np.unique(tokens, return_counts=True)[1]
    return float(1 - (times * np.log2(times)).sum() / tokens.size / np.log2(size))


def measure(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """One row per document with its counts, its token measures, the group whose usual range applies, and ``least_run``.

    Copies and most near copies of a text have the same ``least_run``.
    A null or empty text has no words and no tokens, and null measures.
    """
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model)
        for batch in batches:
            rows = []
            for text, language in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or ""
                ids = tool.ids(text)
                counts, least = _counts_and_run(text)
                row = [language or script(text), least, *counts, len(ids), None, None, None]
                if len(ids) > 1:
                    row[-3:] = len(text) / len(ids), tool.is_byte[ids].mean(), token_entropy(ids)
                rows.append(row)
            types = [pa.string(), pa.int64(), *[pa.int64()] * len(_COUNTS), *[pa.float64()] * 3]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "text_group", "least_run", *_COUNTS, *MEASURES])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"), df[language_col].cast("string").alias("language"))
    schema = f"id {id_type}, text_group string, least_run long, {', '.join(f'{c} long' for c in _COUNTS)}, {', '.join(f'{c} double' for c in MEASURES)}"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def quality_verdicts(
    df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", fence: float = FENCE
) -> DataFrame:
    """One row per document with its counts, measures, ``base_failed`` and ``kept``.

    A document fails the base rule with fewer than 50 words, or with more than
    half of its words in runs of three words that occur twice.  Otherwise it
    is kept unless a measure lies more than ``fence`` interquartile ranges
    outside the quartiles of its language, and further than its margin from
    the median.  These are taken over the different texts that pass the base
    rule, so copies do not narrow the range; the margin keeps it open where
    many near copies remain.  A language with few documents has its own range
    too, never that of another language.  So that junk alone in its language
    does not pass as usual, text that the vocabulary covers also needs a least
    token entropy, the same for all languages.  Null texts fail; null and repeated ids are kept as
    separate rows.  No documents give no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    path = fresh_dir(df.sparkSession, "quality")
    measure(df, model, id_col, text_col, language_col).withColumn("base_failed", failed).write.parquet(path)
    measured = df.sparkSession.read.parquet(path)

    judged = measured.filter("not base_failed")
    # One text of each group of copies, the same for all three measures.
    one = [F.min_by(m, F.xxhash64(*MEASURES)).alias(m) for m in MEASURES]
    judged = judged.groupBy("text_group", "least_run").agg(*one)
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES]
    usual = judged.groupBy("text_group").agg(F.struct(*quartiles).alias("usual"))

    def inside(name: str):
        low, median, high = (F.col("usual")[name][i] for i in range(3))
        margin = F.lit(MARGINS[name])
        if name == "chars_per_token":
            margin = margin * median
        elif name == "token_entropy":
            margin = margin + SHORT_TEXT / F.sqrt(F.greatest("n_tokens", F.lit(1)))
        reach = fence * (high - low)
        return F.col(name).between(F.least(low - reach, median - margin), F.greatest(high + reach, median + margin))

    usual_text = inside("chars_per_token") & inside("byte_share") & inside("token_entropy")
    varied = (F.col("byte_share") >= COVERED) | (F.col("token_entropy") >= LEAST_ENTROPY)
    return (
        measured.join(F.broadcast(usual), "text_group", "left")  # one row per language or script
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual_text & varied, F.lit(False)))
        .drop("usual", "least_run")
    )


def drop_low_quality(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with all their columns; rows with null or repeated ids are judged by their own text."""
    keyed = df.withColumn("_key", F.xxhash64(id_col, text_col, language_col))
    kept = quality_verdicts(keyed, model, "_key", text_col, language_col).filter("kept").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").drop("_key")
