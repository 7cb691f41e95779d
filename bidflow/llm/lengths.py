"""An exact histogram of document lengths in tokens, which answers questions about every context limit.

The histogram has one row per length that occurs.  Sums over all longer and
shorter documents stand in each row, so totals, quantiles and the tokens left
after truncation need no second pass over the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.llm.workers import kept_tool
from bidflow.storage import stored

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Lengths are summed in blocks of this many before the blocks are.
BLOCK = 1024


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in a tokenizer folder, which defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _read_encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def byte_encoding(path: str):
    """One byte-level encoding per Python worker."""
    return kept_tool(_read_encoding, path)


def token_counts(df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` of every document; a null or empty text has 0.  Null and repeated ids are kept."""
    id_type = df.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(ranks).encode_ordinary
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    return rows.mapInArrow(count, f"id {id_type}, n_tokens long").withColumnRenamed("id", id_col)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means for the corpus.

    - ``n_tokens``, ``n_documents``: the length and how many documents have it.
    - ``documents_at_least``, ``tokens_at_least``: of documents this long or longer.
    - ``tokens_kept``: of the whole corpus if every document is cut to this length.
    - ``share_within``: documents no longer than this, as a share of all; the least
      length with a share of ``q`` or more is the ``q`` quantile.

    Null lengths are left out; no documents give no rows.
    """
    counts = (
        lengths.filter(F.col(length_col).isNotNull())
        .groupBy(F.col(length_col).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("n_documents"))
    )
    # Stored, as it is read twice and the documents should be tokenised once.
    rows = stored(counts, "lengths").withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.col("n_tokens") * F.col("n_documents")
    blocks = rows.groupBy("block").agg(F.sum("n_documents").alias("documents"), F.sum(tokens).alias("tokens"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(name: str, window) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    blocks = blocks.select(
        "block",
        total("documents", later).alias("later_documents"),
        total("tokens", later).alias("later_tokens"),
        total("documents", everything).alias("all_documents"),
        total("tokens", everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    documents = F.col("later_documents") + F.sum("n_documents").over(longer)
    summed = (
        rows.join(blocks, "block")
        .withColumn("documents_at_least", documents)
        .withColumn("tokens_at_least", F.col("later_tokens") + F.sum(tokens).over(longer))
    )
    return summed.select(
        "n_tokens",
        "n_documents",
        "documents_at_least",
        "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("documents_at_least")).alias("tokens_kept"),
        (1 - (F.col("documents_at_least") - F.col("n_documents")) / F.col("all_documents")).alias("share_within"),
    )


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens of the whole corpus if every document is cut to ``limit``, for any limit, from the histogram alone."""
    kept = F.least("n_tokens", F.lit(limit)) * F.col("n_documents")
    return histogram.agg(F.coalesce(F.sum(kept), F.lit(0))).first()[0]
