"""Prepares a training corpus from a table of documents, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the
last return the columns of ``documents``.  ``run`` writes each stage's result to
the session's shared folder and reads it for the next one; what a stage wrote on
the way is deleted when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.llm.lines import drop_repeated_lines
from bidflow.llm.near_duplicates import drop_near_duplicates
from bidflow.llm.packing import packed_tokens, tokenizer_path
from bidflow.llm.pieces import model_path
from bidflow.llm.quality import drop_low_quality
from bidflow.llm.substrings import drop_repeated_strings
from bidflow.storage import fresh_dir, scratch_discarded, shuffles_discarded


def _measured(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or unusual for their language in a public vocabulary."""
    return drop_low_quality(docs, model_path())


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of similar lines; all documents stay."""
    return _measured(drop_repeated_lines(docs).drop("n_lines_removed"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes or more that occur earlier in the corpus; all documents stay."""
    return _measured(drop_repeated_strings(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and place its pieces, with their token ids, in sequences of 4096 tokens; an empty text is its end mark."""
    return packed_tokens(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    with shuffles_discarded(spark):
        for i, (_, stage) in enumerate(STAGES):
            with scratch_discarded(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
            docs = spark.read.parquet(f"{path}/{i}")
    return docs
