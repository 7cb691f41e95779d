"""The corpus pipeline runs over tables with nulls and repeated rows, and every stage keeps what it should."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from bidflow.llm.packing import pack, token_pieces, tokenizer_path
from bidflow.storage import fresh_dir
from support import data_dir


def test_stages(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").limit(300)
    columns, path, kept = docs.columns, fresh_dir(spark, "pipeline-test"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir("odd")).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
        if i < 4:
            assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, lines, near, strings, packed = kept
    assert lines == quality and strings == near
    assert packed <= strings < quality
    assert docs.selectExpr("max(offset + length)").first()[0] <= 4096


def test_packing_keeps_every_document_and_its_tokens(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, ""), (3, None), (3, " "), (None, "word " * 5000)], "doc_id long, text string")
    packed = corpus_pipeline.packing(spark, docs, "")
    pieces = token_pieces(docs, tokenizer_path())
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(map(str, packed.select(pieces.columns).collect())) == sorted(map(str, pieces.collect()))


def test_packing_moves_only_leftovers(spark):
    """Made-up documents of many lengths: nearly all token ids are placed where they were made, in no more sequences than by lengths alone."""
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('word ', cast(pmod(id * 7919, 2999) as int)) as text").repartition(2)
    packed = corpus_pipeline.packing(spark, docs, "")
    packed.write.parquet(path := fresh_dir(spark, "packed-test"))
    packed = spark.read.parquet(path)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"), F.max(F.col("offset") + F.col("length")).alias("end"), F.countDistinct("offset").alias("starts"), F.count("*").alias("pieces"))
    assert sequences.filter("fill != end or starts != pieces or end > 4096").count() == 0
    assert packed.count() == 3000
    assert sequences.count() <= pack(token_pieces(docs, tokenizer_path()).select("doc_id", "length")).select("sequence_id").distinct().count() * 1.005
    moved = packed.filter("sequence_id >= shiftleft(1L, 57)").agg(F.sum("length")).first()[0] or 0
    assert moved < 0.1 * packed.agg(F.sum("length")).first()[0]
