"""Corpus queries over a data folder: each applies one operator to a whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.llm import archive, fingerprints, lengths, lines, near_duplicates, packing, passages, pieces, quality, shards, substrings, whitening
from bidflow.storage import fresh_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts, token measures and whether it is kept."""
    verdicts = quality.quality_verdicts(table(spark, sf_dir, "documents"), pieces.model_path())
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, "text_group", "n_tokens", *quality.MEASURES)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    path = fresh_dir(spark, "archive")
    archive.write_archive(table(spark, sf_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies among sequences of 4096 tokens."""
    found = packing.token_pieces(table(spark, sf_dir, "documents"), packing.tokenizer_path())
    packed = packing.pack(found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids, of the text decoded from them, and of the source bytes where its pieces end."""
    encoded = pieces.encode_with_offsets(table(spark, sf_dir, "documents"), pieces.model_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256).alias("ends_sha256"),
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact histogram of document lengths in tokens, with totals for every context limit."""
    return lengths.length_histogram(lengths.token_counts(table(spark, sf_dir, "documents"), lengths.ranks_path()))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicates.near_duplicate_groups(table(spark, sf_dir, "documents"))


def line_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one."""
    return lines.drop_repeated_lines(table(spark, sf_dir, "documents")).select("doc_id", "n_lines_removed", "text")


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last third comes from the next document."""
    documents = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = fingerprints.with_fingerprint(documents, "text", "fingerprint")
    order = fingerprints.next_ids(documents, "doc_id")
    cuts = documents.select("doc_id", F.floor(F.char_length("text") / 3).cast("int").alias("cut")).join(order, "doc_id")
    # The same columns on the same key as below, so that one exchange serves both joins.
    following = signed.alias("after").join(cuts.alias("order"), F.col("after.doc_id") == F.col("order.next_id"))
    following = following.select(
        "order.doc_id", "cut", F.substring("text", F.lit(1), F.col("cut")).alias("head"), F.col("fingerprint").alias("next_fingerprint")
    )
    n_chars = F.char_length("text")
    edited = signed.join(following, "doc_id").withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n_chars - F.col("cut")), F.col("head"))
    )
    return fingerprints.with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def passage_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the others."""
    found = passages.drop_repeated_passages(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def substring_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, in how many runs, and a digest of the others."""
    found = substrings.repeated_strings(table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's first whitened components, with what they explain and how well they are whitened."""
    found = whitening.whiten(table(spark, sf_dir, "embeddings"))
    from_mean = F.zip_with("integers", F.lit(found.sums or [0]), lambda x, total: x * found.n - total)
    rows = found.rows.select(
        "vec_id",
        F.lit(found.n).cast("long").alias("n"),
        F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: total + d * d).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened"),
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(F.lit(found.explained or [0.0]), F.col("at")).alias("explained"),
        F.lit(found.identity_error).cast("double").alias("identity_error"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of every document after a reproducible shuffle; numbers of rows differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    sizes = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shards.shuffled(sizes, ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
