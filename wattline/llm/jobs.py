"""The corpus operators with production parameters, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bag_minhash, class_ngrams, content_sort, mixing, personal_data, piece_counts, repeated_strings, secret_scan, sharding, toxicity, winnowing
from wattline.llm.common import id_remainder, read_table

TOXIC_FROM = 0.7
VOCABULARY_FILE = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a third of the ids, picked by hash, never serves for learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group identical documents and keep the one with the largest id."""
    return content_sort.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 0.8 of their five-word shingles."""
    return bag_minhash.near_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources to target weights, documents labelled as good being drawn earlier."""
    return mixing.mix_by_labels(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select("doc_id", "size", "source_size", "target", "taken")


def piece_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Count the vocabulary pieces of every document; TOKENIZER_DIR names the vocabulary's folder."""
    pieces = piece_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return piece_counts.count_pieces(docs, pieces).select("doc_id", "n_pieces")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a class-based language model learned from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 5) == 1, F.lit(False))
    model = class_ngrams.fit_class_model(docs.where(~held_out))
    scored = class_ngrams.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find credentials in every document; the counts and the digest cover assignments, access keys and hexadecimal strings."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document; the counts and the digest cover what is written out, the spans also what is disguised."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(secret_scan.span_list(plain).cast("binary"), 256).alias("base_sha256"), secret_scan.span_list(F.col("personal_data")).alias("spans"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find every document that shares ten words in a row with a benchmark item."""
    found = winnowing.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find the bytes of every document that strings from earlier documents cover."""
    found = repeated_strings.repeated_strings(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), "kept_sha256")


def byte_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes; law and grown_shard belong to results of other sharding rules too."""
    docs = read_table(spark, root, "documents")
    # The checksum is taken first, so that only narrow rows have to move.
    narrow = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(narrow, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
