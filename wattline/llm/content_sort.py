"""Exact duplicates by sorting documents on their content.

Sampled splitters deal the texts out by range, each task sorts its range on disk
as needed, equal texts end up next to each other, and neighbours are compared in
full. The document id is the last part of the sort key, so thousands of copies of
one text can spread over several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import free_name, small_side, stage, text_rows

#: Characters of a text that serve as splitter; longer common openings are told apart by a hash.
SPLITTER_CHARS = 48


def _label_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the one before and hash every run of equal texts once."""
    before, digest, last_id, copy_no = None, "", None, 0
    for batch in batches:
        ids, digests, copies = batch.column("doc_id").to_pylist(), [], []
        for doc_id, text in zip(ids, batch.column("text"), strict=True):
            text = text.as_py()
            if text != before:
                before, digest, copy_no = text, hashlib.sha256(text).hexdigest(), 0
            else:
                copy_no = copy_no + 1 if doc_id == last_id else 0
            last_id = doc_id
            digests.append(digest)
            copies.append(copy_no)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(copies, pa.int64())], ["doc_id", "text_sha256", "copy_no"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group identical texts; one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the largest id of each group stays. A null text counts as empty.
    Of rows that repeat an id and its text one is kept; a null id sorts below all others.
    """
    rows = text_rows(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary").alias("text"))
    ordered = (
        rows.withColumn("opening", F.substring("text", 1, SPLITTER_CHARS))
        .withColumn("tag", F.xxhash64("text"))
        .repartitionByRange("opening", "tag", F.desc("doc_id"))
        .sortWithinPartitions("opening", "tag", "text", F.desc("doc_id"))
        .select("doc_id", "text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = stage(ordered.mapInArrow(_label_runs, f"doc_id {id_type}, text_sha256 string, copy_no bigint"), "content-runs")
    # A run may go on in the next task; its parts share the digest. Only real groups are
    # joined, from a table of their own, so that a large group's rows can be split over tasks.
    groups = runs.groupBy("text_sha256").agg(F.max("doc_id").alias("max_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = small_side(stage(groups.withColumnRenamed("text_sha256", "of_sha256"), "content-groups"))
    joined = runs.join(groups, F.col("text_sha256") == F.col("of_sha256"), "left")
    found = joined.select("doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("max_id")).alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"), "copy_no", "text_sha256")
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy_no") == 0)).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of identical texts.

    Rows are told apart by id and text: another text under the id of a copy stays,
    and of rows that repeat both one stays.
    """
    id_name, digest_name, again = free_name(docs, "copy_id"), free_name(docs, "copy_digest"), free_name(docs, "copy_again")
    # Of a kept document that was delivered several times, the further rows carry its own id.
    copies = exact_duplicates(docs).where(~F.col("kept")).select(
        F.col("doc_id").alias(id_name), F.unhex("text_sha256").alias(digest_name), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias(again)
    )
    copies = stage(copies.distinct(), "exact-copies")
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")).cast("binary"), 256))
    same = docs["doc_id"].eqNullSafe(copies[id_name]) & (digest == copies[digest_name])
    single = docs.join(small_side(copies), same, "left_anti")
    repeated = copies.where(again)
    if repeated.isEmpty():
        return single
    return single.union(docs.join(small_side(repeated), same).dropDuplicates([id_name, digest_name]).select(*docs.columns))
