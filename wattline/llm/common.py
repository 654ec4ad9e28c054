"""What the corpus operators share: reading tables, staged results, keeping documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import output_dir

#: A staged table of at most so many narrow rows may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``; a null text becomes an empty one."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and a step with
    Python code or a sort runs once however often its result is used.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast if a staged table is small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_key(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs``, written down with a number that is unique to each row, and the number's column.

    Ids can be missing or repeat, with the same text or another. What is decided about
    a row finds it again by this number. Only when written down does it stay with its row.
    """
    key = free_name(docs, "row_key")
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), name), key


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """Remainder of the CRC-32 of an id's text: a fixed split that any engine can repeat."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
