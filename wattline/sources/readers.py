"""Declared-schema readers for the four meter tables.

* raw deliveries (``meter_readings``): timestamp as text, possibly dirty;
* cleaned hourly readings (``processed_readings``);
* the readings store (``stored_readings``);
* broker messages (``sensor_messages``), in batch or as a stream.

Parquet and headed CSV are both accepted; the format follows the path suffix
unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.columns import nan_to_null, parse_reading_time
from wattline.settings import MEASUREMENTS

_MEAS_FIELDS = [T.StructField(c, T.DoubleType()) for c in MEASUREMENTS]

RAW_SCHEMA = T.StructType(
    [T.StructField("reading_id", T.LongType()), T.StructField("device_id", T.StringType()),
     T.StructField("timestamp", T.StringType())] + _MEAS_FIELDS
)
PROCESSED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("device_id", T.StringType()),
     T.StructField("timestamp", T.TimestampNTZType())] + _MEAS_FIELDS
)
STORED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("timestamp", T.StringType()),
     T.StructField("device_id", T.StringType())] + _MEAS_FIELDS
    + [T.StructField("anomaly_status", T.StringType()), T.StructField("created_at", T.StringType())]
)
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("message_id", T.LongType()), T.StructField("topic", T.StringType()),
     T.StructField("payload", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _fmt(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().endswith(".csv") else "parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None, strict: bool = False) -> DataFrame:
    fmt = _fmt(path, fmt)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST" if strict else "PERMISSIVE")
        if schema is PROCESSED_SCHEMA:
            reader = reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    return reader.format(fmt).load(path)


def read_raw_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw deliveries exactly as stored: timestamp text, NaN kept."""
    return _read(spark, path, RAW_SCHEMA, fmt)


def read_delivery(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A delivery with the columns and types of its own files, for checking them; CSV is all text."""
    if _fmt(path, fmt) == "csv":
        return spark.read.option("header", "true").csv(path)
    return spark.read.format(_fmt(path, fmt)).load(path)


def as_raw(delivery: DataFrame) -> DataFrame:
    """A delivery in the layout of ``read_raw_table``; absent columns and text that is no number become null."""
    return delivery.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in delivery.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_SCHEMA
    ])


def read_raw_readings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw deliveries with ``timestamp`` parsed (null when unparseable) and NaN as null.

    Every row is kept, repeats included; a missing path raises.
    """
    return parse_raw(read_raw_table(spark, path, fmt))


def parse_raw(raw: DataFrame) -> DataFrame:
    """Typed view of a raw delivery frame (see ``read_raw_readings``)."""
    return raw.select(
        "reading_id", "device_id", parse_reading_time("timestamp").alias("timestamp"),
        *[nan_to_null(c).alias(c) for c in MEASUREMENTS],
    )


def read_processed(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Cleaned hourly readings."""
    return _read(spark, path, PROCESSED_SCHEMA, fmt)


def read_clean_readings(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Cleaned readings read strictly: any row breaking the declared types fails the job.

    CSV is read in FAILFAST mode; a null in any column (including a timestamp
    that did not parse) raises at execution instead of yielding a partial table.
    """
    df = _read(spark, path, PROCESSED_SCHEMA, fmt, strict=True)
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"read_clean_readings: null or malformed value in column {c}")))
        .otherwise(F.col(c)).alias(c)
        for c in df.columns
    ]
    return df.select(*checked)


def read_stored(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The readings store as inserts left it (timestamps as text)."""
    return _read(spark, path, STORED_SCHEMA, fmt)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker messages in batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker messages as a stream from a folder of Parquet files, or from one file.

    The file source lists folders or globs; a single file is read through a
    glob that matches only itself.
    """
    import os

    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
