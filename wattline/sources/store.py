"""The readings store: one table of stored readings for batches and streams alike.

Every append is a part of its own, partitioned by reading date, with a commit record
(see ``commits``). A batch therefore lands whole or not at all, and a stream that
repeats a micro-batch after a restart adds nothing. The store never deduplicates
readings. Ids grow with the order of appends as long as one writer appends at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import parse_reading_time, reading_time_text
from wattline.operators.cleaning import normalise_readings
from wattline.operators.selection import readings_between
from wattline.settings import MEASUREMENTS
from wattline.sources.commits import CommitLog, new_part
from wattline.sources.readers import STORED_SCHEMA

STORED_COLUMNS = STORED_SCHEMA.fieldNames()


class ReadingsStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/commits")

    def exists(self) -> bool:
        """Whether the store was created; a store that cannot be listed or read raises."""
        return bool(self.log.records())

    def _parts(self, names: list[str]) -> DataFrame:
        """Rows of some parts, with their ``reading_date`` (null for times that do not parse)."""
        if not names:
            return self.spark.createDataFrame([], STORED_SCHEMA).withColumn("reading_date", F.lit(None).cast("date"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA) + ", part string, reading_date date"
        return self.spark.read.schema(schema).parquet(f"{self.path}/data").where(F.col("part").isin(names)).drop("part")

    def read(self) -> DataFrame:
        """All stored readings."""
        return self._parts(self.log.live()).select(*STORED_COLUMNS)

    def between(self, start: str, end: str) -> DataFrame:
        """Readings from ``start`` through ``end`` in time order; only files of those dates are read."""
        dates = F.col("reading_date").between(F.lit(start).cast("timestamp_ntz").cast("date"), F.lit(end).cast("timestamp_ntz").cast("date"))
        return readings_between(self._parts(self.log.live()).where(dates).select(*STORED_COLUMNS), start, end)

    def count(self) -> int:
        return self.read().count()

    def _commit(self, rows: DataFrame, part: str) -> None:
        # Rebalanced by date, a part has few files per date, and a date with many rows is split.
        dated = rows.select(*STORED_COLUMNS).withColumn("reading_date", F.to_date(parse_reading_time("timestamp")))
        dated.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date").parquet(f"{self.path}/data/part={part}")
        written = self._parts([part]).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).first()
        self.log.add(part, n_rows=written.n, last_id=written.last)

    def create(self) -> tuple[int, int, int]:
        """Create the store if absent; existing rows are kept. Returns (before, removed, after)."""
        if not self.exists():
            self.log.add(None)
            return 0, 0, 0
        n = self.count()
        return n, 0, n

    def clear(self) -> tuple[int, int, int]:
        """Remove every row, keeping the columns. Returns (before, removed, after)."""
        n = self.count()
        self.log.add(None, replaces=self.log.live())
        return n, n, 0

    def load(self, rows: DataFrame, part: str | None = None) -> None:
        """Append rows already in the stored layout."""
        self._commit(rows, part or new_part("load"))

    def append(self, readings: DataFrame, part: str | None = None) -> DataFrame:
        """Normalise and append readings; returns the appended rows as stored.

        The store is created if absent. Any reading that fails normalisation fails the
        whole write, so nothing is appended. New ids are above every existing id;
        ``created_at`` is the insert time. Readings may bring an ``anomaly_status``.
        ``part`` names the append: if the store has one of that name, nothing is added.
        """
        records = self.log.records()
        part = part or new_part("batch")
        if any(r.part == part for r in records):
            return self._parts([part]).select(*STORED_COLUMNS)
        before = max((r.last_id for r in records if r.last_id is not None), default=0)
        types = dict(readings.dtypes)
        text_ts = readings.withColumn("timestamp", reading_time_text("timestamp")) if types.get("timestamp", "string") != "string" else readings
        status = F.col("anomaly_status") if "anomaly_status" in types else F.lit(None).cast("string")
        norm = normalise_readings(text_ts.select("device_id", "timestamp", *MEASUREMENTS, status.alias("anomaly_status")))
        checked = norm.withColumn(
            "voltage", F.when(F.col("rejected"), F.raise_error(F.lit("reading lacks a required measurement"))).otherwise(F.col("voltage"))
        )
        rows = checked.select(
            (F.lit(before + 1) + F.monotonically_increasing_id()).alias("id"), "timestamp", "device_id", *MEASUREMENTS, "anomaly_status",
            F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("created_at"),
        )
        self._commit(rows, part)
        return self._parts([part]).select(*STORED_COLUMNS)
