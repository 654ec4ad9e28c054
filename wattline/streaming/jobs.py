"""Streaming jobs over broker messages: ingest, counters, daily energy, live monitor, scoring.

Every job reads a stream with a ``payload`` and ``received_at`` column (any
source; tests use the Parquet file source), applies the payload rules, and
writes through ``foreachBatch`` into one folder per micro-batch id, overwritten
on replay, so a batch re-run after a failure or restart never duplicates rows.
Readings also go to the readings store, where the commit record of a micro-batch does
the same. Stateful jobs keep their state in the checkpoint. No watermark is set on
reading time, so late messages are never dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wattline.functions.columns import calendar_day
from wattline.operators.payloads import parse_payloads
from wattline.settings import DEFAULTS, Settings
from wattline.sources.store import ReadingsStore

ACCEPTED_COLUMNS = ["message_id", "received_at", "device_id", "timestamp", "voltage", "current", "power_factor",
                    "frequency", "active_power", "energy", "mode"]


def _batch_writer(path: str, select: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = select(batch) if select else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows a per-batch sink holds (empty frame of ``schema`` when nothing was written)."""
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and not os.path.isdir(local) and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def run(query_writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, and wait for it to finish."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def store_part(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch in the readings store: the id that the stream's checkpoint keeps for its life, and the batch's number."""
    stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream-{stream_id}-{batch_id}"


def ingest(stream: DataFrame, out: str, store: ReadingsStore | None = None, settings: Settings = DEFAULTS) -> None:
    """Accepted readings to the readings store (``out/store`` unless given).

    The accepted messages as judged, with their ids and times of receipt, go to
    ``out/accepted``, rejected ones with their reason to ``out/quarantine``.
    """
    judged = parse_payloads(stream.withColumn("_payload", F.col("payload")), settings=settings)
    store = store or ReadingsStore(stream.sparkSession, f"{out}/store")
    checkpoint = f"{out}/_checkpoints/ingest"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = batch.where("accepted").select(*ACCEPTED_COLUMNS)
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
        batch.where("NOT accepted").select("message_id", "received_at", F.col("_payload").alias("payload"), "reject_reason") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        store.append(accepted, store_part(store.spark, checkpoint, batch_id))
        batch.unpersist()

    run(judged.writeStream.foreachBatch(write), checkpoint)


def counters(stream: DataFrame, out: str, settings: Settings = DEFAULTS) -> None:
    """Running counters (accepted, rejected, last error, last accepted receipt) kept in streaming state."""
    judged = parse_payloads(stream, settings=settings)
    rejected = ~F.col("accepted")
    agg = judged.agg(
        F.count_if("accepted").alias("messages_received"),
        F.count_if(rejected).alias("messages_rejected"),
        F.max_by("reject_reason", F.when(rejected, F.struct("received_at", "message_id"))).alias("last_error"),
        F.max(F.when(F.col("accepted"), F.col("received_at"))).alias("last_accepted_at"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counters")

    run(agg.writeStream.outputMode("complete").foreachBatch(write), f"{out}/_checkpoints/counters")


def daily_energy(stream: DataFrame, out: str, settings: Settings = DEFAULTS) -> None:
    """Per meter and reading day: energy and distinct accepted messages; redeliveries count once.

    Deduplication keeps every message id seen in state (no watermark, so
    arbitrarily late redeliveries are still recognised).
    """
    accepted = parse_payloads(stream, settings=settings).where("accepted")
    unique = accepted.dropDuplicates(["message_id"])
    agg = unique.groupBy("device_id", calendar_day("timestamp").alias("day")).agg(
        F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_kwh"), F.count(F.lit(1)).alias("readings")
    )
    run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/daily")), f"{out}/_checkpoints/daily")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key across per-batch update folders (highest batch id wins)."""
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return best.select(*keys, "r.*")


LIVE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("n_readings", T.LongType()),
    T.StructField("energy_kwh", T.DoubleType()), T.StructField("estimated_cost", T.DoubleType()),
    T.StructField("anomaly_count", T.LongType()), T.StructField("latest_status", T.StringType()),
    T.StructField("last_received_at", T.TimestampNTZType()),
])
_LIVE_STATE = T.StructType([
    T.StructField("received", T.ArrayType(T.LongType())), T.StructField("message", T.ArrayType(T.LongType())),
    T.StructField("energy", T.ArrayType(T.DoubleType())), T.StructField("flag", T.ArrayType(T.IntegerType())),
])


def _live_update(buffer_size: int, tariff: float, scored: bool):
    def update(key, batches, state):
        if state.exists:
            r, m, e, f = state.get
            buf = pd.DataFrame({"r": list(r), "m": list(m), "e": list(e), "f": list(f)})
        else:
            buf = pd.DataFrame({"r": pd.Series(dtype="int64"), "m": pd.Series(dtype="int64"),
                                "e": pd.Series(dtype="float64"), "f": pd.Series(dtype="int64")})
        for pdf in batches:
            chunk = pd.DataFrame({
                "r": pdf["received_at"].astype("datetime64[us]").astype("int64"), "m": pdf["message_id"].astype("int64"),
                "e": pdf["energy"].astype("float64"),
                "f": pdf["is_anomaly"].fillna(False).astype("int64") if scored else 0,
            })
            merged = chunk if buf.empty else pd.concat([buf, chunk], ignore_index=True)
            buf = merged.sort_values(["r", "m"]).tail(buffer_size)
        state.update((buf["r"].tolist(), buf["m"].tolist(), buf["e"].tolist(), buf["f"].astype("int32").tolist()))
        energy = float(buf["e"].fillna(0.0).sum())
        status = ("ANOMALY" if buf["f"].iloc[-1] else "NORMAL") if scored else "NOT SCORED"
        yield pd.DataFrame({
            "device_id": [key[0]], "n_readings": [len(buf)], "energy_kwh": [energy], "estimated_cost": [energy * tariff],
            "anomaly_count": [int(buf["f"].sum())], "latest_status": [status],
            "last_received_at": [pd.Timestamp(int(buf["r"].iloc[-1]), unit="us")],
        })
    return update


def newest_per_meter(rows: DataFrame, n: int) -> DataFrame:
    """Rows that can be among a meter's newest ``n``: each task keeps its own newest ones, so that a busy meter ships few."""

    def trim(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["received_at", "message_id"]).groupby("device_id", sort=False).tail(n)

    def newest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, waiting = None, []
        for pdf in batches:
            waiting.append(pdf)
            # Trimmed only when that can pay, which keeps the work in step with the rows read.
            if kept is None or sum(map(len, waiting)) >= len(kept):
                kept, waiting = trim(pd.concat([*([] if kept is None else [kept]), *waiting])), []
        if kept is not None:
            yield trim(pd.concat([kept, *waiting]))

    return rows.mapInPandas(newest, rows.schema)


def live_monitor(stream: DataFrame, out: str, buffer_size: int = 200, settings: Settings = DEFAULTS,
                 detector=None) -> None:
    """Per meter statistics over its last ``buffer_size`` accepted readings by arrival.

    State per meter holds at most ``buffer_size`` rows; each micro-batch's rows
    are merged in arrival order (received_at, message_id) whatever order they
    came in. Without a detector nothing is scored and the status is 'NOT SCORED'.
    """
    accepted = parse_payloads(stream, settings=settings).where("accepted")
    features = [] if detector is None else [c for c in detector.features if c != "energy"]
    accepted = newest_per_meter(accepted.select("device_id", "received_at", "message_id", "energy", *features), buffer_size)
    if detector is not None:
        accepted = detector.label(accepted)
    cols = ["device_id", "received_at", "message_id", "energy"] + (["is_anomaly"] if detector is not None else [])
    stats = accepted.select(*cols).groupBy("device_id").applyInPandasWithState(
        _live_update(buffer_size, settings.tariff_per_kwh, detector is not None), LIVE_SCHEMA, _LIVE_STATE,
        "update", GroupStateTimeout.NoTimeout,
    )
    run(stats.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/live")), f"{out}/_checkpoints/live")


def live_monitor_batch(messages: DataFrame, buffer_size: int = 200, settings: Settings = DEFAULTS) -> DataFrame:
    """The same statistics computed in batch from the whole message table."""
    from pyspark.sql import Window

    accepted = parse_payloads(messages, settings=settings).where("accepted")
    w = Window.partitionBy("device_id").orderBy(F.col("received_at").desc(), F.col("message_id").desc())
    last = accepted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= buffer_size)
    agg = last.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_kwh"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        "device_id", "n_readings", "energy_kwh", (F.col("energy_kwh") * F.lit(settings.tariff_per_kwh)).alias("estimated_cost"),
        F.lit(0).cast("bigint").alias("anomaly_count"), F.lit("NOT SCORED").alias("latest_status"), "last_received_at",
    )


def score_stream(stream: DataFrame, detector, out: str, store: ReadingsStore | None = None, settings: Settings = DEFAULTS) -> None:
    """Score each accepted reading alone with a fitted detector and store it with its status.

    The readings store (``out/store`` unless given) gets the readings with their
    ``anomaly_status``; scores with message ids go to ``out/scored``.
    """
    if detector is None:
        raise ValueError("a fitted anomaly detector is required")
    accepted = parse_payloads(stream, settings=settings).where("accepted").drop("accepted", "reject_reason")
    labelled = detector.label(accepted)
    store = store or ReadingsStore(stream.sparkSession, f"{out}/store")
    checkpoint = f"{out}/_checkpoints/scored"

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/scored/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        store.append(store.spark.read.schema(batch.schema).parquet(path), store_part(store.spark, checkpoint, batch_id))

    run(labelled.writeStream.foreachBatch(write), checkpoint)
