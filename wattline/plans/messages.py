"""Jobs over broker messages (``sensor_messages``), in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import calendar_day, parse_reading_time, whole_second
from wattline.operators import payloads
from wattline.operators.anomaly import IsolationForestDetector
from wattline.plans.anomaly import saved_detector
from wattline.session import checkpoint_root, output_dir
from wattline.settings import MEASUREMENTS
from wattline.sources import readers
from wattline.sources.store import ReadingsStore
from wattline.streaming import jobs
from wattline.streaming.silences import watch_silences


def _path(root: str) -> str:
    return readers.table_path(root, "sensor_messages")


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.parse_payloads(readers.read_messages(spark, _path(root)))


def daily_active_meters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Distinct meters with accepted messages per reading day (HyperLogLog++, about 1 % error)."""
    accepted = payloads.accepted_readings(readers.read_messages(spark, _path(root)))
    return accepted.groupBy(calendar_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("device_id", 0.01).alias("active_meters")
    )


def _stream(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return readers.stream_messages(spark, _path(root))


def ingest_sensor_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the messages into the readings store and the quarantine; returns the accepted messages as readings."""
    out = out or output_dir(spark, "ingest")
    jobs.ingest(_stream(spark, root), out)
    jobs.counters(_stream(spark, root), out)
    return jobs.read_batches(spark, f"{out}/accepted").select(*jobs.ACCEPTED_COLUMNS)


def shared_store(spark: SparkSession, root: str, out: str | None = None) -> ReadingsStore:
    """One readings store with earlier stored readings, a batch of cleaned readings and the streamed messages.

    With the same ``out`` a second run adds only messages that are new since the first.
    """
    out = out or output_dir(spark, "shared-store")
    store = ReadingsStore(spark, f"{out}/store")
    if not store.exists():
        store.load(readers.read_stored(spark, readers.table_path(root, "stored_readings")), "earlier")
    store.append(readers.read_processed(spark, readers.table_path(root, "processed_readings")), "cleaned")
    jobs.ingest(_stream(spark, root), out, store)
    return store


def shared_store_load(spark: SparkSession, root: str) -> DataFrame:
    """All readings of the shared store, with typed times in whole seconds."""
    stored = shared_store(spark, root).read()
    return stored.select("id", "device_id", whole_second(parse_reading_time("timestamp")).alias("ts"), *MEASUREMENTS, "anomaly_status")


def ingest_counters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "counters")
    jobs.counters(_stream(spark, root), out)
    return spark.read.parquet(f"{out}/counters")


def stream_daily_energy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "daily-energy")
    jobs.daily_energy(_stream(spark, root), out)
    return jobs.latest_per_key(spark.read.parquet(f"{out}/daily"), ["device_id", "day"])


def live_monitor(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "live")
    jobs.live_monitor(_stream(spark, root), out)
    return jobs.latest_per_key(spark.read.parquet(f"{out}/live"), ["device_id"])


def live_anomaly_monitor(spark: SparkSession, root: str, detector_path: str | None = None, out: str | None = None) -> DataFrame:
    """Per meter, how many of its newest streamed readings a saved detector finds abnormal.

    ``detector_path`` names the detector's folder; without one, the anomaly job runs first.
    """
    detector = IsolationForestDetector.load(spark, detector_path or saved_detector(spark, root))
    out = out or output_dir(spark, "live-anomalies")
    jobs.live_monitor(_stream(spark, root), out, detector=detector)
    return jobs.latest_per_key(spark.read.parquet(f"{out}/live"), ["device_id"])


def score_stream_anomalies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every accepted streamed reading with the detector that the anomaly job saved."""
    detector = IsolationForestDetector.load(spark, saved_detector(spark, root))
    out = out or output_dir(spark, "scored")
    jobs.score_stream(_stream(spark, root), detector, out)
    return spark.read.parquet(f"{out}/scored").select(
        "message_id", "received_at", "device_id", "timestamp", "anomaly_score", "is_anomaly", "anomaly_status"
    )


def silent_meter_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """When each meter fell silent for more than a day, and when it came back, if it did."""
    out = out or output_dir(spark, "silences")
    watch_silences(_stream(spark, root), out)
    return spark.read.parquet(f"{out}/silences")


def encode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return payloads.encode_payloads(readers.read_stored(spark, readers.table_path(root, "stored_readings")))
