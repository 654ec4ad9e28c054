"""Jobs over the readings store (``stored_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.columns import month_start, parse_reading_time
from wattline.operators import profiling, reconciliation, selection
from wattline.operators.cleaning import clean_readings
from wattline.plans import sqlparts as sq
from wattline.session import output_dir
from wattline.sources import exports, readers
from wattline.sources.store import STORED_COLUMNS, ReadingsStore


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_stored(spark, readers.table_path(root, "stored_readings"))


def readings_between(spark: SparkSession, root: str, start: str = "2024-12-01 00:00:00", end: str = "2024-12-31 12:00:00") -> DataFrame:
    return selection.readings_between(_stored(spark, root), start, end)


def recent_readings(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return selection.recent_readings(_stored(spark, root), n)


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.store_summary(_stored(spark, root))


def anomaly_rate_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and month: stored readings, how many were scored, and the flagged share."""
    stored = _stored(spark, root)
    agg = stored.groupBy("device_id", month_start(parse_reading_time("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("anomaly_status").alias("scored"),
        F.count_if(F.col("anomaly_status") == F.lit("ANOMALY")).alias("anomalies"),
    )
    return agg.withColumn("anomaly_rate", F.when(F.col("scored") > 0, F.col("anomalies") / F.col("scored")))


_TS = sq.parse_ts()

READINGS_BETWEEN_SQL = (
    f"SELECT * FROM (SELECT *, {_TS} AS ts FROM stored_readings) "
    "WHERE ts BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2024-12-31 12:00:00' ORDER BY ts, id"
)

RECENT_READINGS_SQL = (
    "SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) AS rk "
    f"FROM (SELECT *, {_TS} AS ts FROM stored_readings) WHERE ts IS NOT NULL) WHERE rk <= 100 ORDER BY device_id, ts, id"
)

STORE_SUMMARY_SQL = (
    f"SELECT device_id, count(*) AS n_readings, min({_TS}) AS first_timestamp, max({_TS}) AS last_timestamp, "
    "coalesce(sum(energy), 0) AS total_energy_kwh, avg(active_power) AS avg_power_w, max(active_power) AS max_power_w, "
    "min(active_power) AS min_power_w, avg(voltage) AS avg_voltage, avg(power_factor) AS avg_power_factor, "
    "count(*) FILTER (WHERE anomaly_status = 'ANOMALY') AS anomaly_count FROM stored_readings GROUP BY device_id"
)

ANOMALY_RATE_BY_DEVICE_SQL = (
    "SELECT *, CASE WHEN scored > 0 THEN anomalies / scored END AS anomaly_rate FROM ("
    f"SELECT device_id, date_trunc('month', CAST({_TS} AS DATE))::TIMESTAMP AS month, count(*) AS n_readings, "
    "count(anomaly_status) AS scored, count(*) FILTER (WHERE anomaly_status = 'ANOMALY') AS anomalies "
    "FROM stored_readings GROUP BY ALL)"
)


def store_reset(spark: SparkSession, root: str, actions: tuple[str, ...] = ("create", "clear")) -> DataFrame:
    """Run store actions in order on a store holding the stored readings; one row per action."""
    st = ReadingsStore(spark, output_dir(spark, "store"))
    st.create()
    st.load(_stored(spark, root))
    rows = []
    for action in actions:
        if action not in ("create", "clear"):
            raise ValueError(f"unknown store action {action!r}")
        before, removed, after = st.create() if action == "create" else st.clear()
        rows.append((action, before, removed, after))
    return spark.createDataFrame(rows, "action string, rows_before long, rows_removed long, rows_after long")


def store_readings_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned readings to a new readings store; returns the appended rows."""
    processed = readers.read_processed(spark, readers.table_path(root, "processed_readings"))
    return ReadingsStore(spark, output_dir(spark, "store")).append(processed).select(*STORED_COLUMNS)


def write_readings(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned readings to a folder, replacing what it held, then read them back."""
    processed = readers.read_processed(spark, readers.table_path(root, "processed_readings"))
    target = output_dir(spark, "readings")
    processed.write.mode("overwrite").parquet(target)
    return readers.read_processed(spark, target)


def read_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_clean_readings(spark, readers.table_path(root, "processed_readings"))


def export_readings_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the cleaned readings as CSV files under ``out`` and read them back."""
    processed = readers.read_processed(spark, readers.table_path(root, "processed_readings"))
    out = out or output_dir(spark, "csv-export")
    exports.export_csv(processed, out)
    return exports.read_exported_csv(spark, out, readers.PROCESSED_SCHEMA)


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(readers.read_raw_readings(spark, readers.table_path(root, "meter_readings")))


def interval_energy_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Energy of the raw deliveries against the store of the same meters, per meter and day."""
    return reconciliation.reconcile_energy(_cleaned(spark, root), readers.read_stored(spark, readers.table_path(root, "fleet_store")))


def backfill(store: ReadingsStore, cleaned: DataFrame) -> DataFrame:
    """Append the cleaned readings that the store lacks; returns them as they were delivered.

    They are written down first: what is appended is then what was found missing, however often a task runs.
    """
    path = output_dir(store.spark, "missing-readings")
    reconciliation.missing_readings(cleaned, store.read()).write.parquet(path)
    missing = store.spark.read.schema(cleaned.schema).parquet(path)
    store.append(missing)
    return missing


def backfill_store(spark: SparkSession, root: str) -> DataFrame:
    """Repair a store that holds ``fleet_store`` from the raw deliveries of the same meters."""
    store = ReadingsStore(spark, output_dir(spark, "store"))
    store.load(readers.read_stored(spark, readers.table_path(root, "fleet_store")))
    return backfill(store, _cleaned(spark, root))


WRITE_READINGS_SQL = "SELECT * FROM processed_readings"
READ_CLEAN_READINGS_SQL = "SELECT * FROM processed_readings"
EXPORT_READINGS_CSV_SQL = "SELECT * FROM processed_readings"

INTERVAL_ENERGY_RECONCILIATION_SQL = f"""
WITH delivered AS (
    SELECT device_id, date_trunc('day', "timestamp")::TIMESTAMP AS day, count(*) AS n, coalesce(sum(energy), 0) AS kwh FROM ({sq.CLEANED}) GROUP BY ALL
), held AS (
    SELECT device_id, date_trunc('day', ts)::TIMESTAMP AS day, count(*) AS n, coalesce(sum(energy) FILTER (WHERE NOT isnan(energy)), 0) AS kwh
    FROM (SELECT device_id, energy, {_TS} AS ts FROM fleet_store) WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT coalesce(d.device_id, h.device_id) AS device_id, coalesce(d.day, h.day) AS day, coalesce(d.n, 0) AS delivered_rows, coalesce(h.n, 0) AS stored_rows,
    coalesce(d.kwh, 0) AS delivered_kwh, coalesce(h.kwh, 0) AS stored_kwh, d.n IS NULL OR h.n IS NULL OR abs(h.kwh - d.kwh) > 0.02e0 * d.kwh AS disagrees
FROM delivered d FULL JOIN held h ON d.device_id IS NOT DISTINCT FROM h.device_id AND d.day = h.day
"""

BACKFILL_STORE_SQL = f"""
SELECT * FROM ({sq.CLEANED}) c WHERE NOT EXISTS (SELECT 1 FROM (SELECT device_id, {_TS} AS ts FROM fleet_store) h WHERE h.device_id = c.device_id AND h.ts = c."timestamp")
"""
