"""Feature jobs over cleaned hourly readings (``processed_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import evaluation
from wattline.operators import features as ops
from wattline.sources import readers


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_processed(spark, readers.table_path(root, "processed_readings"))


def time_features(spark: SparkSession, root: str) -> DataFrame:
    df = ops.time_features(_processed(spark, root))
    return df.select("seq", "device_id", "timestamp", *ops.TIME_FEATURES)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.lag_features(_processed(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.rolling_features(_processed(spark, root))


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    return ops.feature_frame(_processed(spark, root))


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    return ops.training_frame(_processed(spark, root))


def prediction_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features for the hour after each meter's last reading; meters with too
    little history are written to ``out/skipped`` instead of failing the run."""
    from wattline.session import output_dir

    readings = _processed(spark, root)
    out = out or output_dir(spark, "prediction-features")
    ops.short_history_devices(readings).write.mode("overwrite").parquet(f"{out}/skipped")
    return ops.prediction_features(readings)


def chronological_split(spark: SparkSession, root: str, split_date: str = "2025-09-01", test_fraction: float = 0.2) -> DataFrame:
    frame = ops.training_frame(_processed(spark, root))
    return evaluation.chronological_split(frame, split_date, test_fraction).select("device_id", "timestamp", "split")


_TIME = (
    'hour("timestamp")::INTEGER AS hour, day("timestamp")::INTEGER AS day, month("timestamp")::INTEGER AS month, '
    '(isodow("timestamp") - 1)::INTEGER AS day_of_week, CASE WHEN isodow("timestamp") >= 6 THEN 1 ELSE 0 END AS is_weekend, '
    'sin(6.283185307179586e0 * hour("timestamp") / 24e0) AS hour_sin, cos(6.283185307179586e0 * hour("timestamp") / 24e0) AS hour_cos, '
    'sin(6.283185307179586e0 * month("timestamp") / 12e0) AS month_sin, cos(6.283185307179586e0 * month("timestamp") / 12e0) AS month_cos'
)
_W = 'PARTITION BY device_id ORDER BY "timestamp", seq'


def _roll(n: int) -> str:
    frame = f"({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    full = f"count(active_power) OVER {frame} = {n}"
    return (
        f"CASE WHEN {full} THEN avg(active_power) OVER {frame} END AS rolling_mean_{n}, "
        f"CASE WHEN {full} THEN stddev_samp(active_power) OVER {frame} END AS rolling_std_{n}"
    )


_LAGS = ", ".join(f"lag(active_power, {n}) OVER ({_W}) AS lag_{n}" for n in (1, 2, 3, 24))

TIME_FEATURES_SQL = f'SELECT seq, device_id, "timestamp", {_TIME} FROM processed_readings'
LAG_FEATURES_SQL = f'SELECT seq, device_id, "timestamp", {_LAGS} FROM processed_readings'
ROLLING_FEATURES_SQL = f'SELECT seq, device_id, "timestamp", {_roll(3)}, {_roll(24)} FROM processed_readings'
_ALL = f'SELECT seq, device_id, "timestamp", {_TIME}, {_LAGS}, {_roll(3)}, {_roll(24)}, active_power FROM processed_readings'
_NAMES = ", ".join(ops.feature_names())
FEATURE_FRAME_SQL = (
    f'SELECT seq, device_id, "timestamp", {_NAMES}, active_power FROM ({_ALL}) WHERE '
    + " AND ".join(f"{c} IS NOT NULL" for c in [*ops.feature_names(), "active_power"])
)
TRAINING_FRAME_SQL = f'SELECT device_id, "timestamp", {_NAMES}, active_power AS label FROM ({FEATURE_FRAME_SQL})'

CHRONOLOGICAL_SPLIT_SQL = (
    f"WITH t AS ({TRAINING_FRAME_SQL}), "
    "s AS (SELECT count(*) FILTER (WHERE \"timestamp\" < TIMESTAMP '2025-09-01') > 0 "
    "AND count(*) FILTER (WHERE \"timestamp\" >= TIMESTAMP '2025-09-01') > 0 AS by_date FROM t) "
    'SELECT device_id, "timestamp", CASE WHEN (SELECT by_date FROM s) THEN '
    "(CASE WHEN \"timestamp\" < TIMESTAMP '2025-09-01' THEN 'train' ELSE 'test' END) "
    'WHEN (row_number() OVER (PARTITION BY device_id ORDER BY "timestamp") - 1) '
    "< floor(count(*) OVER (PARTITION BY device_id) * 0.8e0) THEN 'train' ELSE 'test' END AS split FROM t"
)
