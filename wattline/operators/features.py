"""Leakage-free forecasting features per meter.

Calendar features are row-wise. Lags and trailing statistics count rows, not
hours (after a missing hour ``lag_24`` is not the same hour yesterday), and never
see the current or a later reading. They run as exact chunked windows (see
``wattline.functions.series``), so no meter's whole series lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.series import POS, lookback_windows, with_positions
from wattline.settings import DEFAULTS, FEATURES, Settings

TIME_FEATURES = FEATURES[:9]
_TWO_PI = 2.0 * math.pi


def time_feature_columns(ts: Column) -> dict[str, Column]:
    """Hour, day of month, month, weekday (Monday 0), weekend flag and cyclic encodings."""
    hour = F.hour(ts)
    month = F.month(ts)
    dow = F.weekday(ts)
    return {
        "hour": hour.cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "month": month.cast("int"),
        "day_of_week": dow.cast("int"),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "hour_sin": F.sin(F.lit(_TWO_PI) * hour / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(_TWO_PI) * hour / F.lit(24.0)),
        "month_sin": F.sin(F.lit(_TWO_PI) * month / F.lit(12.0)),
        "month_cos": F.cos(F.lit(_TWO_PI) * month / F.lit(12.0)),
    }


def time_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumns(time_feature_columns(F.col(ts)))


def lookback_columns(w: Window, target: str, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Lags and trailing mean / sample std of the previous n rows over an ordered window.

    A trailing statistic is null unless all n previous rows exist.
    """
    cols: dict[str, Column] = {}
    for n in settings.lags:
        cols[f"lag_{n}"] = F.lag(F.col(target), n).over(w)
    for n in settings.rolling_windows:
        frame = w.rowsBetween(-n, -1)
        full = F.count(F.col(target)).over(frame) == F.lit(n)
        cols[f"rolling_mean_{n}"] = F.when(full, F.avg(F.col(target)).over(frame))
        cols[f"rolling_std_{n}"] = F.when(full, F.stddev_samp(F.col(target)).over(frame))
    return cols


def _lookback(settings: Settings) -> int:
    return max(max(settings.lags), max(settings.rolling_windows))


def with_lookback_features(
    df: DataFrame, target: str = "active_power", by: Sequence[str] = ("device_id",),
    tiebreak: Sequence[str] = ("seq",), settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add lag and trailing-window features, ordered by (timestamp, *tiebreak) per meter."""
    positioned = with_positions(df, by, "timestamp", tiebreak)
    out = lookback_windows(
        positioned, by, _lookback(settings), lambda w: lookback_columns(w, target, settings), settings.chunk_rows
    )
    return out.drop(POS)


def lag_features(df: DataFrame, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    out = with_lookback_features(df, target, settings=settings)
    return out.select("seq", "device_id", "timestamp", *[f"lag_{n}" for n in settings.lags])


def rolling_features(df: DataFrame, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    out = with_lookback_features(df, target, settings=settings)
    names = [f"rolling_{s}_{n}" for n in settings.rolling_windows for s in ("mean", "std")]
    return out.select("seq", "device_id", "timestamp", *names)


def feature_names(settings: Settings = DEFAULTS) -> list[str]:
    lags = [f"lag_{n}" for n in settings.lags]
    rolls = [f"rolling_{s}_{n}" for n in settings.rolling_windows for s in ("mean", "std")]
    return [*TIME_FEATURES, *lags, *rolls]


def feature_frame(df: DataFrame, target: str = "active_power", dropna: bool = True, settings: Settings = DEFAULTS) -> DataFrame:
    """All forecasting features with the target; warm-up rows dropped when ``dropna``.

    Only the features and the target decide which rows drop, so unrelated
    columns with nulls never remove training rows.
    """
    names = feature_names(settings)
    out = time_features(with_lookback_features(df, target, settings=settings))
    out = out.select("seq", "device_id", "timestamp", *names, target)
    return out.dropna(subset=[*names, target]) if dropna else out


def training_frame(df: DataFrame, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    """Model input: device, time, the features in training order and ``label``.

    Measured quantities that leak the target (V, I, PF, frequency, energy) and
    row ids are never features.
    """
    names = feature_names(settings)
    frame = feature_frame(df, target, True, settings)
    return frame.select("device_id", "timestamp", *names, F.col(target).alias("label"))


def last_rows(df: DataFrame, n: int, by: Sequence[str] = ("device_id",), order: Sequence[str] = ("timestamp", "seq")) -> DataFrame:
    """The last ``n`` rows per meter; Spark keeps at most n per meter in each map task."""
    w = Window.partitionBy(*by).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def history_counts(df: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ("device_id",)) -> DataFrame:
    """Rows per meter and whether there is enough history to forecast (``short``)."""
    need = _lookback(settings)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("short", F.col("n_rows") < F.lit(need))


def short_history_devices(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Meters skipped by forecasting because they hold fewer rows than the look-back."""
    return history_counts(df, settings).where("short").select("device_id", "n_rows")


def prediction_features(df: DataFrame, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    """Features for the interval after each meter's last reading.

    The last ``look-back`` rows of each meter get one future row appended, and the
    same window code as ``feature_frame`` computes its features, so the result
    equals the feature row a reading at that time would get. Meters with too
    little history give no row (see ``short_history_devices``).
    """
    need = _lookback(settings)
    tail = last_rows(df.select("device_id", "timestamp", "seq", target), need)
    stats = tail.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("timestamp").alias("_last"), F.max("seq").alias("_maxseq")
    ).where(F.col("_n") >= F.lit(need))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(settings.interval_minutes))
    future = stats.select(
        "device_id", (F.col("_last") + step).alias("timestamp"), (F.col("_maxseq") + F.lit(1)).alias("seq"),
        F.lit(None).cast("double").alias(target),
    )
    rows = tail.join(stats.select("device_id"), "device_id").unionByName(future.withColumn("_future", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy("device_id").orderBy("timestamp", "seq")
    feats = rows.select("*", *[c.alias(k) for k, c in lookback_columns(w, target, settings).items()])
    out = time_features(feats.where(F.col("_future")))
    return out.select("device_id", F.col("timestamp").alias("target_time"), *feature_names(settings))
