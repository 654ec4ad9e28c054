"""Scoring, backtests and multi-step forecasts with a fitted load model.

A model is anything with ``features`` (names in training order) and
``transform(df, output)``. ``LinearForecaster`` evaluates as a plain Spark
expression, which also lets the recursive forecast run inside Catalyst: each
meter's last readings become an array, and ``aggregate`` over the forecast steps
feeds every prediction back as history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.series import lookback_windows, with_positions
from wattline.operators import features as feat
from wattline.settings import DEFAULTS, FEATURES, Settings


_STEPS_TYPE = "array<struct<step:int,timestamp:timestamp_ntz,p:double>>"


class ModelNotAvailableError(RuntimeError):
    """A forecasting model could not be found or loaded."""


def _require(df: DataFrame, names: Sequence[str]) -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {missing}")


class LinearForecaster:
    """intercept + sum(coefficient * feature), evaluated as a Spark expression."""

    def __init__(self, intercept: float, coefficients: Mapping[str, float], features: Sequence[str] = FEATURES):
        unknown = [k for k in coefficients if k not in features]
        if unknown:
            raise ValueError(f"coefficients for unknown features: {unknown}")
        self.intercept = float(intercept)
        self.coefficients = {k: float(v) for k, v in coefficients.items()}
        self.features = list(features)

    def expression(self, cols: Mapping[str, Column]) -> Column:
        out = F.lit(self.intercept)
        for name in self.features:
            c = self.coefficients.get(name, 0.0)
            if c != 0.0:
                out = out + F.lit(c) * cols[name].cast("double")
        return out

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        _require(df, self.features)
        return df.withColumn(output, self.expression({n: F.col(n) for n in self.features}))

    @classmethod
    def from_mllib(cls, model, features: Sequence[str] = FEATURES) -> "LinearForecaster":
        """Wrap a fitted MLlib ``LinearRegressionModel`` trained on ``features``."""
        coef = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(features, coef)), features)


def predict_power(frame: DataFrame, model, output: str = "predicted_power") -> DataFrame:
    """Score feature rows with ``model``; a missing feature column raises naming it."""
    _require(frame, model.features)
    return model.transform(frame, output)


def backtest(readings: DataFrame, model, n_samples: int = 168, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    """One-step-ahead predictions over each meter's last ``n_samples`` readings.

    Features are built within that window only, so its first look-back rows get
    no prediction. error = predicted - actual.
    """
    recent = feat.last_rows(readings, n_samples)
    from pyspark.sql import Window

    w = Window.partitionBy("device_id").orderBy("timestamp", "seq")
    names = feat.feature_names(settings)
    rows = feat.time_features(recent.select("*", *[c.alias(k) for k, c in feat.lookback_columns(w, target, settings).items()]))
    rows = rows.dropna(subset=[*names, target])
    scored = model.transform(rows, "predicted")
    error = F.col("predicted") - F.col(target)
    return scored.select(
        "device_id", "timestamp", F.col(target).alias("actual"), "predicted", error.alias("error"), F.abs(error).alias("abs_error")
    )


def backtest_summary(bt: DataFrame) -> DataFrame:
    """Per meter: scored rows, MAE, largest absolute error and bias (mean signed error)."""
    return bt.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("abs_error").alias("mae"),
        F.max("abs_error").alias("max_abs_error"), F.avg("error").alias("bias"),
    )


def next_interval(readings: DataFrame, model, settings: Settings = DEFAULTS) -> DataFrame:
    """Predicted power and energy for the interval after each meter's last reading."""
    pf = feat.prediction_features(readings, settings=settings)
    scored = model.transform(pf, "predicted_power_w")
    return scored.select(
        "device_id", F.col("target_time").alias("timestamp"), "predicted_power_w",
        (F.col("predicted_power_w") * F.lit(settings.interval_hours) / F.lit(1000.0)).alias("predicted_energy_kwh"),
    )


def _welford_std(values: Column) -> Column:
    """Sample std of an array, accumulated in order exactly as Spark's ``stddev_samp``."""
    init = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("avg"), F.lit(0.0).alias("m2"))

    def step(acc, x):
        n = acc["n"] + F.lit(1.0)
        delta = x - acc["avg"]
        delta_n = delta / n
        return F.struct(n.alias("n"), (acc["avg"] + delta_n).alias("avg"), (acc["m2"] + delta * (delta - delta_n)).alias("m2"))

    return F.aggregate(values, init, step, lambda acc: F.sqrt(acc["m2"] / (acc["n"] - F.lit(1.0))))


def _mean(values: Column, n: int) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(n))


def history_features(history: Column, ts: Column, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """The forecasting features of the reading after ``history`` (oldest first), at time ``ts``."""
    size = max(max(settings.lags), max(settings.rolling_windows))
    cols = dict(feat.time_feature_columns(ts))
    for n in settings.lags:
        cols[f"lag_{n}"] = F.element_at(history, size - n + 1)
    for n in settings.rolling_windows:
        window = F.slice(history, size - n + 1, n)
        cols[f"rolling_mean_{n}"] = _mean(window, n)
        cols[f"rolling_std_{n}"] = _welford_std(window)
    return cols


def history_arrays(readings: DataFrame, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    """Per meter with enough history: its last timestamp and last look-back values, oldest first."""
    size = max(max(settings.lags), max(settings.rolling_windows))
    tail = feat.last_rows(readings.select("device_id", "timestamp", "seq", target), size)
    grouped = tail.groupBy("device_id").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "seq", target))).alias("_rows"), F.max("timestamp").alias("last_timestamp")
    ).where(F.size("_rows") >= F.lit(size))
    return grouped.select("device_id", "last_timestamp", F.transform("_rows", lambda r: r[target]).alias("history"))


def _forecast_rows(steps: DataFrame, settings: Settings) -> DataFrame:
    """One row per step from an array column ``r`` exploded before."""
    return steps.select(
        "device_id", F.col("r.step").cast("int").alias("step"), F.col("r.timestamp").alias("timestamp"),
        F.col("r.p").alias("predicted_power_w"),
        (F.col("r.p") * F.lit(settings.interval_hours) / F.lit(1000.0)).alias("predicted_energy_kwh"),
    )


def _step_time(step: Column, settings: Settings) -> Column:
    return F.col("last_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), step * F.lit(settings.interval_minutes))


def _linear_steps(model: LinearForecaster, horizon: int, settings: Settings) -> Column:
    def step(acc, s):
        ts = _step_time(s, settings)
        pred = model.expression(history_features(acc["h"], ts, settings))
        out = F.struct(s.alias("step"), ts.alias("timestamp"), pred.alias("p"))
        return F.struct(
            F.concat(F.slice(acc["h"], 2, F.size(acc["h"]) - 1), F.array(pred)).alias("h"),
            F.concat(acc["out"], F.array(out)).alias("out"),
        )

    init = F.struct(F.col("history").alias("h"), F.expr(f"cast(array() as {_STEPS_TYPE})").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]


def _window_statistics(history: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation of the last n columns, added up in the order in which Spark adds."""
    total, mean, m2 = (np.zeros(len(history)) for _ in range(3))
    for k, x in enumerate(history[:, -n:].T, 1):
        total += x
        delta = x - mean
        mean += delta / k
        m2 += delta * (delta - delta / k)
    return total / n, np.sqrt(m2 / (n - 1))


def _array_steps(spark: SparkSession, model, horizon: int, settings: Settings) -> Column:
    """Steps of a model that predicts from a matrix: the whole recursion of a batch of histories in one call."""
    shared = spark.sparkContext.broadcast(model)
    clock = list(feat.time_feature_columns(F.lit(None).cast("timestamp_ntz")))

    @F.pandas_udf("array<double>")
    def predict(histories: pd.Series, calendars: pd.Series) -> pd.Series:
        model = shared.value
        history = np.stack([np.asarray(h, float) for h in histories])
        calendar = np.stack([np.asarray(c, float) for c in calendars]).reshape(len(history), horizon, len(clock))
        steps = np.empty((len(history), horizon))
        for s in range(horizon):
            columns = dict(zip(clock, calendar[:, s].T, strict=True)) | {f"lag_{n}": history[:, -n] for n in settings.lags}
            for n in settings.rolling_windows:
                columns[f"rolling_mean_{n}"], columns[f"rolling_std_{n}"] = _window_statistics(history, n)
            steps[:, s] = model.predict(np.column_stack([columns[name] for name in model.features]))
            history = np.column_stack([history[:, 1:], steps[:, s]])
        return pd.Series(list(steps))

    numbers = F.sequence(F.lit(1), F.lit(horizon))
    calendars = F.flatten(F.transform(numbers, lambda s: F.array(*[c.cast("double") for c in feat.time_feature_columns(_step_time(s, settings)).values()])))
    predicted = F.arrays_zip(numbers.alias("step"), predict("history", calendars).alias("p"))
    return F.transform(predicted, lambda r: F.struct(r["step"].alias("step"), _step_time(r["step"], settings).alias("timestamp"), r["p"].alias("p")))


def forecast_steps(histories: DataFrame, model, horizon: int, settings: Settings = DEFAULTS) -> Column:
    """Array of (step, timestamp, p) that follows each row's ``history`` and ``last_timestamp``."""
    if isinstance(model, LinearForecaster):
        return _linear_steps(model, horizon, settings)
    return _array_steps(histories.sparkSession, model, horizon, settings)


def recursive_forecast(readings: DataFrame, model, horizon: int = 24, target: str = "active_power",
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Multi-step forecast per meter, each prediction appended to the history for the next step.

    One row per meter carries its history array. A linear model runs the whole
    recursion as an expression inside the JVM, a model with ``predict`` over
    batches of meters, both in one pass. Any other model is scored once per step. Predictions are not clamped.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    if not isinstance(model, LinearForecaster) and not hasattr(model, "predict"):
        return _recursive_forecast_transform(readings, model, horizon, target, settings)
    hist = history_arrays(readings, target, settings)
    return _forecast_rows(hist.select("device_id", F.explode(forecast_steps(hist, model, horizon, settings)).alias("r")), settings)


def horizon_errors(readings: DataFrame, tests: DataFrame, model, horizon: int = 24, target: str = "active_power", settings: Settings = DEFAULTS) -> DataFrame:
    """Errors of the forecasts that start at every past reading: (device_id, step, error), error = predicted - actual.

    Every reading with enough history is an origin, as if it were its meter's last. Its
    step s is compared with each row of ``tests`` (device_id, timestamp, label) that lies exactly s intervals later.
    """
    size = max(max(settings.lags), max(settings.rolling_windows))
    positioned = with_positions(readings.select("device_id", "timestamp", "seq", target), ["device_id"], "timestamp", ["seq"])
    # Structs keep nulls, which a plain list would skip.
    window = lambda w: {"history": F.transform(F.collect_list(F.struct(F.col(target).alias("v"))).over(w.rowsBetween(1 - size, 0)), lambda r: r["v"])}
    origins = lookback_windows(positioned, ["device_id"], size - 1, window, settings.chunk_rows).where(F.size("history") == size)
    # Only origins less than a horizon ahead of a meter's tests can meet one.
    spans = tests.groupBy("device_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    reach = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(horizon * settings.interval_minutes))
    near = origins.join(spans, "device_id").where((F.col("timestamp") < F.col("last")) & (F.col("timestamp") + reach >= F.col("first")))
    near = near.select("device_id", F.col("timestamp").alias("last_timestamp"), "history")
    steps = _forecast_rows(near.select("device_id", F.explode(forecast_steps(near, model, horizon, settings)).alias("r")), settings)
    compared = steps.join(tests.select("device_id", "timestamp", "label"), ["device_id", "timestamp"])
    return compared.select("device_id", "step", (F.col("predicted_power_w") - F.col("label")).alias("error"))


def error_by_horizon(errors: DataFrame) -> DataFrame:
    """Comparisons, MAE, RMSE and bias of each step over all meters."""
    e = F.col("error")
    return errors.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def forecast_intervals(forecast: DataFrame, errors: DataFrame, coverage: float = 0.9) -> DataFrame:
    """``forecast`` with the interval that ``coverage`` of a meter's own past errors at each step spans.

    Both bounds are null where a meter has no error at a step; NaN errors are left out.
    """
    tail = (1.0 - coverage) / 2.0
    missed = -F.col("error")  # actual - predicted
    spread = errors.where(~F.isnan("error")).groupBy("device_id", "step").agg(
        F.percentile(missed, F.array(F.lit(tail), F.lit(1.0 - tail))).alias("q"), F.count(F.lit(1)).alias("n_errors")
    )
    joined = forecast.join(spread, ["device_id", "step"], "left")
    bound = lambda i: F.col("predicted_power_w") + F.get("q", F.lit(i))
    return joined.select(
        "device_id", "step", "timestamp", "predicted_power_w", bound(0).alias("lower_w"), bound(1).alias("upper_w"), F.coalesce("n_errors", F.lit(0)).alias("n_errors")
    )


def _recursive_forecast_transform(readings: DataFrame, model, horizon: int, target: str, settings: Settings) -> DataFrame:
    """Recursive forecast for any model with ``transform``: one scoring pass per step.

    The per-meter state is one row; lineage is cut with a reliable checkpoint
    every few steps so the plan stays small.
    """
    from wattline.session import checkpoint_root

    checkpoint_root(readings.sparkSession)
    state = history_arrays(readings, target, settings).withColumn("_outs", F.expr(f"cast(array() as {_STEPS_TYPE})"))
    step_len = settings.interval_minutes
    for s in range(1, horizon + 1):
        ts = F.col("last_timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(s * step_len))
        with_feats = state.withColumns({k: v for k, v in history_features(F.col("history"), ts, settings).items()})
        scored = model.transform(with_feats, "_p")
        state = scored.select(
            "device_id", "last_timestamp",
            F.concat(F.slice("history", 2, F.size("history") - 1), F.array("_p")).alias("history"),
            F.concat("_outs", F.array(F.struct(F.lit(s).alias("step"), ts.alias("timestamp"), F.col("_p").alias("p")))).alias("_outs"),
        )
        if s % 8 == 0:
            state = state.checkpoint()
    return _forecast_rows(state.select("device_id", F.explode("_outs").alias("r")), settings)


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Per meter: steps, total forecast energy, forecast peak and its earliest time."""
    p = F.col("predicted_power_w")
    return forecast.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("int").alias("horizon"),
        F.sum("predicted_energy_kwh").alias("forecast_energy_kwh"),
        F.max(p).alias("peak_power_w"),
        F.min_by("timestamp", F.struct(-p, F.col("timestamp"))).alias("peak_timestamp"),
    )
