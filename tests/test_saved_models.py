"""Forecasts with saved models, and forecast errors against a plain recomputation."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.operators import evaluation, features, forecast
from wattline.plans import forecasting
from wattline.sources.readers import read_processed

LINEAR = forecast.LinearForecaster(20.0, {"lag_1": 0.5, "lag_24": 0.25, "rolling_mean_3": 0.125, "is_weekend": 8.0})


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def frame(spark, root):
    rows = features.training_frame(read_processed(spark, f"{root}/processed_readings.parquet")).persist()
    yield rows
    rows.unpersist()


def test_missing_model_raises(spark, root, tmp_path):
    with pytest.raises(forecast.ModelNotAvailableError):
        forecasting.forecast_with_fitted_model(spark, root, str(tmp_path / "none"))


def test_errors_by_horizon_against_a_plain_loop(spark, root, frame):
    readings = read_processed(spark, f"{root}/processed_readings.parquet")
    some = [r.device_id for r in readings.select("device_id").distinct().orderBy("device_id").limit(2).collect()]
    readings = readings.where(F.col("device_id").isin(some))
    tests = evaluation.chronological_split(features.training_frame(readings)).where("split = 'test'")
    got = forecast.error_by_horizon(forecast.horizon_errors(readings, tests, LINEAR, 5)).toPandas().set_index("step").sort_index()

    truth = {}
    for r in tests.select("device_id", "timestamp", "label").collect():
        truth.setdefault((r.device_id, r.timestamp), []).append(r.label)
    errors = {s: [] for s in range(1, 6)}
    for device, series in readings.toPandas().sort_values(["timestamp", "seq"]).groupby("device_id"):
        power, times = series.active_power.tolist(), series.timestamp.tolist()
        for i in range(23, len(power)):
            history = power[i - 23 : i + 1]
            for s in errors:
                at = times[i] + pd.Timedelta(hours=s)
                p = 20 + 0.5 * history[-1] + 0.25 * history[-24] + 0.125 * np.mean(history[-3:]) + 8 * (at.dayofweek >= 5)
                errors[s] += [p - actual for actual in truth.get((device, at.to_pydatetime()), [])]
                history.append(p)
    for s, e in errors.items():
        e = np.array(e)
        assert got.n[s] == len(e) > 0
        assert np.allclose([got.mae[s], got.rmse[s], got.bias[s]], [abs(e).mean(), np.sqrt((e**2).mean()), e.mean()])


def test_intervals_span_a_meters_own_errors(spark):
    """Made-up forecasts and errors: one meter with five errors and a NaN, one without any."""
    forecasts = spark.createDataFrame([("a", 1, None, 100.0), ("b", 1, None, 50.0)], "device_id string, step int, timestamp timestamp_ntz, predicted_power_w double")
    errors = spark.createDataFrame([("a", 1, e) for e in (-4.0, -2.0, 0.0, 2.0, 4.0, float("nan"))], "device_id string, step int, error double")
    a, b = forecast.forecast_intervals(forecasts, errors).orderBy("device_id").collect()
    assert (a.n_errors, b.n_errors, b.lower_w, b.upper_w) == (5, 0, None, None)
    assert np.allclose([a.lower_w, a.upper_w], [100 + np.quantile([-4, -2, 0, 2, 4], q) for q in (0.05, 0.95)])
