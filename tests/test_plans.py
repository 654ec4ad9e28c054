"""Plan shape: core jobs stay in the JVM and never funnel data through one partition."""

import os

import pytest
from wattline.operators.forecast import LinearForecaster
from wattline.plans import cleaning, consumption, features, forecasting, readings, store, validation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
MODEL = LinearForecaster(20.0, {"lag_1": 0.5, "lag_24": 0.25, "rolling_mean_3": 0.125, "is_weekend": 8.0})

JOBS = {
    "clean_readings": cleaning.clean_readings,
    "cleaning_audit": cleaning.cleaning_audit,
    "fleet_daily_cost": cleaning.fleet_daily_cost,
    "validation_report": validation.validation_report,
    "consumption_summary": consumption.consumption_summary,
    "peak_analysis": consumption.peak_analysis,
    "period_peaks": consumption.period_peaks,
    "describe_readings": readings.describe_readings,
    "histogram": readings.histogram,
    "recent_readings": store.recent_readings,
    "feature_frame": features.feature_frame,
    "prediction_features": features.prediction_features,
    "recursive_forecast": lambda s, r: forecasting.recursive_forecast(s, r, MODEL, 24),
    "backtest": lambda s, r: forecasting.backtest(s, r, MODEL, 168),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(JOBS))
def test_job_plan_is_jvm_only_and_partitioned(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_date_range_reaches_the_scan(spark, data_dir):
    import re

    plan = _plan(readings.readings_on_dates(spark, os.path.join(data_dir, "sf0.001")))
    pushed = re.search(r"PushedFilters: \[(.*)", plan)
    assert pushed and "GreaterThanOrEqual(timestamp" in pushed.group(1) and "LessThan(timestamp" in pushed.group(1), plan


def test_per_meter_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(store.recent_readings(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
