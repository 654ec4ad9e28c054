"""Forecast jobs over cleaned hourly readings with a fitted load model.

Every job takes the model as an argument: a ``LinearForecaster`` or a model
loaded with ``wattline.operators.models.load_forecaster``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import evaluation, forecast, models
from wattline.operators import features as feat
from wattline.plans import training
from wattline.session import output_dir
from wattline.sources import readers


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_processed(spark, readers.table_path(root, "processed_readings"))


def test_rows(spark: SparkSession, root: str, split_date: str = "2025-09-01") -> DataFrame:
    """Training-frame rows that the chronological split marks as test."""
    split = evaluation.chronological_split(feat.training_frame(_processed(spark, root)), split_date)
    return split.where(F.col("split") == "test").drop("split")


def predict_power(spark: SparkSession, root: str, model) -> DataFrame:
    frame = feat.training_frame(_processed(spark, root))
    return forecast.predict_power(frame, model).select("device_id", "timestamp", "predicted_power")


def backtest(spark: SparkSession, root: str, model, n_samples: int = 168) -> DataFrame:
    return forecast.backtest(_processed(spark, root), model, n_samples)


def backtest_recent(spark: SparkSession, root: str, model, n_samples: int = 168, out: str | None = None) -> DataFrame:
    """Per-meter backtest summary; the per-row backtest table is written alongside."""
    out = out or output_dir(spark, "backtest")
    forecast.backtest(_processed(spark, root), model, n_samples).write.mode("overwrite").parquet(f"{out}/backtest")
    rows = spark.read.parquet(f"{out}/backtest")
    return forecast.backtest_summary(rows)


def error_by_hour(spark: SparkSession, root: str, model) -> DataFrame:
    rows = model.transform(test_rows(spark, root), "predicted")
    return rows.groupBy(F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("mae")
    )


def forecast_accuracy_by_device(spark: SparkSession, root: str, model) -> DataFrame:
    rows = model.transform(test_rows(spark, root), "predicted")
    return evaluation.regression_metrics(rows, ("device_id",), actual="label", predicted="predicted")


def baseline_comparison(spark: SparkSession, root: str, model) -> DataFrame:
    rows = model.transform(test_rows(spark, root), "model_prediction")
    return evaluation.compare_predictors(
        rows, {"model": "model_prediction", "persistence": "lag_1", "seasonal_naive": "lag_24"}, actual="label"
    )


def metrics_long(spark: SparkSession, root: str, model) -> DataFrame:
    return evaluation.metrics_long(baseline_comparison(spark, root, model))


def next_interval(spark: SparkSession, root: str, model, out: str | None = None) -> DataFrame:
    """Next-hour power and energy per meter; meters with too little history go to ``out/skipped``."""
    readings = _processed(spark, root)
    out = out or output_dir(spark, "next-interval")
    feat.short_history_devices(readings).write.mode("overwrite").parquet(f"{out}/skipped")
    return forecast.next_interval(readings, model)


def recursive_forecast(spark: SparkSession, root: str, model, horizon: int = 48) -> DataFrame:
    return forecast.recursive_forecast(_processed(spark, root), model, horizon)


def forecast_summary(spark: SparkSession, root: str, model, horizon: int = 24) -> DataFrame:
    return forecast.forecast_summary(forecast.recursive_forecast(_processed(spark, root), model, horizon))


def forecast_fleet(spark: SparkSession, root: str, model, horizon: int = 24, out: str | None = None) -> DataFrame:
    """Forecast every meter ``horizon`` steps ahead.

    Writes the forecast, its per-meter summary and the meters skipped for short
    history; returns the forecast as written.
    """
    out = out or output_dir(spark, "forecast")
    readings = _processed(spark, root)
    forecast.recursive_forecast(readings, model, horizon).write.mode("overwrite").parquet(f"{out}/forecast")
    written = spark.read.parquet(f"{out}/forecast")
    forecast.forecast_summary(written).write.mode("overwrite").parquet(f"{out}/summary")
    feat.short_history_devices(readings).write.mode("overwrite").parquet(f"{out}/skipped")
    return written


def forecast_with_fitted_model(spark: SparkSession, root: str, model_path: str | None = None, horizon: int = 24, out: str | None = None) -> DataFrame:
    """Forecast every meter with the model that the training job selected and saved.

    ``model_path`` names its folder; without one, the training job runs first. The
    model is loaded, never refitted, and a missing or damaged one raises
    ``ModelNotAvailableError``. Meters with too little history go to ``out/skipped``.
    """
    path = model_path or training.saved_model(spark, root)
    name = models.load_metadata(spark, path)["model_name"]
    readings = _processed(spark, root)
    out = out or output_dir(spark, "fitted-forecast")
    feat.short_history_devices(readings).write.mode("overwrite").parquet(f"{out}/skipped")
    forecasts = forecast.recursive_forecast(readings, models.load_step_model(spark, path), horizon)
    return forecasts.withColumn("model", F.lit(name))


def forecast_error_by_horizon(spark: SparkSession, root: str, model, horizon: int = 24) -> DataFrame:
    """How forecast errors grow with the horizon, over forecasts from every past reading."""
    return forecast.error_by_horizon(forecast.horizon_errors(_processed(spark, root), test_rows(spark, root), model, horizon))


def forecast_intervals(spark: SparkSession, root: str, model, horizon: int = 24, coverage: float = 0.9) -> DataFrame:
    """Forecasts with the interval that the meter's own past errors span at each step."""
    readings = _processed(spark, root)
    errors = forecast.horizon_errors(readings, test_rows(spark, root), model, horizon)
    return forecast.forecast_intervals(forecast.recursive_forecast(readings, model, horizon), errors, coverage)
