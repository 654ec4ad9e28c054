"""Train/test splitting and forecast error metrics, computed as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.series import POS, with_positions
from wattline.settings import DEFAULTS, Settings

LOWER_IS_BETTER = {"mae": True, "rmse": True, "mape": True, "r2": False}


def chronological_split(frame: DataFrame, split_date: str | None = None, test_fraction: float | None = None,
                        by: Sequence[str] = ("device_id",), settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``split`` ('train' / 'test'): train is strictly before ``split_date``.

    When either side would be empty over all rows, each meter's first
    floor(n * (1 - test_fraction)) rows by time are train instead. That
    emptiness check is one small aggregate job.
    """
    split_date = split_date or settings.split_date
    test_fraction = settings.test_fraction if test_fraction is None else test_fraction
    cut = F.lit(split_date).cast("timestamp_ntz")
    by_date = frame.withColumn("split", F.when(F.col("timestamp") < cut, F.lit("train")).otherwise(F.lit("test")))
    sides = by_date.agg(F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te")).first()
    if sides["tr"] > 0 and sides["te"] > 0:
        return by_date
    return last_rows_split(frame, test_fraction, by)


def last_rows_split(frame: DataFrame, test_fraction: float = DEFAULTS.test_fraction, by: Sequence[str] = ("device_id",)) -> DataFrame:
    """Add ``split``: each meter's first floor(n * (1 - test_fraction)) rows by time are train, the others test."""
    counts = frame.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    positioned = with_positions(frame, by, "timestamp").join(counts, list(by))
    n_train = F.floor(F.col("_n") * F.lit(1.0 - test_fraction))
    return positioned.withColumn("split", F.when(F.col(POS) < n_train, F.lit("train")).otherwise(F.lit("test"))).drop(POS, "_n")


def regression_metrics(pred: DataFrame, by: Sequence[str] = ("device_id",), actual: str = "actual",
                       predicted: str = "predicted", mape_floor: float = 1e-6) -> DataFrame:
    """n, MAE, RMSE, R squared and MAPE (percent) per group, one aggregation pass.

    R squared is 1 - SSres/SStot, with SStot = n * population variance; a constant
    actual gives 1 when predictions are exact, else 0. MAPE uses rows with
    |actual| > max(floor, 1) and is null when none qualify.
    """
    a, p = F.col(actual), F.col(predicted)
    err = a - p
    floor = max(mape_floor, 1.0)
    agg = pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_ssres"),
        (F.var_pop(a) * F.count(a)).alias("_sstot"),
        F.avg(F.when(F.abs(a) > F.lit(floor), F.abs(err) / F.abs(a))).alias("_ape"),
    )
    r2 = (
        F.when(F.col("_sstot") == 0, F.when(F.col("_ssres") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_ssres") / F.col("_sstot"))
    )
    return agg.select(*by, "n", "mae", F.sqrt("_mse").alias("rmse"), r2.alias("r2"), (F.lit(100.0) * F.col("_ape")).alias("mape"))


def select_best_model(scored: DataFrame, metric: str = "rmse", order_col: str = "candidate_order") -> DataFrame:
    """The best candidate by ``metric`` (lowest, or highest for r2); ties to the earlier candidate; no candidates is an error.

    ``scored`` holds one row per candidate: ``model``, ``order_col`` and the metric.
    """
    if metric not in LOWER_IS_BETTER:
        raise ValueError(f"unknown metric {metric!r}")
    rank = F.col(metric) if LOWER_IS_BETTER[metric] else -F.col(metric)
    best = F.min(F.struct(rank.isNull().alias("unscored"), rank.alias("rank"), F.col(order_col).alias("order"), F.col("model"), F.col(metric).alias("value")))
    found = scored.agg(best.alias("best"), F.count(F.lit(1)).alias("candidates"))
    model = F.when(F.col("candidates") == 0, F.raise_error(F.lit("no candidates to choose from"))).otherwise(F.col("best.model"))
    return found.select(model.alias("model"), F.lit(metric).alias("metric"), F.col("best.value").alias("value"))


def compare_predictors(rows: DataFrame, predictors: dict[str, str], actual: str = "actual") -> DataFrame:
    """Score several prediction columns on the same rows: (predictor, n, mae, rmse).

    The rows are read once; ``predictors`` maps a name to its column.
    """
    stacked = rows.select(
        F.col(actual).alias("actual"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("predictor"), F.col(v).alias("predicted")) for k, v in predictors.items()])).alias("s"),
    ).select("s.predictor", "actual", "s.predicted")
    return regression_metrics(stacked, by=("predictor",)).select("predictor", "n", "mae", "rmse")


def metrics_long(comparison: DataFrame, name_col: str = "predictor") -> DataFrame:
    """A comparison reshaped to (model, metric, watts) for MAE and RMSE."""
    return comparison.select(
        F.col(name_col).alias("model"),
        F.explode(F.array(
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("watts")),
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("watts")),
        )).alias("s"),
    ).select("model", F.upper("s.metric").alias("metric"), "s.watts")
