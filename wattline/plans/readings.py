"""Selections and statistics over cleaned hourly readings (``processed_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import profiling, selection
from wattline.plans import sqlparts as sq
from wattline.sources import readers


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_processed(spark, readers.table_path(root, "processed_readings"))


def readings_on_dates(spark: SparkSession, root: str, start_date: str = "2024-10-01", end_date: str = "2025-03-31") -> DataFrame:
    return selection.readings_on_dates(_processed(spark, root), start_date, end_date)


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    return selection.latest_reading(_processed(spark, root))


def peak_periods(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    return selection.peak_periods(_processed(spark, root), q)


def sample_readings(spark: SparkSession, root: str, size: int = 2000, seed: int = 42) -> DataFrame:
    return selection.sample_readings(_processed(spark, root), size, seed)


def describe_readings(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_readings(_processed(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.correlation_matrix(_processed(spark, root))


def histogram(spark: SparkSession, root: str, column: str = "voltage", bins: int = 50) -> DataFrame:
    return profiling.histogram(_processed(spark, root), column, bins)


def fleet_load_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Fleet-wide p50, p90 and p99 of load per hour of day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a fleet of any size aggregates in fixed memory per hour.
    """
    df = _processed(spark, root)
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = df.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("active_power", qs, accuracy).alias("p")
    )
    return agg.select(F.col("hour").cast("int"), "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def interval_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing sampling intervals per meter in the cleaned hourly series."""
    return profiling.interval_gaps(_processed(spark, root))


INTERVAL_GAPS_SQL = (
    "SELECT device_id, count(*) AS n_readings, count(m) AS n_gaps, coalesce(sum(m), 0e0) AS missing_intervals, "
    "coalesce(max(m), 0e0) AS longest_gap_intervals FROM (SELECT device_id, CASE WHEN step > 60 THEN step / 60e0 - 1 END AS m "
    "FROM (SELECT device_id, (epoch(\"timestamp\") - epoch(lag(\"timestamp\") OVER (PARTITION BY device_id "
    "ORDER BY \"timestamp\", seq))) / 60e0 AS step FROM processed_readings)) GROUP BY device_id"
)

READINGS_ON_DATES_SQL = (
    "SELECT * FROM processed_readings WHERE \"timestamp\" >= TIMESTAMP '2024-10-01 00:00:00' "
    "AND \"timestamp\" < TIMESTAMP '2025-04-01 00:00:00'"
)

LATEST_READING_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY \"timestamp\" DESC, seq DESC) "
    "AS rn FROM processed_readings) WHERE rn = 1"
)

PEAK_PERIODS_SQL = (
    "SELECT p.*, t.threshold_w FROM processed_readings p JOIN (SELECT device_id, quantile_cont(active_power, 0.9) AS threshold_w "
    "FROM processed_readings GROUP BY device_id) t USING (device_id) WHERE p.active_power >= t.threshold_w"
)

_STATS = ", ".join(
    f"count({sq.q(c)}) AS {c}__count, avg({sq.q(c)}) AS {c}__mean, stddev_samp({sq.q(c)}) AS {c}__std, "
    f"min({sq.q(c)}) AS {c}__min, quantile_cont({sq.q(c)}, 0.25) AS {c}__q25, quantile_cont({sq.q(c)}, 0.5) AS {c}__q50, "
    f"quantile_cont({sq.q(c)}, 0.75) AS {c}__q75, max({sq.q(c)}) AS {c}__max"
    for c in sq.MEAS
)
DESCRIBE_READINGS_SQL = f"WITH s AS (SELECT device_id, {_STATS} FROM processed_readings GROUP BY device_id) " + " UNION ALL ".join(
    f"SELECT device_id, '{c}' AS \"column\", {c}__count AS count, {c}__mean AS mean, {c}__std AS std, {c}__min AS min, "
    f"{c}__q25 AS q25, {c}__q50 AS q50, {c}__q75 AS q75, {c}__max AS max FROM s"
    for c in sq.MEAS
)

_PAIRS = [(a, b) for i, a in enumerate(sq.MEAS) for b in sq.MEAS[i + 1:]]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT device_id, '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN stddev_samp({sq.q(a)}) = 0 OR stddev_samp({sq.q(b)}) = 0 THEN NULL "
    f"ELSE greatest(least(corr({sq.q(a)}, {sq.q(b)}), 1e0), -1e0) END AS corr FROM processed_readings GROUP BY device_id"
    for a, b in _PAIRS
)

HISTOGRAM_SQL = (
    "WITH b AS (SELECT device_id, min(voltage) AS lo, max(voltage) AS hi FROM processed_readings GROUP BY device_id), "
    "c AS (SELECT device_id, CASE WHEN hi = lo THEN 0 ELSE least(floor((voltage - lo) / ((hi - lo) / 50e0)), 49) END::INTEGER AS bin, "
    "count(*) AS n FROM processed_readings JOIN b USING (device_id) WHERE voltage IS NOT NULL GROUP BY ALL), "
    "g AS (SELECT device_id, lo, hi, unnest(range(0, CASE WHEN hi = lo THEN 1 ELSE 50 END))::INTEGER AS bin FROM b) "
    "SELECT g.device_id, g.bin, CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 50e0) END AS bin_low, "
    "CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 50e0) + (hi - lo) / 50e0 END AS bin_high, "
    "coalesce(c.n, 0) AS count FROM g LEFT JOIN c USING (device_id, bin)"
)
