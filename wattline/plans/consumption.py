"""Consumption, peak and cost jobs over cleaned hourly readings (``processed_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import consumption as ops
from wattline.operators import cost, selection
from wattline.sources import readers


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_processed(spark, readers.table_path(root, "processed_readings"))


def resample_energy(spark: SparkSession, root: str, width_hours: int = 6) -> DataFrame:
    return ops.fixed_width_energy(_processed(spark, root), width_hours)


def daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_consumption(_processed(spark, root))


def weekly_consumption(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_consumption(_processed(spark, root))


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_consumption(_processed(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.hourly_profile(_processed(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekday_profile(_processed(spark, root))


def consumption_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.consumption_summary(_processed(spark, root))


def consumption_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.consumption_trend(_processed(spark, root))


def peak_analysis(spark: SparkSession, root: str) -> DataFrame:
    return ops.peak_analysis(_processed(spark, root))


def period_peaks(spark: SparkSession, root: str) -> DataFrame:
    return ops.period_peaks(_processed(spark, root))


def fleet_peak_contribution(spark: SparkSession, root: str) -> DataFrame:
    return ops.fleet_peak_contribution(_processed(spark, root))


def history_report(spark: SparkSession, root: str, start_date: str = "2024-10-01", end_date: str = "2025-03-31") -> DataFrame:
    """Consumption summary and peak analysis per meter over whole days in a date range."""
    rows = selection.readings_on_dates(_processed(spark, root), start_date, end_date)
    summary = ops.consumption_summary(rows)
    peaks = ops.peak_analysis(rows)
    return summary.join(peaks, "device_id")


def estimate_cost(spark: SparkSession, root: str, tariff_per_kwh: float = 8.0) -> DataFrame:
    return cost.estimate_cost(_processed(spark, root), tariff_per_kwh)


def cost_summary(spark: SparkSession, root: str, tariff_per_kwh: float = 8.0) -> DataFrame:
    return cost.cost_summary(_processed(spark, root), tariff_per_kwh)


def daily_cost(spark: SparkSession, root: str, tariff_per_kwh: float = 8.0) -> DataFrame:
    return cost.daily_cost(_processed(spark, root), tariff_per_kwh)


def tariff_sensitivity(spark: SparkSession, root: str, tariff_per_kwh: float = 8.0) -> DataFrame:
    return cost.tariff_sensitivity(_processed(spark, root), tariff_per_kwh)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

_AGGS = (
    "coalesce(sum(energy), 0) AS energy_kwh, avg(active_power) AS avg_power_w, "
    "max(active_power) AS max_power_w, count(active_power) AS samples"
)
_DAY = 'CAST("timestamp" AS DATE)::TIMESTAMP'
_WEEK = '(CAST("timestamp" AS DATE) + (6 - isodow("timestamp") + 1)::INTEGER)::TIMESTAMP'
_MONTH = 'date_trunc(\'month\', CAST("timestamp" AS DATE))::TIMESTAMP'

RESAMPLE_ENERGY_SQL = (
    f"SELECT device_id, {_DAY} + to_hours(CAST(floor(hour(\"timestamp\") / 6) * 6 AS INTEGER)) AS bucket_start, {_AGGS} "
    "FROM processed_readings GROUP BY ALL"
)
DAILY_CONSUMPTION_SQL = f"SELECT device_id, {_DAY} AS day, {_AGGS} FROM processed_readings GROUP BY ALL"
WEEKLY_CONSUMPTION_SQL = f"SELECT device_id, {_WEEK} AS week_end, {_AGGS} FROM processed_readings GROUP BY ALL"
MONTHLY_CONSUMPTION_SQL = f"SELECT device_id, {_MONTH} AS month, {_AGGS} FROM processed_readings GROUP BY ALL"

HOURLY_PROFILE_SQL = (
    'SELECT device_id, hour("timestamp")::INTEGER AS hour, avg(active_power) AS avg_power_w, '
    "avg(energy) AS avg_energy_kwh FROM processed_readings GROUP BY ALL"
)
WEEKDAY_PROFILE_SQL = (
    "SELECT device_id, weekday, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][weekday + 1] AS day_name, avg_power_w FROM ("
    'SELECT device_id, (isodow("timestamp") - 1)::INTEGER AS weekday, avg(active_power) AS avg_power_w '
    "FROM processed_readings GROUP BY ALL)"
)


def _summary_sql(source: str) -> str:
    daily = f"SELECT device_id, {_DAY} AS day, coalesce(sum(energy), 0) AS energy_kwh FROM ({source}) GROUP BY ALL"
    weeks = f"SELECT device_id, count(DISTINCT {_WEEK}) AS n_weeks, count(DISTINCT {_MONTH}) AS n_months FROM ({source}) GROUP BY ALL"
    ordered = f"SELECT *, (row_number() OVER (PARTITION BY device_id ORDER BY day) - 1)::DOUBLE AS ord FROM ({daily})"
    return (
        "SELECT d.device_id, total_energy_kwh, n_days, avg_daily_kwh, max_daily_kwh, min_daily_kwh, "
        "total_energy_kwh / n_weeks AS avg_weekly_kwh, total_energy_kwh / n_months AS avg_monthly_kwh, "
        "CASE WHEN n_days >= 3 THEN coalesce(slope, 0) ELSE 0 END AS trend_kwh_per_day FROM ("
        "SELECT device_id, sum(energy_kwh) AS total_energy_kwh, count(*) AS n_days, avg(energy_kwh) AS avg_daily_kwh, "
        "max(energy_kwh) AS max_daily_kwh, min(energy_kwh) AS min_daily_kwh, regr_slope(energy_kwh, ord) AS slope "
        f"FROM ({ordered}) GROUP BY device_id) d JOIN ({weeks}) w USING (device_id)"
    )


def _peak_sql(source: str) -> str:
    hourly = (
        'SELECT device_id, hour("timestamp")::INTEGER AS hour, avg(active_power) AS m '
        f"FROM ({source}) WHERE active_power IS NOT NULL GROUP BY ALL"
    )
    best_hour = (
        "SELECT device_id, arg_min(hour, (-m, hour)) AS peak_hour_of_day, max(m) AS peak_hour_avg_power_w "
        f"FROM ({hourly}) GROUP BY device_id"
    )
    stats = (
        "SELECT device_id, max(active_power) AS max_load_w, avg(active_power) AS avg_load_w, min(active_power) AS min_load_w, "
        '(arg_min("timestamp", (-active_power, "timestamp")) FILTER (WHERE active_power IS NOT NULL)) AS peak_timestamp '
        f"FROM ({source}) GROUP BY device_id"
    )
    return (
        "SELECT device_id, max_load_w, avg_load_w, min_load_w, peak_timestamp, peak_hour_of_day, peak_hour_avg_power_w, "
        "CASE WHEN max_load_w = 0 THEN 0 ELSE avg_load_w / max_load_w END AS load_factor "
        f"FROM ({stats}) JOIN ({best_hour}) USING (device_id)"
    )


CONSUMPTION_SUMMARY_SQL = _summary_sql("SELECT * FROM processed_readings")
CONSUMPTION_TREND_SQL = f"SELECT device_id, n_days, trend_kwh_per_day FROM ({CONSUMPTION_SUMMARY_SQL})"
PEAK_ANALYSIS_SQL = _peak_sql("SELECT * FROM processed_readings")

_ON_DATES = (
    "SELECT * FROM processed_readings WHERE \"timestamp\" >= TIMESTAMP '2024-10-01 00:00:00' "
    "AND \"timestamp\" < TIMESTAMP '2025-04-01 00:00:00'"
)
HISTORY_REPORT_SQL = (
    f"SELECT * FROM ({_summary_sql(_ON_DATES)}) JOIN ({_peak_sql(_ON_DATES)}) USING (device_id)"
)

PERIOD_PEAKS_SQL = " UNION ALL ".join(
    f"SELECT device_id, '{grain}' AS grain, arg_min(label, (-e, label)) AS period_label, max(e) AS energy_kwh, "
    "arg_min(mx, (-e, label)) AS max_power_w FROM ("
    f"SELECT device_id, {label} AS label, coalesce(sum(energy), 0) AS e, max(active_power) AS mx FROM processed_readings "
    "GROUP BY ALL) GROUP BY device_id"
    for grain, label in (("day", _DAY), ("week", _WEEK), ("month", _MONTH))
)

ESTIMATE_COST_SQL = (
    "SELECT device_id, coalesce(sum(energy), 0) AS energy_kwh, coalesce(sum(energy), 0) * 8.0e0 AS estimated_cost "
    "FROM processed_readings GROUP BY device_id"
)
DAILY_COST_SQL = f"SELECT *, energy_kwh * 8.0e0 AS estimated_cost FROM ({DAILY_CONSUMPTION_SQL})"
COST_SUMMARY_SQL = (
    "SELECT device_id, 8.0e0 AS tariff_per_kwh, total_energy_kwh, total_energy_kwh * 8.0e0 AS total_cost, avg_daily_kwh, "
    "avg_daily_kwh * 8.0e0 AS estimated_daily_cost, avg_daily_kwh * 8.0e0 * 7e0 AS estimated_weekly_cost, "
    "avg_daily_kwh * 8.0e0 * 30e0 AS estimated_monthly_cost, avg_daily_kwh * 8.0e0 * 365e0 AS estimated_yearly_cost, n_days "
    f"FROM ({CONSUMPTION_SUMMARY_SQL})"
)
TARIFF_SENSITIVITY_SQL = (
    "SELECT device_id, rate, round_even(avg_daily_kwh * 30e0 * rate * 1e2, 0) / 1e2 AS monthly_cost, "
    "round_even(avg_daily_kwh * 365e0 * rate * 1e2, 0) / 1e2 AS yearly_cost "
    f"FROM ({CONSUMPTION_SUMMARY_SQL}) CROSS JOIN (VALUES (4.0e0), (6.0e0), (8.0e0), (10.0e0), (12.0e0)) AS r(rate)"
)

FLEET_PEAK_CONTRIBUTION_SQL = """
WITH by_meter AS (
    SELECT device_id, date_trunc('hour', "timestamp") AS hour, date_trunc('month', "timestamp")::TIMESTAMP AS month,
        coalesce(sum(energy) FILTER (WHERE NOT isnan(energy)), 0) AS kwh
    FROM processed_readings GROUP BY ALL
), fleet AS (SELECT month, hour, round(sum(kwh), 5) AS fleet_kwh FROM by_meter GROUP BY ALL
), peaks AS (SELECT month, hour AS peak_hour, fleet_kwh FROM fleet QUALIFY row_number() OVER (PARTITION BY month ORDER BY fleet_kwh DESC, hour) = 1)
SELECT month, device_id, peak_hour, fleet_kwh, coalesce(sum(kwh) FILTER (WHERE hour = peak_hour), 0) AS device_kwh,
    CASE WHEN fleet_kwh <> 0 THEN 100 * coalesce(sum(kwh) FILTER (WHERE hour = peak_hour), 0) / fleet_kwh END AS share_pct, max(kwh) AS own_peak_kwh
FROM by_meter JOIN peaks USING (month) GROUP BY month, device_id, peak_hour, fleet_kwh
"""
