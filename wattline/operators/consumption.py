"""Consumption aggregates per meter: time buckets, profiles, summaries and peaks.

Every aggregate is partial + final (map-side combine), so a meter holding a
large share of all rows never lands whole in one task. Week and month figures
are derived from the small per-day table instead of re-reading the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import calendar_day, hour_bucket, month_start, nan_to_null, week_end

WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _bucket_aggs() -> list[Column]:
    return [
        F.coalesce(F.sum("energy"), F.lit(0.0)).alias("energy_kwh"),
        F.avg("active_power").alias("avg_power_w"),
        F.max("active_power").alias("max_power_w"),
        F.count("active_power").alias("samples"),
    ]


def resample_energy(df: DataFrame, label: str, bucket: Column, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Energy, mean and peak power and sample count per meter and time bucket.

    Buckets without readings give no row.
    """
    return df.groupBy(*by, bucket.alias(label)).agg(*_bucket_aggs())


def fixed_width_energy(df: DataFrame, width_hours: int, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """``resample_energy`` over buckets of ``width_hours`` counted from each midnight."""
    return resample_energy(df, "bucket_start", hour_bucket("timestamp", width_hours), by)


def daily_consumption(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    return resample_energy(df, "day", calendar_day("timestamp"), by)


def weekly_consumption(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Sunday."""
    return resample_energy(df, "week_end", week_end("timestamp"), by)


def monthly_consumption(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    return resample_energy(df, "month", month_start("timestamp"), by)


def hourly_profile(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Mean power and energy per hour of day over all days."""
    return df.groupBy(*by, F.hour("timestamp").alias("hour")).agg(
        F.avg("active_power").alias("avg_power_w"), F.avg("energy").alias("avg_energy_kwh")
    )


def weekday_profile(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Mean power per weekday, Monday = 0."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (
        df.groupBy(*by, F.weekday("timestamp").alias("weekday"))
        .agg(F.avg("active_power").alias("avg_power_w"))
        .select(*by, "weekday", F.element_at(names, F.col("weekday") + 1).alias("day_name"), "avg_power_w")
    )


def consumption_from_daily(daily: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Headline consumption per meter from its ``daily_consumption`` rows.

    Weeks and months with readings are counted from the days; partial periods
    count as whole ones. The trend is the least-squares slope of daily energy on
    the day's ordinal among days with readings, 0 below three days.
    """
    ordinal = F.row_number().over(Window.partitionBy(*by).orderBy("day")) - F.lit(1)
    days = daily.select(*by, "day", "energy_kwh", ordinal.cast("double").alias("_ord"))
    agg = days.groupBy(*by).agg(
        F.sum("energy_kwh").alias("total_energy_kwh"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg("energy_kwh").alias("avg_daily_kwh"),
        F.max("energy_kwh").alias("max_daily_kwh"),
        F.min("energy_kwh").alias("min_daily_kwh"),
        F.count_distinct(week_end("day")).alias("_weeks"),
        F.count_distinct(month_start("day")).alias("_months"),
        F.regr_slope("energy_kwh", "_ord").alias("_slope"),
    )
    return agg.select(
        *by, "total_energy_kwh", "n_days", "avg_daily_kwh", "max_daily_kwh", "min_daily_kwh",
        (F.col("total_energy_kwh") / F.col("_weeks")).alias("avg_weekly_kwh"),
        (F.col("total_energy_kwh") / F.col("_months")).alias("avg_monthly_kwh"),
        F.when(F.col("n_days") >= 3, F.coalesce(F.col("_slope"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("trend_kwh_per_day"),
    )


def consumption_summary(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    return consumption_from_daily(daily_consumption(df, by), by)


def consumption_trend(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    return consumption_summary(df, by).select(*by, "n_days", "trend_kwh_per_day")


def peak_analysis(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Max, mean and min load, when the peak happened, the peak hour of day and the load factor.

    One pass aggregates per (meter, hour of day); a second, tiny one rolls the
    24 hour rows up per meter. Ties go to the earliest timestamp and hour.
    """
    p, ts = F.col("active_power"), F.col("timestamp")
    hourly = df.groupBy(*by, F.hour("timestamp").alias("hour")).agg(
        F.sum("active_power").alias("_sum"),
        F.count("active_power").alias("_n"),
        F.max("active_power").alias("_max"),
        F.min("active_power").alias("_min"),
        F.min_by(ts, F.when(p.isNotNull(), F.struct(-p, ts))).alias("_peak_ts"),
    )
    hour_mean = F.col("_sum") / F.col("_n")
    rolled = hourly.groupBy(*by).agg(
        F.max("_max").alias("max_load_w"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_load_w"),
        F.min("_min").alias("min_load_w"),
        F.min_by("_peak_ts", F.when(F.col("_max").isNotNull(), F.struct(-F.col("_max"), F.col("_peak_ts")))).alias("peak_timestamp"),
        F.min_by("hour", F.when(F.col("_n") > 0, F.struct(-hour_mean, F.col("hour")))).alias("peak_hour_of_day"),
        F.max(F.when(F.col("_n") > 0, hour_mean)).alias("peak_hour_avg_power_w"),
    )
    load_factor = F.when(F.col("max_load_w") == 0, F.lit(0.0)).otherwise(F.col("avg_load_w") / F.col("max_load_w"))
    return rolled.select(
        *by, "max_load_w", "avg_load_w", "min_load_w", "peak_timestamp",
        F.col("peak_hour_of_day").cast("int").alias("peak_hour_of_day"), "peak_hour_avg_power_w",
        load_factor.alias("load_factor"),
    )


def period_peaks(df: DataFrame, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """The day, week and month with the most energy per meter, ties to the earliest label."""
    daily = daily_consumption(df, by).select(*by, "day", "energy_kwh", "max_power_w")
    grains = {
        "day": F.col("day"),
        "week": week_end("day"),
        "month": month_start("day"),
    }
    periods = None
    for grain, label in grains.items():
        g = daily.groupBy(*by, label.alias("period_label")).agg(
            F.sum("energy_kwh").alias("energy_kwh"), F.max("max_power_w").alias("max_power_w")
        ).withColumn("grain", F.lit(grain))
        periods = g if periods is None else periods.unionByName(g)
    best = periods.groupBy(*by, "grain").agg(
        F.min_by(F.struct("period_label", "energy_kwh", "max_power_w"), F.struct(-F.col("energy_kwh"), F.col("period_label"))).alias("b")
    )
    return best.select(*by, "grain", "b.period_label", "b.energy_kwh", "b.max_power_w")


def fleet_peak_contribution(df: DataFrame) -> DataFrame:
    """Per month, the hour in which all meters together used most energy, and each meter's part in it.

    NaN energy adds nothing. Meters without a reading in the peak hour contribute 0.
    The readings are summed per (meter, hour) once; all else follows from that table.
    """
    energy = F.coalesce(F.sum(nan_to_null("energy")), F.lit(0.0))
    by_meter = df.groupBy("device_id", hour_bucket("timestamp", 1).alias("hour")).agg(energy.alias("kwh")).withColumn("month", month_start("hour"))
    fleet = by_meter.groupBy("month", "hour").agg(F.round(F.sum("kwh"), 5).alias("fleet_kwh"))
    peaks = fleet.groupBy("month").agg(F.min_by(F.struct("hour", "fleet_kwh"), F.struct(-F.col("fleet_kwh"), F.col("hour"))).alias("peak"))
    meters = by_meter.join(peaks, "month").groupBy("month", "device_id").agg(
        F.first("peak").alias("peak"), F.max("kwh").alias("own_peak_kwh"),
        F.sum(F.when(F.col("hour") == F.col("peak.hour"), F.col("kwh")).otherwise(0.0)).alias("device_kwh"),
    )
    share = F.when(F.col("peak.fleet_kwh") != 0, F.lit(100.0) * F.col("device_kwh") / F.col("peak.fleet_kwh"))
    return meters.select("month", "device_id", F.col("peak.hour").alias("peak_hour"), "peak.fleet_kwh", "device_kwh", share.alias("share_pct"), "own_peak_kwh")
