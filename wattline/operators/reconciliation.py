"""Cleaned deliveries against the readings store of the same meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import calendar_day, nan_to_null, parse_reading_time


def energy_by_day(readings: DataFrame, side: str) -> DataFrame:
    """Readings and energy per meter and day; NaN energy adds nothing."""
    return readings.groupBy("device_id", calendar_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias(f"{side}_rows"), F.coalesce(F.sum(nan_to_null("energy")), F.lit(0.0)).alias(f"{side}_kwh")
    )


def reconcile_energy(cleaned: DataFrame, stored: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Per meter and day, energy of the deliveries against energy in the store.

    Both sides are summed before they meet. A day disagrees when only one side has
    readings or when the sums differ by more than ``tolerance`` of the delivered energy.
    Every stored row counts, repeats included; stored rows whose time does not parse are left out.
    """
    typed = stored.withColumn("timestamp", parse_reading_time("timestamp")).where("timestamp IS NOT NULL")
    delivered, held = energy_by_day(cleaned, "delivered"), energy_by_day(typed, "stored")
    same = delivered["device_id"].eqNullSafe(held["device_id"]) & (delivered["day"] == held["day"])
    none = lambda name: F.coalesce(F.col(name), F.lit(0))
    one_sided = F.col("delivered_rows").isNull() | F.col("stored_rows").isNull()
    apart = F.abs(F.col("stored_kwh") - F.col("delivered_kwh")) > F.lit(tolerance) * F.col("delivered_kwh")
    return delivered.join(held, same, "full_outer").select(
        F.coalesce(delivered["device_id"], held["device_id"]).alias("device_id"), F.coalesce(delivered["day"], held["day"]).alias("day"),
        none("delivered_rows").alias("delivered_rows"), none("stored_rows").alias("stored_rows"),
        none("delivered_kwh").alias("delivered_kwh"), none("stored_kwh").alias("stored_kwh"), (one_sided | apart).alias("disagrees"),
    )


def missing_readings(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Cleaned readings whose meter and time the store does not have; measurements are not compared."""
    held = stored.select(F.col("device_id").alias("held_id"), parse_reading_time("timestamp").alias("held_at")).where("held_at IS NOT NULL")
    return cleaned.join(held, (cleaned["device_id"] == held["held_id"]) & (cleaned["timestamp"] == held["held_at"]), "left_anti")
