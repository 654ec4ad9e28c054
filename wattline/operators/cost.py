"""Energy cost at a flat tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.consumption import consumption_from_daily, daily_consumption

# Multipliers of the base tariff for the sensitivity table.
TARIFF_SCALES = (0.5, 0.75, 1.0, 1.25, 1.5)


def _check_tariff(tariff_per_kwh: float) -> float:
    if tariff_per_kwh is None or tariff_per_kwh < 0:
        raise ValueError(f"tariff_per_kwh must be non-negative, got {tariff_per_kwh}")
    return float(tariff_per_kwh)


def estimate_cost(df: DataFrame, tariff_per_kwh: float = 8.0, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Total energy times the tariff per meter; a negative energy value fails the job."""
    tariff = _check_tariff(tariff_per_kwh)
    checked = F.when(F.col("energy") < 0, F.raise_error(F.lit("estimate_cost: negative energy"))).otherwise(F.col("energy"))
    return df.groupBy(*by).agg(F.coalesce(F.sum(checked), F.lit(0.0)).alias("energy_kwh")).withColumn(
        "estimated_cost", F.col("energy_kwh") * F.lit(tariff)
    )


def daily_cost(df: DataFrame, tariff_per_kwh: float = 8.0, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Daily consumption with its estimated cost (no sign check)."""
    return daily_consumption(df, by).withColumn("estimated_cost", F.col("energy_kwh") * F.lit(float(tariff_per_kwh)))


def cost_summary(df: DataFrame, tariff_per_kwh: float = 8.0, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Total cost and mean daily energy priced over a day, week, 30-day month and year."""
    tariff = F.lit(_check_tariff(tariff_per_kwh))
    s = consumption_from_daily(daily_consumption(df, by), by)
    daily_cost_col = F.col("avg_daily_kwh") * tariff
    return s.select(
        *by, tariff.alias("tariff_per_kwh"), "total_energy_kwh",
        (F.col("total_energy_kwh") * tariff).alias("total_cost"),
        "avg_daily_kwh",
        daily_cost_col.alias("estimated_daily_cost"),
        (daily_cost_col * F.lit(7.0)).alias("estimated_weekly_cost"),
        (daily_cost_col * F.lit(30.0)).alias("estimated_monthly_cost"),
        (daily_cost_col * F.lit(365.0)).alias("estimated_yearly_cost"),
        "n_days",
    )


def tariff_rates(tariff_per_kwh: float) -> list[float]:
    """The scaled tariffs, rounded to 2 places, repeats kept once, in scale order."""
    rates: list[float] = []
    for scale in TARIFF_SCALES:
        r = round(float(tariff_per_kwh) * scale, 2)
        if r not in rates:
            rates.append(r)
    return rates


def tariff_sensitivity(df: DataFrame, tariff_per_kwh: float = 8.0, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Monthly (30-day) and yearly cost of each meter's mean daily energy at scaled tariffs."""
    from wattline.functions.columns import round_half_even

    s = consumption_from_daily(daily_consumption(df, by), by)
    rates = F.array(*[F.lit(r) for r in tariff_rates(_check_tariff(tariff_per_kwh))])
    return s.select(*by, "avg_daily_kwh", F.explode(rates).alias("rate")).select(
        *by, "rate",
        round_half_even(F.col("avg_daily_kwh") * F.lit(30.0) * F.col("rate"), 2).alias("monthly_cost"),
        round_half_even(F.col("avg_daily_kwh") * F.lit(365.0) * F.col("rate"), 2).alias("yearly_cost"),
    )
