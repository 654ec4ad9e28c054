"""Descriptive profiles of readings: store summary, delivery profile, statistics,
correlations, histograms and the physics residual."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import parse_reading_time
from wattline.operators.quality import with_repeats
from wattline.settings import MEASUREMENTS


def store_summary(stored: DataFrame) -> DataFrame:
    """Per meter summary of the readings store, repeats and out-of-range values included."""
    ts = parse_reading_time("timestamp")
    return stored.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
        F.coalesce(F.sum("energy"), F.lit(0.0)).alias("total_energy_kwh"),
        F.avg("active_power").alias("avg_power_w"),
        F.max("active_power").alias("max_power_w"),
        F.min("active_power").alias("min_power_w"),
        F.avg("voltage").alias("avg_voltage"),
        F.avg("power_factor").alias("avg_power_factor"),
        F.count_if(F.col("anomaly_status") == F.lit("ANOMALY")).alias("anomaly_count"),
    )


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Per meter profile of a raw delivery (``raw`` as stored: timestamp text, NaN kept)."""
    ts = parse_reading_time("timestamp")
    missing = [F.col(c).isNull() | F.isnan(c) for c in MEASUREMENTS]
    missing += [F.col(c).isNull() for c in ("reading_id", "device_id", "timestamp")]
    null_cells = sum((F.count_if(m) for m in missing), F.lit(0))
    energy = F.nanvl(F.col("energy"), F.lit(None).cast("double"))
    agg = raw.select("*", ts.alias("_ts"), energy.alias("_e")).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("_ts").alias("first_timestamp"),
        F.max("_ts").alias("last_timestamp"),
        null_cells.cast("bigint").alias("null_cells"),
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("total_energy_kwh"),
    )
    # The times are naive: a day has 24 hours whatever the session's time zone does.
    whole_days = F.timestamp_diff("DAY", F.col("first_timestamp"), F.col("last_timestamp"))
    profile = with_repeats(raw.select("device_id", ts.alias("timestamp")), agg)
    return profile.select(
        "device_id", "n_rows", "first_timestamp", "last_timestamp", "null_cells", "duplicate_timestamps", "total_energy_kwh",
        (F.col("total_energy_kwh") / F.greatest(whole_days, F.lit(1))).alias("energy_per_day"),
    )


def describe_readings(df: DataFrame, columns: tuple[str, ...] = MEASUREMENTS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per meter and column.

    One grouped pass computes every statistic; only the small result is unpivoted.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
            F.min(c).alias(f"{c}__min"), F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.groupBy("device_id").agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        ) for c in columns
    ])
    return wide.select("device_id", F.explode(rows).alias("s")).select("device_id", "s.*")


def correlation_matrix(df: DataFrame, columns: tuple[str, ...] = MEASUREMENTS) -> DataFrame:
    """Pearson correlation of every pair of columns per meter, long form.

    Pairs use rows where both values are present; the result is null when either
    side is constant there or fewer than two rows remain.
    """
    pairs = list(combinations(columns, 2))

    def corr(a: str, b: str):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))

    aggs = [corr(a, b).alias(f"{a}__{b}") for a, b in pairs]
    wide = df.groupBy("device_id").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.nanvl(F.col(f"{a}__{b}"), F.lit(None).cast("double")).alias("corr"))
        for a, b in pairs
    ])
    out = wide.select("device_id", F.explode(rows).alias("s")).select("device_id", "s.*")
    clamped = F.least(F.greatest(F.col("corr"), F.lit(-1.0)), F.lit(1.0))
    return out.withColumn("corr", F.when(F.col("corr").isNotNull(), clamped))


def histogram(df: DataFrame, column: str = "voltage", bins: int = 50) -> DataFrame:
    """Equal-width histogram of ``column`` per meter between its min and max, empty bins included.

    Per-meter bounds are one small aggregate joined back; bin counts are a
    partial aggregate; the full bin grid comes from the bounds table alone.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    x = F.col(column)
    bounds = df.groupBy("device_id").agg(F.min(x).alias("lo"), F.max(x).alias("hi")).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    raw_bin = F.floor((x - F.col("lo")) / width)
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counts = (
        df.where(x.isNotNull()).join(bounds, "device_id")
        .groupBy("device_id", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.lit(bins - 1))
    grid = bounds.select(
        "device_id", "lo", "hi", F.explode(F.sequence(F.lit(0), n_bins)).alias("bin")
    ).select(
        "device_id", "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_low"),
        F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(width).alias("_w"),
    ).withColumn("bin_high", F.col("bin_low") + F.col("_w")).drop("_w")
    return grid.join(counts, ["device_id", "bin"], "left").select(
        "device_id", "bin", "bin_low", "bin_high", F.coalesce(F.col("count"), F.lit(0)).alias("count")
    )


def physics_residual(readings: DataFrame) -> DataFrame:
    """How far reported active power strays from V*I*PF per meter (rows with gaps ignored)."""
    cols = ("voltage", "current", "power_factor", "active_power")
    usable = readings
    for c in cols:
        usable = usable.where(F.col(c).isNotNull() & ~F.isnan(c))
    residual = F.col("active_power") - F.col("voltage") * F.col("current") * F.col("power_factor")
    return usable.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.abs(residual)).alias("max_abs_residual"),
        F.avg(residual).alias("mean_residual"),
    )


def interval_gaps(df: DataFrame, interval_minutes: int = 60, chunk_rows: int = 16384) -> DataFrame:
    """Per meter: readings, gaps between consecutive readings longer than one interval,
    intervals missing in total, and the longest gap in missing intervals.

    The previous reading per meter comes from the chunked look-back window, so a
    long series is never handled by one task.
    """
    from wattline.functions.series import POS, lookback_windows, with_positions

    positioned = with_positions(df.select("device_id", "timestamp", "seq"), ["device_id"], "timestamp", ["seq"])
    prev = lookback_windows(positioned, ["device_id"], 1, lambda w: {"_prev": F.lag("timestamp", 1).over(w)}, chunk_rows)
    step_min = F.timestamp_diff("SECOND", F.col("_prev"), F.col("timestamp")) / F.lit(60.0)
    missing = F.when(step_min > F.lit(float(interval_minutes)), step_min / F.lit(float(interval_minutes)) - F.lit(1.0))
    return prev.drop(POS).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(missing).alias("n_gaps"),
        F.coalesce(F.sum(missing), F.lit(0.0)).alias("missing_intervals"),
        F.coalesce(F.max(missing), F.lit(0.0)).alias("longest_gap_intervals"),
    )
