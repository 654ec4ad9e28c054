"""Cleaning of raw deliveries, per meter, in a fixed order with an audit trail.

Order (it changes results): (1) drop unparseable timestamps, (2) keep the
earliest delivered reading per meter and instant, (3) interpolate nulls over
row position, (4) clamp into valid ranges, (5) recompute power and energy from
V, I and PF, (6) drop rows still incomplete. The whole chain shuffles the data
once, by (meter, day); see ``wattline.functions.series``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import clamp, round_half_even
from wattline.functions.series import BUCKET, POS, bucketed, fill_linear, with_positions
from wattline.settings import DEFAULT_DEVICE_ID, DEFAULTS, MEASUREMENTS, Settings

READING_COLUMNS = ["device_id", "timestamp", "reading_id", *MEASUREMENTS]
#: Readings that a task cleans, about: more readings make more tasks, not tasks that need more memory.
TASK_READINGS = 500_000


def drop_bad_timestamps(parsed: DataFrame) -> DataFrame:
    """Keep rows whose timestamp parsed (``parsed`` comes from ``read_raw_readings``)."""
    return parsed.where(F.col("timestamp").isNotNull())


def _dedupe_bucketed(parsed: DataFrame) -> DataFrame:
    valid = bucketed(drop_bad_timestamps(parsed), ["device_id"], partitions=-(-parsed.count() // TASK_READINGS))
    first = F.min(F.struct("reading_id", *MEASUREMENTS)).alias("r")
    return valid.groupBy("device_id", BUCKET, "timestamp").agg(first).select(
        "device_id", BUCKET, "timestamp", "r.*"
    )


def dedupe_readings(parsed: DataFrame) -> DataFrame:
    """One row per meter and instant: the lowest ``reading_id`` among its copies and re-reads."""
    return _dedupe_bucketed(parsed).select(*READING_COLUMNS)


def interpolate_gaps(parsed: DataFrame, columns: tuple[str, ...] = MEASUREMENTS) -> DataFrame:
    """Dedupe, then fill each measurement's nulls linearly over row position per meter."""
    positioned = with_positions(_dedupe_bucketed(parsed), ["device_id"], keep_bucket=True)
    return fill_linear(positioned, ["device_id"], list(columns)).select(*READING_COLUMNS)


def clip_ranges(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clamp every measurement present into its valid range, row by row; null stays null."""
    return df.withColumns({c: clamp(c, *settings.ranges[c]) for c in MEASUREMENTS if c in df.columns})


def physics_columns(voltage: Column, current: Column, power_factor: Column, settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """P = round(V*I*PF, 2) and E = round(P*hours/1000, 5), half to even; not clamped."""
    power = round_half_even(voltage * current * power_factor, 2)
    energy = round_half_even(power * F.lit(settings.interval_hours) / F.lit(1000.0), 5)
    return power, energy


def recompute_physics(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Overwrite ``active_power`` and ``energy`` from V, I and PF."""
    power, _ = physics_columns(F.col("voltage"), F.col("current"), F.col("power_factor"), settings)
    df = df.withColumn("active_power", power)
    return df.withColumn("energy", round_half_even(F.col("active_power") * F.lit(settings.interval_hours) / F.lit(1000.0), 5))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows still lacking a required value after interpolation."""
    return df.dropna(subset=["device_id", "timestamp", *MEASUREMENTS])


def clean_with_flags(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Steps 2 to 5 on the parsed rows, keeping per-row flags for the audit.

    Flags: ``_null_<c>`` (null after dedupe), ``_clip_<c>`` (outside its range
    after interpolation), ``_incomplete`` (a null left after step 5).
    """
    deduped = _dedupe_bucketed(parsed)
    flagged = deduped.withColumns({f"_null_{c}": F.col(c).isNull() for c in MEASUREMENTS})
    positioned = with_positions(flagged, ["device_id"], keep_bucket=True)
    filled = fill_linear(positioned, ["device_id"], list(MEASUREMENTS))
    clip_flags = {}
    for c in MEASUREMENTS:
        lo, hi = settings.ranges[c]
        clip_flags[f"_clip_{c}"] = F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False))
    out = recompute_physics(clip_ranges(filled.withColumns(clip_flags), settings), settings)
    incomplete = F.lit(False)
    for c in MEASUREMENTS:
        incomplete = incomplete | F.col(c).isNull()
    return out.withColumn("_incomplete", incomplete).drop(POS, BUCKET)


def clean_readings(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The cleaned series: one row per surviving meter and instant."""
    flagged = clean_with_flags(parsed, settings)
    return flagged.where(~F.col("_incomplete")).select(*READING_COLUMNS)


def cleaning_audit(parsed: DataFrame, flagged: DataFrame | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Per meter, what each cleaning step dropped, filled, clamped or recomputed.

    Long form (device_id, step, column, n); column is '' for row steps. Row steps
    are listed for every meter, zeros included; column steps only where n > 0.
    ``flagged`` may be passed when ``clean_with_flags`` was already materialised.
    """
    flagged = clean_with_flags(parsed, settings) if flagged is None else flagged
    raw = parsed.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("timestamp").isNull()).alias("bad"),
        F.count("timestamp").alias("parsed"),
    )
    kept = flagged.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(F.col("_incomplete")).alias("incomplete"),
        *[F.count_if(F.col(f"_null_{c}")).alias(f"_null_{c}") for c in MEASUREMENTS],
        *[F.count_if(F.col(f"_clip_{c}")).alias(f"_clip_{c}") for c in MEASUREMENTS],
    )
    both = raw.join(kept, "device_id", "left").na.fill(0)

    def entry(step: str, column: str, n: Column, always: bool) -> Column:
        return F.struct(F.lit(step).alias("step"), F.lit(column).alias("column"), n.cast("bigint").alias("n"), F.lit(always).alias("always"))

    deduped = F.col("deduped")
    entries = [
        entry("rows_in", "", F.col("rows_in"), True),
        entry("dropped_bad_timestamps", "", F.col("bad"), True),
        entry("dropped_duplicates", "", F.col("parsed") - deduped, True),
    ]
    entries += [entry("interpolated", c, F.col(f"_null_{c}"), False) for c in MEASUREMENTS]
    entries += [entry("clipped", c, F.col(f"_clip_{c}"), False) for c in MEASUREMENTS]
    entries += [
        entry("recomputed", "", deduped, True),
        entry("dropped_incomplete", "", F.col("incomplete"), True),
        entry("rows_out", "", deduped - F.col("incomplete"), True),
    ]
    return (
        both.select("device_id", F.explode(F.array(*entries)).alias("s"))
        .where(F.col("s.always") | (F.col("s.n") > 0))
        .select("device_id", "s.step", "s.column", "s.n")
    )


def normalise_readings(df: DataFrame, now: Column | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalise readings for the store, row by row, without range checks.

    ``rejected`` is true when V, I, PF or frequency is missing; then power and
    energy are null. Otherwise power is kept unless null or 0 (then V*I*PF,
    unrounded) and energy is kept unless null (then P*hours/1000). A missing
    device id becomes the default one; a missing or empty time becomes ``now``
    (the ingest time as ``yyyy-MM-ddTHH:mm:ss`` unless given).
    """
    if now is None:
        now = F.date_format(F.localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    v, i, pf, f = (F.col(c) for c in ("voltage", "current", "power_factor", "frequency"))
    rejected = v.isNull() | i.isNull() | pf.isNull() | f.isNull()
    power = F.when(rejected, F.lit(None).cast("double")).when(
        F.col("active_power").isNull() | (F.col("active_power") == 0), v * i * pf
    ).otherwise(F.col("active_power"))
    energy = F.when(rejected, F.lit(None).cast("double")).when(
        F.col("energy").isNull(), power * F.lit(settings.interval_hours) / F.lit(1000.0)
    ).otherwise(F.col("energy"))
    ts_text = F.col("timestamp").cast("string")
    timestamp = F.when(ts_text.isNotNull() & (ts_text != F.lit("")), ts_text).otherwise(now)
    passthrough = [c for c in df.columns if c not in {"device_id", "timestamp", *MEASUREMENTS}]
    return df.select(
        *passthrough,
        F.coalesce(F.col("device_id"), F.lit(DEFAULT_DEVICE_ID)).alias("device_id"),
        timestamp.alias("timestamp"),
        v.alias("voltage"), i.alias("current"), pf.alias("power_factor"), f.alias("frequency"),
        power.alias("active_power"), energy.alias("energy"),
        rejected.alias("rejected"),
    )
