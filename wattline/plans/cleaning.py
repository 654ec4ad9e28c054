"""Jobs over raw deliveries (``meter_readings``): reading, cleaning, its audit,
the batch preprocessing job and the per-meter views built on cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import cleaning as ops
from wattline.operators import consumption, quality
from wattline.plans import sqlparts as sq
from wattline.session import output_dir
from wattline.settings import DEFAULTS, MEASUREMENTS, REQUIRED_COLUMNS, Settings
from wattline.sources import readers
from wattline.sources.commits import CommitLog, new_part


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return readers.read_raw_readings(spark, readers.table_path(root, "meter_readings"))


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root)


def drop_bad_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_bad_timestamps(_raw(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_readings(_raw(spark, root))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.interpolate_gaps(_raw(spark, root))


def clip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return ops.clip_ranges(_raw(spark, root)).select("reading_id", "device_id", *MEASUREMENTS)


def recompute_physics(spark: SparkSession, root: str) -> DataFrame:
    return ops.recompute_physics(_raw(spark, root)).select("reading_id", "device_id", "active_power", "energy")


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_readings(_raw(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    flagged = ops.clean_with_flags(_raw(spark, root))
    return ops.drop_incomplete(flagged.select(*ops.READING_COLUMNS))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.cleaning_audit(_raw(spark, root))


def normalise_readings(spark: SparkSession, root: str) -> DataFrame:
    out = ops.normalise_readings(_raw_text_measures(spark, root))
    return out.select("reading_id", "device_id", "timestamp", *MEASUREMENTS, "rejected")


def _raw_text_measures(spark: SparkSession, root: str) -> DataFrame:
    raw = readers.read_raw_table(spark, readers.table_path(root, "meter_readings"))
    from wattline.functions.columns import nan_to_null

    return raw.withColumns({c: nan_to_null(c) for c in MEASUREMENTS})


def fleet_daily_cost(spark: SparkSession, root: str, tariff_per_kwh: float = 8.0) -> DataFrame:
    """Daily energy and cost per meter, from raw deliveries through cleaning."""
    cleaned = ops.clean_readings(_raw(spark, root))
    daily = consumption.daily_consumption(cleaned)
    return daily.select(
        "device_id", "day", "energy_kwh", "samples",
        (F.col("energy_kwh") * F.lit(float(tariff_per_kwh))).alias("estimated_cost"),
    )


def device_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Validation faults per meter and the share of its rows surviving cleaning."""
    parsed = _raw(spark, root)
    rows_out = ops.clean_readings(parsed).groupBy("device_id").agg(F.count(F.lit(1)).alias("rows_out"))
    return quality.scorecard(parsed, rows_out)


def preprocess(spark: SparkSession, raw_path: str, out_path: str, settings: Settings = DEFAULTS, fmt: str | None = None) -> DataFrame:
    """The batch preprocessing job.

    Checks the columns and types of the files themselves and refuses the run,
    writing nothing, when they are invalid. Otherwise cleans every meter and writes the
    validation report, the cleaned readings partitioned by reading date, and the
    cleaning audit into a folder of its own. Only when all three are complete do
    they take the place of the earlier run's (see ``preprocessed``), so a run that fails at
    any point leaves the earlier output readable. Returns the cleaned table as written.
    """
    delivery = readers.read_delivery(spark, raw_path, fmt)
    findings = quality.validate_schema(delivery, (*REQUIRED_COLUMNS, "device_id")).collect()
    if findings:
        raise ValueError(f"invalid readings input, run refused: {[tuple(r) for r in findings]}")
    parsed = readers.parse_raw(readers.as_raw(delivery))
    log = CommitLog(spark, f"{out_path}/commits")
    run = new_part("run")
    folder = f"{out_path}/{run}"
    quality.validation_report(parsed, True, settings).write.parquet(f"{folder}/validation_report")
    # Written once with the flags of each row: complete rows are the cleaned table, and all rows feed the audit.
    flagged = ops.clean_with_flags(parsed, settings).withColumns({"complete": ~F.col("_incomplete"), "reading_date": F.to_date("timestamp")})
    flagged.hint("rebalance", "complete", "reading_date").write.partitionBy("complete", "reading_date").parquet(f"{folder}/readings")
    ops.cleaning_audit(parsed, _flagged(spark, folder), settings).write.parquet(f"{folder}/cleaning_audit")
    log.add(run, replaces=log.live())
    return preprocessed(spark, out_path)


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    flags = [f"_{step}_{c} boolean" for c in MEASUREMENTS for step in ("null", "clip")]
    columns = ["device_id string", "timestamp timestamp_ntz", "reading_id bigint", *[f"{c} double" for c in MEASUREMENTS], *flags]
    schema = ", ".join([*columns, "_incomplete boolean", "complete boolean", "reading_date date"])
    return spark.read.schema(schema).parquet(f"{folder}/readings")


def preprocessed(spark: SparkSession, out_path: str, table: str = "readings") -> DataFrame:
    """``readings``, ``validation_report`` or ``cleaning_audit`` of the last complete run under ``out_path``."""
    runs = CommitLog(spark, f"{out_path}/commits").live()
    if not runs:
        raise FileNotFoundError(f"no complete preprocessing run under {out_path}")
    folder = f"{out_path}/{runs[-1]}"
    if table == "readings":
        return _flagged(spark, folder).where("complete").select(*ops.READING_COLUMNS)
    return spark.read.parquet(f"{folder}/{table}")


def preprocess_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return preprocess(spark, readers.table_path(root, "meter_readings"), output_dir(spark, "preprocess"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.
# ---------------------------------------------------------------------------

READ_RAW_READINGS_SQL = sq.PARSED_RAW

DROP_BAD_TIMESTAMPS_SQL = f'SELECT * FROM ({sq.PARSED_RAW}) WHERE "timestamp" IS NOT NULL'

DEDUPE_READINGS_SQL = (
    'SELECT device_id, "timestamp", reading_id, ' + ", ".join(sq.q(c) for c in sq.MEAS) + f" FROM ({sq.DEDUPED})"
)

INTERPOLATE_GAPS_SQL = sq.INTERPOLATED

CLIP_RANGES_SQL = (
    "SELECT reading_id, device_id, " + ", ".join(f"{sq.clamp(c)} AS {sq.q(c)}" for c in sq.MEAS)
    + f" FROM ({sq.PARSED_RAW})"
)

RECOMPUTE_PHYSICS_SQL = (
    "SELECT reading_id, device_id, active_power, round_even(active_power * 1e0 / 1e3 * 1e5, 0) / 1e5 AS energy FROM ("
    'SELECT reading_id, device_id, round_even(voltage * "current" * power_factor * 1e2, 0) / 1e2 AS active_power '
    f"FROM ({sq.PARSED_RAW}))"
)

CLEAN_READINGS_SQL = sq.CLEANED
DROP_INCOMPLETE_SQL = sq.CLEANED
PREPROCESS_RAW_READINGS_SQL = sq.CLEANED

FLEET_DAILY_COST_SQL = (
    'SELECT device_id, CAST("timestamp" AS DATE)::TIMESTAMP AS day, coalesce(sum(energy), 0) AS energy_kwh, '
    "count(active_power) AS samples, coalesce(sum(energy), 0) * 8.0e0 AS estimated_cost "
    f"FROM ({sq.CLEANED}) GROUP BY ALL"
)

_RAW_COUNTS = (
    'SELECT device_id, count(*) AS rows_in, count(*) FILTER (WHERE "timestamp" IS NULL) AS bad, '
    'count("timestamp") AS parsed FROM (' + sq.PARSED_RAW + ") GROUP BY device_id"
)


def _audit_sql() -> str:
    null_counts = ", ".join(f"count(*) FILTER (WHERE {sq.q(c)} IS NULL) AS n_{c}" for c in sq.MEAS)
    clip_counts = ", ".join(
        f"count(*) FILTER (WHERE {sq.q(c)} < {sq.RANGES[c][0]} OR {sq.q(c)} > {sq.RANGES[c][1]}) AS c_{c}" for c in sq.MEAS
    )
    dedup = f"SELECT device_id, count(*) AS deduped, {null_counts} FROM ({sq.DEDUPED}) GROUP BY device_id"
    clip = f"SELECT device_id, {clip_counts} FROM ({sq.INTERPOLATED}) GROUP BY device_id"
    incomplete = (
        "SELECT device_id, count(*) FILTER (WHERE " + " OR ".join(f"{sq.q(c)} IS NULL" for c in sq.MEAS)
        + f") AS incomplete FROM ({sq.RECOMPUTED}) GROUP BY device_id"
    )
    base = (
        "SELECT r.device_id, r.rows_in, r.bad, r.parsed, coalesce(d.deduped, 0) AS deduped, "
        + ", ".join(f"coalesce(d.n_{c}, 0) AS n_{c}, coalesce(c.c_{c}, 0) AS c_{c}" for c in sq.MEAS)
        + ", coalesce(i.incomplete, 0) AS incomplete "
        f"FROM ({_RAW_COUNTS}) r LEFT JOIN ({dedup}) d USING (device_id) LEFT JOIN ({clip}) c USING (device_id) "
        f"LEFT JOIN ({incomplete}) i USING (device_id)"
    )
    parts = [
        "SELECT device_id, 'rows_in' AS step, '' AS \"column\", rows_in AS n FROM base",
        "SELECT device_id, 'dropped_bad_timestamps', '', bad FROM base",
        "SELECT device_id, 'dropped_duplicates', '', parsed - deduped FROM base",
    ]
    parts += [f"SELECT device_id, 'interpolated', '{c}', n_{c} FROM base WHERE n_{c} > 0" for c in sq.MEAS]
    parts += [f"SELECT device_id, 'clipped', '{c}', c_{c} FROM base WHERE c_{c} > 0" for c in sq.MEAS]
    parts += [
        "SELECT device_id, 'recomputed', '', deduped FROM base",
        "SELECT device_id, 'dropped_incomplete', '', incomplete FROM base",
        "SELECT device_id, 'rows_out', '', deduped - incomplete FROM base",
    ]
    return f"WITH base AS ({base}) " + " UNION ALL ".join(parts)


CLEANING_AUDIT_SQL = _audit_sql()
