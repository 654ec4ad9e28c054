"""Validation jobs over raw deliveries and the profiles of a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import profiling, quality
from wattline.plans import sqlparts as sq
from wattline.sources import readers


def _paths(root: str) -> str:
    return readers.table_path(root, "meter_readings")


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_schema(readers.read_delivery(spark, _paths(root)))


def validate_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_timestamps(readers.read_raw_readings(spark, _paths(root)))


def validate_missing(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_missing(readers.read_raw_readings(spark, _paths(root)))


def validate_ranges(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_ranges(readers.read_raw_readings(spark, _paths(root)))


def validate_power_equation(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_power_equation(readers.read_raw_readings(spark, _paths(root)))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    delivery = readers.read_delivery(spark, _paths(root))
    return quality.validation_report(readers.parse_raw(readers.as_raw(delivery)), quality.schema_is_valid(delivery))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_profile(readers.read_raw_table(spark, _paths(root)))


def physics_residual(spark: SparkSession, root: str) -> DataFrame:
    return profiling.physics_residual(readers.read_raw_readings(spark, _paths(root)))


_P = f"({sq.PARSED_RAW})"

VALIDATE_SCHEMA_SQL = "SELECT NULL::VARCHAR AS \"column\", NULL::VARCHAR AS problem WHERE false"

VALIDATE_TIMESTAMPS_SQL = (
    'SELECT device_id, count(*) FILTER (WHERE "timestamp" IS NULL) AS invalid_timestamps, '
    f'count("timestamp") - count(DISTINCT "timestamp") AS duplicate_timestamps FROM {_P} GROUP BY device_id'
)

VALIDATE_MISSING_SQL = " UNION ALL ".join(
    f"SELECT device_id, '{c}' AS \"column\", count(*) FILTER (WHERE {sq.q(c)} IS NULL) AS n FROM {_P} "
    f"GROUP BY device_id HAVING n > 0"
    for c in sq.MEAS
)

VALIDATE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT device_id, '{c}' AS \"column\", count(*) FILTER (WHERE {sq.q(c)} < {sq.RANGES[c][0]} "
    f"OR {sq.q(c)} > {sq.RANGES[c][1]}) AS n FROM {_P} GROUP BY device_id HAVING n > 0"
    for c in sq.MEAS
)

_E = 'voltage * "current" * power_factor'
_MISMATCH = f"abs(active_power - {_E}) / greatest(abs({_E}), 1e0) > 0.02e0"

VALIDATE_POWER_EQUATION_SQL = (
    f"SELECT device_id, count(*) FILTER (WHERE {_MISMATCH}) AS mismatches FROM {_P} GROUP BY device_id"
)

VALIDATION_REPORT_SQL = (
    f"SELECT device_id, 'rows_in' AS \"check\", '' AS \"column\", count(*) AS n, true AS valid FROM {_P} GROUP BY device_id "
    f"UNION ALL SELECT device_id, 'invalid_timestamps', 'timestamp', invalid_timestamps, true FROM ({VALIDATE_TIMESTAMPS_SQL}) "
    f"UNION ALL SELECT device_id, 'duplicate_timestamps', 'timestamp', duplicate_timestamps, true FROM ({VALIDATE_TIMESTAMPS_SQL}) "
    f"UNION ALL SELECT device_id, 'missing', \"column\", n, true FROM ({VALIDATE_MISSING_SQL}) "
    f"UNION ALL SELECT device_id, 'out_of_range', \"column\", n, true FROM ({VALIDATE_RANGES_SQL}) "
    f"UNION ALL SELECT device_id, 'power_equation_mismatch', 'active_power', mismatches, true FROM ({VALIDATE_POWER_EQUATION_SQL})"
)

_RAW_TS = sq.parse_ts()
_NULL_CELLS = " + ".join(
    [f"count(*) FILTER (WHERE {sq.q(c)} IS NULL OR isnan({sq.q(c)}))" for c in sq.MEAS]
    + [f"count(*) FILTER (WHERE {sq.q(c)} IS NULL)" for c in ("reading_id", "device_id", "timestamp")]
)

DATASET_PROFILE_SQL = (
    "SELECT device_id, n_rows, first_timestamp, last_timestamp, null_cells, duplicate_timestamps, total_energy_kwh, "
    "total_energy_kwh / greatest(floor(epoch(last_timestamp - first_timestamp) / 86400), 1) AS energy_per_day FROM ("
    f"SELECT device_id, count(*) AS n_rows, min(ts) AS first_timestamp, max(ts) AS last_timestamp, "
    f"{_NULL_CELLS} AS null_cells, count(ts) - count(DISTINCT ts) AS duplicate_timestamps, "
    "coalesce(sum(CASE WHEN isnan(energy) THEN NULL ELSE energy END), 0) AS total_energy_kwh "
    f"FROM (SELECT *, {_RAW_TS} AS ts FROM meter_readings) GROUP BY device_id)"
)

PHYSICS_RESIDUAL_SQL = (
    f"SELECT device_id, count(*) AS n_rows, max(abs(active_power - {_E})) AS max_abs_residual, "
    f"avg(active_power - {_E}) AS mean_residual FROM {_P} "
    'WHERE voltage IS NOT NULL AND "current" IS NOT NULL AND power_factor IS NOT NULL AND active_power IS NOT NULL '
    "GROUP BY device_id"
)
