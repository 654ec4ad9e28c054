"""Shared fragments for the DuckDB statements that restate the jobs' results."""

# Reading time from text: date, space or T, time, optional fraction; else NULL.
PARSE_TS = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
    "THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)

MEAS = ("voltage", "current", "power_factor", "frequency", "active_power", "energy")

RANGES = {
    "voltage": (180.0, 270.0),
    "current": (0.0, 40.0),
    "power_factor": (0.30, 1.0),
    "frequency": (47.0, 53.0),
    "active_power": (0.0, 10000.0),
    "energy": (0.0, 10.0),
}


def q(c: str) -> str:
    """Quoted identifier (``current`` and ``timestamp`` are keywords)."""
    return f'"{c}"'


def parse_ts(col: str = '"timestamp"') -> str:
    return PARSE_TS.format(c=col)


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


PARSED_RAW = (
    "SELECT reading_id, device_id, " + parse_ts() + ' AS "timestamp", '
    + ", ".join(f"{nan_null(q(c))} AS {q(c)}" for c in MEAS)
    + " FROM meter_readings"
)

DEDUPED = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY device_id, \"timestamp\" "
    "ORDER BY reading_id) AS rn FROM (" + PARSED_RAW + ") WHERE \"timestamp\" IS NOT NULL) WHERE rn = 1"
)


def _interp(name: str) -> str:
    c = q(name)
    pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN p END IGNORE NULLS) OVER wu"
    pv = f"last_value({c} IGNORE NULLS) OVER wu"
    np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN p END IGNORE NULLS) OVER wd"
    nv = f"first_value({c} IGNORE NULLS) OVER wd"
    return (
        f"CASE WHEN {c} IS NOT NULL THEN {c} "
        f"WHEN ({pp}) IS NOT NULL AND ({np_}) IS NOT NULL THEN ({pv}) + (({nv}) - ({pv})) * (p - ({pp})) / (({np_}) - ({pp})) "
        f"WHEN ({pp}) IS NOT NULL THEN ({pv}) ELSE ({nv}) END AS {c}"
    )


INTERPOLATED = (
    'SELECT device_id, "timestamp", reading_id, ' + ", ".join(_interp(c) for c in MEAS)
    + ' FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp") - 1 AS p FROM ('
    + DEDUPED + ")) WINDOW wu AS (PARTITION BY device_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    "wd AS (PARTITION BY device_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)


def clamp(name: str) -> str:
    lo, hi = RANGES[name]
    c = q(name)
    return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END"


CLIPPED_INTERPOLATED = (
    'SELECT device_id, "timestamp", reading_id, ' + ", ".join(f"{clamp(c)} AS {q(c)}" for c in MEAS)
    + " FROM (" + INTERPOLATED + ")"
)

_P = 'round_even(voltage * "current" * power_factor * 1e2, 0) / 1e2'

RECOMPUTED = (
    'SELECT device_id, "timestamp", reading_id, voltage, "current", power_factor, frequency, active_power, '
    "round_even(active_power * 1e0 / 1e3 * 1e5, 0) / 1e5 AS energy FROM ("
    'SELECT device_id, "timestamp", reading_id, voltage, "current", power_factor, frequency, '
    + _P + " AS active_power FROM (" + CLIPPED_INTERPOLATED + "))"
)

CLEANED = (
    "SELECT * FROM (" + RECOMPUTED + ") WHERE "
    + " AND ".join(f"{q(c)} IS NOT NULL" for c in MEAS)
)
