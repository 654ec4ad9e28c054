"""Time parsing, calendar labels, rounding and clamping as Spark Columns.

Everything here works on ``TIMESTAMP_NTZ`` (naive wall-clock time), so results
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time layout: date, a space or 'T', time, optional fraction.
# Anything else (date only, zone offsets, day-first, blanks) is unparseable.
READING_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(c: str | Column) -> Column:
    """Text to ``TIMESTAMP_NTZ``; null unless the text names a real calendar time."""
    text = _col(c)
    return F.when(text.rlike(READING_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def reading_time_text(c: str | Column) -> Column:
    """A typed time as stored text, ``yyyy-MM-ddTHH:mm:ss``; fractions of a second are cut off."""
    return F.translate(F.substring(_col(c).cast("string"), 1, 19), " ", "T")


def whole_second(c: str | Column) -> Column:
    """A naive time without its fraction of a second."""
    return F.substring(_col(c).cast("string"), 1, 19).try_cast("timestamp_ntz")


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into null (Spark orders NaN above every number)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c: str | Column, places: int) -> Column:
    """Scale, round half to even, unscale: 0.125 -> 0.12, 1.005 -> 1.0, 8.345 -> 8.35."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; null stays null."""
    x = _col(c)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def calendar_day(ts: str | Column) -> Column:
    """Midnight of the reading's date."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def week_end(ts: str | Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``ts``: its Sunday at 00:00."""
    d = F.to_date(_col(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d)).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First day of the reading's month at 00:00."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def hour_bucket(ts: str | Column, width_hours: int) -> Column:
    """Start of the ``width_hours``-wide bucket holding ``ts``, counted from midnight."""
    if width_hours <= 0 or 24 % width_hours:
        raise ValueError(f"bucket width must divide 24 hours, got {width_hours}")
    t = _col(ts)
    start_hour = F.floor(F.hour(t) / F.lit(width_hours)) * F.lit(width_hours)
    return calendar_day(t) + F.make_dt_interval(F.lit(0), start_hour.cast("int"))
