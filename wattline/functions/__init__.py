"""Column-level building blocks, all built-in Spark expressions."""

from wattline.functions.columns import (
    calendar_day,
    clamp,
    hour_bucket,
    month_start,
    nan_to_null,
    parse_reading_time,
    reading_time_text,
    round_half_even,
    week_end,
    whole_second,
)

__all__ = [
    "calendar_day", "clamp", "hour_bucket", "month_start", "nan_to_null",
    "parse_reading_time", "round_half_even", "week_end",
]
