"""Broker message bodies to readings, and readings to message bodies.

Parsing judges each message by the payload rules; the first failure wins:

1. ``invalid_json``   not valid JSON (empty text, bare NaN and repeated keys included)
2. ``not_object``     valid JSON that is not an object
3. ``missing_fields`` voltage, current, power_factor or frequency absent
4. ``non_numeric``    one of those null or not a number (numeric text and true/false count)
5. ``out_of_range``   one of those outside its valid range
6. ``bad_optional``   active_power or energy present, non-null and not numeric, or a
                      timestamp that is not an ISO date-time

Accepted rows get defaults: device id ``ENERGY_NODE_01``, time of receipt,
power V*I*PF (unrounded), energy power*hours/1000; ``mode`` is 'MQTT'.
Everything runs as JSON/VARIANT expressions, so it works on batch and streaming
frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import parse_reading_time
from wattline.settings import DEFAULT_DEVICE_ID, DEFAULTS, Settings

REQUIRED = ("voltage", "current", "power_factor", "frequency")
READING_FIELDS = ("device_id", "timestamp", "voltage", "current", "power_factor", "frequency", "active_power", "energy")


def parse_payloads(messages: DataFrame, payload: str = "payload", received_at: str = "received_at",
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Judge every message: ``accepted``, ``reject_reason`` and the reading fields (null when rejected).

    Other input columns (except the payload and topic) are kept. The body is
    parsed once into a VARIANT; every rule reads that value.

    Each stage's result comes out of a one-element ``explode``: the optimizer
    cannot substitute a generator's output into later filters or projections, so
    a filter on ``accepted`` does not re-parse the body once per rule.
    """
    keep = [c for c in messages.columns if c not in (payload, "topic")]
    # Valid JSON is an object exactly when its first non-blank character is '{'.
    is_object = F.col(payload).rlike(r"\A\s*\{")
    parsed = messages.select(
        *keep, F.explode(F.array(F.struct(F.try_parse_json(F.col(payload)).alias("v"), is_object.alias("o")))).alias("_p")
    ).select(*keep, F.col("_p.v").alias("_v"), F.col("_p.o").alias("_o"))
    v = F.col("_v")

    def present(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "variant").isNotNull()

    def number(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "double")

    def json_null(name: str) -> Column:
        return F.coalesce(F.is_variant_null(F.try_variant_get(v, f"$.{name}", "variant")), F.lit(False))

    missing = F.lit(False)
    non_numeric = F.lit(False)
    out_of_range = F.lit(False)
    for name in REQUIRED:
        lo, hi = settings.ranges[name]
        missing = missing | ~present(name)
        non_numeric = non_numeric | number(name).isNull()
        out_of_range = out_of_range | ~number(name).between(F.lit(lo), F.lit(hi))
    ts_text = F.try_variant_get(v, "$.timestamp", "string")
    bad_optional = present("timestamp") & ~json_null("timestamp") & parse_reading_time(ts_text).isNull()
    for name in ("active_power", "energy"):
        bad_optional = bad_optional | (present(name) & ~json_null(name) & number(name).isNull())
    reason = (
        F.when(v.isNull(), F.lit("invalid_json"))
        .when(~F.col("_o"), F.lit("not_object"))
        .when(missing, F.lit("missing_fields"))
        .when(non_numeric, F.lit("non_numeric"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(bad_optional, F.lit("bad_optional"))
    )
    volt, cur, pf, freq = (number(n) for n in REQUIRED)
    power = F.coalesce(number("active_power"), volt * cur * pf)
    energy = F.coalesce(number("energy"), power * F.lit(settings.interval_hours) / F.lit(1000.0))
    fields = {
        "device_id": F.coalesce(F.try_variant_get(v, "$.device_id", "string"), F.lit(DEFAULT_DEVICE_ID)),
        "timestamp": F.coalesce(parse_reading_time(ts_text), F.col(received_at)),
        "voltage": volt, "current": cur, "power_factor": pf, "frequency": freq,
        "active_power": power, "energy": energy, "mode": F.lit("MQTT"),
    }
    judged = parsed.select(
        *keep, F.explode(F.array(F.struct(reason.alias("reject_reason"), *[c.alias(k) for k, c in fields.items()]))).alias("_j")
    )
    ok = F.col("_j.reject_reason").isNull()
    return judged.select(
        *keep, ok.alias("accepted"), F.col("_j.reject_reason").alias("reject_reason"),
        *[F.when(ok, F.col(f"_j.{k}")).alias(k) for k in fields],
    )


def accepted_readings(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Only the accepted messages, as readings (``accepted`` and ``reject_reason`` dropped)."""
    return parse_payloads(messages, settings=settings).where("accepted").drop("accepted", "reject_reason")


def encode_payloads(stored: DataFrame, key: str = "id") -> DataFrame:
    """One JSON object per stored reading: the eight reading fields as JSON numbers and text."""
    body = F.to_json(F.struct(*[F.col(c) for c in READING_FIELDS]))
    return stored.select(key, body.alias("payload"))
