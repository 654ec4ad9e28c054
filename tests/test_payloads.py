"""Payload rules on literal messages, and the encode/parse round trip."""

from datetime import datetime

import pytest

from wattline.operators import payloads
from wattline.sources.readers import MESSAGE_SCHEMA

RECEIVED = datetime(2025, 1, 1, 12)

# Message bodies made up for the test, covering each rule.
CASES = [
    ('{"voltage":230,"current":2,"power_factor":0.9,"frequency":50}', None),
    ('{"voltage":230', "invalid_json"),
    ("", "invalid_json"),
    ("NaN", "invalid_json"),
    ('{"voltage":230,"voltage":231,"current":2,"power_factor":0.9,"frequency":50}', "invalid_json"),
    ("null", "not_object"),
    ('[{"voltage":230}]', "not_object"),
    ('{"voltage":230}', "missing_fields"),
    ('{"voltage":"abc","current":2,"power_factor":0.9,"frequency":50}', "non_numeric"),
    ('{"voltage":230,"current":null,"power_factor":0.9,"frequency":50}', "non_numeric"),
    ('{"voltage":900,"current":2,"power_factor":0.9,"frequency":50}', "out_of_range"),
    ('{"voltage":230,"current":2,"power_factor":0.9,"frequency":61.5}', "out_of_range"),
    ('{"voltage":230,"current":2,"power_factor":0.9,"frequency":50,"active_power":"x"}', "bad_optional"),
    ('{"voltage":230,"current":2,"power_factor":0.9,"frequency":50,"timestamp":"yesterday"}', "bad_optional"),
    ('{"voltage":"230","current":true,"power_factor":0.9,"frequency":50,"active_power":0,"device_id":" em-7 ","timestamp":"2024-07-01T00:00:00"}', None),
    ('{"voltage":230,"current":2,"power_factor":0.9,"frequency":50,"device_id":null,"timestamp":null,"energy":null}', None),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, "meters/test", body, RECEIVED) for i, (body, _) in enumerate(CASES)]
    return {r.message_id: r for r in payloads.parse_payloads(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}


def test_first_failing_rule_is_the_reason(judged):
    for i, (_, reason) in enumerate(CASES):
        assert judged[i].reject_reason == reason, CASES[i][0]
        assert judged[i].accepted == (reason is None)
        if reason is not None:
            assert judged[i].voltage is None and judged[i].device_id is None


def test_defaults_and_kept_values(judged):
    plain = judged[0]
    assert plain.device_id == "ENERGY_NODE_01" and plain.timestamp == RECEIVED and plain.mode == "MQTT"
    assert abs(plain.active_power - 414.0) < 1e-9 and abs(plain.energy - 0.414) < 1e-12
    given = judged[14]
    assert given.device_id == " em-7 " and given.timestamp == datetime(2024, 7, 1)
    assert given.voltage == 230.0 and given.current == 1.0 and given.active_power == 0.0 and given.energy == 0.0
    nulls = judged[15]
    assert nulls.device_id == "ENERGY_NODE_01" and nulls.timestamp == RECEIVED and abs(nulls.energy - 0.414) < 1e-12


def test_encoded_stored_readings_parse_back(spark, data_dir):
    from pyspark.sql import functions as F

    from wattline.sources.readers import read_stored

    stored = read_stored(spark, f"{data_dir}/sf0.001/stored_readings.parquet")
    enc = payloads.encode_payloads(stored).withColumn("received_at", F.lit(RECEIVED).cast("timestamp_ntz"))
    back = payloads.parse_payloads(enc.withColumnRenamed("id", "message_id")).select(
        F.col("message_id").alias("id"), "accepted", *[F.col(c).alias(f"b_{c}") for c in payloads.READING_FIELDS if c != "timestamp"]
    )
    joined = stored.join(back, "id")
    assert joined.count() == stored.count()
    in_range = (
        F.col("voltage").between(180, 270) & F.col("current").between(0, 40)
        & F.col("power_factor").between(0.3, 1.0) & F.col("frequency").between(47, 53)
    )
    assert joined.where(in_range & ~F.col("accepted")).count() == 0
    same = F.lit(True)
    for c in payloads.READING_FIELDS:
        if c != "timestamp":
            same = same & (F.col(c) == F.col(f"b_{c}"))
    assert joined.where(in_range & ~same).count() == 0
    assert joined.where(in_range).count() > 0
