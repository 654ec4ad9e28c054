"""Silences of meters on a stream, against a plain loop over the messages."""

import json
import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from wattline.operators import payloads
from wattline.sources import readers
from wattline.streaming import silences

START = datetime(2025, 3, 29)


def _message(number, device, hours, good=True):
    # Messages are made up for the test.
    body = {"device_id": device, "voltage": 230.0, "current": 2.0, "power_factor": 0.9, "frequency": 50.0 if good else None}
    return number, "meters", json.dumps(body), START + timedelta(hours=hours)


def _loop(accepted, present, hours=24):
    """(device, since, resumed, hours) from (device, received_at) pairs, one message after the other."""
    found, last = [], {}
    for device, at in sorted(accepted, key=lambda m: m[1]):
        if device in last and at - last[device] > timedelta(hours=hours):
            found.append((device, last[device], at, (at - last[device]).total_seconds() / 3600))
        last[device] = at
    found += [(d, at, None, (present - at).total_seconds() / 3600) for d, at in last.items() if present - at > timedelta(hours=hours)]
    return sorted(found, key=lambda r: r[:2])


def _rows(frame):
    return sorted(((r.device_id, r.silent_since, r.resumed_at, r.silent_hours) for r in frame.collect()), key=lambda r: r[:2])


def _watch(spark, parts, tmp_path):
    """The result after each part of the messages; the stream is stopped and started again in between."""
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i, part in enumerate(parts):
        spark.createDataFrame(part, readers.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/part{i}")
        silences.watch_silences(spark.readStream.schema(readers.MESSAGE_SCHEMA).parquet(f"{source}/*"), out)
        yield _rows(spark.read.parquet(f"{out}/silences"))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_a_silence_is_reported_while_it_lasts(spark, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first = [_message(1, "a", 0), _message(2, "b", 0), _message(3, "a", 24), _message(4, "b", 20, good=False)]
        second = [_message(5, "c", 30, good=False)]
        third = [_message(6, "b", 50.5), _message(7, "a", 48), _message(6, "b", 50.5)]
        after = list(_watch(spark, [first, second, third], tmp_path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert after == [[], [("b", START, None, 30.0)], [("b", START, START + timedelta(hours=50.5), 50.5)]]


def test_stream_equals_a_loop_however_it_is_cut(spark, data_dir, tmp_path):
    table = pd.read_parquet(os.path.join(data_dir, "sf0.001", "sensor_messages.parquet"))
    judged = payloads.parse_payloads(spark.createDataFrame(table, readers.MESSAGE_SCHEMA)).toPandas()
    accepted = [(d, t.to_pydatetime()) for d, t in zip(judged.device_id[judged.accepted], judged.received_at[judged.accepted])]
    want = _loop(accepted, judged.received_at.max().to_pydatetime())
    shuffled = table.sample(frac=1, random_state=3)
    cuts = [0, len(table) // 10, len(table) // 2, len(table)]
    *_, got = _watch(spark, [shuffled.iloc[a:b] for a, b in zip(cuts, cuts[1:])], tmp_path)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want])


def test_shorter_limits_find_every_gap(spark):
    times = [0, 0.5, 1.6, 1.7, 4.7, 5.7, 9]
    signs = spark.createDataFrame([("a", START + timedelta(hours=h), START + timedelta(hours=h)) for h in times], silences.SPELLS)
    got = _rows(silences.silences(silences.spells_of_life(signs, 1), 1))
    assert got == _loop([("a", START + timedelta(hours=h)) for h in times], START + timedelta(hours=9), 1)
    assert len(got) == 3
