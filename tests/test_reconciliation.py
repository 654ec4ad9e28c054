"""Store repairs, energy comparison, lossless CSV files, fleet peaks, episodes and the nightly report."""

import math
import os
from datetime import datetime, timedelta

import pytest

from wattline.operators import consumption, reconciliation
from wattline.operators import features
from wattline.plans import store
from wattline.sources import exports, readers
from wattline.sources.store import ReadingsStore

DAY = datetime(2025, 3, 30)
READING = "device_id string, timestamp timestamp_ntz, energy double"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_days_on_one_side_and_days_apart_disagree(spark):
    """Made-up readings: equal, 1 % and 3 % apart, delivered only, stored only."""
    cleaned = spark.createDataFrame([(d, DAY, 10.0) for d in ("same", "near", "far", "delivered")], READING)
    held = [("same", 10.0), ("near", 10.1), ("far", 5.0), ("far", 5.3), ("stored", 1.0), ("stored", math.nan)]
    stored = spark.createDataFrame([(d, "2025-03-30T02:30:00", e) for d, e in held] + [("bad", "30.03.2025", 1.0)], "device_id string, timestamp string, energy double")
    got = {r.device_id: r for r in reconciliation.reconcile_energy(cleaned, stored).collect()}
    assert {d: r.disagrees for d, r in got.items()} == {"same": False, "near": False, "far": True, "delivered": True, "stored": True}
    assert (got["far"].stored_rows, got["stored"].stored_kwh, got["stored"].delivered_rows, got["delivered"].stored_kwh) == (2, 1.0, 0, 0.0)


def test_backfill_adds_what_is_missing_once(spark, root, tmp_path):
    cleaned = store._cleaned(spark, root)
    target = ReadingsStore(spark, str(tmp_path / "store"))
    target.load(readers.read_stored(spark, f"{root}/fleet_store.parquet"))
    before, all_rows = target.count(), cleaned.count()
    added = store.backfill(target, cleaned).count()
    assert 0 < added < all_rows and target.count() == before + added
    assert store.backfill(target, cleaned).count() == 0 and target.count() == before + added


def test_csv_files_keep_every_value(spark, tmp_path):
    """Made-up device names with everything that CSV finds hard."""
    names = ["plain", "", " outer ", "a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "line\nbreak", "cr\r\nlf", "cr\ralone", "Zähler", "\\N", "null", "#x", "'", ",", None, "tab\t"]
    numbers = [0.1 + 0.2, math.nan, 1e-310, 123456789.123456789, -0.0, math.inf]
    rows = [(i, name, DAY + timedelta(microseconds=i * 1001), *(numbers[(i + k) % 6] for k in range(6))) for i, name in enumerate(names)]
    frame = spark.createDataFrame(rows, readers.PROCESSED_SCHEMA)
    for _ in range(2):
        exports.export_csv(frame, str(tmp_path / "out"))
    back = exports.read_exported_csv(spark, str(tmp_path / "out"), readers.PROCESSED_SCHEMA).orderBy("seq").collect()
    assert list(map(repr, map(tuple, back))) == list(map(repr, rows))
    exports.export_csv(frame.limit(0), str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("*.csv"))
    assert [f.read_text() for f in files] == [",".join(readers.PROCESSED_SCHEMA.fieldNames()) + "\n"]
    assert exports.read_exported_csv(spark, str(tmp_path / "out"), readers.PROCESSED_SCHEMA).count() == 0


def test_fleet_peak_shares_add_up(spark):
    hour = lambda h: DAY + timedelta(hours=h)
    rows = [("a", hour(1), 3.0), ("a", hour(2), 1.0), ("b", hour(2), 3.0), ("b", hour(2) + timedelta(minutes=30), 1.0), ("c", hour(3), 4.5), ("c", hour(2), math.nan)]
    got = {r.device_id: r for r in consumption.fleet_peak_contribution(spark.createDataFrame(rows, READING)).collect()}
    assert {(r.month, r.peak_hour, r.fleet_kwh) for r in got.values()} == {(datetime(2025, 3, 1), hour(2), 5.0)}
    assert {d: (r.device_kwh, r.share_pct, r.own_peak_kwh) for d, r in got.items()} == {"a": (1.0, 20.0, 3.0), "b": (4.0, 80.0, 4.0), "c": (0.0, 0.0, 4.5)}
