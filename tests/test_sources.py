"""Readers and writers: CSV and Parquet round trips, strict reads, the readings store."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattline.operators import selection
from wattline.plans import cleaning, validation
from wattline.settings import MEASUREMENTS
from wattline.sources import readers
from wattline.sources.store import ReadingsStore


def test_clean_csv_round_trip_and_strict_failure(spark, data_dir, tmp_path):
    src = readers.read_processed(spark, os.path.join(data_dir, "sf0.001", "processed_readings.parquet"))
    path = str(tmp_path / "clean.csv")
    src.write.mode("overwrite").option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    back = readers.read_clean_readings(spark, path, fmt="csv")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    bad = str(tmp_path / "bad.csv")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        # made-up rows: the second has an unparseable time
        fh.write("seq,device_id,timestamp,voltage,current,power_factor,frequency,active_power,energy\n")
        fh.write("1,EM-1,2025-01-01 00:00:00,230,1,1,50,230,0.23\n")
        fh.write("2,EM-1,not-a-time,230,1,1,50,230,0.23\n")
    with pytest.raises(Exception):
        readers.read_clean_readings(spark, bad, fmt="csv").collect()


def test_raw_csv_keeps_every_row(spark, tmp_path):
    raw = str(tmp_path / "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "part.csv"), "w") as fh:
        # made-up delivery with a bad time, NaN and a repeated row
        fh.write("reading_id,device_id,timestamp,voltage,current,power_factor,frequency,active_power,energy\n")
        fh.write("1,EM-1,2025-01-01 00:00:00,230,1,1,50,230,0.23\n")
        fh.write("1,EM-1,2025-01-01 00:00:00,230,1,1,50,230,0.23\n")
        fh.write("2,EM-1,01/01/2025 01:00,NaN,1,1,50,230,0.23\n")
    rows = readers.read_raw_readings(spark, raw, fmt="csv").orderBy("reading_id").collect()
    assert len(rows) == 3 and rows[2].timestamp is None and rows[2].voltage is None
    assert rows[0].timestamp == datetime(2025, 1, 1)
    with pytest.raises(Exception):
        readers.read_raw_readings(spark, str(tmp_path / "absent"), fmt="csv").collect()


def test_store_create_keeps_rows_clear_empties_append_is_all_or_nothing(spark, data_dir, tmp_path):
    store = ReadingsStore(spark, str(tmp_path / "store"))
    assert store.create() == (0, 0, 0)
    stored = readers.read_stored(spark, os.path.join(data_dir, "sf0.001", "stored_readings.parquet"))
    store.load(stored)
    n = stored.count()
    assert store.create() == (n, 0, n) and store.create() == (n, 0, n)
    processed = readers.read_processed(spark, os.path.join(data_dir, "sf0.001", "processed_readings.parquet"))
    appended = store.append(processed.limit(20))
    assert appended.count() == 20 and appended.where("anomaly_status IS NOT NULL").count() == 0
    assert appended.agg(F.min("id")).first()[0] > stored.agg(F.max("id")).first()[0]
    broken = processed.limit(5).withColumn("frequency", F.lit(None).cast("double"))
    with pytest.raises(Exception):
        store.append(broken)
    assert store.count() == n + 20
    assert store.clear() == (n + 20, n + 20, 0) and store.count() == 0
    assert store.read().columns == readers.STORED_SCHEMA.fieldNames()


def test_store_with_a_stray_folder_raises_and_keeps_every_row(spark, data_dir, tmp_path):
    store = ReadingsStore(spark, str(tmp_path / "store"))
    store.load(readers.read_stored(spark, os.path.join(data_dir, "sf0.001", "stored_readings.parquet")))
    n = store.count()
    data = tmp_path / "store" / "data"
    stray = data / "not-a-partition"
    stray.mkdir()
    (stray / "part-0.parquet").write_bytes(next(data.glob("*/reading_date=*/*.parquet")).read_bytes())
    files = sorted(data.glob("*/reading_date=*/*.parquet"))
    processed = readers.read_processed(spark, os.path.join(data_dir, "sf0.001", "processed_readings.parquet"))
    with pytest.raises(Exception):
        store.append(processed.limit(5))
    with pytest.raises(Exception):
        store.create()
    assert set(data.glob("*/reading_date=*/*.parquet")) >= set(files)
    (stray / "part-0.parquet").unlink()
    stray.rmdir()
    assert store.count() == n


def test_store_reads_only_the_dates_asked_for(spark, data_dir, tmp_path):
    store = ReadingsStore(spark, str(tmp_path / "store"))
    stored = readers.read_stored(spark, os.path.join(data_dir, "sf0.001", "stored_readings.parquet"))
    store.load(stored)
    days = sorted({str(r[0]) for r in stored.selectExpr("substring(timestamp, 1, 10)").collect()})
    start, end = days[len(days) // 2] + " 06:00:00", days[len(days) // 2 + 1] + " 12:00:00"
    got, want = store.between(start, end), selection.readings_between(stored, start, end)
    assert [r.id for r in got.collect()] == [r.id for r in want.collect()] != []
    scan = next(line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    assert "isnotnull(reading_date" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_an_append_repeated_under_its_name_adds_nothing(spark, data_dir, tmp_path):
    store = ReadingsStore(spark, str(tmp_path / "store"))
    processed = readers.read_processed(spark, os.path.join(data_dir, "sf0.001", "processed_readings.parquet")).limit(30)
    first = {r.id for r in store.append(processed, "morning").collect()}
    assert {r.id for r in store.append(processed, "morning").collect()} == first and store.count() == 30
    store.append(processed, "evening")
    assert store.count() == 60 and store.read().select("id").distinct().count() == 60


@pytest.mark.parametrize("fault", ["missing", "non_numeric"])
def test_invalid_delivery_is_refused_and_earlier_output_stays(spark, data_dir, tmp_path, fault):
    good = os.path.join(data_dir, "sf0.001", "meter_readings.parquet")
    out, root = str(tmp_path / "out"), tmp_path / fault
    n = cleaning.preprocess(spark, good, out).count()
    delivery = spark.read.parquet(good)
    broken = delivery.drop("voltage") if fault == "missing" else delivery.withColumn("voltage", F.lit("abc"))
    broken.write.parquet(str(root / "meter_readings.parquet"))
    assert [tuple(r) for r in validation.validate_schema(spark, str(root)).collect()] == [("voltage", fault)]
    assert validation.validation_report(spark, str(root)).where("valid").count() == 0
    with pytest.raises(ValueError, match="voltage"):
        cleaning.preprocess(spark, str(root / "meter_readings.parquet"), out)
    assert cleaning.preprocessed(spark, out).count() == n > 0


@pytest.mark.parametrize("column", ["device_id", "timestamp", *MEASUREMENTS])
def test_a_delivery_without_a_required_column_is_refused(spark, data_dir, tmp_path, column):
    delivery = spark.read.parquet(os.path.join(data_dir, "sf0.001", "meter_readings.parquet"))
    delivery.drop(column).write.parquet(str(tmp_path / "broken.parquet"))
    with pytest.raises(ValueError, match=column):
        cleaning.preprocess(spark, str(tmp_path / "broken.parquet"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_run_that_fails_half_way_leaves_the_earlier_output(spark, data_dir, tmp_path, monkeypatch):
    good, out = os.path.join(data_dir, "sf0.001", "meter_readings.parquet"), str(tmp_path / "out")
    before = cleaning.preprocess(spark, good, out).collect()

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(cleaning.ops, "cleaning_audit", fail)
        with pytest.raises(RuntimeError):
            cleaning.preprocess(spark, good, out)
    assert sorted(map(tuple, cleaning.preprocessed(spark, out).collect())) == sorted(map(tuple, before)) != []
    again = cleaning.preprocess(spark, good, out)
    assert again.count() == len(before)
    assert cleaning.preprocessed(spark, out, "cleaning_audit").where("step = 'rows_out'").agg(F.sum("n")).first()[0] == len(before)
