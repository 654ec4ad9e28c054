"""Streams equal batch, and a restart from the checkpoint neither loses nor repeats rows."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.operators import payloads
from wattline.sources import readers
from wattline.sources.store import ReadingsStore
from wattline.streaming import jobs


@pytest.fixture(scope="module")
def messages(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.001", "sensor_messages.parquet"))


def _write_parts(spark, pdf, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in parts:
        spark.createDataFrame(pdf.iloc[part], readers.MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def _run_in_two_halves(spark, pdf, tmp_path, job):
    src = str(tmp_path / "in")
    out = str(tmp_path / "out")
    n = len(pdf)
    chunks = [(i, list(range(i * n // 4, (i + 1) * n // 4))) for i in range(4)]
    _write_parts(spark, pdf, src, chunks[:2])
    job(spark.readStream.schema(readers.MESSAGE_SCHEMA).parquet(f"{src}/*"), out)
    _write_parts(spark, pdf, src, chunks[2:])
    job(spark.readStream.schema(readers.MESSAGE_SCHEMA).parquet(f"{src}/*"), out)
    return out


def test_ingest_restart_keeps_every_row_once(spark, messages, tmp_path):
    out = _run_in_two_halves(spark, messages, tmp_path, jobs.ingest)
    batch = payloads.parse_payloads(spark.createDataFrame(messages, readers.MESSAGE_SCHEMA))
    stored = spark.read.parquet(f"{out}/accepted").drop("batch_id")
    want = batch.where("accepted").select(*jobs.ACCEPTED_COLUMNS)
    assert stored.count() == want.count()
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == batch.where("NOT accepted").count()
    assert quarantine.where("reject_reason IS NULL OR payload IS NULL").count() == 0


def test_counters_survive_restart(spark, messages, tmp_path):
    out = _run_in_two_halves(spark, messages, tmp_path, jobs.counters)
    got = spark.read.parquet(f"{out}/counters").first()
    batch = payloads.parse_payloads(spark.createDataFrame(messages, readers.MESSAGE_SCHEMA)).toPandas()
    assert got.messages_received == int(batch.accepted.sum())
    assert got.messages_received + got.messages_rejected == len(messages)
    rej = batch[~batch.accepted].sort_values(["received_at", "message_id"])
    assert got.last_error == rej.reject_reason.iloc[-1]


def test_daily_energy_counts_redeliveries_once(spark, messages, tmp_path):
    out = _run_in_two_halves(spark, messages, tmp_path, jobs.daily_energy)
    got = jobs.latest_per_key(spark.read.parquet(f"{out}/daily"), ["device_id", "day"]).toPandas()
    acc = payloads.accepted_readings(spark.createDataFrame(messages, readers.MESSAGE_SCHEMA)).dropDuplicates(["message_id"])
    want = acc.groupBy("device_id", F.to_date("timestamp").cast("timestamp_ntz").alias("day")).agg(
        F.sum("energy").alias("e"), F.count(F.lit(1)).alias("n")).toPandas()
    m = want.merge(got, on=["device_id", "day"], how="outer")
    assert len(m) == len(want) == len(got)
    assert (m.n == m.readings).all() and ((m.e - m.energy_kwh).abs() < 1e-9).all()


def test_live_monitor_state_equals_batch(spark, messages, tmp_path):
    out = _run_in_two_halves(spark, messages, tmp_path, lambda s, o: jobs.live_monitor(s, o, buffer_size=5))
    got = jobs.latest_per_key(spark.read.parquet(f"{out}/live"), ["device_id"]).toPandas()
    want = jobs.live_monitor_batch(spark.createDataFrame(messages, readers.MESSAGE_SCHEMA), buffer_size=5).toPandas()
    m = want.merge(got, on="device_id")
    assert len(m) == len(want) == len(got)
    assert (m.n_readings_x == m.n_readings_y).all() and ((m.energy_kwh_x - m.energy_kwh_y).abs() < 1e-9).all()
    assert (m.last_received_at_x == m.last_received_at_y).all() and (m.n_readings_x <= 5).all()


def test_batches_and_streams_share_a_store(spark, data_dir, tmp_path):
    from wattline.operators import profiling
    from wattline.plans import messages as plans

    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "out")
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    judged = payloads.parse_payloads(readers.read_messages(spark, f"{root}/sensor_messages.parquet"))
    accepted = judged.where("accepted")
    want = table("stored_readings").count() + table("processed_readings").count() + accepted.count()
    for _ in range(2):  # the second run resumes the stream and repeats the batches
        rows = plans.shared_store(spark, root, out).read()
        assert rows.count() == rows.select("id").distinct().count() == want
    assert profiling.store_summary(rows).agg(F.sum("n_readings")).first()[0] == want
    earlier = table("stored_readings")
    assert earlier.exceptAll(rows).count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == judged.where("NOT accepted").count() > 0


def test_a_repeated_micro_batch_adds_nothing(spark, messages, tmp_path):
    """The last batch runs again when its commit in the checkpoint was lost (here: taken away by the test)."""
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _write_parts(spark, messages, src, [(0, list(range(len(messages))))])
    stream = lambda: spark.readStream.schema(readers.MESSAGE_SCHEMA).parquet(f"{src}/*")
    jobs.ingest(stream(), out)
    store = ReadingsStore(spark, f"{out}/store")
    n = store.count()
    for f in (tmp_path / "out/_checkpoints/ingest/commits").glob("*0*"):
        f.unlink()
    jobs.ingest(stream(), out)
    assert store.count() == n > 0
