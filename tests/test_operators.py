"""Literal cases and invariants for the operators, on small frames built here."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattline.functions.columns import parse_reading_time, round_half_even, week_end
from wattline.operators import cleaning, consumption, cost, evaluation, features, profiling, selection
from wattline.settings import MEASUREMENTS, Settings
from wattline.sources.readers import PROCESSED_SCHEMA, RAW_SCHEMA

T0 = datetime(2025, 1, 1)


def processed(spark, rows):
    return spark.createDataFrame(rows, PROCESSED_SCHEMA)


def reading(seq, device, ts, power, energy=None):
    return (seq, device, ts, 230.0, power / 230.0, 1.0, 50.0, power, power / 1000.0 if energy is None else energy)


def test_rounding_is_half_even_on_the_scaled_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (8.345,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.0, 8.35]


def test_recomputed_power_is_not_clamped(spark):
    df = spark.createDataFrame([(270.0, 40.0, 1.0, 0.0, 0.0)], "voltage double, current double, power_factor double, active_power double, energy double")
    row = cleaning.recompute_physics(df).first()
    assert row.active_power == 10800.0 and row.energy == 10.8


def test_reading_time_layouts(spark):
    texts = ["2024-07-01 00:00:00", "2024-07-01T10:57:00", "2024-07-01 10:57:00.000", "2024-02-30 00:00:00",
             "01/07/2024 00:00", "not-a-time", "", " ", "NULL", None, "2024-07-01T00:00:00+02:00", "2024-07-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time("t")).collect()]
    assert got[:3] == [datetime(2024, 7, 1), datetime(2024, 7, 1, 10, 57), datetime(2024, 7, 1, 10, 57)]
    assert all(v is None for v in got[3:])


def test_weeks_end_on_sunday(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 5, 23),), (datetime(2025, 1, 6, 0),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(week_end("ts")).collect()]
    assert got == [datetime(2025, 1, 5), datetime(2025, 1, 12)]


def _raw_rows(values, device="EM-1", start=T0, step=timedelta(hours=1)):
    return [(i + 1, device, (start + i * step).strftime("%Y-%m-%d %H:%M:%S"), v, 2.0, 0.9, 50.0, 400.0, 0.4)
            for i, v in enumerate(values)]


def test_interpolation_by_position_with_nearest_edges(spark):
    raw = spark.createDataFrame(_raw_rows([None, 1.0, None, None, None, 9.0, None]), RAW_SCHEMA)
    from wattline.sources.readers import parse_raw

    got = cleaning.interpolate_gaps(parse_raw(raw)).orderBy("timestamp").select("voltage").collect()
    assert [r[0] for r in got] == [1.0, 1.0, 3.0, 5.0, 7.0, 9.0, 9.0]


def test_interpolation_carries_across_days_and_devices(spark):
    from wattline.sources.readers import parse_raw

    rng = np.random.default_rng(7)
    values = [None if rng.random() < 0.6 else float(rng.integers(200, 260)) for _ in range(300)]
    values[0] = None
    rows = _raw_rows(values, "EM-A", step=timedelta(hours=5))
    rows += _raw_rows([None] * 20, "EM-B")  # a meter that never reports voltage
    # a repeated row and a re-read at the same instant: the lowest reading_id wins
    rows.append((1, "EM-A", rows[0][2], values[0], 2.0, 0.9, 50.0, 400.0, 0.4))
    rows.append((10_000, "EM-A", rows[5][2], 999.0, 2.0, 0.9, 50.0, 400.0, 0.4))
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(5)
    got = cleaning.interpolate_gaps(parse_raw(raw)).where("device_id = 'EM-A'").orderBy("timestamp").toPandas()
    want = pd.Series(values, dtype="float64").interpolate(method="linear", limit_direction="both")
    assert len(got) == 300
    assert np.allclose(got["voltage"].to_numpy(), want.to_numpy())
    b = cleaning.interpolate_gaps(parse_raw(raw)).where("device_id = 'EM-B'").select("voltage").distinct().collect()
    assert [r[0] for r in b] == [None]


def test_cleaning_drops_meters_missing_a_column_and_audit_balances(spark):
    from wattline.sources.readers import parse_raw

    rows = _raw_rows([230.0, None, 250.0, 999.0], "EM-A")
    rows += [(99, "EM-A", "not-a-time", 230.0, 2.0, 0.9, 50.0, 400.0, 0.4)]
    rows += [(r[0] + 100, "EM-B", r[2], 230.0, 2.0, 0.9, None, 400.0, 0.4) for r in _raw_rows([1, 2, 3])]
    parsed = parse_raw(spark.createDataFrame(rows, RAW_SCHEMA))
    clean = cleaning.clean_readings(parsed).orderBy("timestamp").toPandas()
    assert set(clean.device_id) == {"EM-A"} and len(clean) == 4
    assert clean.voltage.max() == 270.0 and clean.active_power.iloc[0] == round(230.0 * 2.0 * 0.9, 2)
    audit = {(r.device_id, r.step, r.column): r.n for r in cleaning.cleaning_audit(parsed).collect()}
    for d in ("EM-A", "EM-B"):
        lhs = audit[(d, "rows_in", "")] - audit[(d, "dropped_bad_timestamps", "")] - audit[(d, "dropped_duplicates", "")]
        assert lhs - audit[(d, "dropped_incomplete", "")] == audit[(d, "rows_out", "")]
    assert audit[("EM-A", "interpolated", "voltage")] == 1 and audit[("EM-A", "clipped", "voltage")] == 1
    assert audit[("EM-B", "rows_out", "")] == 0


def test_lookback_features_equal_a_whole_series_window(spark):
    rng = np.random.default_rng(3)
    rows, seq = [], 0
    for dev, n in (("EM-long", 400), ("EM-short", 10), ("EM-mid", 60)):
        t = T0
        for _ in range(n):
            t += timedelta(hours=int(rng.integers(1, 4)))
            seq += 1
            rows.append(reading(seq, dev, t, float(rng.integers(100, 3000))))
    df = processed(spark, rows).repartition(3)
    small_chunks = Settings(chunk_rows=30)
    got = features.feature_frame(df, settings=small_chunks).toPandas().sort_values("seq").reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=PROCESSED_SCHEMA.fieldNames()).sort_values(["device_id", "timestamp", "seq"])
    g = pdf.groupby("device_id")["active_power"]
    for n in (1, 2, 3, 24):
        pdf[f"lag_{n}"] = g.shift(n)
    for n in (3, 24):
        pdf[f"rolling_mean_{n}"] = g.transform(lambda s: s.shift(1).rolling(n).mean())
        pdf[f"rolling_std_{n}"] = g.transform(lambda s: s.shift(1).rolling(n).std())
    want = pdf.dropna().sort_values("seq").reset_index(drop=True)
    assert list(got.seq) == list(want.seq)
    for c in ("lag_1", "lag_24", "rolling_mean_3", "rolling_std_24"):
        assert np.allclose(got[c], want[c]), c


def test_prediction_features_equal_the_feature_row_at_that_time(spark):
    rows = [reading(i + 1, "EM-1", T0 + timedelta(hours=i), 100.0 + (i * 37) % 500) for i in range(40)]
    rows += [reading(100 + i, "EM-short", T0 + timedelta(hours=i), 5.0) for i in range(10)]
    df = processed(spark, rows)
    pf = features.prediction_features(df).toPandas()
    assert list(pf.device_id) == ["EM-1"]
    extended = processed(spark, rows[:40] + [reading(41, "EM-1", T0 + timedelta(hours=40), 0.0)])
    ff = features.feature_frame(extended).where("seq = 41").toPandas()
    for c in features.feature_names():
        assert pf[c].iloc[0] == ff[c].iloc[0], c
    assert [r.device_id for r in features.short_history_devices(df).collect()] == ["EM-short"]


def test_quantile_threshold_interpolates_linearly(spark):
    df = processed(spark, [reading(i + 1, "EM-1", T0 + timedelta(hours=i), p) for i, p in enumerate([1.0, 2.0, 3.0, 10.0])])
    got = selection.peak_periods(df, 0.9).collect()
    assert [r.active_power for r in got] == [10.0] and math.isclose(got[0].threshold_w, 7.9)


def test_peak_ties_go_to_the_earliest_time(spark):
    df = processed(spark, [reading(1, "EM-1", T0, 50.0), reading(2, "EM-1", T0 + timedelta(hours=5), 90.0),
                           reading(3, "EM-1", T0 + timedelta(hours=9), 90.0)])
    row = consumption.peak_analysis(df).first()
    assert row.peak_timestamp == T0 + timedelta(hours=5) and row.peak_hour_of_day == 5
    assert math.isclose(row.load_factor, (230.0 / 3) / 90.0)


def test_energy_is_conserved_across_grains(spark, data_dir):
    from wattline.sources.readers import read_processed

    df = read_processed(spark, f"{data_dir}/sf0.001/processed_readings.parquet")
    total = {r.device_id: r.e for r in df.groupBy("device_id").agg(F.sum("energy").alias("e")).collect()}
    for grain in (consumption.daily_consumption, consumption.weekly_consumption, consumption.monthly_consumption):
        got = {r.device_id: r.e for r in grain(df).groupBy("device_id").agg(F.sum("energy_kwh").alias("e")).collect()}
        assert all(math.isclose(got[k], v, rel_tol=1e-9) for k, v in total.items())


def test_cost_is_linear_and_refuses_negative_input(spark):
    df = processed(spark, [reading(1, "EM-1", T0, 1000.0, 60.0), reading(2, "EM-1", T0 + timedelta(hours=1), 1000.0, 40.0)])
    assert cost.estimate_cost(df, 8.0).first().estimated_cost == 800.0
    with pytest.raises(ValueError):
        cost.estimate_cost(df, -1.0)
    bad = processed(spark, [reading(1, "EM-1", T0, 1000.0, -1.0)])
    with pytest.raises(Exception):
        cost.estimate_cost(bad, 8.0).collect()
    assert cost.tariff_rates(8.0) == [4.0, 6.0, 8.0, 10.0, 12.0]


def test_normalise_keeps_given_energy_and_recomputes_zero_power(spark):
    df = spark.createDataFrame(
        [("EM-1", "2025-01-01T00:00:00", 230.0, 2.0, 0.9, 50.0, 0.0, 0.0), (None, None, 230.0, 2.5, 0.95, 50.0, None, None),
         ("EM-3", "", 230.0, None, 0.9, 50.0, None, None)],
        "device_id string, timestamp string, voltage double, current double, power_factor double, frequency double, active_power double, energy double",
    )
    rows = cleaning.normalise_readings(df, now=F.lit("2025-02-01T00:00:00")).collect()
    assert math.isclose(rows[0].active_power, 414.0) and rows[0].energy == 0.0
    assert rows[1].device_id == "ENERGY_NODE_01" and rows[1].timestamp == "2025-02-01T00:00:00"
    assert math.isclose(rows[1].active_power, 546.25) and math.isclose(rows[1].energy, 0.54625)
    assert rows[2].rejected and rows[2].active_power is None


def test_metrics_and_selection(spark):
    pred = spark.createDataFrame([("m", 100.0, 110.0), ("m", 200.0, 190.0), ("m", 300.0, 300.0)], "model string, actual double, predicted double")
    r = evaluation.regression_metrics(pred, ("model",)).first()
    assert math.isclose(r.mae, 20 / 3) and math.isclose(r.rmse, math.sqrt(200 / 3))
    small = spark.createDataFrame([("m", 0.5, 0.7), ("m", -1.0, 0.0)], "model string, actual double, predicted double")
    assert evaluation.regression_metrics(small, ("model",)).first().mape is None
    scored = spark.createDataFrame([("A", 0, 10.0, 20.0, 0.8, 1.0), ("B", 1, 12.0, 15.0, 0.9, 1.0)],
                                   "model string, candidate_order int, mae double, rmse double, r2 double, mape double")
    assert evaluation.select_best_model(scored, "rmse").first().model == "B"
    assert evaluation.select_best_model(scored, "r2").first().model == "B"
    assert evaluation.select_best_model(scored, "mae").first().model == "A"


def test_histogram_bins_and_constant_column(spark):
    rows = [reading(i + 1, "EM-1", T0 + timedelta(hours=i), float(i)) for i in range(11)]
    rows += [reading(100 + i, "EM-flat", T0 + timedelta(hours=i), 5.0) for i in range(3)]
    h = profiling.histogram(processed(spark, rows), "active_power", 5).toPandas()
    one = h[h.device_id == "EM-1"].sort_values("bin")
    assert list(one["count"]) == [2, 2, 2, 2, 3] and one["count"].sum() == 11
    flat = h[h.device_id == "EM-flat"]
    assert len(flat) == 1 and flat["count"].iloc[0] == 3 and flat.bin_low.iloc[0] == flat.bin_high.iloc[0] == 5.0


def test_recent_readings_and_top_k_per_meter(spark):
    stored = spark.createDataFrame(
        [(i, f"2025-01-01 0{i}:00:00", "EM-1", 230.0, 1.0, 1.0, 50.0, 230.0, 0.23, None, "x") for i in range(5)],
        "id long, timestamp string, device_id string, voltage double, current double, power_factor double, frequency double, "
        "active_power double, energy double, anomaly_status string, created_at string",
    )
    got = [r.id for r in selection.recent_readings(stored, 3).collect()]
    assert got == [2, 3, 4]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from wattline.sources.readers import read_raw_readings

    raw = read_raw_readings(spark, f"{data_dir}/sf0.001/meter_readings.parquet")
    a = cleaning.clean_readings(raw).toPandas().sort_values(["device_id", "timestamp"]).reset_index(drop=True)
    b = cleaning.clean_readings(raw.repartition(7, "reading_id")).toPandas().sort_values(["device_id", "timestamp"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_sample_is_exact_size_distinct_and_stable(spark, data_dir):
    from wattline.sources.readers import read_processed

    df = read_processed(spark, f"{data_dir}/sf0.001/processed_readings.parquet")
    a = selection.sample_readings(df, 100, 42).toPandas()
    b = selection.sample_readings(df.repartition(5), 100, 42).toPandas()
    assert len(a) == 100 and a.seq.is_unique and set(a.seq) == set(b.seq)
    assert set(selection.sample_readings(df, 100, 7).toPandas().seq) != set(a.seq)
    assert selection.sample_readings(df, 10**6, 42).count() == df.count()


def test_dates_range_includes_the_whole_end_day(spark):
    rows = [reading(i + 1, "EM-1", T0 + timedelta(hours=6 * i), 100.0) for i in range(12)]
    df = processed(spark, rows)
    got = selection.readings_on_dates(df, "2025-01-02", "2025-01-02").count()
    assert got == 4 and selection.readings_on_dates(df, "2025-01-03", "2025-01-02").count() == 0


def test_latest_reading_breaks_time_ties_by_seq(spark):
    df = processed(spark, [reading(5, "EM-1", T0, 1.0), reading(9, "EM-1", T0, 2.0), reading(7, "EM-1", T0 - timedelta(hours=1), 3.0)])
    assert selection.latest_reading(df).first().seq == 9


def test_interval_gaps_across_chunks(spark):
    hours = [0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 23, 24, 30]
    rows = [reading(i + 1, "EM-1", T0 + timedelta(hours=h), 100.0) for i, h in enumerate(hours)]
    rows.append(reading(99, "EM-2", T0, 1.0))
    got = {r.device_id: r for r in profiling.interval_gaps(processed(spark, rows), chunk_rows=4).collect()}
    one = got["EM-1"]
    assert one.n_readings == 13 and one.n_gaps == 3
    assert one.missing_intervals == 2 + 11 + 5 and one.longest_gap_intervals == 11
    assert got["EM-2"].n_gaps == 0 and got["EM-2"].missing_intervals == 0.0


def test_correlation_of_constant_and_short_series_is_null(spark):
    rows = [("a", 1.0, 2.0, 5.0), ("a", 2.0, 4.0, 5.0), ("a", 3.0, 6.0, 5.0), ("a", 9.0, None, 5.0), ("b", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "device_id string, x double, y double, z double")
    found = {(r.device_id, r.column_a, r.column_b): r["corr"] for r in profiling.correlation_matrix(df, ("x", "y", "z")).collect()}
    assert abs(found.pop(("a", "x", "y")) - 1) < 1e-12
    assert len(found) == 5 and set(found.values()) == {None}


def test_no_candidate_models_is_an_error(spark):
    none = spark.createDataFrame([], "model string, candidate_order int, rmse double")
    with pytest.raises(Exception, match="no candidates"):
        evaluation.select_best_model(none).collect()


def test_more_readings_are_cleaned_by_more_tasks(spark, monkeypatch):
    """Made-up readings: a task's share stays the same as a delivery grows."""
    monkeypatch.setattr(cleaning, "TASK_READINGS", 10)
    times = "timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, id) AS timestamp"
    parsed = spark.range(200).selectExpr("concat('m', id % 3) AS device_id", times, "id AS reading_id", *[f"1.0D AS {c}" for c in MEASUREMENTS])
    cleaned = cleaning.dedupe_readings(parsed)
    assert cleaned.rdd.getNumPartitions() == 20 and cleaned.count() == 200
