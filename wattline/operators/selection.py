"""Filters, per-meter top-k, latest reading, peak periods and seeded samples.

Per-meter top-k uses ``row_number() <= n``, which Spark plans with a partial
per-partition limit before the shuffle, so a hot meter sends at most n rows
from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import parse_reading_time


def _ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def with_reading_time(stored: DataFrame, name: str = "ts") -> DataFrame:
    """Stored rows plus their parsed reading time (space or 'T' layouts)."""
    return stored.withColumn(name, parse_reading_time("timestamp"))


def readings_between(stored: DataFrame, start: str, end: str) -> DataFrame:
    """Stored readings with start <= time <= end, compared as typed times, ordered by (ts, id)."""
    typed = with_reading_time(stored)
    return typed.where(F.col("ts").between(_ntz(start), _ntz(end))).orderBy("ts", "id")


def readings_on_dates(df: DataFrame, start_date: str, end_date: str, ts: str = "timestamp") -> DataFrame:
    """Readings from ``start_date`` 00:00 through the whole of ``end_date``.

    The bare column is compared with constants, so the bounds reach the
    Parquet scan as pushed filters.
    """
    lo = F.lit(start_date).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def recent_readings(stored: DataFrame, n: int = 100, by: tuple[str, ...] = ("device_id",), tiebreak: str = "id") -> DataFrame:
    """The newest ``n`` parsed readings per meter, returned oldest first."""
    typed = with_reading_time(stored).where(F.col("ts").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col("ts").desc(), F.col(tiebreak).desc())
    kept = typed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
    return kept.orderBy(*by, "ts", tiebreak)


def latest_reading(df: DataFrame, by: tuple[str, ...] = ("device_id",), order: tuple[str, ...] = ("timestamp", "seq")) -> DataFrame:
    """The row with the greatest (timestamp, seq) per meter, as a partial aggregate."""
    cols = df.columns
    best = df.groupBy(*by).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return best.select("r.*")


def peak_periods(df: DataFrame, q: float = 0.9, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Readings whose active power reaches the meter's q quantile (linear interpolation).

    The exact percentile buffers distinct values per meter, which metered power
    at fixed precision bounds; the per-meter threshold table is joined back and
    adaptive execution broadcasts it when it is small.
    """
    thresholds = df.groupBy(*by).agg(F.percentile("active_power", F.lit(q)).alias("threshold_w"))
    kept = df.join(thresholds, list(by)).where(F.col("active_power") >= F.col("threshold_w"))
    return kept.select(*df.columns, "threshold_w")


def top_anomalies(scored: DataFrame, n: int = 50, flagged_only: bool = True, by: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Per meter, the lowest anomaly scores first (then timestamp, seq), ranks 1 to n."""
    rows = scored.where(F.col("is_anomaly")) if flagged_only else scored
    w = Window.partitionBy(*by).orderBy("anomaly_score", "timestamp", "seq")
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("seq", *by, "timestamp", "active_power", "anomaly_score", F.col("rank").cast("int"))


def smallest_hashes(df: DataFrame, size: int, n_rows: int, seed: int, key: Sequence[str], name: str) -> DataFrame:
    """The ``size`` rows with the smallest seeded 64-bit hash of their key, hash in column ``name``.

    ``n_rows`` is the row count of ``df``. As hashes are uniform, a threshold lets
    about twice the wanted rows through, so what reaches the final sort depends on ``size``
    and not on the number of input files. Should too few rows pass, as when
    keys repeat, the threshold rises.
    """
    hashed = df.withColumn(name, F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    share = 2.0 * (size + 50) / max(n_rows, 1)
    while share < 1.0:
        few = hashed.where(F.col(name) < F.lit(int(-(2**63) + share * 2**64)))
        if few.count() >= size:
            hashed = few
            break
        share *= 4
    return hashed.orderBy(name, *key).limit(size)


def sample_readings(df: DataFrame, size: int = 2000, seed: int = 42, key: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Exactly min(size, n) distinct rows, equally likely, the same for the same seed.

    Rows are ranked by a seeded 64-bit hash of their key, so the choice does not
    depend on partitioning.
    """
    return smallest_hashes(df, size, df.count(), seed, key, "_h").drop("_h")
