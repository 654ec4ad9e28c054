"""Ordered-series primitives that never put a whole meter into one task.

A meter's series can be arbitrarily long (a feeder meter sampling every second
may hold a large share of a fleet's rows), so nothing here uses a window
partitioned by the meter alone. Instead:

* ``with_positions`` numbers each meter's rows 0, 1, 2, ... in order. Rows are
  counted per (meter, calendar day); a running sum over that small table gives
  each day's starting offset, and a window per (meter, day) numbers the rows
  inside it. The largest window is one meter-day, bounded by the sampling rate.
* ``lookback_windows`` evaluates row-offset window functions (lags, trailing
  frames of at most ``lookback`` rows) over chunks of ``chunk_rows``
  consecutive positions. Each chunk also receives the ``lookback`` rows before
  it as read-only halo, so every frame sees exactly the rows a whole-series
  window would, and the results equal a whole-series window.
* ``fill_linear`` interpolates nulls over position inside each (meter, day) and
  carries the nearest known value across days through the small per-day table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
BUCKET = "_bucket"


def _day_bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def with_positions(
    df: DataFrame,
    by: Sequence[str],
    ts: str = "timestamp",
    tiebreak: Sequence[str] = (),
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row within its series by (ts, *tiebreak).

    Rows with a null ``ts`` must be removed beforehand. The output is hash
    partitioned by (by, day), which later per-day steps reuse without a shuffle.
    A frame that already carries ``_bucket`` (see ``bucketed``) is used as it is.
    """
    by = list(by)
    order = [F.col(ts)] + [F.col(c) for c in tiebreak]
    b = df if BUCKET in df.columns else bucketed(df, by, ts)
    counts = b.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, BUCKET, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    ranked = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*by, BUCKET).orderBy(*order)))
    out = ranked.join(offsets, [*by, BUCKET]).withColumn(POS, F.col("_offset") + F.col("_rn") - F.lit(1))
    out = out.drop("_offset", "_rn")
    return out if keep_bucket else out.drop(BUCKET)


def bucketed(df: DataFrame, by: Sequence[str], ts: str = "timestamp", partitions: int = 0) -> DataFrame:
    """Add the (series, day) ``_bucket`` and hash-partition on it.

    Aggregations grouped by (by, _bucket, ...) and windows partitioned by
    (by, _bucket) then run on this partitioning without another shuffle. There are
    at least ``partitions``, if Spark's own choice, of one for each core or more, may be fewer.
    """
    b = df.withColumn(BUCKET, _day_bucket(ts))
    least = [partitions] if partitions > df.sparkSession.sparkContext.defaultParallelism else []
    return b.repartition(*least, *[F.col(c) for c in by], F.col(BUCKET))


def lookback_windows(
    positioned: DataFrame,
    by: Sequence[str],
    lookback: int,
    columns: Callable[[Window], dict[str, Column]],
    chunk_rows: int = 16384,
) -> DataFrame:
    """Evaluate look-back window columns exactly, chunk by chunk.

    ``columns(w)`` receives a window spec ordered by position and returns the
    new columns; every frame must reach at most ``lookback`` rows back and no
    rows forward. ``positioned`` needs the ``_pos`` column of ``with_positions``.
    """
    if lookback >= chunk_rows:
        raise ValueError("chunk_rows must exceed the look-back")
    by = list(by)
    chunk = F.floor(F.col(POS) / F.lit(chunk_rows))
    in_tail = (F.col(POS) % F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    shifts = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = (
        positioned.withColumn("_shift", F.explode(shifts))
        .withColumn("_chunk", chunk + F.col("_shift"))
        .withColumn("_halo", F.col("_shift") == F.lit(1))
        .drop("_shift")
    )
    w = Window.partitionBy(*by, "_chunk").orderBy(POS)
    new_cols = columns(w)
    computed = spread.select("*", *[c.alias(name) for name, c in new_cols.items()])
    return computed.where(~F.col("_halo")).drop("_chunk", "_halo")


def fill_linear(positioned: DataFrame, by: Sequence[str], columns: Sequence[str], ts: str = "timestamp") -> DataFrame:
    """Fill nulls by linear interpolation over ``_pos``; edges take the nearest known value.

    A null at position p between known values at i < p < j becomes
    v_i + (v_j - v_i) * (p - i) / (j - i). A column null throughout a series stays
    null. Known values are never changed. Expects one row per (series, ts), and
    the ``_pos`` and ``_bucket`` columns left by ``with_positions(keep_bucket=True)``.
    """
    by = list(by)
    keys = [*by, BUCKET]
    # The series holds one row per instant, so within a (series, day) bucket the
    # order by ``ts`` is the order by position; it is also the order the
    # positions were numbered in, so the forward window reuses that sort.
    w_up = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    w_down = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)

    up_cols, down_cols, summary_aggs = [], [], []
    for c in columns:
        known_pos = F.when(F.col(c).isNotNull(), F.col(POS))
        up_cols += [
            F.last(known_pos, ignorenulls=True).over(w_up).alias(f"_pp_{c}"),
            F.last(F.col(c), ignorenulls=True).over(w_up).alias(f"_pv_{c}"),
        ]
        down_cols += [
            F.last(known_pos, ignorenulls=True).over(w_down).alias(f"_np_{c}"),
            F.last(F.col(c), ignorenulls=True).over(w_down).alias(f"_nv_{c}"),
        ]
        summary_aggs += [
            F.max(known_pos).alias(f"_lp_{c}"),
            F.max_by(F.col(c), known_pos).alias(f"_lv_{c}"),
            F.min(known_pos).alias(f"_fp_{c}"),
            F.min_by(F.col(c), known_pos).alias(f"_fv_{c}"),
        ]
    # All columns share two window specs, so this is two sorts within the
    # existing (series, day) partitioning, not one per column.
    local = positioned.select("*", *up_cols).select("*", *down_cols)

    # One row per (series, day): the last and first known value of each column.
    summary = positioned.groupBy(*keys).agg(*summary_aggs)
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for c in columns:
        carry_cols += [
            F.last(f"_lp_{c}", ignorenulls=True).over(before).alias(f"_cpp_{c}"),
            F.last(f"_lv_{c}", ignorenulls=True).over(before).alias(f"_cpv_{c}"),
            F.last(f"_fp_{c}", ignorenulls=True).over(after).alias(f"_cnp_{c}"),
            F.last(f"_fv_{c}", ignorenulls=True).over(after).alias(f"_cnv_{c}"),
        ]
    carry = summary.select(*keys, *carry_cols)

    joined = local.join(carry, keys)
    filled = {}
    for c in columns:
        pp = F.coalesce(F.col(f"_pp_{c}"), F.col(f"_cpp_{c}"))
        pv = F.when(F.col(f"_pp_{c}").isNotNull(), F.col(f"_pv_{c}")).otherwise(F.col(f"_cpv_{c}"))
        np_ = F.coalesce(F.col(f"_np_{c}"), F.col(f"_cnp_{c}"))
        nv = F.when(F.col(f"_np_{c}").isNotNull(), F.col(f"_nv_{c}")).otherwise(F.col(f"_cnv_{c}"))
        interp = pv + (nv - pv) * (F.col(POS) - pp) / (np_ - pp)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pp.isNotNull() & np_.isNotNull(), interp)
            .when(pp.isNotNull(), pv)
            .otherwise(nv)
        )
    scratch = [n for n in joined.columns if n.startswith(("_pp_", "_pv_", "_np_", "_nv_", "_cpp_", "_cpv_", "_cnp_", "_cnv_"))]
    return joined.withColumns(filled).drop(*scratch)
