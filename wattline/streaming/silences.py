"""Meters that fall silent: when each stopped sending, and when it came back.

What is kept of a meter is its spells of life: first and last message of every stretch
without a silence. Spells from any two parts of a stream can be merged, so the result does
not depend on how the stream is cut or in which order its files arrive. A micro-batch is
reduced to spells before it is shuffled, and what is kept grows with silences, not with messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.payloads import parse_payloads
from wattline.settings import DEFAULTS, Settings
from wattline.streaming.jobs import run

SPELLS = "device_id string, since timestamp_ntz, until timestamp_ntz"
_HOUR = 3_600_000_000


def _micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds between two naive times; summer time plays no part."""
    return F.timestamp_diff("MICROSECOND", start, end)


def signs_of_life(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One (device_id, since, until) per message. Rejected ones belong to no device and only tell how late it is."""
    judged = parse_payloads(messages, settings=settings).where("received_at IS NOT NULL")
    return judged.select("device_id", F.col("received_at").alias("since"), F.col("received_at").alias("until"))


def spells_of_life(signs: DataFrame, hours: float = 24) -> DataFrame:
    """Merge (device_id, since, until) into spells with more than ``hours`` without a message between them.

    Signs that start within the same ``hours`` of a fixed time grid belong together in any
    case. They are aggregated first, so a meter's window holds one row for each of these steps.
    """
    limit = F.lit(round(hours * _HOUR))
    step = F.floor(_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "since") / limit)
    steps = signs.groupBy("device_id", step.alias("step")).agg(F.min("since").alias("since"), F.max("until").alias("until"))
    in_order = Window.partitionBy("device_id").orderBy("since")
    before = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = steps.withColumn("before", before).withColumn("parted", F.when(_micros("before", "since") > limit, 1).otherwise(0))
    numbered = parted.withColumn("spell", F.sum("parted").over(in_order))
    return numbered.groupBy("device_id", "spell").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("spell")


def silences(spells: DataFrame, hours: float = 24) -> DataFrame:
    """The gaps between a meter's spells, and after its last one if that is long enough ago.

    The present is the latest time in ``spells``. A silence that lasts has no ``resumed_at``,
    and its ``silent_hours`` run up to the present.
    """
    present = F.lit(spells.agg(F.max("until").cast("string")).first()[0]).cast("timestamp_ntz")
    resumed = F.lead("since").over(Window.partitionBy("device_id").orderBy("since"))
    gaps = spells.where("device_id IS NOT NULL").select("device_id", F.col("until").alias("silent_since"), resumed.alias("resumed_at"))
    length = _micros("silent_since", F.coalesce("resumed_at", present))
    return gaps.withColumn("silent_hours", length / F.lit(float(_HOUR))).where(length > round(hours * _HOUR))


def watch_silences(stream: DataFrame, out: str, hours: float = 24, settings: Settings = DEFAULTS) -> None:
    """Keep ``out/silences`` up to date with every micro-batch, silences that still last included.

    Micro-batch n merges its messages into the spells that the one before it left, and
    writes them to the other of two folders. One that is repeated after a failure starts from the same
    spells again, so nothing is lost or counted twice.
    """
    spark = stream.sparkSession
    path = lambda batch_id: f"{out}/spells/{batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        signs = signs_of_life(batch, settings)
        if batch_id:
            signs = signs.unionByName(spark.read.schema(SPELLS).parquet(path(batch_id - 1)))
        spells_of_life(signs, hours).write.mode("overwrite").parquet(path(batch_id))
        silences(spark.read.schema(SPELLS).parquet(path(batch_id)), hours).write.mode("overwrite").parquet(f"{out}/silences")

    run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoints/silences")
