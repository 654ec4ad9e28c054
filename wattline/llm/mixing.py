"""Mix sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight (the scheme
of Efraimidis and Spirakis: the smallest keys are a weighted sample). Within its
source, documents are taken in key order until the source's word budget is used.
A budget above the source's size takes whole passes first, then the fraction left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import small_side, stage

#: Documents of one source that a single window task sums up, on average.
DOCUMENTS_PER_BUCKET = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Word budgets of sources from (source, source_size, n_docs); one row per source.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them. No budget exceeds ``max_passes`` times its
    source; what is cut goes to the others by weight. The cut-off follows from one
    pass over the sources in the order in which they fill up.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", max_passes * F.col("source_size"))
    filling = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    # Words per unit of weight if exactly the sources before this one are full.
    level = F.col("budget") / F.col("weight_left")
    return (
        ranked.withColumn("budget", budget)
        .withColumn("weight_left", F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("most") >= level * F.col("weight"), level)).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    quality: Column | None = None,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_passes: float = 2.0,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each of the documents (doc_id, source, size): doc_id, size, source, source_size, target, taken, passes.

    ``quality`` is a positive weight per row; null or not positive counts as 1. The
    draw depends on the id, the text's size and the seed alone, so reruns agree.
    The last document taken is the one whose middle word is still within the
    budget, which keeps a source within half a document of its target. Documents
    without words take no budget. Rows that repeat an id are documents of their own. Columns in ``keep`` stay.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    rows = stage(
        docs.select("doc_id", "source", "size", *keep, weight.alias("weight"))
        .withColumn("key", -F.log(uniform) / F.col("weight")),
        "mix-keys",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = stage(source_targets(sizes, weights, share, max_passes), "mix-targets").withColumnRenamed("source", "of_source")
    # Keys cut into ranges, so that no task sums up a whole source.
    n_buckets = F.ceil(F.col("n_docs") / DOCUMENTS_PER_BUCKET)
    placed = rows.join(small_side(targets), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * n_buckets))
    by_bucket = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_bucket.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return (
        placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .withColumn("whole", whole.cast("long"))
        .withColumn("passes", F.col("whole") + F.when(F.col("offset") + F.col("ahead") + F.col("size") / 2 < rest, 1).otherwise(0))
        .select("doc_id", "size", "source", "source_size", "target", (F.col("passes") * F.col("size")).alias("taken"), "passes", *keep)
    )


def mix_by_labels(docs: DataFrame, labels: DataFrame, good: float = 2.0, poor: float = 0.5, keep: Sequence[str] = (), **options) -> DataFrame:
    """``mix_sources`` with quality weights from labels (doc_id, quality 0 or 1); 1 without a label.

    Of repeated labels the highest counts.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")).withColumnRenamed("doc_id", "labelled_id")
    sized = docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"), word_count(docs["text"]).alias("size"), *(docs[c] for c in keep))
    marked = sized.join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
    return mix_sources(marked, F.when(F.col("quality") > 0, good).when(F.col("quality") == 0, poor), keep=keep, **options)
