"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before kept, as Parquet files, and all
but the last return the same columns. Run them with ``run(spark, folder)``, where
the folder holds the tables documents, labels and benchmark.

Ids may be missing, repeat with the same text or stand for several texts: every stage
decides about rows, not ids. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bag_minhash, content_sort, mixing, toxicity, winnowing
from wattline.llm.common import free_name, read_table, stage, with_row_key
from wattline.llm.jobs import TOXIC_FROM


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, learned from all labels, finds toxic. Each row is judged by its text alone."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score_col=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of identical documents; null texts count as empty, and so are copies of each other."""
    return content_sort.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly identical documents; texts without words all stay."""
    return bag_minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that contain a passage of the benchmark; another text under the same id stays."""
    return winnowing.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture: documents with the number of ``passes`` the training makes over each; those not drawn are left out.

    Every row is drawn for itself, whatever its id; texts without words cost nothing and are drawn with the rest.
    """
    keyed, key = with_row_key(docs, "mixed-documents")
    passes = free_name(docs, "passes")
    drawn = mixing.mix_by_labels(keyed, read_table(spark, sf_dir, "labels"), keep=[key]).where("passes > 0")
    return keyed.join(drawn.select(key, F.col("passes").alias(passes)), key).drop(key)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
