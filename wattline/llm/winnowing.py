"""Benchmark decontamination by winnowed word fingerprints.

Every run of words that a document shares with a benchmark item is found: of the
hashes of five consecutive words, the smallest in each run of six is a fingerprint,
so any ten shared words have one in common. Documents that share a fingerprint are
then compared with the benchmark word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import free_name, small_side, stage, text_rows

WINDOW_WORDS = 10
GRAM_WORDS = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _bound(array: Column, use) -> Column:
    """``use(array)`` with the array computed once, however often ``use`` looks at it."""
    return F.element_at(F.transform(F.array(array), use), 1)


def _grams(words: Column, n: int) -> Column:
    """Hashes of every n consecutive words; empty if there are fewer."""
    return _bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _runs(hashes, n))


def _runs(hashes: Column, n: int) -> Column:
    starts = F.when(F.size(hashes) >= n, F.sequence(F.lit(0), F.size(hashes) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(n))))


def _fingerprints(words: Column) -> Column:
    """Smallest gram hash of every window of words, without repetition."""
    span = WINDOW_WORDS - GRAM_WORDS + 1

    def smallest(grams: Column) -> Column:
        starts = F.when(F.size(grams) >= span, F.sequence(F.lit(0), F.size(grams) - span)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.least(*(F.get(grams, i + k) for k in range(span))))

    return F.array_distinct(_bound(_grams(words, GRAM_WORDS), smallest))


def _windows(words: Column, n: int) -> Column:
    """(start, words joined by spaces) of every n consecutive words."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, n), " ").alias("phrase")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark (item_id, text).

    Returns doc_id, text_tag, n_words, n_hit (words inside shared windows), n_items,
    item_ids (sorted as text) and contaminated. Words are letters and digits with A to Z
    in lower case. A window is ten consecutive words of an item, or a shorter item as
    a whole. Null and empty texts have no words. Rows that repeat an id and its text
    count once; different texts of one id are documents of their own, told apart by
    text_tag. Items with a null id still mark words, but are not listed.
    """
    items = text_rows(benchmark, "item_id").select(F.col("doc_id").cast("string").alias("item_id"), _words(F.translate("text", UPPER, LOWER)).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    lengths = sorted(r.n for r in items.select("n").distinct().collect())
    per_length = [items.where(F.col("n") == n).select("item_id", F.lit(n).alias("n"), F.explode(_windows(F.col("words"), n)).alias("w")) for n in lengths]
    schema = "item_id string, phrase string, n int"
    windows = docs.sparkSession.createDataFrame([], schema)
    for part in per_length:
        windows = windows.union(part.select("item_id", "w.phrase", "n"))
    windows = stage(windows.distinct(), "benchmark-windows")
    phrases = small_side(stage(windows.select("phrase", "n").distinct(), "benchmark-phrases"))

    short = [n for n in lengths if n < WINDOW_WORDS]

    def prints(text: Column) -> Column:
        def of_words(words: Column) -> Column:
            parts = [_fingerprints(words)] if WINDOW_WORDS in lengths else []
            parts += [F.array_distinct(_grams(words, n)) for n in short]
            return F.struct(F.size(words).alias("n_words"), (F.concat(*parts) if parts else F.array().cast("array<bigint>")).alias("prints"))

        return _bound(_words(F.translate(text, UPPER, LOWER)), of_words)

    of_items = items.select(F.array_join("words", " ").alias("text"), "n")
    # An item's prints are those of its own length only.
    wanted = [of_items.where(F.col("n") == WINDOW_WORDS).select(F.explode(_bound(_words(F.col("text")), _fingerprints)).alias("print"))]
    wanted += [of_items.where(F.col("n") == n).select(F.explode(_grams(_words(F.col("text")), n)).alias("print")) for n in short]
    known = wanted[0]
    for part in wanted[1:]:
        known = known.union(part)
    known = small_side(stage(known.distinct().withColumn("shared", F.lit(True)), "benchmark-fingerprints"))

    rows = text_rows(docs).withColumn("text_tag", F.xxhash64("text"))
    printed = rows.select("doc_id", "text_tag", prints(F.col("text")).alias("p")).select("doc_id", "text_tag", "p.n_words", F.explode_outer("p.prints").alias("print"))
    found = stage(
        printed.join(known, "print", "left").groupBy("doc_id", "text_tag").agg(F.first("n_words").alias("n_words"), F.max(F.coalesce("shared", F.lit(False))).alias("shared")),
        "decontamination-candidates",
    )

    candidates = small_side(stage(found.where("shared").select(F.col("doc_id").alias("of_id"), F.col("text_tag").alias("of_tag")), "decontamination-texts"))
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_tag") == F.col("of_tag"))
    texts = rows.join(candidates, same, "left_semi").select("doc_id", "text_tag", _words(F.translate("text", UPPER, LOWER)).alias("words"))
    empty = F.array().cast("array<struct<start:int,phrase:string>>")
    every = F.explode(_bound(F.col("words"), lambda w: F.concat(empty, *(_windows(w, n) for n in lengths)))).alias("w")
    hits = stage(texts.select("doc_id", "text_tag", every).select("doc_id", "text_tag", "w.start", "w.phrase").join(phrases, "phrase").distinct(), "decontamination-hits")
    before = Window.partitionBy("doc_id", "text_tag").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    covered = hits.withColumn("covered", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))))
    n_hit = covered.groupBy("doc_id", "text_tag").agg(F.sum("covered").alias("n_hit"))
    named = (
        hits.select("doc_id", "text_tag", "phrase").distinct().join(small_side(windows).select("item_id", "phrase"), "phrase")
        .groupBy("doc_id", "text_tag").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    extent = n_hit.join(named, n_hit["doc_id"].eqNullSafe(named["doc_id"]) & (n_hit["text_tag"] == named["text_tag"])).select(
        n_hit["doc_id"].alias("of_id"), n_hit["text_tag"].alias("of_tag"), "n_hit", "item_ids"
    )
    return found.join(extent, same, "left").select(
        "doc_id", "text_tag", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that share a window of words with the benchmark.

    Rows are told apart by id and text, so a clean text stays whatever else has its id or none.
    """
    name, tag = free_name(docs, "shared_id"), free_name(docs, "shared_tag")
    shared = contamination(docs, benchmark).where("contaminated").select(F.col("doc_id").alias(name), F.col("text_tag").alias(tag))
    shared = small_side(stage(shared, "contaminated-documents"))
    same = docs["doc_id"].eqNullSafe(shared[name]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == shared[tag])
    return docs.join(shared, same, "left_anti")
