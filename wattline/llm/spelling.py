"""Words that are probably variants of a more frequent one, found over a reduced alphabet.

Every letter is hashed to one of a few symbols. Over so small an alphabet all strings that one
edit can make of a reduced word are few enough to be listed, and a join with the reduced vocabulary
finds those that exist. Two words with one edit between them always meet this way; whether
they really have one is then checked on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import small_side, stage, text_rows

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = "01234567"
#: The strings one edit away from a word take space that grows with the square of its length. Longer words are found by their halves.
LISTED_LENGTH = 40
#: Reduced words whose strings one task lists, and pairs of reduced words that one task compares.
LISTED_PER_TASK, COMPARED_PER_TASK = 4_000, 100_000


def words_of(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of ``min_length`` or more letters in every text, A to Z in lower case: (doc_id, word), one row for each occurrence."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return text_rows(docs, id_col, text_col).select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def reduced(word: Column) -> Column:
    """The word with each letter replaced by a symbol."""
    symbol = lambda letter: F.substring(F.lit(SYMBOLS), F.ascii(letter) % len(SYMBOLS) + 1, F.lit(1))
    return F.array_join(F.transform(F.split(word, ""), symbol), "")


def one_edit_strings(word: Column) -> Column:
    """All strings over the symbols that at most one edit makes of a reduced word."""
    symbols = F.array(*map(F.lit, SYMBOLS))
    before, after = lambda i: F.substring(word, F.lit(1), i), lambda i: F.substring(word, i, F.length(word))
    inserted = F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.transform(symbols, lambda s: F.concat(before(i), s, after(i + 1)))))
    replaced = F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.transform(symbols, lambda s: F.concat(before(i - 1), s, after(i + 1)))))
    deleted = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(before(i - 1), after(i + 1)))
    return F.array_distinct(F.concat(inserted, replaced, deleted))


def _spread(staged: DataFrame, rows_per_task: int) -> DataFrame:
    """A small table that causes much work, dealt to many tasks; its few files alone would make one."""
    return staged.repartition(1 + staged.count() // rows_per_task)


def _listed_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of words up to the listed length that meet over the reduced alphabet."""
    short = stage(words.where(F.length("word") <= LISTED_LENGTH).withColumn("reduced", reduced(F.col("word"))), "reduced-words")
    forms = stage(short.select("reduced").distinct(), "reduced-forms")
    others = small_side(forms.withColumnRenamed("reduced", "other"))
    listed = _spread(forms, LISTED_PER_TASK)
    meeting = stage(listed.select("reduced", F.explode(one_edit_strings(F.col("reduced"))).alias("other")).join(others, "other"), "reduced-pairs")
    near = small_side(short.select(F.col("reduced").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return small_side(short).join(_spread(meeting, COMPARED_PER_TASK), "reduced").join(near, "other").select("word", "n", "near", "near_n")


def _long_pairs(words: DataFrame) -> DataFrame:
    """The same for pairs with a longer word: of two words with one edit between them, the first or the last halves are equal."""
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>")
    cut = words.where(length >= LISTED_LENGTH).select("word", "n", F.explode(halves).alias("half"))
    ends = F.array(F.substring("word", F.lit(1), F.col("half")), F.substring("word", -F.col("half"), F.col("half")))
    keyed = stage(cut.select("word", "n", "half", F.posexplode(ends).alias("end", "piece")).select("word", "n", F.xxhash64("half", "end", "piece").alias("key")), "word-halves")
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return keyed.join(other, "key").where(F.greatest(length, F.length("near")) > LISTED_LENGTH).select("word", "n", "near", "near_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word of each chain of forms. Each round doubles how far a word looks ahead, and counts at least multiply along a chain."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5.0) -> DataFrame:
    """Which words are variants of more frequent ones: word, form, root, n, n_near, form_n.

    ``words`` has a column ``word`` with one row for each occurrence. Words of at least ``min_length`` code points
    that occur ``min_count`` times (``n``) are compared. Two are near if one inserted, deleted or
    replaced code point makes one of the other; ``n_near`` counts a word's near ones. The most frequent of these, ties going to the first in
    code-point order, is its ``form`` if it is at least ``ratio`` times as frequent, else
    null. ``root`` follows the forms to their end. Null words count as absent.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counted = stage(counted, "frequent-words")
    pairs = _listed_pairs(counted).union(_long_pairs(counted)).where(F.levenshtein("word", "near", 1) == 1)
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"), F.first("n").alias("n"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    near = stage(best.select(F.col("word").alias("of_word"), "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL").select(F.col("of_word").alias("word"), "form")).withColumnRenamed("word", "rooted")
    return counted.join(near, F.col("word") == F.col("of_word"), "left").join(roots, F.col("word") == F.col("rooted"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )
