"""A class-based bigram language model after Brown, scored over whole texts.

Words fall into classes; a text's probability is that of its sequence of classes
times that of each word within its class. Exchange clustering moves words between
classes for as long as that raises the likelihood of the corpus's bigrams. It starts on
the driver with the most frequent words and endings, whose number is fixed. Then all words of the
corpus are exchanged, in passes over the whole text: Spark counts for every word how often it stands
next to each class, and moves it to the class in which its neighbours are most likely.

Counts and classes of all words live in a table. Only words that make up a fixed share of the
corpus are sent to the workers, of which there can be no more than one over that
share; texts meet their rarer words in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stage, text_rows

CLASSES = 96
CLUSTERED_WORDS, CLUSTERED_ENDINGS = 2_000, 1_000
ENDING_BYTES = 3
#: Words with at least this share of all training tokens are sent to the workers.
COMMON_SHARE = 2e-6
PASSES = 6
#: Exchanges of all words, and how much more likely (as a natural logarithm) another class must be than the one a word starts in.
WORD_PASSES, MOVE_FROM = 2, float(np.log(CLASSES))
#: Weight, in tokens, of the plain class distribution in each class's transitions.
SMOOTHING = 20.0
#: Distinct words that a task gathers before it hands them on.
GATHERED = 400_000
END, OTHER = 0, 1


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def ending(word: bytes) -> bytes:
    return word[-ENDING_BYTES:]


def numbered_words(texts: pa.StringArray) -> tuple[np.ndarray, pa.BinaryArray]:
    """The words of all texts in a row, as numbers from 1, and the words that these stand for. 0 is the end of a text, with one ahead of the first."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy()
    numbers = np.insert(words.indices.to_numpy().astype(np.int64) + 1, np.r_[0, offsets[1:] - offsets[0]], 0)
    # White space around a text leaves empty words.
    empty = pc.index(words.dictionary, "").as_py() + 1
    return numbers[numbers != empty] if empty else numbers, words.dictionary.cast(pa.binary())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush():
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    found: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            found.update(tokens(text.as_py()))
            if len(found) >= GATHERED:
                yield flush()
                found.clear()
    yield flush()


@dataclass(frozen=True)
class Units:
    """What is clustered: number 0 is the end of a text, 1 all rare endings, then words, then endings."""

    words: dict[bytes, int]
    endings: dict[bytes, int]

    def __len__(self) -> int:
        return 2 + len(self.words) + len(self.endings)

    def of(self, word: bytes) -> int:
        unit = self.words.get(word)
        return self.endings.get(ending(word), OTHER) if unit is None else unit


def _count_bigrams(units: Units):
    size = len(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, words = numbered_words(batch.column(0))
            sequence = np.array([END, *map(units.of, words.to_pylist())], np.int64)[numbers]
            pairs, n = np.unique(sequence[:-1] * size + sequence[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(n, pa.int64())], ["pair", "n"])

    return count


def exchange_clustering(bigrams: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Class of every unit, from the matrix of how often each unit follows another.

    Unit 0 keeps class 0 for itself. Others start in classes dealt by frequency and
    move, one at a time, to the class that raises the likelihood most.
    """
    total = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    order = [u for u in np.argsort(-total, kind="stable") if u != END]
    of = np.zeros(len(bigrams), int)
    for rank, unit in enumerate(order):
        of[unit] = 1 + rank % (classes - 1)
    member = np.zeros((len(bigrams), classes))
    member[np.arange(len(bigrams)), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # unit followed by class, unit preceded by class
    between = member.T @ after

    def f(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(passes):
        moved = 0
        for unit in order:
            right, left, own = after[unit].copy(), before[unit].copy(), bigrams[unit, unit]
            old = of[unit]
            right[old] -= own
            left[old] -= own  # counts with all others
            between[old, :] -= right
            between[:, old] -= left
            between[old, old] -= own
            base = f(between)
            rows, columns = f(between + right) - base, f(between + left[:, None]) - base
            diagonal = np.diag(between)
            gain = rows.sum(axis=1) - np.diag(rows) + columns.sum(axis=0) - np.diag(columns) + f(diagonal + right + left + own) - f(diagonal)
            first, second = between.sum(axis=1), between.sum(axis=0)
            gain -= f(first + right.sum() + own) - f(first) + f(second + left.sum() + own) - f(second)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new, :] += right
            between[:, new] += left
            between[new, new] += own
            if new != old:
                moved += 1
                of[unit] = new
                after[:, old] -= bigrams[:, unit]
                after[:, new] += bigrams[:, unit]
                before[:, old] -= bigrams[unit, :]
                before[:, new] += bigrams[unit, :]
        if not moved:
            break
    return of


#: Stands for the end of a text among words; none of them holds a blank.
END_WORD = b" "
#: Slots of a word's tally: classes that follow it, then classes ahead of it.
SLOTS = 2 * CLASSES


@dataclass(frozen=True)
class WordClasses:
    """The class of every word as far as a task knows it: own ones of common words, else those of their units."""

    units: Units
    classes: np.ndarray
    common: dict[bytes, int]

    def of(self, word: bytes) -> int:
        own = self.common.get(word)
        return int(self.classes[self.units.of(word)]) if own is None else own


def _count_neighbours(known: WordClasses):
    """For every word, how often each class follows it and is ahead of it: (word, slots, times)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, words = numbered_words(batch.column(0))
            side = np.array([END, *map(known.of, words.to_pylist())], np.int64)[word]
            keys = np.concatenate([word[:-1] * SLOTS + side[1:], word[1:] * SLOTS + CLASSES + side[:-1]])
            # Numbers of half the width are sorted in half the time.
            keys, times = np.unique(keys.astype(np.int32) if (len(words) + 1) * SLOTS < 1 << 31 else keys, return_counts=True)
            starts = np.searchsorted(keys, np.arange(len(words) + 2, dtype=np.int64) * SLOTS).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(x)) for x in ((keys % SLOTS).astype(np.int16), times.astype(np.int32))]
            result = pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array([END_WORD]), words]), *lists], ["word", "slots", "times"])
            yield result.filter(pa.array(np.diff(starts) > 0))

    return count


def _exchange(known: WordClasses, between: np.ndarray):
    """Move every word to its best class. Rows come sorted by word; returns (word, n, class), and without a word how often a class follows another."""
    follows = np.log((between + 0.5) / (between.sum(axis=1, keepdims=True) + 0.5 * CLASSES))
    size = np.log(between.sum(axis=0) + 1)

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((CLASSES, CLASSES), np.int64)

        def moved(words: list[bytes], tally: np.ndarray) -> pa.RecordBatch:
            n = tally[:, :CLASSES].sum(axis=1)
            gain = tally[:, :CLASSES] @ follows.T + tally[:, CLASSES:] @ follows - n[:, None] * size
            gain[np.arange(len(words)), [known.of(w) for w in words]] += MOVE_FROM
            gain[:, END] = -np.inf
            best = np.where([w == END_WORD for w in words], END, gain.argmax(axis=1))
            np.add.at(pairs, best, tally[:, :CLASSES].astype(np.int64))
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n.astype(np.int64)), pa.array(best, pa.int32())], ["word", "n", "class"])

        last, carried = None, np.zeros(SLOTS)
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = batch.column("word").dictionary_encode()  # sorted, so numbers rise with the words
            words, slots = runs.dictionary.to_pylist(), batch.column("slots")
            row = np.repeat(runs.indices.to_numpy(), np.diff(slots.offsets.to_numpy()))
            tally = np.bincount(row * SLOTS + slots.flatten().to_numpy(), batch.column("times").flatten().to_numpy(), len(words) * SLOTS).reshape(-1, SLOTS)
            if last == words[0]:
                tally[0] += carried
            elif last is not None:
                yield moved([last], carried[None, :])
            last, carried = words[-1], tally[-1].copy()
            if len(words) > 1:
                yield moved(words[:-1], tally[:-1])
        if last is not None:
            yield moved([last], carried[None, :])
        pair = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(pair), pa.binary()), pa.array(pairs.ravel()[pair]), pa.array(pair, pa.int32())], ["word", "n", "class"])

    return exchange


@dataclass(frozen=True)
class ClassModel:
    """``counts`` (word, n, class) holds every training word; the rest is bounded by parameters."""

    counts: DataFrame
    train_texts: int
    train_tokens: int
    train_types: int
    units: Units
    classes: np.ndarray
    transitions: np.ndarray  # log10 P(class | class before)
    emission_totals: np.ndarray  # log10 of what a class's word counts are divided by
    common: dict[bytes, tuple[int, int]]  # count and class


def fit_class_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ClassModel:
    """Count, cluster and smooth over all texts of ``docs``; null texts are empty and consist of their end."""
    texts = text_rows(docs, id_col, text_col).select("text")
    counts = stage(texts.mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_texts = texts.count()
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, train_types = n_words + n_texts, n_types + (n_texts > 0)
    most = lambda rows, n: [bytes(r[0]) for r in rows.orderBy(F.desc("n"), rows[0]).limit(n).collect()]
    words = most(counts, CLUSTERED_WORDS)
    endings = most(counts.groupBy(F.substring("word", -ENDING_BYTES, ENDING_BYTES).alias("ending")).agg(F.sum("n").alias("n")), CLUSTERED_ENDINGS)
    units = Units({w: 2 + i for i, w in enumerate(words)}, {e: 2 + len(words) + i for i, e in enumerate(endings)})
    size = len(units)

    pairs = texts.mapInArrow(_count_bigrams(units), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros(size * size)
    bigrams[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    del pairs
    bigrams = bigrams.reshape(size, size)
    classes = exchange_clustering(bigrams)
    member = np.zeros((size, CLASSES))
    member[np.arange(size), classes] = 1
    between = member.T @ bigrams @ member
    known, often = WordClasses(units, classes, {}), None
    for _ in range(WORD_PASSES):
        tallies = texts.mapInArrow(_count_neighbours(known), "word binary, slots array<smallint>, times array<int>")
        sorted_words = tallies.repartition("word").sortWithinPartitions("word")
        exchanged = stage(sorted_words.mapInArrow(_exchange(known, between), "word binary, n bigint, class int"), "word-classes")
        between = np.zeros(CLASSES * CLASSES)
        for row in exchanged.where("word IS NULL").groupBy("class").agg(F.sum("n").alias("n")).collect():
            between[row["class"]] = row.n
        between = between.reshape(CLASSES, CLASSES)
        counts = exchanged.where(F.col("word") != F.lit(bytearray(END_WORD)))
        often = counts.where(F.col("n") >= COMMON_SHARE * train_tokens).toArrow()
        known = WordClasses(units, classes, dict(zip(often["word"].to_pylist(), often["class"].to_pylist(), strict=True)))

    share = (between.sum(axis=0) + 0.5) / (between.sum() + 0.5 * CLASSES)
    transitions = np.log10((between + SMOOTHING * share) / (between.sum(axis=1, keepdims=True) + SMOOTHING))
    totals = np.full(CLASSES, np.log10(0.5))
    for of, n, types in counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        totals[of] = np.log10(n + 0.5 * (types + 1))
    totals[END] = 0.0  # its class has one member
    common = {w: (n, known.common[w]) for w, n in zip(often["word"].to_pylist(), often["n"].to_pylist(), strict=True)}
    return ClassModel(counts, n_texts, train_tokens, train_types, units, classes, transitions, totals, common)


def _look_up(model: ClassModel):
    """One row with what is known of each text, and one for each rarer word in it.

    A text's own row has its sequence of classes, in which rarer words stand in the class of their unit;
    theirs have the places where they stand. The word of a text's own row holds a blank, which no word does, and is a
    different one for each text, so that these rows spread over all tasks.
    """
    units, classes = model.units, model.classes.astype(np.uint8)

    def look_up(batches: Iterator[pa.RecordBatch], common: dict[bytes, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(common)}
        logs = np.log10(np.fromiter((n for n, _ in common.values()), float, len(common)) + 0.5)
        class_of_common = np.fromiter((c for _, c in common.values()), np.uint8, len(common))
        names = ["doc_id", "tag", "word", "places", "n_tokens", "n_known", "log_counts", "sequence"]
        types = [None, pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.float64(), pa.binary()]
        for batch in batches:
            types[0] = batch.column(0).type
            rows = [[] for _ in names]

            def flush(rows=rows):
                result = pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types, strict=True)], names)
                for r in rows:
                    r.clear()
                return result

            for doc_id, tag, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2), strict=True):
                words = tokens(text.as_py())
                at = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                is_rare = at < 0
                places: dict[bytes, list[int]] = {}
                for i in np.flatnonzero(is_rare).tolist():
                    places.setdefault(words[i], []).append(i + 1)
                sequence = np.full(len(words) + 2, END, np.uint8)
                sequence[1:-1][~is_rare] = class_of_common[at[~is_rare]]
                for word, where in places.items():
                    sequence[where] = classes[units.of(word)]
                values = (doc_id, tag, b" %d %d" % (tag, len(words)), None, len(words) + 1, int((~is_rare).sum()), logs[at[~is_rare]].sum(), sequence.tobytes())
                for r, v in zip(rows, values, strict=True):
                    r.append(v)
                n = len(places)
                for r, v in zip(rows, ([doc_id] * n, [tag] * n, places, places.values(), *[[None] * n] * 4), strict=True):
                    r.extend(v)
                if len(rows[0]) >= 100_000:
                    yield flush()
            if rows[0]:
                yield flush()

    return look_up


def _sequence_scores(model: ClassModel):
    """Log10 probability of each text's classes, less what its words' counts are divided by."""
    transitions, totals = model.transitions, model.emission_totals

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            edges, told = found.offsets.to_numpy(), found.values.to_numpy()
            scores = []
            for i, sequence in enumerate(batch.column("sequence")):
                of = np.frombuffer(sequence.as_buffer(), np.uint8).copy()
                own = told[edges[i] : edges[i + 1]]
                of[own >> 8] = own & 255
                scores.append(float(transitions[of[:-1], of[1:]].sum() - totals[of[1:-1]].sum()))
            kept = [c for c in batch.schema.names if c not in ("found", "sequence")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "log_classes"])

    return score


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text: doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the class model's, ``base_score`` that of word frequencies alone.
    Both give unseen words half a count. Null and empty texts consist of their end.
    Each input row has its own result, also if it repeats another.
    """
    rows = text_rows(docs, id_col, text_col).withColumn("tag", F.xxhash64("text")).select("doc_id", "tag", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(model.common)
    log_total = float(np.log10(model.train_tokens + 0.5 * (model.train_types + 1)))
    look_up = _look_up(model)
    parts = rows.mapInArrow(
        lambda batches: look_up(batches, common.value),
        f"doc_id {id_type}, tag bigint, word binary, places array<int>, n_tokens bigint, n_known bigint, log_counts double, sequence binary",
    )
    rare = model.counts.where(F.col("n") < COMMON_SHARE * model.train_tokens)
    met = parts.join(rare.select(F.col("word").alias("counted"), "n", "class"), F.col("word") == F.col("counted"), "left")
    times = F.when(F.col("places").isNotNull(), F.size("places"))
    log_rare = times * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    known_rare = F.when(F.col("n").isNotNull(), times)
    # Where a word stands and its class, in one number.
    own = F.when(F.col("n").isNotNull(), F.transform("places", lambda p: F.shiftleft(p.cast("bigint"), 8) + F.col("class")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    summed = met.groupBy("doc_id", "tag").agg(
        F.count("n_tokens").alias("copies"), F.sum("n_tokens").alias("n_tokens"), (total("n_known") + total(known_rare)).alias("n_known"),
        (F.sum("log_counts") + F.coalesce(F.sum(log_rare), F.lit(0.0))).alias("log_counts"), F.max("sequence").alias("sequence"), F.flatten(F.collect_list(own)).alias("found"),
    )
    scored = summed.mapInArrow(_sequence_scores(model), f"doc_id {id_type}, tag bigint, copies bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double")
    each = scored.select(
        "doc_id", (F.col("n_tokens") / F.col("copies")).cast("bigint").alias("n_tokens"), (F.col("n_known") / F.col("copies") + int(model.train_texts > 0)).cast("bigint").alias("n_known"),
        (F.col("log_counts") / F.col("copies")).alias("log_counts"), "log_classes", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    return each.select(
        "doc_id", "n_tokens", "n_known", (F.col("log_counts") + float(np.log10(model.train_texts + 0.5)) - F.col("n_tokens") * log_total).alias("base_score"), (F.col("log_counts") + F.col("log_classes")).alias("score")
    )
