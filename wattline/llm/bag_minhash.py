"""Near duplicates by weighted MinHash over bags of word shingles.

A text is a bag of five-word shingles. For every shingle and every dyadic range of
multiplicities a Poisson process deals points (time, signature component,
multiplicity) out, and a text owns the points below its own multiplicities. The
earliest owned time of each component forms the signature, and two texts agree on
a component with a probability equal to their weighted Jaccard similarity. Bands of
the signature nominate pairs, and the bags themselves are compared before a pair counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import small_side, stage, text_rows, with_row_key
from wattline.llm.components import connected_components

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
#: Members of one group that a task compares with the group's leader before another task takes over.
MEMBERS_PER_TASK = 2_000
#: Shingles of the texts in one block; a task holds two blocks of a bucket at a time.
SHINGLES_PER_PART = 500_000
#: Shingles that are hashed into signatures together.
SHINGLES_PER_BLOCK = 100_000
REMEMBERED_WORDS = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_word_hashes: dict[str, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of the SplitMix64 generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(12)).astype(float) + 0.5) / float(1 << 52)


def shingle_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's shingles and how often each occurs; a shorter text is one shingle."""
    hashes, known = [], _word_hashes
    for word in WORD.findall(text.lower()):
        h = known.get(word)
        if h is None:
            h = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
            if len(known) < REMEMBERED_WORDS:
                known[word] = h
        hashes.append(h)
    words = np.array(hashes, np.uint64)
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return words, np.zeros(0, np.int64)
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        rolled = _mixed(rolled * _MIX + words[k : len(words) - n + 1 + k])
    return np.unique(rolled, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum()) - shared
    return shared / total if total else 0.0


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of earliest times for each bag, none of them empty.

    Times are generated in rising order up to a limit at which a component is
    likely to be filled; bags with a component still open go on with a higher limit.
    """
    doc = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    shingle = np.concatenate([h for h, _ in bags])
    weight = np.concatenate([c for _, c in bags])
    # Ranges [0, 1), [1, 2), [2, 4), [4, 8) ... as far as a multiplicity reaches.
    levels = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))).astype(int), 0) + 1
    row = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    doc, weight = doc[row], weight[row]
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    with np.errstate(over="ignore"):
        state = _mixed(shingle[row] + level.astype(np.uint64) * _MIX)
        time = -np.log(_uniform(state)) / (size * width)
        total = np.array([c.sum() for _, c in bags], float)
        limit = (np.log(size) + 3) / total
        result = np.full(len(bags) * size, np.inf)
        while len(doc):
            due = time < limit[doc]
            while due.any():
                at = np.flatnonzero(due)
                s = _mixed(state[at] + _MIX)
                place = _mixed(s ^ _MIX)
                owned = low[at] + width[at] * _uniform(place) < weight[at]
                component = (s % np.uint64(size)).astype(np.int64)
                np.minimum.at(result, (doc[at] * size + component)[owned], time[at][owned])
                state[at] = _mixed(s + _MIX)
                time[at] += -np.log(_uniform(state[at])) / (size * width[at])
                due[at] = time[at] < limit[doc[at]]
            open_bags = np.isinf(result.reshape(-1, size)).any(axis=1)
            limit = np.where(open_bags, limit * 2, limit)
            going = open_bags[doc]
            doc, weight, low, width, state, time = (x[going] for x in (doc, weight, low, width, state, time))
    return result.reshape(-1, size)


def _band_hashes(times: np.ndarray) -> np.ndarray:
    parts = times.view(np.uint64).reshape(len(times), BANDS, ROWS)
    with np.errstate(over="ignore"):
        h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX, parts.shape[:2])
        for k in range(ROWS):
            h = _mixed(h * _MIX + parts[:, :, k])
    return h.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Id, hash of the whole bag, its size and the band hashes of every text; a text without words has no hashes."""

    def finish(ids, bags):
        content = [xxhash.xxh3_128_hexdigest(h.tobytes() + c.astype(np.int64).tobytes()) for h, c in bags]
        return pd.DataFrame({"id": ids, "content": content, "shingles": [int(c.sum()) for _, c in bags], "bands": list(_band_hashes(signatures(bags)))})

    for batch in batches:
        ids, bags, wordless, n = [], [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            bag = shingle_bag(text)
            if len(bag[0]):
                ids.append(doc_id)
                bags.append(bag)
                n += len(bag[0])
            else:
                wordless.append(doc_id)
            if n >= SHINGLES_PER_BLOCK:
                yield finish(ids, bags)
                ids, bags, n = [], [], 0
        if ids:
            yield finish(ids, bags)
        if wordless:
            yield pd.DataFrame({"id": wordless, "content": None, "shingles": 0, "bands": [[]] * len(wordless)})


def _compare(threshold: float):
    """Compare members with their leader; a leader's row comes before those of its members."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, bag = None, None
        for batch in batches:
            linked = []
            for lead, member, text in zip(batch["leader"], batch["id"], batch["text"], strict=True):
                if member == lead:
                    if lead != leader:
                        leader, bag = lead, shingle_bag(text)
                elif similarity(bag, shingle_bag(text)) >= threshold:
                    linked.append((lead, member))
            yield pd.DataFrame(linked, columns=["leader", "id"])

    return compare


def _verified(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those (leader, id) pairs whose bags are similar enough; each text is read once and sent where it is compared."""
    chunks = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).alias("chunks"))
    members = pairs.join(chunks, "leader").select("leader", F.pmod(F.xxhash64("id"), "chunks").alias("chunk"), "id")
    leaders = chunks.select("leader", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.col("leader").alias("id"))
    places = small_side(stage(members.union(leaders), "near-duplicate-places"))
    rows = texts.join(places, texts["doc_id"] == places["id"]).select("leader", "chunk", "id", "text")
    dealt = rows.repartition("leader", "chunk").sortWithinPartitions("leader", "chunk", F.col("id") != F.col("leader"))
    return dealt.select("leader", "id", "text").mapInPandas(_compare(threshold), "leader bigint, id bigint")


def linked_texts(bags: list[tuple[np.ndarray, np.ndarray]], asking: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Positions (a, b) of similar bags, ``a`` being one of those ``asking``; all comparisons of one bag run at once."""
    sizes = np.array([len(h) for h, _ in bags])
    total = np.array([c.sum() for _, c in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    count = np.concatenate([c for _, c in bags])
    _, shingle = np.unique(np.concatenate([h for h, _ in bags]), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    first = np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    ends, links = np.cumsum(sizes), []
    for a in np.flatnonzero(asking):
        own = slice(ends[a] - sizes[a], ends[a])
        begin, n = first[shingle[own]], np.diff(first)[shingle[own]]
        at = order[np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)]
        shared = np.bincount(owner[at], np.minimum(count[at], np.repeat(count[own], n)), len(bags))
        links += [(int(a), int(b)) for b in np.flatnonzero(shared >= threshold * (total[a] + total - shared)) if b != a]
    return links


def _compare_blocks(threshold: float):
    """Compare the texts of each pair of blocks, whose rows follow one another."""

    def links(ids, groups, bags, asking):
        found = linked_texts(bags, np.array(asking), threshold) if any(asking) else []
        # One link for each text and group joins them as well as all do.
        once = {(ids[a], groups[b]): ids[b] for a, b in found if groups[a] != groups[b]}
        return pd.DataFrame([(a, b) for (a, _), b in once.items()], columns=["a", "b"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, rows = None, ([], [], [], [])
        for batch in batches:
            for bucket, low, high, doc_id, group, asks, text in batch.itertuples(index=False, name=None):
                if (bucket, low, high) != place:
                    if rows[0]:
                        yield links(*rows)
                    place, rows = (bucket, low, high), ([], [], [], [])
                for column, value in zip(rows, (doc_id, group, shingle_bag(text), asks), strict=True):
                    column.append(value)
        if rows[0]:
            yield links(*rows)

    return compare


def _remaining_links(texts: DataFrame, shared: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of one bucket that are in different groups so far.

    Texts outside the largest group of a bucket ask: they are compared with everything in
    it. All texts of a large bucket are cut into blocks, those that ask into parts as well, and each
    part meets each block in a task of its own. A text that does not ask thus goes
    to one task per part, which is mostly one, however large its group is.
    """
    placed = shared.join(components, "id", "left").select("bucket", "id", "shingles", F.coalesce("component", "id").alias("component"))
    groups = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members"), F.sum("shingles").alias("shingles"))
    blocks_of = lambda shingles: F.ceil(shingles / SHINGLES_PER_PART)
    home = F.max(F.struct("members", "component", "shingles"))
    buckets = groups.groupBy("bucket").agg(
        home["component"].alias("home"), blocks_of(F.sum("shingles")).alias("blocks"), blocks_of(F.sum("shingles") - home["shingles"]).alias("parts"), F.count(F.lit(1)).alias("groups")
    )
    buckets = small_side(stage(buckets.where("groups > 1").drop("groups"), "near-duplicate-buckets"))
    dealt = placed.join(buckets, "bucket").select(
        "*", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.pmod(F.xxhash64("id", F.lit(1)), "parts").alias("part"), (F.col("component") != F.col("home")).alias("asking")
    )
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    meet = lambda part, block: F.struct(part.alias("low"), block.alias("high"))
    as_answer = F.transform(upto("parts"), lambda p: meet(p, F.col("block")))
    as_asking = F.when(F.col("asking"), F.transform(upto("blocks"), lambda b: meet(F.col("part"), b))).otherwise(F.slice(as_answer, 1, 0))
    places = dealt.select("bucket", "id", "component", "asking", "part", F.explode(F.array_union(as_answer, as_asking)).alias("at"))
    places = stage(places.select("bucket", "at.low", "at.high", "id", "component", (F.col("asking") & (F.col("part") == F.col("at.low"))).alias("asks")), "near-duplicate-places")
    rows = texts.join(small_side(places), texts["doc_id"] == places["id"]).select("bucket", "low", "high", "id", "component", "asks", "text")
    sorted_rows = rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return stage(sorted_rows.mapInPandas(_compare_blocks(threshold), "a bigint, b bigint"), "near-duplicate-links")


def _groups_in_buckets(texts: DataFrame, shared: DataFrame, threshold: float) -> DataFrame:
    """Groups (id, component) of similar texts among those that share buckets (bucket, id, shingles, centrality)."""
    leaders = shared.groupBy("bucket").agg(F.max(F.struct("centrality", (-F.col("id")).alias("minus_id"), "shingles")).alias("top"))
    leaders = leaders.select("bucket", (-F.col("top.minus_id")).alias("leader"), F.col("top.shingles").alias("most"))
    # The smaller bag's share of the larger one bounds their similarity.
    alike = F.least("shingles", "most") >= threshold * F.greatest("shingles", "most")
    pairs = shared.join(leaders, "bucket").where((F.col("id") != F.col("leader")) & alike).select("leader", "id").distinct()
    links = stage(_verified(texts, stage(pairs, "near-duplicate-pairs"), threshold), "near-duplicate-links")
    components = stage(connected_components(links), "near-duplicate-components")
    more = _remaining_links(texts, shared, components, threshold)
    return components if more.isEmpty() else stage(connected_components(components.union(more)), "near-duplicate-components")


def _groups_of_rows(rows: DataFrame, threshold: float) -> DataFrame:
    """(id, group_id, group_size, kept) of every row (id, doc_id, text), ``id`` being unique."""
    texts = rows.select(F.col("id").alias("doc_id"), "text")
    signed = stage(texts.mapInPandas(_sign, "id bigint, content string, shingles bigint, bands array<bigint>"), "near-duplicate-signatures")
    # Tables of groups hold only those with several members, and are written down before they are
    # joined, so that the rows of a large group can be split over tasks.
    equal = signed.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = small_side(stage(equal.select(F.col("content").alias("of_content"), "node"), "near-duplicate-copies"))
    nodes = signed.join(equal, F.col("content") == F.col("of_content"), "left").withColumn("node", F.coalesce("node", "id"))
    by_band = nodes.where("id = node").select("id", "shingles", F.explode("bands").alias("bucket")).distinct()
    by_band = stage(by_band, "near-duplicate-bands")
    company = by_band.groupBy("bucket").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    shared = stage(by_band.join(company, "bucket"), "near-duplicate-buckets")
    central = shared.groupBy("id").agg(F.sum("company").alias("centrality"))
    shared = stage(shared.drop("company").join(central, "id"), "near-duplicate-buckets")
    components = small_side(_groups_in_buckets(texts, shared, threshold).select(F.col("id").alias("member"), "component"))

    placed = nodes.select("id", "node").join(components, F.col("node") == F.col("member"), "left").select("id", F.coalesce("component", "node").alias("node"))
    named = stage(placed.join(rows.select("id", "doc_id"), "id"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "id"))
    groups = named.groupBy("node").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = small_side(stage(groups.select(F.col("node").alias("of_node"), "first", "n"), "near-duplicate-groups"))
    alone = F.col("n").isNull()
    return named.join(groups, F.col("node") == F.col("of_node"), "left").select(
        "id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"), F.coalesce("n", F.lit(1)).alias("group_size"), (alone | (F.col("id") == F.col("first.id"))).alias("kept")
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by a weighted Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: doc_id, group_id (smallest id of the group, null if it
    has none), group_size in rows and kept (true for one row of each group, with that smallest id).
    Ids may be missing or repeat. Texts with equal bags are one
    node. Texts that agree on a band share a bucket, and its most central text, the one
    with most company in its buckets, is compared with all others first. Texts that stay
    outside the largest group of a bucket are then compared with everything in it, so no
    link within a bucket is lost. Null, empty and wordless texts are alone in their groups.
    """
    rows, key = with_row_key(text_rows(docs, id_col, text_col), "near-duplicate-texts")
    rows = rows.withColumnRenamed(key, "id")
    return rows.select("id", "doc_id").join(_groups_of_rows(rows, threshold), "id").drop("id")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    keyed, key = with_row_key(docs, "near-duplicate-documents")
    rows = keyed.select(F.col(key).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dropped = _groups_of_rows(rows, threshold).where(~F.col("kept")).select(F.col("id").alias(key))
    return keyed.join(small_side(stage(dropped, "near-duplicates")), key, "left_anti").select(*docs.columns)
