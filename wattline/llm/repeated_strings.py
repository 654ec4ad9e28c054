"""Remove every byte that a long string from an earlier document covers.

A string of ``LENGTH`` bytes is anchored at its smallest gram hash, so strings with
equal bytes have equal anchors, and neighbouring strings mostly share one. Texts are
cut into such stretches. Stretches are sorted by anchor and content: equal ones
settle all their strings at once, and only where an anchor occurs with different
surroundings, as at the ends of a shared passage, are single strings compared.

Stretches are compared by 128 bits of hashes, single strings by 88.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import small_side, stage, text_rows

LENGTH = 50
GRAM = 24
#: An anchor lies in so many neighbouring strings. Only where its gram recurs, as in a row of dashes, would a stretch go on.
STRETCH = LENGTH - GRAM + 1
COVERED, OPEN = 0, 1
#: Rows that a task hands on together.
BLOCK_ROWS = 200_000
#: Texts whose strings are hashed together.
BLOCK_BYTES = 1 << 17
#: Up to so many intervals (about 35 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_INTERVALS = 8_000_000
NULL_ID = -(1 << 63)
#: Positions take so many bits; those above tell apart the texts of an id that has several.
POSITION_BITS, TAG_BITS = 31, 24
POSITION = (1 << POSITION_BITS) - 1
#: Size of the second hash by which single strings are compared.
CHECK_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def byte_words(data: np.ndarray) -> np.ndarray:
    """Every 8 consecutive bytes as one number, well mixed."""
    return _mixed(np.ndarray(len(data) - 7, "<u8", data, strides=1))


def run_hashes(words: np.ndarray, length: int, at: np.ndarray | None = None, seed: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive bytes, or of those that start at ``at``: the sum of their words, each times a key of its place."""
    n = len(words) + 8 - length
    offsets = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    keys = _mixed(np.arange(1, len(offsets) + 1, dtype=np.uint64) * _MIX + np.uint64(seed)) | np.uint64(1)
    total = np.zeros(n if at is None else len(at), np.uint64)
    for offset, key in zip(offsets, keys, strict=True):
        total += (words[offset : offset + n] if at is None else words[at + offset]) * key
    return _mixed(total)


def text_blocks(texts: pa.BinaryArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring texts of about ``BLOCK_BYTES`` together: number of the first, their bytes, and where each starts and the last ends."""
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(edges, edges[first] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        if edges[end] - edges[first] >= LENGTH:
            yield first, data[edges[first] : edges[end]], edges[first : end + 1] - edges[first]
        first = end


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.uint64, copy=False).view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64, copy=False)) for c in columns], names)


def _gathered(names: list[str], parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    waiting, n = [], 0
    for part in parts:
        waiting.append(part)
        n += len(part[0])
        if n >= BLOCK_ROWS:
            yield _batch(names, [np.concatenate(c) for c in zip(*waiting, strict=True)])
            waiting, n = [], 0
    if waiting:
        yield _batch(names, [np.concatenate(c) for c in zip(*waiting, strict=True)])


def _cut_long(first: np.ndarray, end: int) -> np.ndarray:
    """Starts of the stretches after those of more than ``STRETCH`` strings are cut up."""
    parts = -(-np.diff(np.r_[first, end]) // STRETCH)
    if parts.max() == 1:
        return first
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(first, parts) + STRETCH * number


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, content and place (first string and number of strings) of every stretch."""

    def parts():
        for batch in batches:
            ids, tags = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy()
            for row, data, edges in text_blocks(batch.column("text")):
                words, starts = byte_words(data), edges[:-1]
                anchor = _sliding_minimum(run_hashes(words, GRAM), STRETCH)
                # Where a text's last string has started, strings reach into the next text until that one starts.
                ends = np.maximum(edges[1:] - LENGTH + 1, starts)
                new = np.r_[True, anchor[1:] != anchor[:-1]]
                new[starts[starts < len(new)]] = new[ends[ends < len(new)]] = True
                first = _cut_long(np.flatnonzero(new), len(anchor))
                last = np.r_[first[1:], len(anchor)] - 1
                text = np.searchsorted(starts, first, "right") - 1
                whole = first < ends[text]
                first, last, text = first[whole], last[whole], text[whole]
                # The first and the last string hold all bytes of a stretch, and its length says how they overlap.
                content = _mixed(run_hashes(words, LENGTH, first) * np.uint64(31) + run_hashes(words, LENGTH, last) + (last - first).astype(np.uint64))
                yield anchor[first], content, ids[row + text], (first - starts[text] | tags[row + text] << POSITION_BITS) << 8 | (last - first + 1)

    return _gathered(["anchor", "content", "doc_id", "place"], parts())


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which stretches an earlier document covers, and which stay open.

    Rows come sorted by anchor, content and id. A stretch is covered if one with the
    same content came before in another document. The first of each content is open
    if its anchor has other contents as well. Of an anchor that goes on in the next
    batch only what decides about its further rows is carried over.
    """
    names = ["anchor", "content", "doc_id", "place"]
    carried = [np.zeros(0, np.int64)] * 4
    carried_told = np.zeros(0, bool)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content, doc, place = (np.concatenate([c, batch.column(n).to_numpy()]) for c, n in zip(carried, names, strict=True))
        told = np.concatenate([carried_told, np.zeros(batch.num_rows, bool)])
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new_content = new_anchor | np.r_[True, content[1:] != content[:-1]]
        first = np.maximum.accumulate(np.where(new_content, np.arange(len(anchor)), 0))
        is_first = doc == doc[first]
        group = np.cumsum(new_anchor) - 1
        several = (np.bincount(group, weights=new_content) > 1)[group]
        covered, still_open = ~is_first & ~told, is_first & several & ~told
        chosen = covered | still_open
        start = place[chosen] >> 8
        yield _batch(["kind", "doc_id", "start", "end"], [np.where(covered[chosen], COVERED, OPEN), doc[chosen], start, start + (place[chosen] & 255)])
        last = np.flatnonzero(group == group[-1])
        if several[-1]:
            kept = np.unique([last[0], first[-1]])
            if len(kept) == 1 or content[last[0]] == content[first[-1]]:
                kept = np.array([last[0], last[new_content[last]][1]])
            carried_told = np.ones(len(kept), bool)
        else:
            kept = last[is_first[last]]
            carried_told = told[kept]
        carried = [x[kept] for x in (anchor, content, doc, place)]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join touching intervals of one text; rows come sorted by kind, id and start."""
    names = ["kind", "doc_id", "start", "end"]
    carried = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        if not batch.num_rows:
            continue
        kind, doc, start, end = (np.concatenate([c, batch.column(n).to_numpy()]) for c, n in zip(carried, names, strict=True))
        tag = start & ~POSITION
        start, end = start - tag, end - tag
        new_doc = np.r_[True, (doc[1:] != doc[:-1]) | (kind[1:] != kind[:-1]) | (tag[1:] != tag[:-1])]
        # A running maximum within each document: later documents lie above all earlier ones.
        base = (np.cumsum(new_doc) - 1) << 40
        reach = np.maximum.accumulate(end + base)
        cut = new_doc | np.r_[True, (start + base)[1:] > reach[:-1]]
        at = np.flatnonzero(cut)
        until = reach[np.r_[at[1:], len(kind)] - 1] - base[at]
        merged = [kind[at], doc[at], start[at] | tag[at], until | tag[at]]
        carried = [x[-1:] for x in merged]
        yield _batch(names, [x[:-1] for x in merged])
    yield _batch(names, carried)


def _open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single string of the open intervals, in the layout of a stretch."""

    def parts():
        for batch in batches:
            ids, tags, spans = batch.column("doc_id").to_numpy(), batch.column("tag").to_numpy(), batch.column("spans")
            of = spans.offsets.to_numpy()
            # Of an id with several texts, each is asked about all their intervals, which does no harm.
            opens, closes = (spans.values.field(i).to_numpy() & POSITION for i in range(2))
            for row, data, edges in text_blocks(batch.column("text")):
                words, own = byte_words(data), slice(of[row], of[row + len(edges) - 1])
                text = np.repeat(np.arange(len(edges) - 1), np.diff(of[row : row + len(edges)]))
                lengths = np.maximum(np.minimum(closes[own], np.diff(edges)[text] - LENGTH + 1) - opens[own], 0)
                text, place = np.repeat(text, lengths), np.arange(lengths.sum()) + np.repeat(opens[own] - np.cumsum(lengths) + lengths, lengths)
                at = edges[text] + place
                if tags[row : row + len(edges) - 1].any():
                    at, kept = np.unique(at, return_index=True)
                    text, place = text[kept], place[kept]
                check = run_hashes(words, LENGTH, at, seed=1) >> np.uint64(64 - CHECK_BITS)
                yield run_hashes(words, LENGTH, at), check, ids[row + text], (place | tags[row + text] << POSITION_BITS) << 8 | 1

    return _gathered(["anchor", "content", "doc_id", "place"], parts())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes to remove from each text, and the digest of the rest."""
    for batch in batches:
        sizes, removed, digests = [], [], []
        for tag, text, spans in zip(batch.column("tag").to_pylist(), batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data, at, digest, cuts = memoryview(text.as_buffer()), 0, hashlib.sha256(), []
            for start, end in sorted((s["start"] & POSITION, (s["end"] & POSITION) - 1 + LENGTH) for s in spans or () if s["start"] >> POSITION_BITS == tag):
                if cuts and start <= cuts[-1]["end"]:
                    cuts[-1]["end"] = max(end, cuts[-1]["end"])
                else:
                    cuts.append({"start": start, "end": end})
            for c in cuts:
                digest.update(data[at : c["start"]])
                at = c["end"]
            digest.update(data[at:])
            sizes.append(len(data))
            removed.append(cuts)
            digests.append(digest.hexdigest())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(digests)], ["doc_id", "n_bytes", "removed", "kept_sha256"])


_STRETCH = "anchor bigint, content bigint, doc_id bigint, place bigint"
_INTERVAL = "kind bigint, doc_id bigint, start bigint, end bigint"


def _settle(stretches: DataFrame) -> DataFrame:
    ordered = stretches.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id")
    intervals = ordered.mapInArrow(_resolve, _INTERVAL)
    return stage(intervals.repartition("doc_id").sortWithinPartitions("kind", "doc_id", "start").mapInArrow(_merge, _INTERVAL), "repeated-strings")


def _by_document(intervals: DataFrame) -> DataFrame:
    grouped = intervals.groupBy(F.col("doc_id").alias("of_id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    grouped = stage(grouped, "repeated-strings-by-document")
    return F.broadcast(grouped) if intervals.limit(BROADCAST_INTERVALS + 1).count() <= BROADCAST_INTERVALS else grouped


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes of each text that belong to a string of 50 bytes also found in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, removed (start and end of each
    maximal run, in bytes of UTF-8), kept_sha256. Whether a string is repeated is judged
    on the input. Null texts are empty; shorter texts stay whole. Ids are integers and
    null is the smallest. Rows that repeat an id, with the same text or another, never cover
    each other; each loses what documents with smaller ids have.
    """
    texts = text_rows(docs, id_col, text_col).select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Only ids with several texts need to tell them apart. Nothing covers the smallest id, so null needs no tags.
    tag = F.shiftrightunsigned(F.xxhash64("text"), 64 - TAG_BITS)
    shared = texts.where(F.col("doc_id") != NULL_ID).groupBy("doc_id").agg(F.min(tag).alias("low"), F.max(tag).alias("high")).where("low <> high")
    shared = small_side(stage(shared.select(F.col("doc_id").alias("shared_id")), "repeated-ids"))
    texts = texts.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select("doc_id", F.when(F.col("shared_id").isNotNull(), tag).otherwise(0).alias("tag"), "text")
    found = _settle(texts.mapInArrow(_stretches, _STRETCH))
    open_spans = _by_document(found.where(F.col("kind") == OPEN))
    asked = texts.join(open_spans, F.col("doc_id") == F.col("of_id")).select("doc_id", "tag", "text", "spans")
    single = _settle(asked.mapInArrow(_open_strings, _STRETCH))
    covered = _by_document(found.union(single).where(F.col("kind") == COVERED))
    marked = texts.join(covered, F.col("doc_id") == F.col("of_id"), "left").select("doc_id", "tag", "text", "spans")
    cut = marked.mapInArrow(_cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept_sha256 string")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))
