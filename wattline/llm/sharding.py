"""Shards with nearly equal bytes by histogram sort.

Documents are ordered by a key. A splitter between two shards is found by counting:
the exact bytes below a few thousand candidate keys, over all partitions, tell between
which two candidates it lies, and the next count puts new candidates there,
until the bytes below one are close enough to the target. Only then do documents move, once.

The key begins with a hash of the text, so equal texts share a shard unless a splitter has
to go through them, and ends with a hash of the id, so it can go through any group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.common import free_name, small_side, stage

#: Bits of the key for the text and for the id.
TEXT_BITS, ID_BITS = 30, 30
KEY_BITS = TEXT_BITS + ID_BITS
#: Each count tells so many more bits of every splitter.
ROUND_BITS = 12
#: Texts of one shard that are numbered together, on average.
BLOCK_BYTES = 4 << 20


def sort_key(id_col: Column, text: Column) -> Column:
    """Position of a document in the order, from 0 to 2**60 - 1; rows that repeat both id and text share it."""
    high = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(high, ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(id_col, text), 64 - ID_BITS))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """First key of every shard but the first, from (key, size).

    The bytes below a splitter differ from its target by at most ``tolerance`` times the size of a
    shard, or by half the size of the rows that share one key. Each round brings at most 2**12 sums a splitter to the driver.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if total is None:
        return []
    targets = [total * i / shards for i in range(1, shards)]
    #: Per open target: the range of keys it lies in, as leading bits, and the bytes below that range.
    open_, bits, splitters = {i: (0, 0) for i in range(len(targets))}, 0, {}
    while open_:
        inside = F.shiftright("key", KEY_BITS - bits).isin(sorted({prefix for prefix, _ in open_.values()}))
        bits += ROUND_BITS
        part = F.shiftright("key", KEY_BITS - bits)
        sums = keys.where(inside).groupBy(part.alias("part")).agg(F.sum("size").alias("size")).orderBy("part").collect()
        for i, (prefix, below) in list(open_.items()):
            for row in sums:
                if row.part >> ROUND_BITS != prefix:
                    continue
                above = below + row.size
                if above >= targets[i]:
                    break
                below = above
            low, high = targets[i] - below, above - targets[i]
            if min(low, high) <= tolerance * total / shards or bits == KEY_BITS:
                splitters[i] = row.part + (high < low) << KEY_BITS - bits
                del open_[i]
            else:
                open_[i] = (row.part, below)
    return [splitters[i] for i in range(len(targets))]


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, which numbers the rows of a shard from 0 without gaps.

    ``size`` is the text's length in UTF-8 bytes plus 1; a null text has none, and a null
    id is an id like any other. Every row is placed, repeated rows too. If ``docs``
    has a column of one of these names, underscores are added to the new one. A result depends on the rows
    alone, not on their order or partitions, up to rows that are equal in id and text.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size, shard, slot = (free_name(docs, name) for name in ("size", "shard", "slot"))
    key, block, first = (free_name(docs, name) for name in ("sort_key", "block", "first_slot"))
    text = F.coalesce(docs[text_col], F.lit(""))
    sized = docs.withColumns({size: F.octet_length(text).cast("bigint") + 1, key: sort_key(docs[id_col], text)})
    keys = stage(sized.select(F.col(key).alias("key"), F.col(size).alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)

    # A shard is numbered in blocks, dealt by the last bits of the key, which differ even among copies of one text.
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    blocks = 1 + total // (shards * BLOCK_BYTES)
    shard_of = lambda k: F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= k)) if splitters else F.lit(0)
    block_of = lambda k: k.bitwiseAND(F.lit((1 << ID_BITS) - 1)) % F.lit(blocks)
    counts = keys.groupBy(shard_of(F.col("key")).alias("of_shard"), block_of(F.col("key")).alias("of_block")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("of_shard").orderBy("of_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("of_shard", "of_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(first))
    offsets = small_side(stage(offsets, "shard-offsets"))

    placed = sized.withColumns({shard: shard_of(F.col(key)), block: block_of(F.col(key))})
    within = Window.partitionBy(shard, block).orderBy(key, docs[id_col])
    numbered = placed.withColumn(slot, F.row_number().over(within))
    joined = numbered.join(offsets, (F.col(shard) == F.col("of_shard")) & (F.col(block) == F.col("of_block")))
    return joined.withColumn(slot, F.col(slot) - 1 + F.col(first)).select(*(F.col(f"`{c}`") for c in docs.columns), size, shard, slot)
