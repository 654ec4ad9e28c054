import random
from collections import Counter

import pytest

from wattline.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, shard string, Size int"


def rows_of(seed, n=3000):
    """Made-up documents: a third are copies of one text, a few are long, some are empty or null or repeat whole rows."""
    rng = random.Random(seed)
    rows = [(i, "copy " * 20 if i % 3 == 0 else "é" * rng.randrange(200), "x", 1) for i in range(n)]
    return rows + [(n + i, "long " * 2000, "x", 1) for i in range(5)] + [(None, None, None, None), (None, "", "x", 1), (7, "again", "x", 1), (7, "again", "x", 1)]


def test_every_row_gets_a_slot_and_shards_are_even(spark):
    rows = rows_of(1)
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA).repartition(5), 8).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    assert all(r.size_ == len((r.text or "").encode()) + 1 for r in got)
    total, longest = sum(r.size_ for r in got), max(r.size_ for r in got)
    for shard in range(8):
        inside = [r for r in got if r.shard_ == shard]
        assert sorted(r.slot for r in inside) == list(range(len(inside)))
        assert abs(sum(r.size_ for r in inside) - total / 8) <= longest
    again = shard_by_bytes(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), 8).collect()
    assert Counter(again) == Counter(got)


def test_copies_stay_together_where_they_fit(spark):
    rows = [(i, f"text {i % 200} " * 5, None, None) for i in range(2000)]
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 4, tolerance=0.02).collect()
    assert len({(r.text, r.shard_) for r in got}) <= 200 + 3


@pytest.mark.parametrize("rows", [[], [(1, "only", None, None)], [(None, None, None, None)] * 3])
def test_tiny_tables(spark, rows):
    got = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert len(got) == len(rows) and len({(r.shard_, r.slot) for r in got}) == len(rows)
    with pytest.raises(ValueError):
        shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 0)
