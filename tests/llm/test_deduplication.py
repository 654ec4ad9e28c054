import hashlib
import random
from collections import Counter

import numpy as np

from wattline.llm import bag_minhash, components, content_sort


def _brute_groups(rows, threshold):
    bags = {i: bag_minhash.shingle_bag(t or "") for i, t in rows}
    group = {i: i for i in bags}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in bags:
        for b in bags:
            if a < b and bag_minhash.similarity(bags[a], bags[b]) >= threshold:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in bags}


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = [(1, "a", 0), (2, "a", 0), (3, "b ", 0), (4, "b", 0), (5, None, 0), (6, "", 0), (7, "a" * 100 + "x", 0), (8, "a" * 100 + "y", 0), (8, "a" * 100 + "y", 0), (None, "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int").repartition(3)
    got = [tuple(r) for r in content_sort.exact_duplicates(docs).collect()]
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert Counter(got) == Counter(
        [(1, 2, 2, False, sha("a")), (2, 2, 2, True, sha("a")), (3, 3, 1, True, sha("b ")), (4, 4, 2, True, sha("b")), (None, 4, 2, False, sha("b"))]
        + [(5, 6, 2, False, sha("")), (6, 6, 2, True, sha("")), (7, 7, 1, True, sha("a" * 100 + "x"))]
        + [(8, 8, 2, True, sha("a" * 100 + "y")), (8, 8, 2, False, sha("a" * 100 + "y"))]
    )


def test_exact_duplicates_across_task_borders(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'the same text', concat('text ', id)) AS text").repartition(7)
    rows = content_sort.exact_duplicates(docs).collect()
    assert len(rows) == 3000
    assert [(r.keep_id, r.group_size) for r in rows if r.doc_id % 3 == 0] == [(2997, 1000)] * 1000
    assert sum(r.kept for r in rows) == 2001


def test_dropping_exact_duplicates_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", None)], "doc_id long, text string, dropped_id string")
    kept = content_sort.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, "a", "y"), (3, "b", None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert content_sort.exact_duplicates(docs).count() == 0
    assert bag_minhash.near_duplicates(docs).count() == 0


def test_signature_agreement_estimates_weighted_jaccard():
    rng = random.Random(5)
    common = [(rng.getrandbits(63), rng.choice([1, 1, 2, 5, 9])) for _ in range(300)]
    a = Counter(dict(common))
    b = Counter({h: max(1, c - (k % 4)) for k, (h, c) in enumerate(common)}) + Counter({rng.getrandbits(63): 3 for _ in range(20)})
    bag = lambda c: (np.array(sorted(c), np.uint64), np.array([c[h] for h in sorted(c)]))
    true = bag_minhash.similarity(bag(a), bag(b))
    assert abs(true - sum((a & b).values()) / sum((a | b).values())) < 1e-12
    both = bag_minhash.signatures([bag(a), bag(b)], 6000)
    assert abs((both[0] == both[1]).mean() - true) < 0.03
    alone = bag_minhash.signatures([bag(b)], 6000)
    assert (alone[0] == both[1]).all()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(_words(rng, rng.randrange(5, 200)))) for i in range(40)]
    for base in range(0, 40, 4):  # edited copies, from nearly equal to hardly alike
        words = rows[base][1].split()
        for edits in (0, 1, 1, 2, 3, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "?!"), (903, "two words"), (904, "Two  words!"), (905, "a b c d e " * 3000), (906, "a b c d e " * 2900)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, leader string").repartition(5)
    got = {r.doc_id: r for r in bag_minhash.near_duplicates(docs).collect()}
    expected = _brute_groups(rows, 0.8)
    sizes = Counter(expected.values())
    assert {i: r.group_id for i, r in got.items()} == expected
    assert all(r.group_size == sizes[r.group_id] and r.kept == (r.doc_id == r.group_id) for r in got.values())


def test_drifting_versions_stay_linked(spark):
    """Each version differs from the one before by a word; far ones have little in common, yet share buckets by chance."""
    rng = random.Random(11)
    words, rows = _words(rng, 60), []
    for i in range(80):
        rows.append((i, " ".join(words)))
        words = list(words)
        words[(i * 7) % 60] = f"v{i}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in bag_minhash.near_duplicates(docs).collect()}
    assert got == _brute_groups(rows, 0.8)
    assert len(set(got.values())) < 5


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 480)] + [(1000, 1001), (1001, 1000), (7, 7)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 400 for i in [*range(400, 480), 500]} | {1000: 1000, 1001: 1000}


def test_documents_delivered_twice_stay_once(spark):
    rows = [(1, "a", 0), (1, "a", 0), (2, "b", 0), (3, "b", 0), (2, "c", 0), (None, "d", 0), (None, "d", 0), (None, "b", 0), (4, None, 0), (5, "", 0), (6, "e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_id int").repartition(3)
    kept = content_sort.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "d"), (1, "a"), (2, "c"), (3, "b"), (5, ""), (6, "e")]


def test_near_duplicates_without_ids_of_their_own(spark):
    text = lambda k: " ".join(f"{k}w{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("a") + " end"), (3, text("b")), (3, text("c")), (4, text("c") + " end"), (None, text("b")), (None, text("d")), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in bag_minhash.near_duplicates(docs).collect())
    assert got == Counter([(None, None, 2, True), (None, None, 2, False), (3, 3, 2, True), (None, 3, 2, False), (3, 3, 2, True), (4, 3, 2, False), (None, None, 1, True), (None, None, 1, True)])
    assert bag_minhash.drop_near_duplicates(docs).count() == 5


def test_shipped_texts_grow_in_step_with_a_group(spark, monkeypatch):
    """Near copies of one text with some outsiders in their buckets: twice the copies must not ship four times the texts."""
    monkeypatch.setattr(bag_minhash, "SHINGLES_PER_PART", 2_000)
    shipped, write = [], bag_minhash.stage

    def counting(df, name):
        written = write(df, name)
        if name == "near-duplicate-places" and "low" in written.columns:
            shipped.append(written.count())
        return written

    monkeypatch.setattr(bag_minhash, "stage", counting)
    rng, totals = random.Random(2), []
    base = _words(rng, 100)
    for copies in (150, 300):
        rows = [base[:k] + [f"x{i}"] + base[k + 1 :] for i in range(copies) for k in [rng.randrange(100)]]
        rows += [base[:70] + _words(rng, 30) for _ in range(10)]
        docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
        shipped.clear()
        assert bag_minhash.near_duplicates(docs).agg({"group_size": "max"}).first()[0] >= copies
        totals.append(sum(shipped))
    assert 0 < totals[1] < 3 * totals[0]
