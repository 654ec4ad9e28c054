import hashlib
import random

import numpy as np
import pytest

from wattline.llm import repeated_strings


def _brute(rows):
    """Removed runs and the rest of every text, by looking every string up."""
    seen, result = {}, {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for s in range(len(data[i]) - 49):
            seen.setdefault(data[i][s : s + 50], i)
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for s in range(len(d) - 49):
            if seen[d[s : s + 50]] < i:
                gone[s : s + 50] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        result[i] = (len(d), list(zip(edges[::2].tolist(), edges[1::2].tolist())), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("batch_rows", [10_000, 37])
def test_removed_bytes_equal_brute_force(spark, batch_rows):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("ab cdé") for _ in range(n))
    passages = [text(n) for n in (30, 49, 50, 51, 80, 300)]
    rows = [(i, "".join(rng.choice([text(rng.randrange(60)), rng.choice(passages), rng.choice(passages)[rng.randrange(30) :]]) for _ in range(rng.randrange(8)))) for i in range(250)]
    rows += [(900, None), (901, "x" * 5000), (902, "x" * 70), (903, "xy" * 2000 + "x" * 60), *((1000 + i, passages[5] + text(i % 3)) for i in range(200))]
    rows += [(1300, "x" * 5000), (1301, "a" + "of " * 400), (1302, "of " * 500 + "b"), (1303, "-=" * 300 + "of " * 300), (1304, "f " + "of " * 400)]
    rows = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], r.kept_sha256) for r in repeated_strings.repeated_strings(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == _brute(rows)


def test_no_documents(spark):
    assert repeated_strings.repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    a, b, c = text(90), text(120), text(200)
    rows = [(1, a), (1, b), (None, c), (None, c + a), (2, "short"), (2, a + b), (2, text(10) + b), (2, c), (2, c), (3, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    smaller = lambda i: [t for j, t in rows if (j or 0) < (i or 0)]
    want = []
    for i, t in rows:
        gone = {k for s in range(len(t) - 49) if any(t[s : s + 50] in other for other in smaller(i)) for k in range(s, s + 50)}
        want.append((i, len(t), len(gone)))
    got = [(r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed)) for r in repeated_strings.repeated_strings(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
