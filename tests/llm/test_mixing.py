from collections import defaultdict

import pytest

from wattline.llm import mixing


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def _docs(spark):
    # One source holds most documents; some are null, empty or without a source.
    return spark.range(4000).selectExpr(
        "if(id % 500 = 499, null, id) AS doc_id",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 90 = 0 THEN null ELSE concat('s', id % 11) END AS source",
        "CASE WHEN id % 97 = 0 THEN null WHEN id % 89 = 0 THEN ' ' ELSE repeat('word\\t', cast(1 + id % 40 AS int)) END AS text",
        "id AS size",
    )


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_BUCKET", 100)
    labels = spark.range(0, 4000, 7).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    rows = mixing.mix_by_labels(_docs(spark), labels).collect()
    assert len(rows) == 4000
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert target == pytest.approx(_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 20 for s in sizes)
    assert all(r.source_size == sizes[r.source] for r in rows)
    again = mixing.mix_by_labels(_docs(spark).repartition(5), labels).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'b', 'a') AS source", "'one two three' AS text")
    labels = spark.range(3000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    rows = [r for r in mixing.mix_by_labels(docs, labels).collect() if r.source == "b"]
    # The budget is 1.125 passes: everything once, and an eighth drawn by weight 2 or 0.5.
    assert {r.passes for r in rows} == {1, 2}
    good, poor = (sum(r.passes - 1 for r in rows if r.doc_id % 2 == q) for q in (1, 0))
    assert good + poor == 125 and good > 2 * poor


def test_no_documents_or_no_words(spark):
    docs = _docs(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert mixing.mix_by_labels(docs.limit(0), labels).count() == 0
    wordless = docs.limit(3).selectExpr("doc_id", "source", "'' AS text")
    assert [(r.target, r.taken) for r in mixing.mix_by_labels(wordless, labels).collect()] == [(0.0, 0)] * 3
