import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import class_ngrams


def _sentences(rng, n):
    """Made-up two-word-class language: determiners, nouns and verbs alternate."""
    nouns, verbs = [f"noun{i}" for i in range(60)], [f"verb{i}" for i in range(40)]
    return [" ".join(w for _ in range(rng.randrange(1, 12)) for w in (rng.choice(["the", "A"]), rng.choice(nouns), rng.choice(verbs))) for _ in range(n)]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "COMMON_SHARE", 0.01)
    rng = random.Random(2)
    train, test = _sentences(rng, 500), [*_sentences(rng, 80), None, "", " ", "unseen words É\x0b!", "unseen words É\x0b!", "the noun1 verb2 " * 30_000]
    frame = lambda texts: spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    model = class_ngrams.fit_class_model(frame(train))
    counts = Counter(w for t in train for w in [*t.lower().split(), None])
    total = sum(counts.values())
    assert (model.train_tokens, model.train_types) == (total, len(counts))
    docs = frame(test)
    docs = docs.union(docs.where("doc_id = 3"))
    rows = sorted(class_ngrams.score_texts(docs, model).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == sorted([*range(len(test)), 3])
    for r in rows:
        words = [*(test[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
        assert r.score < 0
    # Word order is worth something: classes predict held-out texts better than frequencies do.
    assert sum(r.score for r in rows[:80]) > 0.8 * sum(r.base_score for r in rows[:80])


def test_probabilities_sum_to_one(spark):
    model = class_ngrams.fit_class_model(spark.createDataFrame([(1, "a b a c"), (2, "b a"), (3, None)], "doc_id long, text string"))
    assert np.allclose((10**model.transitions).sum(axis=1), 1)


def test_every_word_is_exchanged(spark, monkeypatch):
    """With hardly any words in the first clustering, the passes over all words still find the made-up language's classes."""
    monkeypatch.setattr(class_ngrams, "CLUSTERED_WORDS", 8)
    texts = _sentences(random.Random(5), 1500)
    model = class_ngrams.fit_class_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    rows = {r.word.decode(): r for r in model.counts.select(F.col("word").cast("binary"), "n", "class").collect()}
    assert {w: r.n for w, r in rows.items()} == Counter(w for t in texts for w in t.lower().split())
    kinds = {w: "noun" if w.startswith("noun") else "verb" if w.startswith("verb") else "other" for w in rows}
    mixed = Counter((r["class"], kinds[w]) for w, r in rows.items())
    assert len({c for c, _ in mixed}) == len(mixed)  # no class holds two kinds


def test_exchange_finds_the_classes():
    rng = np.random.default_rng(1)
    group = np.array([0, *rng.integers(1, 4, 60)])
    bigrams = np.zeros((61, 61))
    for a in range(61):
        for b in range(61):
            bigrams[a, b] = rng.poisson(20 if group[b] == group[a] % 3 + 1 else 0.1)
    found = class_ngrams.exchange_clustering(bigrams, classes=4, passes=20)
    assert len({(f, g) for f, g in zip(found[1:], group[1:])}) == 3


def test_no_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = class_ngrams.fit_class_model(none)
    assert class_ngrams.score_texts(none, model).count() == 0
    row = class_ngrams.score_texts(spark.createDataFrame([(None, "a")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0.0)
