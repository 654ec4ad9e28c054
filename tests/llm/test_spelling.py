import random
from collections import Counter

from wattline.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(counts, min_length=6, min_count=5, ratio=5):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and words[b] >= ratio * words[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_counts():
    """Made-up words and misspellings of them, chains of ever rarer ones, and very long words."""
    rng = random.Random(3)
    edits = [lambda w, i: w[:i] + w[i + 1 :], lambda w, i: w[:i] + rng.choice("aeéß") + w[i:], lambda w, i: w[:i] + rng.choice("xyü") + w[i + 1 :]]
    counts = Counter({None: 9, "short": 50, "seldom": 4, "": 7})
    for _ in range(60):
        word, n = "".join(rng.choice("abcdeéstr") for _ in range(rng.choice([6, 7, 8, 12, 39, 40, 41, 42, 90]))), 700
        while n >= 5:
            counts[word] += n
            counts[rng.choice(edits)(word, rng.randrange(len(word)))] += rng.choice([5, 6, n])
            word, n = rng.choice(edits)(word, rng.randrange(len(word))), n // 5
    return counts


def test_variants_equal_brute_force(spark):
    counts = made_up_counts()
    frame = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string").repartition(4)
    got = [tuple(r) for r in spelling.group_variants(frame).collect()]
    want = brute_force(counts)
    assert len(got) == len(want) and set(got) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_maximal_runs(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉCOLE naïveté-garçons x9abcdef ABCDEF short"), (2, None), (None, "nullid")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, "straße"), (1, "naïveté"), (1, "garçons"), (1, "abcdef"), (1, "abcdef"), (None, "nullid")], key=str)
