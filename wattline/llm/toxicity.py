"""Toxicity classifier with counterfactual regularisation.

A sparse logistic model over words and word stems. Besides the labels it learns
from counterfactuals: each labelled text that names a group of people is paired
with the same text naming another group, and the squared change of its score is
penalised. Group names so lose their influence, and neutral mentions of a group
are not mistaken for abuse.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import text_rows

#: Terms of one row name groups of the same kind and may stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)
HASH_BITS = 22
#: Words whose features a worker remembers.
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> list[int]:
    """Hashed features of one word: itself and its stems."""
    parts = ["=" + word, *("^" + word[:n] for n in STEM_LENGTHS if len(word) > n)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) & ((1 << HASH_BITS) - 1) for p in parts]


def text_features(words: Counter[str]) -> Counter[int]:
    found: Counter[int] = Counter()
    for word, n in words.items():
        for f in word_features(word):
            found[f] += n
    return found


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[int, float]

    def score_texts(self, texts: list[str], known: dict[str, tuple[int, ...]] | None = None) -> np.ndarray:
        known = {} if known is None else known
        margins = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found: Counter[int] = Counter()
            for word, n in Counter(WORD.findall(text.lower())).items():
                features = known.get(word)
                if features is None:
                    features = tuple(f for f in word_features(word) if f in self.weights)
                    if len(known) < REMEMBERED_WORDS:
                        known[word] = features
                for f in features:
                    found[f] += n
            margins[i] += sum(self.weights[f] * np.log1p(n) for f, n in sorted(found.items()))
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Feature counts of each text, and of its counterfactual if it names a group."""
    for batch in batches:
        rows = []
        for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
            words = Counter(WORD.findall(text.lower()))
            own = text_features(words)
            swapped: Counter[str] = Counter()
            for word, n in words.items():
                swapped[SWAPS.get(word, word)] += n
            other = text_features(swapped) if any(w in SWAPS for w in words) else Counter()
            rows.append((int(toxic), list(own), list(own.values()), list(other), list(other.values())))
        yield pd.DataFrame(rows, columns=["toxic", "own", "own_n", "other", "other_n"])


def fit_logistic(
    labels: np.ndarray,
    own: list[tuple[np.ndarray, np.ndarray]],
    other: list[tuple[np.ndarray, np.ndarray]],
    counterfactual_penalty: float = 1.0,
    sparsity: float = 1e-4,
    min_texts: int = 4,
    min_association: float = 3.0,
    steps: int = 800,
) -> ToxicityModel:
    """Accelerated proximal gradient descent on log loss, counterfactual and L1 penalty.

    ``own`` and ``other`` hold (features, counts) of each text and its
    counterfactual (empty if it names no group). Features enter if at least
    ``min_texts`` texts have them and their log odds ratio between the classes is
    ``min_association`` standard errors from 0. With one class only, every score
    is that class's smoothed share.
    """
    n, positives = len(labels), int(labels.sum())
    if positives in (0, n):
        share = (positives + 0.5) / (n + 1)
        return ToxicityModel(float(np.log(share / (1 - share))), {})

    def flat(rows):
        # Narrow types: most features are dropped before anything is computed from them.
        doc = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f, _ in rows])
        return doc, *(np.concatenate([row[k] for row in rows]).astype(np.int32, copy=False) for k in (0, 1))

    doc, feature, count = flat(own)
    size = 1 << HASH_BITS
    a = np.bincount(feature[labels[doc] == 1], minlength=size)
    b = np.bincount(feature[labels[doc] == 0], minlength=size)
    frequent = np.flatnonzero(a + b >= min_texts)
    a, b = a[frequent], b[frequent]
    rest_a, rest_b = positives - a + 0.5, n - positives - b + 0.5
    z = np.log((a + 0.5) * rest_b / (rest_a * (b + 0.5))) / np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5) + 1 / rest_a + 1 / rest_b)
    chosen = frequent[np.abs(z) >= min_association]
    column = np.full(size, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def project(doc, feature, count):
        kept = column[feature] >= 0
        return doc[kept], column[feature[kept]], np.log1p(count[kept].astype(float))

    doc, feature, value = project(doc, feature, count)
    # Change of the features by the swap, for the texts that name a group.
    other_doc, other_feature, other_value = project(*flat(other))
    named = np.array([len(f) > 0 for f, _ in other])
    swap_doc = np.concatenate([doc[named[doc]], other_doc])
    swap_feature = np.concatenate([feature[named[doc]], other_feature])
    swap_value = np.concatenate([value[named[doc]], -other_value])

    d = len(chosen)
    norm = np.bincount(doc, weights=value**2, minlength=n)
    swap_norm = np.bincount(swap_doc, weights=swap_value**2, minlength=n)
    # A bound on the curvature of the loss keeps every step a descent.
    curvature = 0.25 * (np.sort(norm)[-max(1, n // 50) :].mean() + 1) + 2 * counterfactual_penalty * swap_norm.max(initial=0)
    rate = 1 / min(curvature, 5 + 2 * counterfactual_penalty * swap_norm.max(initial=0))
    w = ahead = np.zeros(d)
    bias = bias_ahead = float(np.log(positives / (n - positives)))
    momentum = 1.0
    for _ in range(steps):
        margin = np.bincount(doc, weights=value * ahead[feature], minlength=n) + bias_ahead
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) / n
        change = np.bincount(swap_doc, weights=swap_value * ahead[swap_feature], minlength=n)
        gradient = np.bincount(feature, weights=value * error[doc], minlength=d)
        gradient += 2 * counterfactual_penalty / n * np.bincount(swap_feature, weights=swap_value * change[swap_doc], minlength=d)
        new = ahead - rate * gradient
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = bias_ahead - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - w)
        bias_ahead = new_bias + (momentum - 1) / following * (new_bias - bias)
        w, bias, momentum = new, new_bias, following
    return ToxicityModel(float(bias), {int(f): float(x) for f, x in zip(chosen, w, strict=True) if x})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000, counterfactual_penalty: float = 1.0) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks.

    At most ``max_texts`` labelled texts are used, chosen by a hash of their id;
    only their hashed features reach the driver. Null labels are left out, and a
    text with repeated labels takes the largest. Without any labelled text the
    model scores 0.5 throughout.
    """
    marked = (
        labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    known = text_rows(docs)
    ids = known.select("doc_id").join(marked, "doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = (
        known.join(F.broadcast(ids), "doc_id")
        .select("toxic", "text")
        .mapInPandas(_encode, "toxic int, own array<int>, own_n array<int>, other array<int>, other_n array<int>")
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return ToxicityModel(0.0, {})

    def lists(name: str) -> list[np.ndarray]:
        column = rows[name].combine_chunks()
        ends = column.offsets.to_numpy()
        return [column.values.to_numpy()[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    pairs = lambda features, counts: list(zip(lists(features), lists(counts), strict=True))
    return fit_logistic((rows["toxic"].to_numpy() > 0).astype(int), pairs("own", "own_n"), pairs("other", "other_n"), counterfactual_penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; null and empty texts get the score of no words."""
    known: dict[str, tuple[int, ...]] = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score_texts(texts.fillna("").tolist(), known))

    return docs.withColumn(score_col, score(docs[text_col]))
