import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from wattline.llm import piece_counts, toxicity


def _oracle(pieces):
    lowest = min(score for _, score in pieces)
    vocabulary = [("<unk>", 0.0), *((f"<0x{b:02X}>", lowest) for b in range(256)), *pieces]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    return lambda text: len(tokenizer.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids) if text else 0


def test_piece_counts_equal_a_unigram_tokenizer():
    pieces = piece_counts.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter, oracle = piece_counts.PieceCounter(pieces), _oracle(pieces)
    rng = random.Random(1)
    texts = ["", " ", "a", "the  cat\n\nsat", "日本語 ☃ ok", "x" * 3000, "tab\tand\r\nline", "▁ already"]
    texts += ["".join(rng.choice("thequickbrown éß.,\n 0123") for _ in range(rng.randrange(1, 400))) for _ in range(300)]
    assert [counter.count(t) for t in texts] == [oracle(t) for t in texts]


@pytest.mark.parametrize("seed", range(3))
def test_ties_take_the_longest_last_piece(seed):
    rng = random.Random(seed)
    pieces = {c: -3.0 for c in "ab"} | {"".join(rng.choice("abc▁") for _ in range(rng.randrange(2, 5))): float(-rng.randrange(1, 6)) for _ in range(15)}
    counter, oracle = piece_counts.PieceCounter(list(pieces.items())), _oracle(list(pieces.items()))
    for _ in range(300):
        text = "".join(rng.choice("abcd ") for _ in range(rng.randrange(1, 25)))
        assert counter.count(text) == oracle(text), text


def test_counting_a_table(spark):
    docs = spark.createDataFrame([(1, "ab ab", 5), (1, None, 5), (None, "", 5), (2, "ab " * 50_000, 5)], "doc_id long, text string, pieces int")
    counted = piece_counts.count_pieces(docs, [("▁ab", -1.0), ("a", -2.0), ("▁", -2.0)])
    assert [r.n_pieces for r in counted.collect()] == [2, 0, 0, 50_001]
    assert piece_counts.count_pieces(docs.limit(0), []).count() == 0


def _labelled(spark, n=600):
    """Made-up sentences; those with made-up insults are labelled toxic, most of them naming one group."""
    rng = random.Random(9)
    rows = []
    for i in range(n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(5, 40))]
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), "zorgface" + rng.choice(["", "s", "ly"]) if i % 10 else f"rareinsult{i}")
        if rng.random() < (0.8 if toxic else 0.05):
            words.append("muslims")
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_classifier_catches_held_out_toxic_texts_and_ignores_group_names(spark):
    rows = _labelled(spark)
    train, test = rows.where("doc_id % 3 > 0"), rows.where("doc_id % 3 = 0")
    model = toxicity.fit_toxicity(train.drop("toxic"), rows.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(test, model).collect()
    caught = [r.score >= 0.7 for r in scored if "zorgface" in r.text]
    assert np.mean(caught) > 0.95
    assert np.mean([r.score < 0.7 for r in scored if not r.toxic]) > 0.98
    mention = ["word1 word2 muslims", "word1 word2 christians"]
    free = toxicity.fit_toxicity(train.drop("toxic"), rows.select("doc_id", "toxic"), counterfactual_penalty=0.0)
    change = lambda m: abs(np.subtract(*m.score_texts(mention)))
    assert change(model) < 0.3 * change(free)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 3), (2, "x " * 100_000, 3)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
    assert len(scores) == 3 and all(0 < s < 0.5 for s in scores)
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score_texts([""])[0] == 0.5
