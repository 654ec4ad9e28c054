import random
from collections import Counter

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    """Made-up documents with an insult, copies, an edited copy and a benchmark passage."""
    rng = random.Random(7)
    text = lambda n=60: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    clean = [text() for _ in range(150)]
    insult = [" ".join([text(20), "zorgface", text(20)]) for _ in range(60)]
    question = text(30)
    near = " ".join([*clean[0].split()[:-1], "edited"])
    texts = [*clean, *insult, clean[1], clean[1], near, text(20) + " " + question + " " + text(20)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(150 <= i < 210)) for i in range(0, 210, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for k, (_, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{k}")
        docs = spark.read.parquet(f"{tmp_path}/stage{k}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if k < 4:
            assert docs.columns == columns
    everything = set(range(len(texts)))
    assert kept[0] == everything - set(range(150, 210))
    assert kept[1] == kept[0] - {1, 210}
    assert kept[2] == kept[1] - {212}
    assert kept[3] == kept[2] - {213}
    assert kept[4] <= kept[3] and {r.passes for r in docs.collect()} <= {1, 2}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, rows, labels, benchmark, folder):
    """What each stage keeps, as (doc_id, text) pairs."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for k, (_, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, str(folder)).write.parquet(f"{folder}/stage{k}")
        docs = spark.read.parquet(f"{folder}/stage{k}")
        kept.append(Counter((r.doc_id, r.text) for r in docs.collect()))
    return kept


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    """Made-up documents: missing ids, one id on two texts, rows delivered twice, empty and very long texts."""
    rng = random.Random(9)
    text = lambda n=40: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    question, twice, long = text(30), text(), text(30_000)
    nameless, shared = [text() for _ in range(3)], text()
    texts = [(None, t) for t in nameless] + [(5, shared), (5, f"{text(9)} {question}"), (6, twice), (6, twice), (7, None), (8, ""), (9, "?!"), (10, long), (None, question), (None, None)]
    kept = run_stages(spark, [(i, t, "en", None, 0) for i, t in texts], [(5, 1, 0), (6, 1, 0), (None, 1, 1)], [(1, question), (None, None)], tmp_path)
    everything = Counter(texts)
    assert kept[0] == everything
    assert kept[1] == everything - Counter([(6, twice), (7, None), (None, None)])
    assert kept[2] == kept[1]
    assert kept[3] == kept[2] - Counter([texts[4], (None, question)])
    # A single source is drawn one and a half times, so every document is in the mixture once or twice.
    assert kept[4] == kept[3]


def test_empty_tables_pass_through(spark, tmp_path):
    assert run_stages(spark, [], [], [], tmp_path) == [Counter()] * 5
