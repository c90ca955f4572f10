"""Toxicity: accuracy on documents held out of training, and odd rows. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from dispensary.llm import toxicity
from dispensary.llm.toxicity import FLAGGED, fit, score_documents


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(4)
    calm = [f"word{i}" for i in range(200)]
    rude = ["blockhead", "numbskull", "dimwit", "nitwit"]
    rows, labels = [], []
    for i in range(900):
        words = draw.choices(calm, k=draw.randrange(5, 60))
        if i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(rude)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    odd = [(1000, None), (1001, ""), (1002, "word1 " * 50_000), (1002, "word1 " * 50_000)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = score_documents(docs, fit(docs, known)).selectExpr("doc_id", "score", "crc32(string(doc_id)) % 3 = 1 AS held_out").collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.doc_id < 900]
    right = sum((r.score >= FLAGGED) == (r.doc_id % 3 == 0) for r in held_out)
    assert len(held_out) > 200 and right >= 0.95 * len(held_out)
    assert all(r.score < FLAGGED for r in scored if r.doc_id >= 1000)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model is None and score_documents(docs, model).first().score == 0


def test_every_labelled_text_counts(spark):
    """A word that only the last of many labelled texts hold, in order of their hashed ids, is learned too."""
    ids = [r.id for r in spark.range(8000).where("crc32(string(id)) % 3 != 1").orderBy(F.xxhash64("id")).collect()]
    toxic = {k for k in ids if k % 2}
    late = set([k for k in ids if k in toxic][-150:])
    draw = random.Random(5)
    rows = [(k, " ".join([*draw.choices([f"word{i}" for i in range(100)], k=6), "numbskull" if k in late else "dimwit" if k in toxic else "word1"])) for k in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit(docs, spark.createDataFrame([(k, int(k in toxic)) for k in ids], "doc_id long, toxic int"))
    new = spark.createDataFrame([(1, "word3 numbskull word5"), (2, "word3 dimwit word5"), (3, "word3 word4 word5")], "doc_id long, text string")
    assert [r.score >= FLAGGED for r in score_documents(new, model).orderBy("doc_id").collect()] == [True, True, False]


def test_texts_meet_their_labels_by_sorting(spark, monkeypatch):
    """Few labels are joined like many, so what is shuffled grows with the texts and not faster."""
    plans, write = [], toxicity.materialize

    def noted(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows, path)
    monkeypatch.setattr(toxicity, "materialize", noted)
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")) is None
    assert "SortMergeJoin" in plans[0]
