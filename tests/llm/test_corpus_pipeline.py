"""The corpus pipeline end to end, on made-up documents with clashing column names."""

import random

import corpus_pipeline
from dispensary.llm.mixing import mix
from dispensary.llm.personal_data import redact_documents
from dispensary.llm.simhash import keep_first


def made_documents(spark):
    """Invented prose with invented slurs, copies, a benchmark passage and an address."""
    draw = random.Random(2)
    words = [f"word{i}" for i in range(400)]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=60)
        if i % 5 == 0:
            text[draw.randrange(60)] = draw.choice(["blockhead", "numbskull", "dimwit"])
        rows.append([i, " ".join(text), f"s{i % 3}", 0.5, "old", i])
        labels.append((i, int(i % 5 == 0)))
    passage = " ".join(f"item{i}" for i in range(15))
    rows[1][1] = rows[2][1] + " end"
    rows[3][1] += " " + passage
    rows[4][1] += " mail me@example.org"
    docs = spark.createDataFrame([tuple(r) for r in rows] + [(None, "no id", "s0", 0.5, "old", 0), (900, None, None, 0.5, "old", 0)],
                                 "doc_id long, text string, source string, quality double, note string, line int")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int"), spark.createDataFrame([("b1", passage)], "item_id string, text string")


def test_stages_keep_clean_documents(spark, tmp_path):
    docs, labels, benchmark = made_documents(spark)
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns, name
    texts = {r.doc_id: r for r in seen.collect()}
    toxic = {i for i in range(600) if i % 5 == 0}
    assert len(toxic & set(texts)) <= 6 and len(set(range(600)) - toxic - set(texts)) <= 12
    assert (1 in texts) and 2 not in texts
    assert "item3" not in texts[3].text and texts[3].text.startswith("word")
    assert "me@example.org" not in texts[4].text and texts[6].text == docs.where("doc_id = 6").first().text
    assert all((r.quality, r.note) == (0.5, "old") for r in texts.values())
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert mixed and all(r.taken in (r.size, 2 * r.size) and r.text for r in mixed)


def test_first_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", 1), (3, "a b c d e f", 2), (7, "x y z u v w", 3), (7, "x y z u v w", 3), (None, "a b c d e f", 4), (None, None, 5)]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string, first int"))
    assert sorted((r.doc_id or -1, r.first) for r in kept.collect()) == [(-1, 4), (-1, 5), (3, 2), (7, 3)]


def test_redaction_and_mix_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "call +49 170 1234567 now", "a", "kept"), (2, None, None, "kept")], "doc_id long, text string, source string, size string")
    assert [r.text for r in redact_documents(docs).orderBy("doc_id").collect()] == ["call <phone> now", None]
    assert {r.doc_id: r.text for r in mix(docs, keep_text=True).collect()} == {1: "call +49 170 1234567 now", 2: None}
