"""Contamination found by the automaton against a plain search for every window."""

import hashlib
import random
import re

from dispensary.llm import contamination
from dispensary.llm.contamination import find_contamination, remove_passages
from dispensary.llm.jobs import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window=13):
    windows = {}
    for item, text in items:
        w = words(text)
        if item is not None and w:
            size = min(window, len(w))
            for i in range(len(w) - size + 1):
                windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (at := tuple(w[i:i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[at]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)


def test_tables_match_brute_force(spark, sf0001, odd):
    for root in (sf0001, odd):
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
        items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
        found = [tuple(r) for r in contaminated_documents(spark, root).collect()]
        assert sorted(found) == sorted(expected(docs, items))


def test_few_distinct_words_in_one_or_more_passes(spark, monkeypatch):
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choice("abc") for _ in range(n))
    items = [(i, text(draw.randrange(0, 30))) for i in range(40)] + [(3, None), (None, "a b"), (7, "a"), (7, "a")]
    docs = [(i, text(draw.randrange(0, 60))) for i in range(100)] + [(1, None), (2, ""), (5, "b b"), (5, "b b")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for limit in (100_000, 40):
        monkeypatch.setattr(contamination, "AUTOMATON_WORDS", limit)
        for window in (3, 13):
            found = find_contamination(*frames, window=window).collect()
            assert sorted(tuple(r) for r in found) == sorted(expected(docs, items, window))


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "mine")], "doc_id long, text string, hit string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, items).first().n_hit == 0
    assert find_contamination(docs.where("false"), items).count() == 0


def test_removed_passages(spark):
    item = " ".join(f"Q{i}" for i in range(14))
    docs = [(1, f"Before, {item}! After."), (2, "clean text"), (3, item + " x" * 1000), (4, None)]
    found = remove_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: "Before, ! After.", 2: "clean text", 3: docs[2][1], 4: None}
