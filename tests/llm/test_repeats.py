"""Removed strings against a plain search for every string."""

import random
from collections import Counter
from hashlib import sha256

from dispensary.llm import repeats
from dispensary.llm.jobs import documents_without_repeats
from dispensary.llm.repeats import difference_cover, remove_repeats


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        yield len(b), sum(gone), sum(g and not p for p, g in zip(b"\0" + gone, gone)), sha256(kept).hexdigest()


def test_cover_holds_every_difference():
    for length in (14, 26, 100, 400, 1000):
        period, cover = difference_cover(length)
        assert period < length and {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_matches_brute_force(spark):
    draw = random.Random(4)
    text = lambda n: "".join(draw.choice("abé") for _ in range(n))
    shared = [text(n) for n in (10, 19, 20, 21, 60)]
    texts = [text(draw.randrange(80)) + draw.choice(shared) + text(draw.randrange(80)) for _ in range(150)]
    texts += ["a" * 90, "ab" * 60, None, "", "", texts[0], texts[0], "x" * 20, "y" * 21]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS key", "1 AS name")
    for length in (20, 60):
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs, length).collect()}
        assert [found[i] for i in range(len(texts))] == list(expected(texts, length))
    assert remove_repeats(docs.where("false")).count() == 0


def test_table_matches_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    found = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, sf0001).collect()}
    assert [found[r.doc_id] for r in docs] == list(expected([r.text for r in docs], 400))


def test_texts_that_share_nothing_are_hardly_named(spark, monkeypatch):
    """What is shuffled and written stays far below the text itself when no text repeats another."""
    draw, rows, named = random.Random(6), [], repeats.named
    docs = spark.createDataFrame([(i, "".join(draw.choices("abcdefgh ", k=5000))) for i in range(40)], "doc_id long, text string")

    def counted(*args, **options):
        rows.append(named(*args, **options).count())
        return named(*args, **options)
    monkeypatch.setattr(repeats, "named", counted)
    assert all(r.n_removed == 0 for r in remove_repeats(docs).collect())
    assert 0 < sum(rows) < 40 * 5000 / 50


def test_strings_around_one_anchor_travel_together(spark, monkeypatch):
    """Strings left to compare are shuffled in few rows, not in one row each."""
    draw, rows, named = random.Random(7), [], repeats.named
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    shared = text(700)
    docs = [(i, text(1000) + (shared if i < 3 else "") + text(1000)) for i in range(20)]

    def counted(*args, **options):
        found = named(*args, **options)
        rows.append(found.selectExpr("count(*)", "sum(last - first + 1)").first())
        return found
    monkeypatch.setattr(repeats, "named", counted)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(20)] == list(expected([t for _, t in docs], 400))
    assert 0 < rows[-1][0] < rows[-1][1] / 10
