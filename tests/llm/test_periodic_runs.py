"""Runs against comparing every word with the one a period later. All texts are made up for the test."""

import random
from hashlib import sha256

from dispensary.llm import periodic_runs
from dispensary.llm.periodic_runs import find_runs, summarize_runs


def expected(text, least):
    """Runs as (start, length, period), and the words they leave."""
    words, runs = (text or "").encode().split(), {}
    for period in range(1, len(words) // 2 + 1):
        same, start = [words[i] == words[i + period] for i in range(len(words) - period)] + [False], 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(least, 2 * period):
                    runs.setdefault((start, i - start + period), period)
                start = i + 1
    found = sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def made_texts(count):
    draw = random.Random(8)
    for _ in range(count):
        text = ""
        for _ in range(draw.randrange(1, 5)):
            part = draw.choices(["a", "b", "é", "word", "other"], k=draw.randrange(1, 9))
            text += draw.choice([" ", "\n", "\x0b  "]).join(part * draw.choice([1, 1, 2, 3, 9])) + " "
        yield text


def test_equals_brute_force(spark, monkeypatch):
    texts = [*made_texts(400), None, "", " \n ", "a", "a " * 12, "a " * 11, "x y " * 30_000, "a b c d e f " * 2 + "a", "same " * 13, "same " * 13]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, collapsed string").coalesce(2)
    wanted = {i: expected(t, 12) if i != 406 else ([(0, 60_000, 2)], "x y") for i, t in enumerate(texts)}
    for words in (250_000, 50):
        monkeypatch.setattr(periodic_runs, "GRAMMAR_WORDS", words)
        monkeypatch.setattr(periodic_runs, "GRID_POINTS", 8 * words)
        found = {r.doc_id: (list(zip(r.run_starts, r.run_lengths, r.run_periods)), r.collapsed) for r in find_runs(docs).collect()}
        assert found == wanted
    for r in summarize_runs(find_runs(docs)).collect():
        runs, kept = wanted[r.doc_id]
        length, start, period = min(((-length, start, period) for start, length, period in runs), default=(None, None, None))
        assert (r.n_runs, r.start, r.period, r.row) == (len(runs), start, period, "kept")
        assert (r.length, r.exponent_milli) == ((-length, -1000 * length // period) if runs else (None, None))
        assert r.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == sha256(kept.encode()).hexdigest()
    assert find_runs(docs.where("false")).count() == 0
