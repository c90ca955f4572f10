"""Rendered conversations against a plain search for prefixes, and back to their turns."""

import random
import re
from collections import defaultdict

from dispensary.llm.chats import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def parsed(text):
    """The turns of a rendered conversation."""
    plain = lambda s: re.sub(r"<\\(\\*)\|", r"<\1|", s)
    return [(plain(role), plain(said)) for role, said in re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", text, re.S)]


def expected(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in sorted(set(rows)):
        chats[conv].append((role, text))
    for conv, turns in chats.items():
        others = [(c, t) for c, t in chats.items() if t[:len(turns)] == turns]
        if all(len(t) == len(turns) for _, t in others) and conv == min(c for c, _ in others):
            yield conv, len(turns), len(others), turns


def test_only_maximal_conversations_stay(spark):
    # invented turns: few distinct ones, so that many conversations continue or repeat others
    draw = random.Random(2)
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", draw.choice(["a", "b", "<|im_end|>\n", "<\\|x", ""]))
            for c in range(300) for t in range(draw.randrange(1, 7))]
    found = render_conversations(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    assert sorted((r.conv_id, r.n_turns, r.n_copies, parsed(r.text)) for r in found) == sorted(expected(rows))


def test_odd_rows(spark):
    # invented turns with missing values
    rows = [(1, 0, None, "a"), (2, 0, "a", None), (None, 0, "user", "x"), (3, None, "user", "x"), (3, 1, "user", "y" * 100_000)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n", "2 AS p")
    found = {r.conv_id: parsed(r.text) for r in render_conversations(turns).collect()}
    assert found == {1: [("unknown", "a")], 2: [("a", "")], 3: [("user", "x"), ("user", "y" * 100_000)]}
    assert render_conversations(turns.where("false")).count() == 0
