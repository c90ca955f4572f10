"""Mined negatives against scoring every pair, on made-up vectors with many ties."""

import random
from math import floor

import pytest

from dispensary.llm import hard_negatives
from dispensary.llm.hard_negatives import mine_hard_negatives


def expected(rows, is_anchor, positives=5, negatives=5, least=80):
    usable = {(i, label, tuple(floor(256 * x) for x in v)) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and abs(x) < 1e9 for x in v)}
    for anchor, own, vector in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
            for down, positive, _ in [s for s in scored if s[2] == own][:positives]:
                near = [s for s in scored if s[2] != own and least * -down <= 100 * -s[0] <= 100 * -down][:negatives]
                yield from ((anchor, positive, rank, i, -down, -other) for rank, (other, i, _) in enumerate(near, 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    made = [[draw.uniform(-0.3, 1) for _ in range(4)] for _ in range(60)]
    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice(made)) for i in range(700)]
    rows += [(700, 1, None), (710, 1, [float("nan")] * 4), (720, 2, [None, 1.0, 1.0, 1.0]), (730, 3, [float("inf")] * 4),
             (740, 2, []), (750, 3, [0.5]), (760, 1, [-1.0] * 4), (770, 9, [1.0] * 4)]
    return rows + rows[:25]


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "'x' AS id", "1 AS score")
    wanted = sorted(expected(rows, lambda i: i % 10 == 0))
    assert len(wanted) > 1000
    assert sorted(map(tuple, mine_hard_negatives(vectors.repartition(5), "vec_id % 10 = 0").collect())) == wanted
    # anchors in several slices, and few pairs at a time
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", 900)
    monkeypatch.setattr(hard_negatives, "SCORED_PAIRS", 500)
    assert sorted(map(tuple, mine_hard_negatives(vectors, "vec_id % 10 = 0").collect())) == wanted


def test_without_anchors(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert mine_hard_negatives(vectors, "false").count() == 0
    assert mine_hard_negatives(vectors.where("false"), "true").count() == 0
