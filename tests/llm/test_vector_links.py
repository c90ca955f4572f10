"""Linked vectors against comparing every pair, on made-up clusters; odd rows link with nothing."""

import math
import random

import pytest

from dispensary.llm import vector_links
from dispensary.llm.vector_links import near_vectors


def cosine(a, b):
    return math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a) * math.fsum(y * y for y in b))


def expected(rows, least):
    usable = [(i, label, v) for i, label, v in rows if label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    near = {i: set() for i, _, _ in rows}
    for k, (i, label, v) in enumerate(usable):
        for j, other, w in usable[:k]:
            if label == other and cosine(v, w) >= least:
                near[i].add(j)
                near[j].add(i)
    component = {}
    for i in sorted(near):
        reached = [i] if i not in component else []
        while reached:
            j = reached.pop()
            if component.setdefault(j, i) == i:
                reached += [k for k in near[j] if k not in component]
    return {i: (len(near[i]), component[i], component[i] == i) for i in near}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    vector = lambda: [draw.gauss(0, 1) for _ in range(8)]
    centres = [vector() for _ in range(40)]
    rows = [(i, draw.choice([1, 1, 1, 2, 3]), [x + draw.gauss(0, 0.12) for x in draw.choice(centres)]) for i in range(900)]
    rows += [(900 + i, 1, [2.0 * x for x in rows[0][2]]) for i in range(60)]  # many of one direction
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] + [1.0] * 7, [math.inf] * 8]
    rows += [(1000 + i, 1, v) for i, v in enumerate(odd)] + [(1010, None, centres[0]), (1011, None, centres[0])]
    return rows


def test_equals_comparing_every_pair(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "0 AS component_id", "1 AS cell")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(vectors.repartition(6)).collect()}
    wanted = expected(rows, 0.93)
    assert found == wanted and sum(n for n, _, _ in wanted.values()) > 2000


def test_empty_table(spark, rows):
    assert near_vectors(spark.createDataFrame(rows[:1], "vec_id long, label int, embedding array<double>").where("false")).count() == 0
