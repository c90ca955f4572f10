"""Source targets against plain water-filling, and the sample's promises."""

from collections import defaultdict

import pytest

from dispensary.llm.jobs import mixed_documents
from dispensary.llm.mixing import mix


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by sharing again what capped sources leave, until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in fixed]
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not over:
            return fixed | {s: left * weight[s] / total for s in open_}
        for s in over:
            fixed[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(fixed.values())


def check(rows, source_of, near):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source_of[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert target == pytest.approx(targets(sizes))
    for r in rows:
        assert r.source_size == sizes[source_of[r.doc_id]]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= near(sizes[s])


def test_tables(spark, sf001, odd):
    for root, near in ((sf001, lambda size: 0.02 * size), (odd, lambda size: 0.5 * size)):
        docs = spark.read.parquet(f"{root}/documents.parquet").collect()
        found = mixed_documents(spark, root).collect()
        assert len(found) == len(docs)
        check(found, {r.doc_id: r.source for r in docs}, near)
        assert sorted(map(tuple, found)) == sorted(map(tuple, mixed_documents(spark, root).collect()))


def test_odd_rows(spark):
    rows = [(i, "w " * (1 + i % 9), "b" if i % 3 else None) for i in range(300)]
    rows += [(1000, None, "b"), (1001, "", "empty"), (5, "w " * 6, "b"), (None, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS size", "1 AS rank_")
    found = mix(docs).collect()
    assert len(found) == len(rows)
    assert next(r for r in found if r.doc_id == 1001).taken == 0
    for source in ("b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 9
    assert mix(docs.where("false")).count() == 0
    assert mix(docs.where("doc_id >= 1000 AND size(split(text, 'w')) < 2")).count() == 1
