"""SimHash fingerprints and their groups against brute force."""

import random

import numpy as np
import xxhash

from dispensary.llm import simhash
from dispensary.llm.components import connected_components
from dispensary.llm.jobs import near_duplicate_documents


def reachable(ids, links):
    """The smallest id reachable from each id, by plain union-find."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def expected_print(text, words=4):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        found = found.replace(c, " ")
    found = [w for w in found.split(" ") if w]
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(1000, 1200)] + [(5, i) for i in range(2000, 2300)] + [(7, 7), (8, 9), (9, 8)]
    links += [(draw.randrange(3000, 3400), draw.randrange(3000, 3400)) for _ in range(250)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    expected = reachable({i for x in links for i in x}, links)
    assert {i: expected[i] for i in linked} == {i: found.get(i, i) for i in linked}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_match_brute_force(spark, sf0001, odd):
    for root in (sf0001, odd):
        docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
        prints = [expected_print(r.text) for r in docs]
        values = np.array(prints, np.uint64)
        links = [(docs[i].doc_id, docs[int(j)].doc_id) for i in range(len(docs))
                 for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)]
        component = reachable({r.doc_id for r in docs}, links)
        found = near_duplicate_documents(spark, root).collect()
        assert (sorted((r.doc_id, r.fingerprint, r.component_id) for r in found)
                == sorted((r.doc_id, f"{p:016x}", component[r.doc_id]) for r, p in zip(docs, prints)))


def test_close_fingerprints_are_all_linked_whatever_the_masks(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2 ** 63, 60, dtype=np.uint64)
    values = {int(c) for c in centres} | {0, 2 ** 64 - 1}
    for c in centres:
        for _ in range(60):
            values.add(int(c) ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 7), replace=False)))
    values = np.array(sorted(values), np.uint64)
    links = [(i, int(j)) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4)]
    rows = [(int(v), i) for i, v in enumerate(values.view(np.int64))]
    close = simhash.close_links(spark.createDataFrame(rows, "bits long, id long"), 4)
    found = reachable(range(len(values)), [(r.a, r.b) for r in close.collect()])
    assert found == reachable(range(len(values)), links)


def test_masks_keep_every_close_pair_for_any_number_of_fingerprints():
    draw = np.random.default_rng(6)
    for n in (10, 10 ** 6, 10 ** 9, 10 ** 11):
        both = np.full((64, 64), n / 4.0)
        np.fill_diagonal(both, n / 2.0)
        masks = simhash.key_masks(n, both, 4)
        for _ in range(500):
            flipped = sum(1 << int(b) for b in draw.choice(64, 4, replace=False))
            assert any(flipped & m == 0 for m in masks)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "One two", "x"), (5, "one\ttwo", "x"), (5, "one\ttwo", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = sorted((r.doc_id, r.bits == 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(1, True, 1), (2, True, 1), (3, True, 1), (4, False, 4), (5, False, 4), (5, False, 4)]
    assert simhash.near_duplicates(docs.where("false")).count() == 0
