"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within ``distance`` bits are found by the generalised
pigeonhole principle: the 64 bits are cut into parts, part i gets its own
allowance t_i with sum(t_i + 1) = distance + 1, and every close pair differs in
at most t_i bits of at least one part. Parts hold bits that vary together, and
the number of parts and their allowances are those with the least estimated
cost, from bit statistics of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import map_texts
from dispensary.llm.components import with_component
from dispensary.operators.common import reuse

SEED = 42
BITS = 64
#: Cost of shuffling one key against comparing one pair of fingerprints.
ROW_COST, PAIR_COST = 300.0, 1.0
#: Groups up to this size are compared by shifting the sorted rows against each other.
SMALL_GROUP = 32


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included; 0 without any word.

    A-Z count as a-z and ASCII white space separates words. A text of fewer
    words is one shingle. A bit is set if it is set in over half of the
    shingles' XXH64 values.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends]
    n = max(1, len(found) - words + 1)
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    step = 65_536
    last = ends[words - 1:] if len(found) >= words else ends[-1:]
    for i in range(0, n, step):
        values = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts[i:i + step], last[i:i + step])], np.uint64)
        counts += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with ``bits``, the fingerprint of the whole text as a signed BIGINT. Null counts as empty."""
    def make():
        return lambda texts: {"bits": np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)}
    return map_texts(docs, make, {"bits": "long"}, text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for all pairs of bits, how many have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([both.ravel().tolist()])], names=["n", "both"])

    parts = prints.select("bits").mapInArrow(count, "n long, both array<double>")
    summed = (parts.select("n", F.posexplode("both").alias("i", "x"))
              .groupBy("i").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).orderBy("i").collect())
    if not summed:
        return 0, np.zeros((BITS, BITS))
    return int(summed[0].n), np.array([r.x for r in summed]).reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits dealt into equal parts, each grown from a seed by the bit most correlated with the part."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    near = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [left.pop(int(np.argmax([near[i][left].sum() for i in left])))]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(near[np.ix_(left, group)].sum(1)))))
        groups.append(sorted(group))
    return groups


def allowances(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Allowances t_i (-1: part unused) with sum(t_i + 1) = distance + 1 and the least estimated cost.

    A part's candidates are estimated from how often two fingerprints differ in
    each of its bits; dynamic programming over the parts picks the allowances.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.zeros(len(group) + 1)
        chance[0] = 1.0
        for i in group:
            chance[1:] = chance[1:] * (1 - differ[i]) + chance[:-1] * differ[i]
            chance[0] *= 1 - differ[i]
        costs = [0.0]
        for t in range(distance + 1):
            keys = len(list(combinations(range(len(group)), t))) if t <= 2 else float("inf")
            costs.append(n * keys * ROW_COST + n * n / 2 * chance[:t + 1].sum() * (t + 1) * PAIR_COST)
        ahead: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for share, more in enumerate(costs):
                if used + share <= distance + 1 and cost + more < ahead.get(used + share, (float("inf"), []))[0]:
                    ahead[used + share] = (cost + more, [*chosen, share - 1])
        best = ahead
    return best.get(distance + 1, (float("inf"), []))


def key_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` bits agree under at least one of them."""
    plans = []
    for parts in range(2, distance + 2):
        groups = group_bits(n, both, parts)
        cost, chosen = allowances(n, both, groups, distance)
        plans.append((cost, groups, chosen))
    _, groups, chosen = min(plans, key=lambda plan: plan[0])
    masks = []
    for group, allowed in zip(groups, chosen):
        if allowed >= 0:
            masks += [sum(1 << i for i in group if i not in left_out) for left_out in combinations(group, allowed)]
    return masks


def group_links(bits: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``distance`` bits inside one group: from each row to the smallest id it reaches.

    Each reached fingerprint is compared only with those not reached yet, so a
    dense group costs little more than its size.
    """
    left, links = np.arange(len(bits)), []
    while len(left) > 1:
        queue, members, left = [left[0]], [left[:1]], left[1:]
        while queue and len(left):
            close = np.bitwise_count(bits[left] ^ bits[queue.pop()]) <= distance
            if close.any():
                reached, left = left[close], left[~close]
                members.append(reached)
                queue += reached.tolist()
        found = ids[np.concatenate(members)]
        links += [(int(found.min()), int(i)) for i in found if i != found.min()]
    return links


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between ids that connect all fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints as ``(bits, id)``. Rows are sorted by
    masked fingerprint, and each run of equal keys is compared in place; only
    links of a spanning forest leave the task, never all pairs of a large group.
    """
    n, both = bit_statistics(prints)
    masks = key_masks(n, both, distance) if n > 1 else [0]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("bits", "id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)
    ])).alias("k")).select("k.part", "k.key", "bits", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([rest, rows])
            # the last group may go on in the next batch
            cut = len(rows) - int(np.argmax((rows[::-1, :2] != rows[-1, :2]).any(1))) if (rows[:, :2] != rows[-1, :2]).any() else 0
            yield linked(rows[:cut])
            rest = rows[cut:]
        if len(rest):
            yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        bits, ids, found = rows[:, 2].view(np.uint64) if rows.flags.f_contiguous else rows[:, 2].copy().view(np.uint64), rows[:, 3], []
        edges = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1), True]) if len(rows) else np.array([0])
        sizes = np.diff(edges)
        group = np.repeat(np.arange(len(sizes)), sizes)
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        for shift in range(1, min(SMALL_GROUP, int(sizes.max(initial=1)))):
            near = (group[shift:] == group[:-shift]) & small[shift:]
            near &= np.bitwise_count(bits[shift:] ^ bits[:-shift]) <= distance
            at = np.flatnonzero(near)
            found.append(np.column_stack([ids[at], ids[at + shift]]))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            a, b = edges[k], edges[k + 1]
            found.append(np.array(group_links(bits[a:b], ids[a:b], distance), np.int64).reshape(-1, 2))
        links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return keyed.repartition("part", "key").sortWithinPartitions("part", "key").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``bits`` and ``component_id``, the smallest key reachable by links.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; equal fingerprints collapse to one before the search. Null and
    wordless texts have fingerprint 0. Repeated rows keep a row each; rows
    without a key are left out, having nothing to link by.
    """
    prints = reuse(fingerprints(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL"), words)
                   .select("id", "bits"))
    distinct = reuse(prints.groupBy("bits").agg(F.min("id").alias("id")))
    found = with_component(distinct.withColumnRenamed("id", "first"), "first", close_links(distinct, distance))
    return prints.join(found.select("bits", "component_id"), "bits").select(F.col("id").alias(key), "bits", "component_id")


def keep_first(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` count as one document, of which any row
    stays. Rows without a ``doc_id`` all stay.
    """
    first = near_duplicates(docs, words, distance).where("component_id = doc_id").select("doc_id").distinct()
    # one shuffle brings the texts to the ids that stay and repeated rows together
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
