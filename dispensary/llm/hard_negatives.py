"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scored pairs are sorted by (anchor, descending score, id) in a shuffle, and one
pass over each partition opens a window at every positive and emits the
negatives that follow it. What it holds of an anchor is its few open windows.
Tasks that score pairs keep only those that can still end up in a window: the
best positives of an anchor first, and then, with these known, the first
negatives below each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.operators.common import reuse
from dispensary.sources.snapshots import new_run_folder, write_snapshot

#: Bytes of anchor vectors that are broadcast at a time, and pairs a task scores at a time.
SLICE_BYTES, SCORED_PAIRS = 32_000_000, 2_000_000
#: Larger components could make scores inexact.
LARGEST = 4096
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
PAIRS = "anchor long, score long, id long, positive boolean"


@dataclass
class Anchors:
    """Some anchors, sorted by id, and per anchor the lowest and highest score of each window that is searched."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """The vectors times ``scale``, rounded down; missing components count as 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes)[at < width], at[at < width]] = values[at < width]
    return out


def first_of_each(slot: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Indices of the first ``count`` different rows of every slot, by descending score, then id."""
    order = np.lexsort((ids, -score, slot))
    rows = np.stack([slot, score, ids])[:, order]
    order = order[np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(0)][:len(order)]]
    slots = slot[order]
    return order[np.arange(len(slots)) - np.searchsorted(slots, slots) < count]


def best_rows(batches: Iterator[pa.RecordBatch], anchors: Anchors, scale: int, count: int, same: bool) -> tuple[np.ndarray, ...]:
    """``(anchor, score, id)`` of the first ``count`` rows in each anchor's windows, of the anchor's label or of others."""
    low, windows = anchors.low.copy(), anchors.low.shape[1]
    best = [np.zeros(0, np.int64) for _ in range(3)]
    step = max(1, SCORED_PAIRS // len(anchors.ids))
    for batch in batches:
        for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
            ids, labels = (part.column(name).to_numpy() for name in ("id", "label"))
            scores = anchors.vectors @ matrix(part.column("vector"), anchors.vectors.shape[1], scale).T
            fits = (anchors.labels[:, None] == labels) == same
            if same:
                fits &= anchors.ids[:, None] != ids
            for k in range(windows):
                a, r = np.nonzero(fits & (scores >= low[:, k, None]) & (scores <= anchors.high[:, k, None]))
                if len(a):
                    found = (a * windows + k, scores[a, r].astype(np.int64), ids[r])
                    best = [np.concatenate(both) for both in zip(best, found)]
            kept = first_of_each(*best, count)
            best = [column[kept] for column in best]
            # a full window takes nothing below its last row any more
            last = np.flatnonzero(np.diff(best[0], append=-1))
            full = last[np.diff(last, prepend=-1) == count]
            low.ravel()[best[0][full]] = best[1][full]
    return best[0] // windows, best[1], best[2]


def searched(rows: DataFrame, anchors: Anchors, scale: int, count: int, same: bool) -> DataFrame:
    """The pairs of ``best_rows`` of every task."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, score, ids = best_rows(batches, shared.value, scale, count, same)
        once = first_of_each(at, score, ids, len(at))  # a row may be in several windows
        yield pa.RecordBatch.from_arrays([pa.array(shared.value.ids[at[once]]), pa.array(score[once]), pa.array(ids[once]),
                                          pa.array(np.full(len(once), same))], names=["anchor", "score", "id", "positive"])
    return rows.mapInArrow(run, PAIRS)


def scored_pairs(rows: DataFrame, anchors: Anchors, scale: int, positives: int, negatives: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The anchors' first positives, and the pairs with other labels that may follow them."""
    order = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("down"), "id")))
    near = reuse(searched(rows, anchors, scale, positives, True).groupBy("anchor").agg(F.slice(order, 1, positives).alias("first"))
                 .selectExpr("anchor", "posexplode(first) AS (place, pair)").selectExpr("anchor", "place", "-pair.down AS score", "pair.id", "true AS positive"))
    known = near.toArrow()
    at, score = (np.searchsorted(anchors.ids, known["anchor"].to_numpy()), known["place"].to_numpy()), known["score"].to_numpy()
    low, high = np.full((2, len(anchors.ids), positives), np.inf) * [[[1]], [[-1]]]
    low[at], high[at] = -(-least * score // 100), score
    return near.drop("place"), searched(rows, replace(anchors, low=low, high=high), scale, negatives, False)


def windows(positives: int, negatives: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over pairs sorted by anchor, descending score and id; see ``mine_hard_negatives``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = score = previous = None
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row == previous:
                    continue
                previous = row
                if row[0] != anchor:
                    anchor, opened, score, open_windows = row[0], 0, None, []
                if row[1] != score:
                    score, level = row[1], []  # level: the first negatives of this very score
                    open_windows = [w for w in open_windows if w[2] < negatives and least * w[1] <= 100 * score]
                if not row[3]:
                    if len(level) < negatives:
                        level.append(row[2])
                    for window in open_windows:
                        if window[2] < negatives:
                            window[2] += 1
                            out.append((anchor, window[0], window[2], row[2], window[1], score))
                elif opened < positives:
                    opened += 1
                    if least * score <= 100 * score:
                        out += [(anchor, row[2], rank, other, score, score) for rank, other in enumerate(level, 1)]
                        open_windows.append([row[2], score, len(level)])
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                                             names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def mine_hard_negatives(vectors: DataFrame, anchors: str, scale: int = 256, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """The hard negatives of every anchor and positive, one per row.

    ``vectors`` has ``vec_id``, an integer ``label`` and ``embedding``; further
    columns are ignored. ``anchors`` is an SQL condition on them. A pair's score
    is the inner product of its vectors, times ``scale`` and rounded down per
    component. Higher scores come first, then smaller ids. An anchor's positives
    are the first ``positives`` other rows of its label. The negatives of a
    positive are the first ``negatives`` rows of other labels that score at most
    as high as it and at least ``least`` percent of that. ``rank`` counts them
    from 1.

    Rows with a null label or vector, or with a component that is null, not
    finite or beyond 4096 either way, take no part. Missing components of short
    vectors count as 0. Repeated rows count once; of different rows that share
    an anchor's id, one is the anchor. All rows are read twice for each
    SLICE_BYTES of anchors, and a task passes on a few pairs for each.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "scored-pairs")
    valid = f"label IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) <= {LARGEST}, false))"
    rows = vectors.where(valid).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                       F.col("embedding").alias("vector"), F.coalesce(F.expr(anchors), F.lit(False)).alias("chosen"))
    count, width = rows.where("chosen").agg(F.count("*"), F.max(F.size("vector"))).first()
    slices = -(-count * 8 * max(1, width or 0) // SLICE_BYTES)
    spark.createDataFrame([], PAIRS).write.parquet(folder)
    for i in range(slices):
        own = rows.where("chosen").where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toArrow().combine_chunks()
        if own.num_rows:
            ids, once = np.unique(own["id"].to_numpy(), return_index=True)
            own = own.take(pa.array(once))
            every = np.full((len(ids), 1), np.inf)
            near, far = scored_pairs(rows, Anchors(ids, own["label"].to_numpy(), matrix(own["vector"].combine_chunks(), width, scale), -every, every),
                                     scale, positives, negatives, least)
            write_snapshot(near.unionByName(far), folder, "append")
    # the secondary sort: an anchor's pairs share a partition and arrive in order
    pairs = spark.read.schema(PAIRS).parquet(folder).repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "id")
    return pairs.mapInArrow(windows(positives, negatives, least), MINED)
