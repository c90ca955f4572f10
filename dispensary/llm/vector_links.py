"""All pairs of vectors within a cosine, by a range join over cells around pivots.

On unit vectors a cosine is a distance, so the triangle inequality tells which
cells can hold a neighbour of a vector: those whose pivot is at most twice the
radius further away than its own pivot, and no further than the cell's own
reach plus the radius. A vector is sent to these cells, and each cell is then
joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.components import with_component
from dispensary.operators.common import reuse

#: Vectors a cell should have, and the vectors of a cell that one task holds while the others pass by.
CELL, BLOCK = 8192, 2048
#: The most pivots, which every task keeps in memory; larger cells are split into more blocks.
PIVOTS = 4096
#: Slack on distances, far above the rounding of double precision.
SLACK = 1e-7


def matrix(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1) if rows else np.zeros((0, 1))


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * x @ pivots.T, 0))


def unit_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``(id, space, unit)``: usable vectors scaled to length 1, as bytes of doubles; a space is a label and a dimension."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch.column(2).to_pylist():
                x = np.array(values, np.float64)
                x = x / np.abs(x).max()  # very large and very small values keep a finite length
                units.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], names=["id", "space", "unit"])

    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    space = F.concat_ws(":", F.size(v), F.col(label).cast("string"))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.coalesce(fine, F.lit(False)))
    return usable.select(F.col(key).alias("id"), space.alias("space"), v.alias("v")).mapInArrow(scale, "id long, space string, unit binary")


def range_join(vectors: DataFrame, least: float) -> DataFrame:
    """Links among distinct ``(id, space, unit, copies)`` of one space whose cosine is ``least`` or more.

    Rows ``(a, b, n)``: with b null, vector a links to n rows by its own cell;
    otherwise a and b are linked. These links connect exactly what all links
    connect, but pairs within a dense group are not all listed.
    """
    radius = np.sqrt(2 - 2 * least) + SLACK
    counts = vectors.groupBy("space").count()
    total = vectors.count()
    share = max(CELL, total / (PIVOTS / 2))
    # the vectors with the lowest hashes in each space become pivots, as many as its size asks for
    chance = F.ceil(F.col("count") / share) / F.col("count")
    picked = (vectors.join(counts, "space").where(F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) / float(1 << 30) < chance)
              .select("space", "unit").orderBy(F.xxhash64("unit")).limit(PIVOTS).collect())
    pivots: dict[str, np.ndarray] = {}
    for r in picked:
        pivots.setdefault(r.space, []).append(np.frombuffer(bytes(r.unit), np.float64))
    pivots = {space: np.stack(units) for space, units in pivots.items()}

    def own_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column(1).to_pylist(), object)
            cell, reach = np.zeros(len(spaces), np.int32), np.zeros(len(spaces))
            for space in set(spaces.tolist()) & pivots.keys():
                at = np.flatnonzero(spaces == space)
                d = distances(matrix(batch.column(2).take(pa.array(at))), pivots[space])
                cell[at], reach[at] = d.argmin(1), d.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(reach)], names=[*batch.schema.names, "cell", "reach"])

    homes = reuse(vectors.select("id", "space", "unit", "copies")
                  .mapInArrow(own_cell, "id long, space string, unit binary, copies long, cell int, reach double"))
    # one row per cell; at most as many as there are pivots and spaces without one
    cells = homes.groupBy("space", "cell").agg(F.count("*").alias("n"), F.max("reach").alias("reach"))
    known = {(r.space, r.cell): (r.n, r.reach) for r in cells.where(F.col("space").isin(list(pivots))).collect()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["space", "cell", "block", "passing", "id", "copies", "unit"]
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                spaces, own = np.array(batch.column(1).to_pylist(), object), batch.column(4).to_numpy()
                ids = batch.column(0).to_numpy()
                take, cell, block, passing = [], [], [], []
                for space in set(spaces.tolist()):
                    at = np.flatnonzero(spaces == space)
                    d = distances(matrix(batch.column(2).take(pa.array(at))), pivots[space]) if space in pivots else np.zeros((len(at), 1))
                    home = d[np.arange(len(at)), own[at]]
                    for c in range(d.shape[1]):
                        n, reach = known.get((space, c), (0, 0.0)) if space in pivots else (1, 2.0)
                        blocks = -(-n // BLOCK)
                        near = at[(d[:, c] <= home + 2 * radius) & (d[:, c] <= reach + radius)]
                        for b in range(blocks):
                            take.append(near), cell.append(np.full(len(near), c)), block.append(np.full(len(near), b)), passing.append(np.ones(len(near), bool))
                        mine = at[own[at] == c]
                        if blocks:
                            take.append(mine), cell.append(np.full(len(mine), c)), block.append(ids[mine] % blocks), passing.append(np.zeros(len(mine), bool))
                take = pa.array(np.concatenate(take))
                column = lambda x, kind: pa.array(np.concatenate(x), kind)
                yield pa.RecordBatch.from_arrays([batch.column(1).take(take), column(cell, pa.int32()), column(block, pa.int32()), column(passing, pa.bool_()),
                                                  batch.column(0).take(take), batch.column(3).take(take), batch.column(2).take(take)], names=names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, links, group = None, None, None, []

        def flush():
            if held is not None:
                a, n = held[0], links
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()), pa.array(n)], names=["a", "b", "n"])
        for whole in batches:
            keys = list(zip(*(whole.column(i).to_pylist() for i in range(4))))
            first = 0
            for i in range(1, len(keys) + 1):
                if i < len(keys) and keys[i] == keys[first]:
                    continue
                ids, copies, units = whole.column(4)[first:i].to_numpy(), whole.column(5)[first:i].to_numpy(), matrix(whole.column(6)[first:i])
                if keys[first][:3] != at:
                    yield from flush()
                    at, held, links, group = keys[first][:3], None, None, None
                if not keys[first][3]:
                    held = (ids, units) if held is None else (np.r_[held[0], ids], np.r_[held[1], units])
                elif held is not None:
                    if links is None:
                        links, group = np.zeros(len(held[0]), np.int64), np.arange(len(held[0]))
                    pairs = []
                    for k in range(0, len(ids), BLOCK):
                        close = held[1] @ units[k:k + BLOCK].T >= least
                        links += close @ copies[k:k + BLOCK]
                        for c in np.flatnonzero(close.any(0)):
                            # one link for each group of held vectors that this one reaches; they are one group from then on
                            reached = np.flatnonzero(close[:, c])
                            roots, one = np.unique(group[reached], return_index=True)
                            pairs += [(ids[k + c], held[0][reached[x]]) for x in one if held[0][reached[x]] != ids[k + c]]
                            if len(roots) > 1:
                                group[np.isin(group, roots)] = roots[0]
                    if pairs:
                        a, b = np.array(pairs, np.int64).T
                        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], names=["a", "b", "n"])
                first = i
        yield from flush()

    sent = homes.mapInArrow(send, "space string, cell int, block int, passing boolean, id long, copies long, unit binary")
    return (sent.repartition("space", "cell", "block").sortWithinPartitions("space", "cell", "block", "passing")
            .mapInArrow(join, "a long, b long, n long"))


def near_vectors(rows: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept`` (the first of its component).

    Vectors link when their labels are equal and not null and their cosine is
    ``least`` or more. Vectors that are null or zero, or hold null or
    non-finite components, link with nothing; so do vectors of different
    lengths. Equal vectors are joined once and counted as often as they occur.
    """
    units = reuse(unit_vectors(rows, key, vector, label))
    distinct = reuse(units.groupBy("space", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    found = reuse(range_join(distinct, least))
    counts = found.where("b IS NULL").groupBy("a").agg(F.sum("n").alias("n"))
    grouped = with_component(distinct, "id", found.where("b IS NOT NULL").select("a", "b"), "component_id")
    linked = grouped.join(counts, F.col("id") == F.col("a")).select("space", "unit", "component_id", "n")
    # a vector is close to itself, which is no link
    member = units.join(linked, ["space", "unit"]).groupBy("id").agg(F.max("n").alias("n"), F.min("component_id").alias("component_id"))
    every = rows.select(F.col(key).alias("__id"))
    return every.join(member, F.col("__id") == F.col("id"), "left").select(
        F.col("__id").alias(key), F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "__id").alias("component_id"), (F.coalesce("component_id", "__id") == F.col("__id")).alias("kept"))
