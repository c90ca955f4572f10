"""Stretches of text that repeat with a period, such as looping boilerplate or generated text stuck in a loop.

Texts are compressed level by level into a run-length grammar: equal
neighbours become one symbol, then pairs whose left symbol falls into one half
of the alphabet and whose right symbol into the other. Equal stretches are
compressed alike but for their ends, so two of them are compared by climbing
the grammar and stepping over whole symbols. A stretch that repeats with
period p holds two neighbours of the grid 0, p, 2p, ..., so extending every
pair of equal grid neighbours to both sides finds all of them, in n/1 + n/2 +
n/3 + ... comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import map_texts

#: Words compressed into one grammar, and grid points tried at once; a longer text is still handled whole.
GRAMMAR_WORDS, GRID_POINTS = 250_000, 2_000_000
#: Compression ends once no text has more symbols than this.
TOP_SYMBOLS = 4


FIELDS = {"run_starts": "array<long>", "run_lengths": "array<long>", "run_periods": "array<long>", "collapsed": "string"}


@dataclass
class Level:
    """Symbols of one level, and how they are grouped into those of the next: ``up`` is each symbol's group, ``first`` each group's first symbol."""
    names: np.ndarray
    up: np.ndarray | None = None
    first: np.ndarray | None = None
    blocks: bool = False

    def mirrored(self) -> Level:
        """The same level read from the end."""
        if self.up is None:
            return Level(self.names[::-1].copy())
        size = len(self.names)
        return Level(self.names[::-1].copy(), len(self.first) - 2 - self.up[::-1], size - self.first[::-1], self.blocks)


def compress(names: np.ndarray) -> list[Level]:
    """The levels of the grammar of texts that are separated by unique negative names."""
    levels, fresh, draw = [], int(names.max(initial=0)) + 1, np.random.default_rng(3)

    def group(starts: np.ndarray, keys: np.ndarray, named: np.ndarray, blocks: bool) -> None:
        """Add a level whose groups begin at ``starts``; those of ``named`` get one new name per key."""
        nonlocal names, fresh
        levels.append(Level(names, np.cumsum(starts, dtype=np.int32) - np.int32(1), np.append(np.flatnonzero(starts), len(names)).astype(np.int32), blocks))
        known, index = np.unique(keys, return_inverse=True)
        names = names[starts]
        names[named] = fresh + index
        fresh += len(known)

    while np.diff(np.flatnonzero(names < 0)).max(initial=0) > TOP_SYMBOLS + 1:
        starts = np.append(True, names[1:] != names[:-1])
        if not starts.all():
            sizes = np.diff(np.append(np.flatnonzero(starts), len(names)))
            longer = np.flatnonzero(sizes > 1)
            group(starts, names[starts][longer].astype(np.int64) << 32 | sizes[longer], longer, True)
        left = names.astype(np.uint32) * np.uint32(draw.integers(1 << 31) * 2 + 1) >> np.uint32(31) == 0
        pairs = np.flatnonzero((names[:-1] >= 0) & (names[1:] >= 0) & left[:-1] & ~left[1:])
        starts = np.ones(len(names), bool)
        starts[pairs + 1] = False
        group(starts, names[pairs].astype(np.int64) << 32 | names[pairs + 1], (np.cumsum(starts) - 1)[pairs], False)
    return [*levels, Level(names)]


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from positions ``a`` and from ``b`` on are equal; ``a`` and ``b`` differ everywhere."""
    begin, a, b = a, a.copy(), b.copy()

    def step(level: Level, rows: np.ndarray) -> None:
        """Past one equal symbol, or past all that is left of the shorter of two equal blocks."""
        size = 1
        if level.blocks:
            size = np.minimum(*(level.first[level.up[side[rows]] + 1] - side[rows] for side in (a, b)))
        a[rows] += size
        b[rows] += size

    differ, rows = [], np.arange(len(a))
    for level in levels:
        rising, unequal = [], []
        while len(rows):
            same = level.names[a[rows]] == level.names[b[rows]]
            unequal.append(rows[~same])
            rows = rows[same]
            if level.up is not None:
                whole = (level.first[level.up[a[rows]]] == a[rows]) & (level.first[level.up[b[rows]]] == b[rows])
                rising.append(rows[whole])
                rows = rows[~whole]
            step(level, rows)
        differ.append(np.concatenate(unequal) if unequal else rows)
        rows = np.concatenate(rising) if rising else rows
        if level.up is not None:
            a[rows], b[rows] = level.up[a[rows]], level.up[b[rows]]
    rows = differ.pop()
    for level, here in zip(levels[-2::-1], reversed(differ)):
        a[rows], b[rows] = level.first[a[rows]], level.first[b[rows]]
        below = rows
        while len(below):
            below = below[level.names[a[below]] == level.names[b[below]]]
            step(level, below)
        rows = np.concatenate([rows, here])
    return a - begin


def runs_of(texts: list[np.ndarray], least: int) -> np.ndarray:
    """The runs of texts given as word numbers, by text, start and period: an array of (text, start, length, period) columns."""
    sizes = np.array([len(t) for t in texts])
    names = np.full(sizes.sum() + len(texts) + 1, -1, np.int32)
    begins = np.cumsum([1, *(sizes + 1)])
    for begin, text in zip(begins, texts):
        names[begin:begin + len(text)] = text
    ends = np.flatnonzero(names < 0)
    names[ends] = -1 - np.arange(len(ends))
    levels = compress(names)
    mirrored = [level.mirrored() for level in levels]

    # every text with every period, and the number of grid neighbours that these have
    periods = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(texts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[text] - 1) // np.maximum(period, 1)
    found, upto = [np.zeros((4, 0), np.int64)], np.cumsum(points)
    for own in np.split(np.arange(len(text)), np.searchsorted(upto, np.arange(GRID_POINTS, points.sum(), GRID_POINTS))):
        pair = np.repeat(own, points[own])
        at = begins[text[pair]] + (np.arange(len(pair)) - np.repeat(np.cumsum(points[own]) - points[own], points[own])) * period[pair]
        equal = names[at] == names[at + period[pair]]
        pair, at = pair[equal], at[equal]
        p = period[pair]
        ahead = common_length(levels, at, at + p)
        behind = common_length(mirrored, len(names) - at, len(names) - at - p)
        length = behind + ahead + p
        long = length >= np.maximum(least, 2 * p)
        found.append(np.stack([text[pair], at - behind - begins[text[pair]], length, p])[:, long])
    rows = np.concatenate(found, 1)
    rows = rows[:, np.lexsort(rows[::-1])]
    # a multiple of a run's period gives the same stretch again
    rows = rows[:, np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(0))[:rows.shape[1]]]
    return rows[:, np.lexsort(rows[[3, 1, 0]])]


def find_runs(docs: DataFrame, least: int = 12, text: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each whole text, and the text without their repeats.

    Words are separated by ASCII white space and numbered from 0. A run is a
    stretch of at least ``least`` words, and two periods, whose words equal
    those one period before; it is as long as possible and its period is its
    smallest. ``run_starts``, ``run_lengths`` and ``run_periods`` list them by
    start, then period. ``collapsed`` holds the words that no run repeats from
    its first period, joined by one space.

    Null, empty and short texts have no runs, and null ones an empty
    ``collapsed``. Columns named like the new ones are replaced; repeated rows
    stay.
    """
    def collapse(words: list[bytes], runs: np.ndarray) -> str:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[1] + runs[3], 1)
        np.add.at(change, runs[1] + runs[2], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return b" ".join(map(words.__getitem__, kept.tolist()) if len(kept) < len(words) else words).decode()

    def find(texts: list[bytes | None]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in FIELDS}
        words = [(t or b"").split() for t in texts]
        parts = np.cumsum([len(w) for w in words]) // GRAMMAR_WORDS
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(parts)) + 1):
            numbers: dict[bytes, int] = {}
            own = [words[i] for i in part]
            runs = runs_of([np.fromiter((numbers.setdefault(w, len(numbers)) for w in ws), np.int32, len(ws)) for ws in own], least)
            for ws, found in zip(own, np.split(runs, np.searchsorted(runs[0], np.arange(1, len(own))), 1)):
                for name, column in zip(FIELDS, (*found[1:], collapse(ws, found))):
                    out[name].append(column)
        return out
    return map_texts(docs, lambda: find, FIELDS, text)


def summarize_runs(found: DataFrame) -> DataFrame:
    """The result of ``find_runs`` as figures: how many runs, the longest one, and digests of all runs and of ``collapsed``.

    ``start``, ``length``, ``period`` and ``exponent_milli``, how often the
    period fits into the run times 1000, are of the longest run; the first and
    then the one of smallest period counts among equals. They are null without
    a run.
    """
    run = F.arrays_zip(F.col("run_starts").alias("start"), F.col("run_lengths").alias("length"), F.col("run_periods").alias("period"))
    line = F.transform(run, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_min(F.transform(run, lambda r: F.struct((-r["length"]).alias("down"), r["start"].alias("start"), r["period"].alias("period"))))
    summary = found.withColumns({"n_runs": F.size("run_starts").cast("long"), "longest": longest, "runs_sha256": F.sha2(F.array_join(line, ""), 256),
                                 "collapsed_sha256": F.sha2("collapsed", 256)})
    return summary.withColumns({
        "start": F.col("longest.start"), "length": -F.col("longest.down"), "period": F.col("longest.period"),
        "exponent_milli": F.expr("-1000 * longest.down div longest.period")}).drop("longest", "collapsed", *FIELDS)
