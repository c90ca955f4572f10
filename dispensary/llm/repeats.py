"""Repeated byte strings across a corpus, found from the sorted names of difference-cover samples.

Positions whose offset lies in a difference cover are sampled. Two equal strings
of ``length`` bytes always hold a pair of samples at the same place in both, so
only strings with a sample whose name occurs again can repeat. Those remaining
positions are then named by their full prefix, and a prefix that sorts
next to an equal one repeats. As only equality of bounded prefixes
matters, names are 64-bit hashes.

Most texts share nothing, so they are not sampled at all: equal strings also have
their least short name (their anchor) at the same place, anchors are few, and
strings whose anchor occurs nowhere else are left out before the sampling. All
strings around one anchor that stand in the same surroundings elsewhere repeat at
once; of each such surroundings a place or two stay to compare with different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.llm.common import pieces
from dispensary.sources.snapshots import materialize, new_run_folder

LENGTH = 400
NAMED = "name long, around long, key long, first int, last int"
#: An odd multiplier, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)


def difference_cover(length: int) -> tuple[int, list[int]]:
    """The longest period up to half of ``length`` and its cover: every difference of two offsets is one of two covered ones.

    The cover is Colbourn and Ling's: 6r + 4 offsets for a period of 24r^2 + 36r + 13.
    """
    r = max((r for r in range(64) if 24 * r * r + 36 * r + 13 <= length // 2), default=None)
    if r is None:
        return 1, [0]
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, [0, *np.cumsum(steps).tolist()]


@cache
def powers(base: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of ``base`` modulo 2^64."""
    return np.r_[np.uint64(1), np.multiply.accumulate(np.full((1 << bits) - 1, base, np.uint64))]


class Names:
    """Names of all strings of a text, by length."""

    def __init__(self, text: bytes):
        self.size, self.bits = len(text), max(12, len(text).bit_length())
        letters = LETTERS[np.frombuffer(text, np.uint8)] * powers(BASE, self.bits)[:self.size]
        self.sums = np.r_[np.uint64(0), np.cumsum(letters, dtype=np.uint64)]

    def at(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        names = (self.sums[starts + length] - self.sums[starts]) * powers(pow(BASE, -1, 1 << 64), self.bits)[starts]
        names = (names ^ (names >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (names ^ (names >> np.uint64(32))).view(np.int64)


def sampled(size: int, period: int, cover: list[int], prefix: int) -> np.ndarray:
    """Sampled offsets of a text at which a string of ``prefix`` bytes starts."""
    starts = (np.arange(0, size, period)[:, None] + np.array(cover)).ravel()
    return starts[starts + prefix <= size]


def anchors(names: np.ndarray, span: int) -> np.ndarray:
    """For each ``span`` (a power of two) consecutive names, the place of the least one, the first if several are equal."""
    places, step = np.arange(len(names)), 1
    while step < span:
        later = names[step:] < names[:-step]
        places, names = np.where(later, places[step:], places[:-step]), np.where(later, names[step:], names[:-step])
        step *= 2
    return places


def covered(size: int, firsts: list[int] | None, lasts: list[int] | None) -> np.ndarray:
    """Which of ``size`` offsets lie in the given runs; runs may overlap and reach beyond the end."""
    change = np.zeros(size + 1, np.int64)
    firsts, ends = (np.clip(np.array(x or [], np.int64), 0, size) for x in (firsts, [last + 1 for last in lasts or []]))
    np.add.at(change, firsts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:size]) > 0


def named(texts: DataFrame, length: int, choose: Callable[[Names, np.ndarray], tuple], runs: DataFrame | None = None,
          packed: bool = False) -> DataFrame:
    """``(name, around, key, first, last)`` for what ``choose`` names in each text: a name and the starts it decides about.

    ``around`` names all the strings that start there as one, or is 0 if equal names settle the matter.
    If ``packed``, ``strings`` holds the name of each string from ``first`` to ``last`` too, 8 bytes each.

    ``choose`` gets the text's names and which strings of ``length`` bytes, by
    start, may repeat: those in ``runs``, or all.
    """
    texts = texts.where(F.length("text") >= length)
    texts = texts.withColumns({"firsts": F.lit(None).cast("array<int>"), "lasts": F.lit(None).cast("array<int>")}) if runs is None else texts.join(runs, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for whole in batches:
            for batch in pieces(whole, "text"):
                found = []
                for key, text, firsts, lasts in zip(*(c.to_pylist() for c in batch.columns)):
                    if key not in seen:
                        seen.add(key)
                        starts = len(text) - length + 1
                        names, around, first, last, *strings = choose(Names(bytes(text)), np.ones(starts, bool) if firsts is None else covered(starts, firsts, lasts))
                        found.append((names, np.broadcast_to(np.int64(around), names.shape), np.full(len(names), key), first.astype(np.int32), last.astype(np.int32), *strings))
                if found:
                    name, around, key, first, last, *strings = (np.concatenate(c) for c in zip(*found))
                    ends = np.r_[0, np.cumsum(last - first + 1, dtype=np.int64)]
                    for i in range(0, len(name), 10_000):
                        part = slice(i, i + 10_000)
                        arrays = [pa.array(c[part]) for c in (name, around, key, first, last)]
                        for c in strings:
                            at = ends[i:i + 10_001]
                            arrays.append(pa.Array.from_buffers(pa.binary(), len(at) - 1, [
                                None, pa.py_buffer(((at - at[0]) * 8).astype(np.int32)), pa.py_buffer(c[at[0]:at[-1]])]))
                        yield pa.RecordBatch.from_arrays(arrays, names=["name", "around", "key", "first", "last", "strings"][:len(arrays)])
    return texts.select("key", "text", "firsts", "lasts").mapInArrow(run, NAMED + (", strings binary" if packed else ""))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each of the ``strings`` that rows hold, under its own name."""
    for whole in batches:
        for i in range(0, whole.num_rows, 1000):
            _, around, key, first, last, strings = whole.slice(i, 1000).columns
            sizes = last.to_numpy().astype(np.int64) - first.to_numpy() + 1
            begins = np.cumsum(sizes) - sizes
            starts = (np.repeat(first.to_numpy() - begins, sizes) + np.arange(sizes.sum())).astype(np.int32)
            names = np.frombuffer(b"".join(strings.to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names, np.repeat(around.to_numpy(), sizes), np.repeat(key.to_numpy(), sizes), starts, starts)],
                                             names=["name", "around", "key", "first", "last"])


def next_to_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those whose name another place has too; ``open`` if what is around differs there.

    Only neighbours are compared, so a name that very many texts share is not
    held at once. Rows of the same place are copies and do not count. A place
    may come both ways.
    """
    before, waiting = (None, None), None
    for batch in chain(batches, [None]):
        rows = [] if batch is None else [c.to_numpy() for c in batch.columns]
        if waiting is not None:
            rows = [np.r_[w, c] for w, c in zip(waiting, rows)] if rows else waiting
        if not rows or not len(rows[0]):
            continue
        name, _, key, first, _ = rows
        new = np.r_[True, (name[1:] != name[:-1]) | (key[1:] != key[:-1]) | (first[1:] != first[:-1])]
        name, around, key, first, last = rows = [c[new] for c in rows]
        same = np.r_[before[0] == name[0], name[1:] == name[:-1], False]
        alike = same & np.r_[before[1] == around[0], around[1:] == around[:-1], False]
        # the last place waits for the one after it
        done = len(name) - (batch is not None)
        if done:
            before = name[done - 1], around[done - 1]
        waiting = [c[done:] for c in rows]
        settled, other = (np.flatnonzero((x[:-1] | x[1:])[:done]) for x in (alike, same & ~alike))
        found = np.r_[settled, other]
        yield pa.RecordBatch.from_arrays([*(pa.array(c[found]) for c in (key, first, last)), pa.array(np.arange(len(found)) >= len(settled))],
                                         names=["key", "first", "last", "open"])


def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by key, open and first, with those that touch made one."""
    for batch in batches:
        key, first, last, is_open = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if len(key):
            begins = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (is_open[1:] != is_open[:-1]) | (first[1:] > last[:-1] + 1)])
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (key[begins], first[begins], np.maximum.reduceat(last, begins), is_open[begins]))],
                                             names=["key", "first", "last", "open"])


def occurring_again(names: DataFrame) -> DataFrame:
    """``(key, first, last, open)``: runs of starts in each text whose name occurs at more than one place."""
    schema = "key long, first int, last int, open boolean"
    dealt, packed = names.repartition("name"), "strings" in names.columns
    if packed:
        dealt = dealt.mapInArrow(unpack, NAMED)
    again = dealt.sortWithinPartitions("name", "around", "key", "first").mapInArrow(next_to_equal, schema)
    if packed:
        # strings that follow each other were dealt out together, so most runs are joined before they are shuffled
        again = again.sortWithinPartitions("key", "open", "first").mapInArrow(join_runs, schema)
    return again.repartition("key").sortWithinPartitions("key", "open", "first").mapInArrow(join_runs, schema)


def by_text(runs: DataFrame, what: str) -> DataFrame:
    """The runs of each text in one row, written so that their size is known when texts are joined with them."""
    lists = runs.groupBy("key").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    return materialize(lists, new_run_folder(runs.sparkSession, what))


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """``(key, first, last)``: runs of places where strings of ``length`` bytes start that also start elsewhere in distinct ``(key, text)``."""
    span = 1 << max(0, (length * 2 // 3).bit_length() - 1)
    short = length - span + 1
    period, cover = difference_cover(length)
    prefix = length - period + 1

    def anchored(names: Names, _: np.ndarray) -> tuple:
        places = anchors(names.at(np.arange(names.size - short + 1), short), span)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.r_[first[1:], len(places)] - 1
        return names.at(places[first], short), names.at(first, last - first + length), first, last

    def samples(names: Names, maybe: np.ndarray) -> tuple:
        """Samples in strings that may repeat; each decides about the strings that hold it in their first ``period`` bytes."""
        starts, before = sampled(names.size, period, cover, prefix), np.r_[0, np.cumsum(maybe)]
        starts = starts[before[np.minimum(starts + 1, len(maybe))] > before[np.maximum(starts - period + 1, 0)]]
        return names.at(starts, prefix), 0, starts - period + 1, starts

    def full(names: Names, maybe: np.ndarray) -> tuple:
        """All strings that may repeat, those around one anchor in one row under its name."""
        starts = np.flatnonzero(maybe)
        places = anchors(names.at(np.arange(names.size - short + 1), short), span)[starts]
        begins = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(places) != 0)][:len(starts)])
        ends = np.r_[begins[1:], len(starts)][:len(begins)] - 1
        return names.at(places[begins], short), 0, starts[begins], starts[ends], names.at(starts, length)

    found = materialize(occurring_again(named(texts, length, anchored)), new_run_folder(texts.sparkSession, "shared-anchors"))
    maybe = by_text(found.where("open"), "open-anchors")
    maybe = by_text(occurring_again(named(texts, length, samples, maybe)), "shared-samples")
    return found.where("NOT open").unionByName(occurring_again(named(texts, length, full, maybe, packed=True))).drop("open")


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_text: bool = False) -> DataFrame:
    """``docs`` without ``text``, with what stays of it once repeated strings are gone.

    A byte goes if it is covered by a string of ``length`` bytes that also
    starts anywhere else, in the same text or another; strings never cross
    texts. ``n_bytes`` is the UTF-8 length of the text, ``n_removed`` the bytes
    removed in ``n_spans`` maximal runs, and ``kept_sha256`` the digest of the
    rest; with ``keep_text`` the column ``kept`` holds the rest itself, as
    bytes. Null texts count as empty. Equal texts are each a document of
    their own, so from ``length`` bytes on nothing of them stays. ``docs`` is
    read several times rather than copied.
    """
    new = ("text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
    text = F.coalesce("text", F.lit("")).cast("binary")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new])
    rows = docs.select(row.alias("row"), F.xxhash64(text).alias("key"), text.alias("text"))
    texts = rows.select("key", "text")
    copied = texts.groupBy("key").count().where("count > 1").selectExpr("key", "0 AS first", f"{2 ** 31 - 1} AS last")
    runs = by_text(repeated_starts(texts, length).unionByName(copied), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                out = []
                for text, firsts, lasts in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "lasts"))):
                    size, kept, spans = len(text), text, 0
                    if firsts and size >= length:
                        starts = np.flatnonzero(np.diff(np.r_[False, covered(size - length + 1, firsts, lasts), False].astype(np.int8)))
                        gone = covered(size, starts[::2].tolist(), (starts[1::2] + length - 2).tolist())
                        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                        spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
                    out.append((size, size - len(kept), spans, sha256(kept).hexdigest(), *([kept] if keep_text else [])))
                yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c) for c in zip(*out))], names=["row", *new[1:5 + keep_text]])

    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if keep_text else ""))])
    return rows.join(runs, "key", "left").select("row", "text", "firsts", "lasts").mapInArrow(cut, schema).select("row.*", *new[1:5 + keep_text])
