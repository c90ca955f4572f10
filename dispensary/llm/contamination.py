"""Documents that repeat benchmark items, found with a suffix automaton of the items.

The automaton recognises every word sequence that occurs in an item. A document
streams through it word by word; the automaton's state tells the longest
sequence ending at the current word that an item holds too, and so whether a
full window of an item ends there.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import map_texts

WINDOW = 13
#: Item words held by one automaton; a larger benchmark is searched in several passes over the documents.
AUTOMATON_WORDS = 100_000
#: Digits, letters and all non-ASCII bytes make words; A-Z become a-z and the rest becomes a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Automaton:
    """Suffix automaton of several word sequences, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        n = len(self.next)
        #: per state: items holding the full window among the state's sequences
        self.full: list[set[str]] = [set() for _ in range(n)]
        #: per state: items shorter than a window that are one of the state's sequences
        self.short: list[list[tuple[int, str]]] = [[] for _ in range(n)]
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.full[self._holding(state, window)].add(item)
            if 0 < len(words) < window:
                self.short[self._holding(state, len(words))].append((len(words), item))
        # the nearest state up the suffix links that holds a window or a short item, so matching skips the rest
        self.up = [-1] * n
        for state in sorted(range(1, n), key=self.length.__getitem__):
            above = self.link[state]
            self.up[state] = state if self.full[state] or self.short[state] else self.up[above] if above > 0 else -1

    def _holding(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state after ``last`` and ``word``, created or split off where it is missing."""
        if word in self.next[last]:
            state = self.next[last][word]
            return state if self.length[state] == self.length[last] + 1 else self._split(last, word, state)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            state = self.next[last][word]
            self.link[new] = state if self.length[state] == self.length[last] + 1 else self._split(last, word, state)
        return new

    def _split(self, last: int, word: bytes, state: int) -> int:
        part = self._add(self.length[last] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = part
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def scan(self, words: list[bytes]) -> tuple[set[int], set[str]]:
        """Indexes of the words inside any occurrence of a window, and the items those windows are from."""
        following, link, lengths, up = self.next, self.link, self.length, self.up
        hit: set[int] = set()
        items: set[str] = set()
        state = length = 0
        for i, word in enumerate(words):
            to = following[state].get(word)
            while to is None and state:
                state = link[state]
                length = lengths[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            at = up[state]
            while at > 0:
                most = length if at == state else lengths[at]
                if self.full[at] and most >= self.window:
                    hit.update(range(i - self.window + 1, i + 1))
                    items |= self.full[at]
                for size, item in self.short[at]:
                    if size <= most:
                        hit.update(range(i - size + 1, i + 1))
                        items.add(item)
                at = up[link[at]] if link[at] > 0 else -1
        return hit, items


def item_segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Items in stretches of bounded length that share window - 1 words, so no window is lost: ``(item, words)``."""
    step = AUTOMATON_WORDS // 4

    def make():
        def cut(texts):
            found = [split_words(t) for t in texts]
            return {"segments": [[b" ".join(w[i:i + step + window - 1]) for i in range(0, max(len(w) - window + 1, min(len(w), 1)), step)]
                                 for w in found]}
        return cut
    cut = map_texts(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item IS NOT NULL"),
                    make, {"segments": "array<binary>"})
    return cut.select("item", F.explode("segments").alias("words")).distinct()


def scan_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit`` (indexes of repeated words) and ``items`` (the items repeated)."""
    segments = item_segments(benchmark, window)
    total = segments.agg(F.sum(F.length("words"))).first()[0] or 0
    passes = 1 + total // (AUTOMATON_WORDS * 6)
    scanned = []
    for k in range(passes):
        rows = segments.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            Automaton([(r.item, bytes(r.words).split(b" ")) for r in sorted(rows)], window))

        def make(shared=shared):
            def scan(texts):
                words = [split_words(t) for t in texts]
                found = [shared.value.scan(w) for w in words]
                return {"n_words": [len(w) for w in words], "hit": [sorted(h) for h, _ in found],
                        "items": [sorted(i) for _, i in found]}
            return scan
        scanned.append(map_texts(docs, make, {"n_words": "long", "hit": "array<long>", "items": "array<string>"}))
    if passes == 1:
        return scanned[0]
    # equal rows are counted in every pass and come back as often as they were there
    keys = [c for c in scanned[0].columns if c not in ("hit", "items")]
    merged = reduce(DataFrame.unionByName, scanned).groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("__n"))
    return merged.withColumn("__n", F.explode(F.sequence(F.lit(1), F.expr(f"int(__n / {passes})")))).drop("__n")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs`` without their text, with what they repeat of the benchmark.

    Words are runs of digits, letters and non-ASCII characters in lower case.
    ``n_hit`` counts the words inside a repeated window of ``window`` item
    words (an item of fewer words is one window); a document is
    ``contaminated`` when they are at least one in ``share``. Null and empty
    texts have no words and are clean; null and wordless items match nothing;
    items that repeat count once each.
    """
    found = scan_documents(docs, benchmark, window)
    return found.select(
        *[F.col(c) for c in found.columns if c not in ("text", "n_words", "hit", "items")],
        "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.size("hit") > 0) & (F.lit(share) * F.size("hit") >= F.col("n_words"))).alias("contaminated"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, longest: int = 50, share: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    All of a document's passages go when they cover at least one word in
    ``share``; otherwise only those of more than ``longest`` words go. Other
    documents stay as they are; ``n_chars``, if there, follows the new text.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, hit: pd.Series, n_words: pd.Series) -> pd.Series:
        return pd.Series([without(t, [int(i) for i in h], n) if len(h) else t for t, h, n in zip(text, hit, n_words)], dtype=object)

    def without(text: str, hit: list[int], n: int) -> str:
        raw, out, end, covered = text.encode(), [], 0, share * len(hit) >= n
        spans = [m.span() for m in re.finditer(rb"[0-9a-z\x80-\xff]+", raw.translate(FOLD))]
        while hit:
            size = next((k for k in range(1, len(hit)) if hit[k] != hit[0] + k), len(hit))
            if covered or size > longest:
                out.append(raw[end:spans[hit[0]][0]])
                end = spans[hit[size - 1]][1]
            hit = hit[size:]
        return b"".join([*out, raw[end:]]).decode()

    found = scan_documents(docs.withColumn("__kept", F.col("text")), benchmark, window)
    found = found.withColumn("text", cut("__kept", "hit", "n_words"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("hit") == 0, F.col("n_chars")).otherwise(F.length("text")))
    return found.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])
