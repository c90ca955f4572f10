"""Personal data in whole texts: written patterns, and what a trained character tagger adds to them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import map_texts
from dispensary.llm.tagger import KINDS, LABELS, STRIDE, WINDOW, Tagger, symbols, trained_tagger

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Each starts at the first digit of a run, so long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a tagged span must hold, for all kinds but addresses.
FORMS = (None, re.compile(r"[0-9]+(?:\.[0-9]+){3}"), re.compile(r"[0-9](?:[ -]?[0-9]){11,18}"), re.compile(r"[+(]?[0-9](?:[ ().-]{0,3}[0-9]){8,14}"))
#: Windows the tagger reads at once, and characters whose labels are decided at once.
WINDOWS, DECIDED = 2048, 300_000
SPACE, DIGITS = 32, frozenset("0123456789")

Span = tuple[int, int, int]  # start, kind, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses in order: each grows from its @, so text without one costs nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def written_spans(text: str) -> list[Span]:
    """Addresses, IP addresses, payment card and telephone numbers by their written form, by start."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        # compared as text first: a part may have more digits than int() takes
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def whole_span(text: str, start: int, kind: int, end: int) -> Span | None:
    """What a tagged stretch stands for: an address with all its letters, or a number with all its digits; None if it holds neither."""
    if kind == 0:
        at = text.find("@", start, end)
        if at < 0:
            return None
        first = last = at - (text[at - 1:at] == " ")
        while first > 0 and LOCAL_PART.match(text[first - 1]):
            first -= 1
        domain = DOMAIN.match(text, at + 1 + (text[at + 1:at + 2] == " "))
        return (first, kind, domain.end()) if domain and first < last else None
    while start > 0 and text[start - 1] in DIGITS:
        start -= 1
    while end < len(text) and text[end] in DIGITS:
        end += 1
    found = FORMS[kind].search(text, start, end)
    return (found.start(), kind, found.end()) if found and (found.end() == end or text[found.end()] not in DIGITS) else None


def decided(scores: np.ndarray, stretches: np.ndarray, tagger: Tagger) -> np.ndarray:
    """Labels of all characters; each stretch (start, end) is decided as one, and what lies between them is no personal data."""
    labels = np.zeros(len(scores), np.uint8)
    sizes = stretches[:, 1] - stretches[:, 0]
    order, first = np.argsort(sizes, kind="stable"), 0
    while first < len(order):
        # stretches of similar length, filled up with characters that can only be plain
        cells = np.arange(1, len(order) - first + 1) * sizes[order[first:]]
        own = order[first:first + max(1, int(np.searchsorted(cells, DECIDED, "right")))]
        first += len(own)
        padded = np.full((sizes[own[-1]], len(own), LABELS), -1e6, np.float32)
        padded[:, :, 0] = 0
        for i, (a, b) in enumerate(stretches[own]):
            padded[:b - a, i] = scores[a:b]
        found = tagger.best_labels(padded)
        for i, (a, b) in enumerate(stretches[own]):
            labels[a:b] = found[:b - a, i]
    return labels


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans the tagger finds in whole texts.

    Overlapping windows score the labels of every character near a digit or an
    @, without which there is none of the kinds. Their scores are then joined,
    and each stretch of neighbouring windows is decided as one, so that spans
    may cross any number of windows.
    """
    edge = (WINDOW - STRIDE) // 2
    sizes = [-(-len(t) // STRIDE) * STRIDE for t in texts]
    begins = np.cumsum([0, *(s + 2 * edge for s in sizes)])
    codes = np.full(begins[-1] + WINDOW, SPACE, np.uint8)
    for begin, text in zip(begins, texts):
        codes[begin + edge:begin + edge + len(text)] = symbols(text)
    starts = np.concatenate([np.arange(b, b + s, STRIDE) for b, s in zip(begins, sizes)]) if texts else np.zeros(0, np.int64)
    marks = np.r_[0, np.cumsum(((codes >= 48) & (codes <= 57)) | (codes == 64))]
    # a window beside one with a mark may hold the rest of a span
    reach = np.minimum(starts + WINDOW + STRIDE, len(codes))
    starts = starts[marks[reach] > marks[np.maximum(starts - STRIDE, 0)]].astype(np.int64)
    scores = np.zeros((len(codes), LABELS), np.float32)
    for i in range(0, len(starts), WINDOWS):
        own = starts[i:i + WINDOWS]
        scores[own + np.arange(edge, edge + STRIDE)[:, None]] = tagger.emissions(codes[own + np.arange(WINDOW)[:, None]])[edge:edge + STRIDE]
    breaks = np.flatnonzero(np.diff(starts, prepend=-WINDOW) != STRIDE)
    last = np.r_[breaks[1:], len(starts)][:len(breaks)] - 1
    labels = decided(scores, np.stack([starts[breaks], starts[last] + STRIDE], 1) + edge, tagger)
    changes = np.flatnonzero(np.diff(labels)) + 1
    found: list[list[Span]] = [[] for _ in texts]
    for a, b in zip(changes, np.r_[changes[1:], len(labels)]):
        if labels[a]:
            k = int(np.searchsorted(begins, a, "right")) - 1
            offset, size = int(begins[k]) + edge, len(texts[k])
            span = whole_span(texts[k], min(int(a) - offset, size), int(labels[a]) - 1, min(int(b) - offset, size))
            if span and (not found[k] or span[0] >= found[k][-1][2]):
                found[k].append(span)
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            out += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """``docs`` with the personal data of each whole text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count written patterns,
    ``base_sha256`` is the digest of those spans and ``spans`` lists them and
    the tagger's further ones as ``kind:start:end`` in code points, by start.
    A tagged span that overlaps a written one is left out. With ``redact`` the
    column ``redacted`` holds the text with all spans replaced. Null texts
    count as empty; their redacted text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_tagger())

    def make():
        def find(texts):
            plain = [(t or b"").decode() for t in texts]
            base = [written_spans(t) for t in plain]
            every = []
            for own, more in zip(base, tagged_spans(plain, shared.value)):
                every.append(sorted(own + [s for s in more if all(s[2] <= a or b <= s[0] for a, _, b in own)]) if more else own)
            out = {f"n_{kind}": [sum(s[1] == k for s in own) for own in base] for k, kind in enumerate(KINDS)}
            out["base_sha256"] = [sha256(listed(own).encode()).hexdigest() for own in base]
            out["spans"] = [listed(spans) for spans in every]
            if redact:
                out["redacted"] = [None if t is None else redacted(p, s) for t, p, s in zip(texts, plain, every)]
            return out
        return find
    fields = {f"n_{kind}": "long" for kind in KINDS} | {"base_sha256": "string", "spans": "string"}
    return map_texts(docs, make, fields | ({"redacted": "string"} if redact else {}), text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; ``n_chars``, if there, follows the new text."""
    found = find_personal_data(docs, redact=True).withColumn("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("spans") == "", F.col("n_chars")).otherwise(F.length("text")))
    return found.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])
