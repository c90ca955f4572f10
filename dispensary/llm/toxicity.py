"""A convolutional text classifier for toxicity, trained in numpy.

A word's embedding is the mean of the hashed embeddings of the word and of its
first letters, so inflected forms share what they have in common. Filters over
one, two and three words are max-pooled over the whole text, and a logistic
layer scores the result. Thresholds are calibrated for each language, which is
guessed from the text's function words.

All labelled texts outside the held-out third take part: words are counted over
all of them, every share of the texts trains from the same starting point, the
shares' weights are averaged, and the thresholds are set on the outputs for all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import map_texts, pieces
from dispensary.llm.contamination import FOLD
from dispensary.sources.snapshots import materialize, new_run_folder

#: Labelled texts, and bytes of them, that one task trains on; more texts make more shares.
SHARE_TEXTS, SHARE_BYTES = 4000, 1 << 26
#: Letters (bytes) of a word's beginnings that have embeddings of their own.
PREFIXES = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS, DIMENSIONS = 4, 8
SLOTS = 1 << 22
FLAGGED = 0.7
#: Function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to in is that for it with as was on are by this be at from or",
    "de": "der die und das nicht von zu den mit ist ein dem im für auf sich eine auch als an",
    "fr": "le la les et des un une du est que qui dans pour pas sur au par avec ce il",
    "es": "el los las y del se por con no una su para es al lo como más o pero sus",
}


def word_slots(text: bytes | None) -> np.ndarray:
    """One row per word: hash slots of the word and of its beginnings. A text without words has one empty word."""
    words = (text or b"").decode().lower().encode().translate(FOLD).split()
    columns = [list(map(crc32, words)), *([crc32(w[:size]) for w in words] for size in PREFIXES)]
    slots = np.array(columns, np.uint32).T if words else np.zeros((1, 1 + len(PREFIXES)), np.uint32)
    return (slots & np.uint32(SLOTS - 1)).astype(np.int32)


def language_table() -> np.ndarray:
    """Per hash slot, the number of the language that has a function word there, from 1; 0 for none."""
    table = np.zeros(SLOTS, np.int8)
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        for word in words.split():
            table[crc32(word.encode()) & (SLOTS - 1)] = k
    return table


def guess_languages(slots: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Per text, the language with most function words, from 1; 0 if there are none."""
    codes = table[slots[:, 0]]
    counts = np.stack([np.add.reduceat((codes == k).astype(np.int64), starts) for k in range(1, len(FUNCTION_WORDS) + 1)], 1)
    return np.where(counts.any(1), counts.argmax(1) + 1, 0)


class Classifier:
    """Known hash slots with their embeddings, the filters, the output layer and the calibration."""

    def __init__(self, kept: np.ndarray, strength: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.kept = kept
        normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        # row 0 stands for every slot not met in training; a slot starts from how much it speaks for the label
        starts = normal(4096, DIMENSIONS)
        self.weights = {"E": np.r_[starts[:1], starts[kept & 4095]], "u": normal(FILTERS * len(WIDTHS)) + 0.3, "c": np.zeros(1, np.float32) - 1}
        self.weights["E"][1:, 0] = strength
        self.weights["E"][0] = 0
        for w in WIDTHS:
            self.weights[f"W{w}"] = normal(w, DIMENSIONS, FILTERS)
            self.weights[f"W{w}"][:, 0] += 0.5
            self.weights[f"b{w}"] = np.zeros(FILTERS, np.float32)
        #: per guessed language: the output at which a text counts as toxic
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def table(self) -> np.ndarray:
        table = np.zeros(SLOTS, np.int32)
        table[self.kept] = np.arange(1, len(self.kept) + 1)
        return table

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple:
        """Outputs of texts whose words' embedding rows follow each other from ``starts`` on."""
        sizes = np.diff(np.r_[starts, len(rows)])
        # texts are set apart by empty words, so that no filter spans two texts
        gap = max(WIDTHS) - 1
        at = np.arange(len(rows)) + gap * np.repeat(np.arange(len(starts)), sizes)
        padded = np.zeros((len(rows) + gap * len(starts), rows.shape[1]), np.int32)
        padded[at] = rows
        E = self.weights["E"]
        x = sum(E[padded[:, k]] for k in range(rows.shape[1])) / rows.shape[1]
        inside = np.zeros(len(padded), bool)
        inside[at] = True
        begins = starts + gap * np.arange(len(starts))
        maps = []
        for w in WIDTHS:
            out = np.repeat(self.weights[f"b{w}"][None], len(x), 0)
            for j in range(w):
                out[:len(x) - j] += x[j:] @ self.weights[f"W{w}"][j]
            maps.append(np.where(inside[:, None], np.maximum(out, 0), 0))
        maps = np.concatenate(maps, 1)
        pooled = np.maximum.reduceat(maps, begins)
        return pooled @ self.weights["u"] + self.weights["c"][0], pooled, maps, begins, padded, x

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        out, pooled, maps, begins, padded, x = self.forward(rows, starts)
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        error = (1 / (1 + np.exp(-out)) - labels) / len(labels)
        grads["u"], grads["c"] = pooled.T @ error, np.array([error.sum()])
        back = error[:, None] * self.weights["u"] * (pooled > 0)
        sizes = np.diff(np.r_[begins, len(padded)])
        dx = np.zeros_like(x)
        for f in range(maps.shape[1]):
            # only the word at which a filter peaks in a text passes an error back
            peaks = np.flatnonzero(maps[:, f] == np.repeat(pooled[:, f], sizes))
            text, first = np.unique(np.searchsorted(begins, peaks, "right") - 1, return_index=True)
            at, d = peaks[first], back[text, f]
            w, k = WIDTHS[f // FILTERS], f % FILTERS
            grads[f"b{w}"][k] = d.sum()
            for j in range(w):
                ok = at + j < len(x)
                grads[f"W{w}"][j, :, k] = x[at[ok] + j].T @ d[ok]
                np.add.at(dx, at[ok] + j, d[ok, None] * self.weights[f"W{w}"][j, :, k])
        used = np.flatnonzero(dx.any(1))
        for k in range(padded.shape[1]):
            np.add.at(grads["E"], padded[used, k], dx[used] / padded.shape[1])
        grads["E"][0] = 0
        return grads

    def filters(self) -> np.ndarray:
        """All weights but the embeddings, in rows as long as an embedding."""
        flat = np.concatenate([w.ravel() for k, w in self.weights.items() if k != "E"])
        return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

    def set_filters(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel().astype(np.float32), 0
        for k, w in self.weights.items():
            if k != "E":
                self.weights[k], at = flat[at:at + w.size].reshape(w.shape), at + w.size

    def outputs(self, texts: list[bytes | None], table: np.ndarray, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the output and the guessed language."""
        words = [word_slots(t) for t in texts]
        starts = np.cumsum([0, *map(len, words)])[:-1]
        # some ten thousand words at a time keep the filters' outputs small
        out, guessed, first = [np.zeros(0)], [np.zeros(0, np.int64)], 0
        while first < len(words):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + 50_000)))
            slots, at = np.concatenate(words[first:last]), starts[first:last] - starts[first]
            out.append(self.forward(table[slots], at)[0].astype(np.float64))
            guessed.append(guess_languages(slots, at, languages))
            first = last
        return np.concatenate(out), np.concatenate(guessed)

    def scores(self, out: np.ndarray, guessed: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; FLAGGED stands for the threshold of the text's language."""
        return 1 / (1 + np.exp(-np.clip(out - self.thresholds[guessed] + np.log(FLAGGED / (1 - FLAGGED)), -500, 500)))


def best_threshold(out: np.ndarray, ones: np.ndarray, others: np.ndarray) -> float:
    """The output that tells the labels apart with the fewest errors, from the texts of either label at each output."""
    order = np.argsort(out)
    out, ones, others = out[order], ones[order], others[order]
    errors = np.r_[0, np.cumsum(ones)] + others.sum() - np.r_[0, np.cumsum(others)]
    ends = np.r_[out[0] - 1, out, out[-1] + 1]
    best = np.flatnonzero(errors == errors.min())
    # of equally good cuts, the one in the widest gap
    k = best[np.argmax(ends[best + 1] - ends[best])]
    return float((ends[k] + ends[k + 1]) / 2)


def train(texts: Iterable[bytes], labels: np.ndarray, kept: np.ndarray, strength: np.ndarray,
          epochs: int = 6, steps: int = 120, seed: int = 1) -> Classifier:
    """Fit a classifier to one share of the texts, in at least ``epochs`` rounds and ``steps`` batches."""
    # only the words' slots are held, not the texts; they turn into embedding rows in place
    rows, met = [], np.zeros(SLOTS, bool)
    for text in texts:
        rows.append(word_slots(text))
        met[rows[-1]] = True
    labels, met = labels.astype(np.float32), met[kept]
    model = Classifier(kept[met], strength[met], seed)
    table = model.table()
    for slots in rows:
        slots[:] = table[slots]
    del table

    def joined(chosen):
        return np.concatenate([rows[i] for i in chosen]), np.cumsum([0, *(len(rows[i]) for i in chosen)])[:-1]

    draw, step = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for _ in range(max(epochs, -(-steps // -(-len(rows) // 200)))):
        order = draw.permutation(len(rows))
        for i in range(0, len(order), 200):
            batch, step = order[i:i + 200], step + 1
            for k, g in model.gradients(*joined(batch), labels[batch]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model.weights[k] -= (0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of label 1 and of label 0 every hash slot occurs."""
    counts = np.zeros((2, SLOTS), np.int32)
    for whole in batches:
        for batch in pieces(whole, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[1 - toxic, np.unique(word_slots(text))] += 1
    slots = np.flatnonzero(counts.any(0))
    for i in range(0, len(slots), 100_000):
        part = slots[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c[part].astype(np.int64)) for c in counts)], names=["slot", "ones", "others"])


def fit(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """A classifier from all labelled documents outside the held-out third; None if one of the labels has none.

    Held out are the documents with crc32(doc_id as text) mod 3 = 1. What
    comes back to the driver is bounded by the number of hash slots.
    """
    known = labels.where("toxic IN (0, 1) AND crc32(string(doc_id)) % 3 != 1").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # by sorting, however few the labels are: what is shuffled then grows with the texts, not faster
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(known.hint("merge"), "doc_id")
    # read four times below, so texts and labels are brought together once
    rows = materialize(rows, new_run_folder(docs.sparkSession, "labelled-texts"))
    sizes = {r.toxic: r for r in rows.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(sizes) < 2:
        return None

    # how much more often a slot occurs in texts of label 1 than in others
    found = rows.select("text", "toxic").mapInArrow(count_slots, "slot long, ones long, others long").groupBy("slot").agg(
        F.sum("ones").alias("ones"), F.sum("others").alias("others")).where("ones + others >= 3").toArrow().sort_by("slot")
    kept, ones, others = (found.column(c).to_numpy() for c in ("slot", "ones", "others"))
    strength = np.log((ones + 0.5) / (sizes[1].texts + 1)) - np.log((others + 0.5) / (sizes[0].texts + 1))
    start = docs.sparkSession.sparkContext.broadcast((kept, np.clip(strength, -1, 6).astype(np.float32)))

    columns = [f"w{k}" for k in range(DIMENSIONS)]

    def train_share(share: pa.Table) -> pa.Table:
        """The weights after training on a share: embeddings by slot, the others under numbers below 0."""
        order = pc.sort_indices(share, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy()
        texts = share.column("text")
        model = train((texts[i].as_py() for i in order.tolist()), share.column("toxic").to_numpy()[order], *start.value)
        others = model.filters()
        weights = np.r_[others, model.weights["E"][1:]].astype(np.float32)
        return pa.table([pa.array(np.r_[-1 - np.arange(len(others)), model.kept]), *(pa.array(w) for w in weights.T)], names=["slot", *columns])

    shares = max(-(-sum(r.texts for r in sizes.values()) // SHARE_TEXTS), -(-sum(r.bytes for r in sizes.values()) // SHARE_BYTES))
    trained = rows.withColumn("share", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares))).repartition(shares, "share").groupBy("share").applyInArrow(
        train_share, ", ".join(["slot long", *(f"{c} float" for c in columns)]))
    mean = trained.groupBy("slot").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow().sort_by("slot")
    slots, weights = mean.column("slot").to_numpy(), np.stack([mean.column(c).to_numpy() for c in columns], 1)
    model = Classifier(*start.value)
    model.set_filters(weights[slots < 0][::-1])
    model.weights["E"][1 + np.searchsorted(kept, slots[slots >= 0])] = weights[slots >= 0]
    return calibrate(model, rows)


def calibrate(model: Classifier, rows: DataFrame) -> Classifier:
    """Set the thresholds on the outputs for all labelled texts, counted in steps of a thousandth."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def make():
        classifier, languages = shared.value, language_table()
        table = classifier.table()

        def output(texts):
            out, guessed = classifier.outputs(texts, table, languages)
            return {"step": np.rint(np.clip(out, -50, 50) * 1000).astype(np.int64), "language": guessed}
        return output
    counts = map_texts(rows.select("toxic", "text"), make, {"step": "long", "language": "long"}).groupBy("language", "step").agg(
        F.sum("toxic").alias("ones"), F.sum(1 - F.col("toxic")).alias("others")).toArrow()
    language, step, ones, others = (counts.column(c).to_numpy() for c in ("language", "step", "ones", "others"))
    all_steps, where = np.unique(step, return_inverse=True)
    model.thresholds[:] = best_threshold(all_steps / 1000, np.bincount(where, ones), np.bincount(where, others))
    for k in range(len(model.thresholds)):
        own = language == k
        if min(ones[own].sum(), others[own].sum()) >= 20:
            model.thresholds[k] = best_threshold(step[own] / 1000, ones[own], others[own])
    return model


def score_documents(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the higher, the likelier the whole text is toxic.

    FLAGGED and above counts as toxic. Null and wordless texts are scored as
    a text of one unknown word. Without a model every score is 0.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        classifier, languages = shared.value, language_table()
        table = classifier.table()

        def score(texts):
            return {"score": classifier.scores(*classifier.outputs(texts, table, languages))}
        return score
    return map_texts(docs, make, {"score": "double"})
