"""A character-level bidirectional LSTM with CRF transitions, trained in numpy from labelled spans."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
#: ASCII characters stand for themselves; every other letter is one symbol.
SYMBOLS = 130
HIDDEN = 12
#: A window scores the labels of its middle half; its edges only lend context.
WINDOW, STRIDE = 96, 48


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Weights per direction: X (input gates by symbol), U (gates from the last state); V (labels) and T (transitions)."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"V": normal(2 * HIDDEN, LABELS), "v": np.zeros(LABELS, np.float32), "T": np.eye(LABELS, dtype=np.float32)}
        for way in ("f", "b"):
            self.weights |= {f"X{way}": normal(SYMBOLS, 4 * HIDDEN), f"U{way}": normal(HIDDEN, 4 * HIDDEN)}
            self.weights[f"X{way}"][:, HIDDEN:2 * HIDDEN] += 1  # remember at first

    def states(self, codes: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction for windows of symbols (time, window); ``keep`` gets what training needs."""
        X, U, n = self.weights[f"X{way}"], self.weights[f"U{way}"], HIDDEN
        h = c = np.zeros((codes.shape[1], n), np.float32)
        out = np.empty((*codes.shape, n), np.float32)
        for t in range(len(codes)) if way == "f" else range(len(codes) - 1, -1, -1):
            z = X[codes[t]] + h @ U
            gates, new = sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            if keep is not None:
                keep.append((t, i, f, o, new, before, bent, h))
            h = out[t] = o * bent
        return out

    def emissions(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        both = np.concatenate([self.states(codes, way, None if keep is None else keep.setdefault(way, [])) for way in ("f", "b")], 2)
        if keep is not None:
            keep["both"] = both
        return both @ self.weights["V"] + self.weights["v"]

    def best_labels(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest label sequences for the label scores of several stretches (time, stretch, label)."""
        T = self.weights["T"]
        best, back = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + T
            back[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        labels = np.empty(scores.shape[:2], np.uint8)
        labels[-1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = np.take_along_axis(back[t], labels[t][:, None].astype(np.int64), 1)[:, 0]
        return labels

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the labels."""
        keep: dict = {}
        scores, T = self.emissions(codes, keep).astype(np.float64), self.weights["T"].astype(np.float64)
        steps, n, _ = scores.shape

        def total(x, axis):
            top = x.max(axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += total(ahead[t - 1][:, :, None] + T, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = total(T + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
        norm = total(ahead[-1], 1)
        d = np.exp(ahead + behind - norm[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + T + (behind[1:] + scores[1:])[:, :, None, :] - norm[:, None, None]).sum((0, 1))
        d[np.arange(steps)[:, None], np.arange(n), labels] -= 1
        np.subtract.at(pairs, (labels[:-1].ravel(), labels[1:].ravel()), 1)
        d = (d / n).astype(np.float32)
        grads = {"T": (pairs / n).astype(np.float32), "v": d.sum((0, 1)), "V": np.tensordot(keep["both"], d, ((0, 1), (0, 1)))}
        back = d @ self.weights["V"].T
        seen = (codes.ravel()[:, None] == np.arange(SYMBOLS)).astype(np.float32)
        for k, way in enumerate(("f", "b")):
            U = self.weights[f"U{way}"]
            dz, dU = np.empty((steps, n, 4 * HIDDEN), np.float32), np.zeros_like(U)
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, i, f, o, new, before, bent, h in reversed(keep[way]):
                dh = dh + back[t][:, k * HIDDEN:(k + 1) * HIDDEN]
                dc = dc + dh * o * (1 - bent * bent)
                dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new * new)], 1)
                dU += h.T @ dz[t]
                dh, dc = dz[t] @ U.T, dc * f
            grads |= {f"U{way}": dU, f"X{way}": seen.T @ dz.reshape(-1, 4 * HIDDEN)}
        return grads


def labelled_window(draw: random.Random) -> tuple[str, list[int]]:
    """An invented stretch of text with a label per character: personal data in the forms people write, and look-alikes."""
    digits = lambda n: f"{draw.randrange(10 ** n):0{n}d}"
    word = lambda: "".join(draw.choices("aeiourntlsdéüñhmpk", k=draw.randrange(2, 10)))
    pick = lambda *options: draw.choice(options)
    host = lambda: f"{word()}{pick('', digits(1))}.{pick('com', 'org', 'example.com', 'net', 'de')}"
    plain = lambda s: s.encode("ascii", "ignore").decode() or "x"

    def personal(kind):
        if kind == 1:
            return plain(f"{word()}{pick('', '.', '_')}{pick('', word(), digits(2))}") + pick("@", "@", "@", " @ ") + plain(host())
        if kind == 2:
            return ".".join(str(draw.randrange(1, 256)) for _ in range(4))
        if kind == 3:
            return pick("", "-", " ").join([pick("4", "5", "3") + digits(3), digits(4), digits(4), digits(4)])
        area, a, b = digits(3), digits(3), digits(4)
        return pick(f"+1 ({area}) {a}-{b}", f"({area}) {a}-{b}", f"+{digits(2)} {area} {a}{b}", f"{area}-{a}-{b}", f"+{digits(2)} {area} {a} {b}")

    def other():
        return pick(word(), word(), word(), word().capitalize() + pick(".", ",", ""), f"{pick('19', '20')}{digits(2)}", digits(draw.randrange(1, 8)),
                    f"{digits(1)}.{digits(1)}.{digits(1)}", f"{digits(2)}.{digits(2)}.20{digits(2)}", f"20{digits(2)}-{digits(2)}-{digits(2)}",
                    f"{draw.getrandbits(128):032x}", f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(3)}", f"@{word()}", "|", "=", "***", "%%%")
    text, labels = "", []
    while len(text) < 2 * WINDOW:
        kind = draw.randrange(1, LABELS) if draw.random() < 0.2 else 0
        piece = personal(kind) if kind else other()
        gap = pick(" ", " ", " ", "\n", ", ")
        text += piece + gap
        labels += [kind] * len(piece) + [0] * len(gap)
    first = draw.randrange(WINDOW)
    return text[first:first + WINDOW], labels[first:first + WINDOW]


@lru_cache(maxsize=1)
def trained_tagger(steps: int = 220, windows: int = 64, made: int = 3000, seed: int = 5) -> Tagger:
    """The tagger, trained once per process on labelled spans in invented text."""
    draw, tagger = random.Random(seed), Tagger(seed)
    known = [labelled_window(draw) for _ in range(made)]
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        batch = draw.sample(known, windows)
        grads = tagger.gradients(np.stack([symbols(t) for t, _ in batch], 1), np.array([x for _, x in batch]).T)
        size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1.0, 5.0 / size)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            rate = 0.03 * (1 - 0.9 * step / steps)
            tagger.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return tagger
