"""Byte-pair encoding and decoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging
produces. It starts with one state and an arc per byte. Every merge of a left
and a right token, in order, adds a gadget: an arc for the new token that runs
from wherever the left one started to wherever the right one led, and a state
of its own behind the left token that no longer lets the right one follow. Of
all ways to cut a word into tokens, one alone is a path of this automaton.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from dispensary.llm.common import map_texts

#: How byte-level vocabularies cut text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII text, which takes half the time.
SPLIT_ASCII = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Encoded words a task remembers; longer words are encoded each time.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 64
START = 0


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Follows:
    """Which symbol may follow which state: a bit per state and symbol, both of which are split only when they must differ."""

    def __init__(self):
        self.bits = np.full((256, 32), 255, np.uint8)
        self.state_uses, self.symbol_uses = [1], [0]

    def allows(self, state: int, symbol: int) -> bool:
        return bool(self.bits[state, symbol >> 3] >> (symbol & 7) & 1)

    def own_state(self, state: int) -> int:
        """A state used once: this one, or a copy."""
        if self.state_uses[state] == 1:
            return state
        new = len(self.state_uses)
        if new == len(self.bits):
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)])
        self.bits[new] = self.bits[state]
        self.state_uses[state] -= 1
        self.state_uses.append(1)
        return new

    def own_symbol(self, symbol: int) -> int:
        """A symbol used once: this one, or a copy."""
        if self.symbol_uses[symbol] == 1:
            return symbol
        new = len(self.symbol_uses)
        if new == 8 * self.bits.shape[1]:
            self.bits = np.concatenate([self.bits, np.zeros_like(self.bits)], 1)
        column = self.bits[:, symbol >> 3] >> (symbol & 7) & 1
        self.bits[:, new >> 3] &= ~np.uint8(1 << (new & 7))
        self.bits[:, new >> 3] |= column << (new & 7)
        self.symbol_uses[symbol] -= 1
        self.symbol_uses.append(1)
        return new


class Automaton:
    """The compiled merges of a byte-level vocabulary; ``labels[id]`` are the bytes of a token."""

    def __init__(self, letters: dict[bytes, int], merges: list[tuple[bytes, bytes]], ids: dict[bytes, int], added: dict[str, int] | None = None):
        """``letters`` gives the id of every single byte, ``ids`` of every merged token; ``added`` are tokens matched before splitting."""
        if len(letters) != 256:
            raise ValueError("a byte-level vocabulary needs a token for each of the 256 bytes")
        follows, state, symbol = Follows(), dict.fromkeys(letters, START), dict.fromkeys(letters, 0)
        follows.state_uses[START] += len(letters)
        follows.symbol_uses[0] = len(letters)
        for left, right in merges:
            new = left + right
            if left not in state or right not in state or new in state:
                raise ValueError(f"merge of {left!r} and {right!r}: parts must come before it, and each token from one merge")
            if not follows.allows(state[left], symbol[right]):
                raise ValueError(f"merge of {left!r} and {right!r} can never happen")
            state[new] = state[right]
            follows.state_uses[state[right]] += 1
            state[left], symbol[right] = follows.own_state(state[left]), follows.own_symbol(symbol[right])
            follows.bits[state[left], symbol[right] >> 3] &= ~np.uint8(1 << (symbol[right] & 7))
            symbol[new] = symbol[left]
            follows.symbol_uses[symbol[left]] += 1
        ids = letters | ids
        self.added = added or {}
        self.labels = {i: token for token, i in ids.items()} | {i: token.encode() for token, i in self.added.items()}
        width = -(-len(follows.symbol_uses) // 8)
        self.bits = follows.bits[:len(follows.state_uses), :width].tobytes()
        #: by label: where in a state's bits the token's own bit lies, where the bits of the state behind it start, and its id
        self.arcs = {t: (symbol[t] >> 3, 1 << (symbol[t] & 7), state[t] * width, i) for t, i in ids.items()}

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """The tokens of one word.

        Every beginning of the word has one path through the automaton, so one
        token alone can end it; the tokens are read off from the end.
        """
        arcs, bits = self.arcs, self.bits
        states, last = [START], [-1]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                arc = arcs.get(word[start:end])
                if arc and bits[states[start] + arc[0]] & arc[1]:
                    states.append(arc[2])
                    last.append(arc[3])
                    break
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end])
            end -= len(self.labels[last[end]])
        return tuple(reversed(tokens))


class Encoder(dict):
    """Encodes texts and remembers the tokens of short words."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        by_length = sorted(automaton.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None

    def __missing__(self, word: str) -> tuple[int, ...]:
        tokens = self.automaton.encode_word(word.encode())
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = tokens
        return tokens

    def words(self, text: str) -> list[str]:
        """The text's words; where a character is newer than Python's tables, as the vocabulary's own library cuts them."""
        if text.isascii():
            return SPLIT_ASCII.findall(text)
        if not any(category(c) == "Cn" for c in set(text)):
            return SPLIT.findall(text)
        return [text[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]

    def encode(self, text: str) -> np.ndarray:
        parts = self.added.split(text) if self.added else [text]
        found = (((self.automaton.added[part],) for _ in "1") if i % 2 else map(self.__getitem__, self.words(part)) for i, part in enumerate(parts))
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)


def compile_vocabulary(path: str) -> Automaton:
    """The automaton of a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library.

    Raises ValueError for settings that change what merging yields, such as a
    normalizer, dropout or added tokens that take in white space beside them.
    """
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, cut = settings["model"], settings["pre_tokenizer"] or {}
    if (settings["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or model["type"] != "BPE"
            or any(model.get(name) for name in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
            or any(token[name] for token in settings["added_tokens"] for name in ("single_word", "lstrip", "rstrip"))):
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    letters = byte_letters()
    raw = lambda token: bytes(letters[c] for c in token)
    merges = [tuple(map(raw, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    merged = {left + right for left, right in merges}
    added = {token["content"]: token["id"] for token in settings["added_tokens"]}
    ids = {raw(token): i for token, i in model["vocab"].items() if token not in added}
    return Automaton({t: i for t, i in ids.items() if len(t) == 1}, merges, {t: i for t, i in ids.items() if t in merged}, added)


def encode_texts(docs: DataFrame, automaton: Automaton, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the token ids of each whole text.

    Null and empty texts have no tokens. A column named ``tokens`` is replaced;
    all others stay, repeated rows too. The automaton is as large as its
    vocabulary, whatever the corpus, and is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def make():
        encoder = Encoder(shared.value)
        return lambda texts: {"tokens": [encoder.encode((t or b"").decode()) for t in texts]}
    return map_texts(docs, make, {"tokens": "array<int>"}, text)


def decode_tokens(docs: DataFrame, automaton: Automaton, tokens: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded``, the text that the labels of each row's token ids spell; null where they are.

    Bytes that are no UTF-8 become U+FFFD. A column named ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton.labels)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        ids, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        texts = (b"".join(map(shared.value.__getitem__, own.tolist())).decode("utf-8", "replace") for own in np.split(ids, ends[:-1]))
        return pa.array([text if valid else None for text, valid in zip(texts, column.is_valid().to_pylist())], pa.string())
    return docs.withColumn("decoded", decode(F.col(f"`{tokens}`")))
