"""The token automaton against merging step by step, and against the vocabulary's own library."""

import json
import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from dispensary.llm.bpe import Automaton, Encoder, compile_vocabulary, decode_tokens, encode_texts
from dispensary.llm.jobs import encoded_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merged(word, merges):
    parts = [bytes([b]) for b in word]
    for left, right in merges:
        i = 0
        while i + 1 < len(parts):
            if parts[i] == left and parts[i + 1] == right:
                parts[i:i + 2] = [left + right]
            i += 1
    return parts


def invented_merges(draw, count):
    """Merges that each happen somewhere in random words, as training on text would find them."""
    merges, words = [], [bytes(draw.choices(b"ab", k=40)) for _ in range(20)]
    while len(merges) < count:
        parts = merged(draw.choice(words), merges)
        i = draw.randrange(len(parts) - 1)
        if all(left + right != parts[i] + parts[i + 1] for left, right in merges):
            merges.append((parts[i], parts[i + 1]))
    return merges


def test_automaton_equals_merging():
    for seed in range(30):
        draw = random.Random(seed)
        merges = invented_merges(draw, 14)
        letters = {bytes([b]): b for b in range(256)}
        automaton = Automaton(letters, merges, {left + right: 256 + i for i, (left, right) in enumerate(merges)})
        for _ in range(200):
            word = bytes(draw.choices(b"abc", [5, 5, 1], k=draw.randrange(30)))
            assert [automaton.labels[t] for t in automaton.encode_word(word)] == merged(word, merges)


def test_merges_out_of_order_are_refused():
    letters = {bytes([b]): b for b in range(256)}
    with pytest.raises(ValueError):
        Automaton(letters, [(b"ab", b"c"), (b"a", b"b")], {b"abc": 256, b"ab": 257})


def test_other_settings_are_refused(tmp_path):
    with open(VOCABULARY, encoding="utf-8") as file:
        settings = json.load(file)
    settings["model"]["dropout"] = 0.1
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(settings))
    with pytest.raises(ValueError):
        compile_vocabulary(str(path))


def test_equals_library_on_odd_texts(spark):
    library, automaton = Tokenizer.from_file(VOCABULARY), compile_vocabulary(VOCABULARY)
    draw = random.Random(3)
    pieces = [automaton.labels[i].decode("utf-8", "ignore") for i in range(50_257)] + ["<|endoftext|>", "\x1c", "\u0085", "᠎", "࢏", "Ᲊ", "\U0001f9ff"]
    texts = ["", " ", "  \n\n x  ", "." * 999, "a" * 5000, "<|endoftext|> <|endoftext|>", "=" * 300 + " " * 300]
    texts += ["".join(draw.choices(pieces, k=draw.randrange(1, 9))) for _ in range(3000)]
    encoder = Encoder(automaton)
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text
    # repeated rows, null texts and columns named like new ones
    rows = [(i, t, "kept", "old") for i, t in enumerate([*texts[:50], None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, tokens string")
    found = decode_tokens(encode_texts(docs, automaton), automaton).collect()
    assert sorted((r.doc_id, r.decoded, r.row) for r in found) == sorted((i, t or "", row) for i, t, row, _ in rows)
    assert encode_texts(docs.where("false"), automaton).count() == 0
    ids = spark.createDataFrame([(1, [0]), (2, None), (3, []), (4, [198, 50256, 255])], "doc_id long, tokens array<int>").coalesce(1)
    assert [r.decoded for r in decode_tokens(ids, automaton).collect()] == ["!", None, "", "\n<|endoftext|>" + library.decode([255])]


def test_table_equals_library(spark, sf0001):
    library = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digests = [sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        expected[row.doc_id] = (len(ids), *digests)
    assert {r[0]: tuple(r)[1:] for r in encoded_documents(spark, sf0001).collect()} == expected
