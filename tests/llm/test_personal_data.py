"""Personal data: written patterns against plain regular expressions, and odd rows. All data is made up for the test."""

import random
import re

from dispensary.llm.personal_data import find_personal_data, redact_documents, tagged_spans, written_spans
from dispensary.llm.tagger import trained_tagger

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_written_spans_equal_plain_expressions():
    draw = random.Random(3)
    pieces = ["@", "@", ".", ".", "-", "+", " ", "(", ")", "a", "b.c", "é", "_", "%", "1", "25", "256", "007", "1.2.3.4",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "a@b.example", "\n"]
    seen = set()
    for _ in range(30_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(12)))
        expected = plain_spans(text)
        seen |= {kind for _, kind, _ in expected}
        assert written_spans(text) == expected, text
    assert seen == {0, 1, 2, 3}


def test_null_empty_long_and_repeated_texts(spark):
    long = "word " * 40_000 + "ann@mail.example"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[1].spans == found[2].spans == "" and found[1].n_email == 0
    assert found[3].n_email == 1 and "email:200000:200016" in found[3].spans
    assert find_personal_data(docs).count() == 4 and find_personal_data(docs.limit(0)).count() == 0


def test_tagger_on_held_out_text():
    """Recall and bounds of made-up personal data in forms that no written pattern matches, among look-alikes."""
    draw = random.Random(77)
    digits = lambda n: "".join(draw.choices("123456789", k=n))
    word = lambda: "".join(draw.choices("aeiourntlsdmk", k=draw.randrange(2, 9)))
    texts, spans = [], []
    for _ in range(400):
        text, own = "", []
        for _ in range(draw.randrange(4)):
            # look-alikes stand apart, as several short numbers in a row do look like a telephone number
            text += " ".join(word() + " " + draw.choice([word(), digits(3), f"{digits(1)}.{digits(1)}.{digits(1)}", f"20{digits(2)}-{digits(2)}-{digits(2)}"])
                             for _ in range(draw.randrange(4, 30))) + " "
            kind, value = draw.choice([(0, f"{word()}.{word()} @ {word()}.{word()}.com"), (3, f"({digits(3)}) {digits(3)}-{digits(4)}")])
            own.append((len(text), kind, len(text) + len(value)))
            text += value + " "
        texts.append(text + word())
        spans.append(own)
    found = tagged_spans(texts, trained_tagger())
    hits = sum(s in f for own, f in zip(spans, found) for s in own)
    extra = sum(s not in own for own, f in zip(spans, found) for s in f)
    total = sum(map(len, spans))
    assert hits > 0.9 * total and extra < 0.05 * total, (hits, extra, total)


def test_long_addresses_are_redacted_whole(spark):
    """An address of over 70 characters with spaces around its @, which crosses windows at every offset."""
    address = "annabel.smith-with.a-rather-long.name @ mail.department.of.lost.things.example.com"
    texts = ["word " * (i // 5) + "x" * (i % 5) + f" mail {address} now" for i in range(0, 100, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in redact_documents(docs).orderBy("doc_id").collect()] == [t.replace(address, "<email>") for t in texts]
