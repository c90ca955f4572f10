"""Main text of hand-written pages, and accuracy on labelled pages the model has not seen."""

import random
from itertools import product
from math import exp

import pytest

from dispensary.llm.main_text import RAW, UNSEEN, Page, extract_main_text, labelled_page, trained_model


def test_held_out_accuracy():
    draw, model, right, total = random.Random(99), trained_model(), 0, 0
    for _ in range(300):
        nodes, labels = Page(labelled_page(draw)).nodes_and_labels()
        right += sum((odds > 0) == label for odds, label in zip(model.marginals(nodes)[0], labels))
        total += len(nodes)
    assert right / total > 0.97


def test_marginals_match_the_sum_over_all_labellings():
    nodes, _ = Page("<div class=menu>a<p>b c d</p></div><article><p>e<p>f<div id=ad>g</div></article>").nodes_and_labels()
    model = trained_model()
    own = [sum(model.weights.get(f, 0.0) for f in n.features) for n in nodes]
    own[0] = 30.0
    total, ones = 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        weight = exp(sum(x * l for x, l in zip(own, labels)) - 30
                     + sum(model.edges[labels[n.parent], labels[i]] for i, n in enumerate(nodes) if i))
        total += weight
        ones = [o + weight * l for o, l in zip(ones, labels)]
    found = [1 / (1 + exp(-odds)) for odds in model.marginals(nodes)[0]]
    assert found == pytest.approx([o / total for o in ones])


@pytest.mark.parametrize("tag", sorted(UNSEEN - RAW))
def test_unseen_elements_without_end_tag(tag):
    runs = lambda html: [run for _, run in Page(html).runs]
    assert runs(f"<div><{tag}>Share</div><article><p>One</article>") == ["One"]
    assert runs(f"<{tag}>Share<article><p>One</article><p>Two<{tag}>More</{tag}> words") == ["One", "Two words"]
    assert runs(f"<p>One<{tag}><div>no</div><p>no</p></{tag}> two") == ["One two"]
    assert runs(f"<p>One<{tag}>no<{tag}>no</{tag}>no</{tag}> two") == ["One two"]
    assert runs(f"<p>One<{tag}>no") == ["One"]
    assert runs(f"<{tag}>no<p>yes</p>" * 20_000) == ["yes"] * 20_000
    assert runs(f"<{tag}>" * 20_000 + "no" + f"</{tag}>" * 20_000 + "yes") == ["yes"]


def test_pages(spark):
    cases = {
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;<b>three<br>four<p>Five</article><footer>&copy; us</footer>":
            "A & B\nOne two three four\nFive",
        "<div class=sidebar><a href=/x>side</a></div><div class=content><p>real text here</p></div><div id=comments><p>first!</p></div>": "real text here",
        "<article><h1>Title</h1><p>A sentence of some length<script>var a = '<p>no</p>'</script> that goes on for a while.</p><div class='ad'>buy</div>"
        "<p>And another one that ends it.</p><form>mail <input></form></article>":
            "Title\nA sentence of some length that goes on for a while.\nAnd another one that ends it.",
        "<article><p>Yes.</p><div class=ad>buy</div><form>mail <input></form></article>": "Yes.",
        "<article><h1>T</h1><p>a<script>var a = '<p>no</p>'</script> b</p><div class='ad'>buy</div><p>c</p><form>mail <input></form></article>": "T\na b\nc",
        "no markup": "no markup", "": "", "<<<>&#xD800;": None, "<article>" + "<p>long text</p>" * 20_000: "\n".join(["long text"] * 20_000),
        "<div>" * 5000 + "deep": None,
    }
    rows = [(i, h, "x") for i, h in enumerate(cases)] + [(100, None, "x"), (0, list(cases)[0], "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert len(found) == len(rows)
    for r, (_, html, _) in zip(found, rows):
        assert r.n_chars == len(r.text)
        if cases.get(html, "") is not None:
            assert r.text == cases.get(html, "")
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
