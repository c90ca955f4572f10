"""The main text of web pages, by a graphical model over the tree of their blocks.

Each block element is a node that is content or not. What the element looks
like speaks for one or the other, and potentials between parent and child say
how likely a block differs from the one around it. Sum-product messages up and
down the tree give every node its marginal, and blocks likelier content than
not make the text. The weights are trained on labelled pages.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log, log1p

from pyspark.sql import DataFrame

from dispensary.llm.common import map_texts

#: Elements that start a block of their own.
BLOCKS = set("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose text is never shown as text.
UNSEEN = set("script style title noscript template svg math iframe object canvas audio video select button textarea datalist".split())
#: Those of them whose markup is text too, up to their end tag.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Elements that an element of the key ends, as authors may leave out the end tag.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements beyond which no end tag is implied.
BOUNDS = {"ul", "ol", "menu", "dl", "table", "div", "article", "section", "body"}
#: What a class, id or role may say about a block, as beginnings of words.
HINTS = ("nav menu sidebar aside footer header masthead banner ad ads advert sponsor promo cookie consent notice alert popup modal "
         "comment reply discussion disqus respond share social related recommend newsletter subscribe signup login form search widget "
         "breadcrumb pagination pager toolbar copyright legal contentinfo complementary "
         "article content main post story entry text body page wrapper container").split()
WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "parent", "features", "chars", "linked", "label")

    def __init__(self, tag: str, parent: int, attributes: dict[str, str | None]):
        self.tag, self.parent, self.chars, self.linked = tag, parent, 0, 0
        self.label = attributes.get("data-content")
        said = {w.lower() for name in ("class", "id", "role") for w in WORDS.findall(attributes.get(name) or "")}
        self.features = [f"tag {tag}", *sorted(f"says {w if w in HINTS else w[:-1]}" for w in said if w in HINTS or w[:-1] in HINTS)]
        if "hidden" in attributes:
            self.features.append("hidden")


def unseen_parts(parts: list[tuple]) -> dict[int, int]:
    """Where each unseen element starts among a page's parts, and where the page is seen again.

    That is after its end tag. An element still open when a block around it
    ends, or the page does, lacks its end tag and hides no more than what comes
    before the next block.
    """
    seen_again: dict[int, int] = {}
    stack: list[tuple[str, int]] = []  # open blocks and unseen elements
    count: Counter = Counter()
    waiting: list[int] = []  # unseen elements in which no block has started yet
    raw, start = "", 0
    for k, (add, tag, *_) in enumerate(parts):
        if add is Page.add_text:
            continue
        starts = add is Page.add_start
        if raw:
            if not starts and tag == raw:
                seen_again[start], raw = k + 1, ""
        elif starts and tag in RAW:
            raw, start = tag, k
        elif starts and (tag in UNSEEN or tag in BLOCKS):
            if tag in UNSEEN:
                waiting.append(k)
            else:
                for i in waiting:
                    seen_again[i] = k
                waiting = []
            stack.append((tag, k))
            count[tag] += 1
        elif not starts and count[tag]:
            while True:
                last, i = stack.pop()
                count[last] -= 1
                if last == tag:
                    break
                if last in UNSEEN:
                    seen_again.setdefault(i, k)
            if tag in UNSEEN:
                seen_again[i] = k + 1
            while waiting and waiting[-1] in seen_again:
                waiting.pop()
    if raw:
        seen_again[start] = len(parts)
    for i in waiting:
        seen_again[i] = len(parts)
    return seen_again


class Page(HTMLParser):
    """A page's block elements in order, parents first, and its runs of text with the block each is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.open, self.runs = [Node("page", -1, {})], [0], []
        self.text: list[str] = []
        self.link = False
        self.parts: list[tuple] = []
        self.feed(html)
        self.close()
        seen_again, k = unseen_parts(self.parts), 0
        while k < len(self.parts):
            if k in seen_again:
                k = seen_again[k]
                continue
            add, *part = self.parts[k]
            add(self, *part)
            k += 1
        self.parts = []
        self.end_run()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.parts.append((Page.add_start, tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        self.parts.append((Page.add_end, tag))

    def handle_data(self, data: str) -> None:
        self.parts.append((Page.add_text, data))

    def end_run(self) -> None:
        run = " ".join("".join(self.text).split())
        if run:
            self.runs.append((self.open[-1], run))
        self.text = []

    def add_start(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = True
        elif tag in ("br", "img", "input"):
            self.text.append(" ")
        elif tag == "hr":
            self.end_run()
        elif tag in BLOCKS:
            self.end_run()
            self.link = False
            self.end_implied({"p"} | ENDS.get(tag, set()), BOUNDS)
            self.nodes.append(Node(tag, self.open[-1], dict(attrs)))
            self.open.append(len(self.nodes) - 1)

    def end_implied(self, ended: set[str], bounds: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in ended:
                del self.open[depth:]
            elif tag in bounds:
                return

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML, except in drawings
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def add_end(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self.end_run()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    break

    def add_text(self, data: str) -> None:
        self.text.append(data)
        node, size = self.nodes[self.open[-1]], len(data.strip())
        node.chars += size
        node.linked += size * self.link

    def describe(self) -> None:
        """Add what the text below each node looks like to its features."""
        chars, linked = [n.chars for n in self.nodes], [n.linked for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            chars[self.nodes[i].parent] += chars[i]
            linked[self.nodes[i].parent] += linked[i]
        for node, size, links in zip(self.nodes, chars, linked):
            node.features.append(f"length {min(size, 4000).bit_length() // 2}")
            node.features.append(f"links {4 * links // max(size, 1)}")

    def nodes_and_labels(self) -> tuple[list[Node], list[int]]:
        self.describe()
        return self.nodes, [int(n.label != "0") for n in self.nodes]


def sigmoid(x: float) -> float:
    return 1 / (1 + exp(-x)) if x > -500 else 0.0


def message(x: float, a: float, b: float, c: float, d: float) -> float:
    """Log odds passed over an edge by a node with log odds x; a to d are log potentials (0 to 0, 1 to 0, 0 to 1, 1 to 1)."""
    def total(p, q):
        return max(p, q) + log1p(exp(-abs(p - q)))
    return total(c, d + x) - total(a, b + x)


class Model:
    """Log odds of content by feature, and log potentials of (parent, child) labels."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.edges = {(0, 0): log(2.0), (0, 1): 0.0, (1, 0): 0.0, (1, 1): log(2.0)}

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of every node: in the whole tree, from its own subtree, and what it told its parent."""
        e = self.edges
        below = [sum(self.weights.get(f, 0.0) for f in n.features) for n in nodes]
        below[0] = 30.0  # a page as a whole is taken to have content
        told = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            told[i] = message(below[i], e[0, 0], e[0, 1], e[1, 0], e[1, 1])
            below[nodes[i].parent] += told[i]
        whole = below[:]
        for i in range(1, len(nodes)):
            whole[i] += message(whole[nodes[i].parent] - told[i], e[0, 0], e[1, 0], e[0, 1], e[1, 1])
        return whole, below, told

    def learn(self, nodes: list[Node], labels: list[int], rate: float) -> None:
        """One step up the likelihood of a page's labels."""
        whole, below, told = self.marginals(nodes)
        slopes = dict.fromkeys(self.edges, 0.0)
        for i in range(1, len(nodes)):
            around = whole[nodes[i].parent] - told[i]
            scores = {(p, c): p * around + c * below[i] + self.edges[p, c] for p, c in self.edges}
            top = max(scores.values())
            total = sum(exp(s - top) for s in scores.values())
            for edge, s in scores.items():
                slopes[edge] -= exp(s - top) / total
            slopes[labels[nodes[i].parent], labels[i]] += 1
        for node, label, odds in zip(nodes, labels, whole):
            for f in node.features:
                self.weights[f] = self.weights.get(f, 0.0) * (1 - 0.001 * rate) + rate * (label - sigmoid(odds))
        for edge, slope in slopes.items():
            self.edges[edge] += rate * slope / len(nodes)


def labelled_page(draw: random.Random) -> str:
    """An invented page whose blocks say in ``data-content`` whether they are content."""
    word = lambda: "".join(draw.choices("aeiourntlsdhmpk", k=draw.randrange(2, 9)))
    words = lambda least, most: " ".join(word() for _ in range(draw.randrange(least, most)))
    link = lambda: f'<a href="/{word()}">{words(1, 4)}</a>'

    def block(tag, inner, label, *names):
        said = f' {draw.choice(["class", "id"])}="{draw.choice(names)}"' if names and draw.random() < 0.9 else ""
        return f'<{tag}{said} data-content="{label}">{inner}</{tag}>'

    def links(least=3):
        return block("ul", "".join(block("li", link(), 0) for _ in range(draw.randrange(least, 9))), 0)

    def prose(label, most=5):
        return "".join(block("p", words(1, draw.choice([6, 30, 90])), label) for _ in range(draw.randrange(1, most)))

    def aside():
        return draw.choice([
            lambda: block("div", draw.choice([words(3, 25), prose(0, 3), link()]), 0, "ad", "ads", "advert", "ad-banner", "sponsored", "promo"),
            lambda: block("aside", block("h3", words(1, 4), 0) + draw.choice([links(), prose(0, 3)]), 0, "sidebar", "related", "widget"),
            lambda: block("div", block("h3", words(1, 4), 0) + draw.choice([links(), prose(0, 3)]), 0, "sidebar", "related-posts", "recommended", "widget"),
            lambda: block("div", draw.choice([words(4, 30), prose(0, 3)]), 0, "cookie-notice", "cookie-banner", "consent", "notice", "alert", "popup", "modal"),
            lambda: block("form", draw.choice([words(2, 12), prose(0, 2)]) + "<input>", 0, "newsletter", "search-form", "subscribe", "signup", "login"),
            lambda: block("div", " ".join(link() for _ in range(4)), 0, "share", "social", "breadcrumbs", "pagination", "toolbar"),
        ])()

    def comments():
        one = lambda: block(draw.choice(["div", "div", "li", "li", "li", "article"]), draw.choice([prose(0, 3), words(3, 40)]), 0, "comment", "reply", "comment-body")
        return block(draw.choice(["section", "div", "ol"]), block("h2", words(1, 3), 0) + "".join(one() for _ in range(draw.randrange(1, 6))), 0,
                     "comments", "discussion", "comment-list", "respond")

    def piece():
        return draw.choice([
            lambda: prose(1), lambda: prose(1), lambda: prose(1), lambda: block("h2", words(1, 8), 1),
            lambda: block("ul", "".join(block("li", words(1, 15), 1) for _ in range(draw.randrange(1, 6))), 1),
            lambda: block("blockquote", draw.choice([words(3, 30), prose(1, 3)]), 1), lambda: block("pre", words(3, 20), 1),
            lambda: block("table", block("tr", "".join(block("td", words(1, 4), 1) for _ in range(3)), 1), 1),
            lambda: block("div", prose(1, 4), 1, "text", "section", "body"), lambda: block("figure", block("figcaption", words(2, 9), 1), 1),
            aside, aside, aside])()
    title = block("h1", words(1, 12), 1)
    article = draw.choice([title, title, prose(1, 3)]) + "".join(piece() for _ in range(draw.randrange(0, 7)))
    if draw.random() < 0.2:  # a notice of a few words among adverts and forms
        article = draw.choice(["", title]) + block("p", words(1, 4), 1) + "".join(aside() for _ in range(draw.randrange(1, 4)))
    if draw.random() < 0.2:
        article += comments()
    main = block(draw.choice(["article", "article", "main", "section", "div"]), article, 1, "article", "content", "post", "main", "story", "entry")
    top = [lambda: block("header", draw.choice([words(1, 5), block("div", words(1, 5), 0)]) + links(), 0, "header", "masthead", "banner"),
           lambda: block("nav", links(), 0, "nav", "menu"), lambda: block("div", links(), 0, "nav", "menu", "navbar", "header"), aside]
    bottom = [lambda: block("footer", draw.choice([words(3, 20), prose(0, 3), links()]), 0, "footer", "contentinfo"),
              lambda: block("div", draw.choice([words(3, 20), prose(0, 3), links()]), 0, "footer", "copyright", "legal"), aside, comments]
    inner = "".join(draw.choice(top)() for _ in range(draw.randrange(3))) + main + "".join(draw.choice(bottom)() for _ in range(draw.randrange(3)))
    if draw.random() < 0.4:
        inner = block("div", inner, 1, "page", "wrapper", "container")
    return f'<html data-content="1"><body data-content="1">{inner}</body></html>' if draw.random() < 0.7 else inner


@lru_cache(maxsize=1)
def trained_model(pages: int = 500, rounds: int = 8, seed: int = 3) -> Model:
    """The model, trained once per process on labelled invented pages."""
    draw, model = random.Random(seed), Model()
    known = [Page(labelled_page(draw)).nodes_and_labels() for _ in range(pages)]
    for k in range(rounds):
        for nodes, labels in known:
            model.learn(nodes, labels, 0.1 * (1 - k / rounds))
        draw.shuffle(known)
    return model


def main_text(html: str, model: Model) -> str:
    """The page's content blocks in order, one a line, white space inside them as single spaces."""
    page = Page(html)
    page.describe()
    odds = model.marginals(page.nodes)[0]
    return "\n".join(run for node, run in page.runs if odds[node] > 0)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without their HTML, with ``text`` and its length in code points, ``n_chars``.

    Whole pages are read, however long or broken. Null and empty pages have an
    empty text. A column of ``pages`` named ``text`` or ``n_chars`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_model())

    def make():
        def extract(texts):
            found = [main_text((t or b"").decode(), shared.value) for t in texts]
            return {"text": found, "n_chars": [len(t) for t in found]}
        return extract
    return map_texts(pages, make, {"text": "string", "n_chars": "long"}, html).drop(html)
