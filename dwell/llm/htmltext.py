"""Extracts the main text of web pages with boosted trees over their elements.

Each block element is described by its tag, its attribute words, its place among
its ancestors and siblings, and how dense its text, links and punctuation are.
The trees give the chance that it holds main text. A dropped element drops all
that it contains, so the choice with the highest joint likelihood is found from
the leaves up, and no element is kept inside a dropped one. The trees are fitted
on made-up pages, on which every element's role is known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwell.llm import boosting

#: Made-up pages to fit on.
PAGES = 500

# Elements whose text is never shown as part of a page.
_HIDDEN = set("script style noscript template head title svg iframe object select textarea button canvas video audio annotation annotation-xml".split())
# What a head may hold. Any other start tag, and text, ends a head whose end tag is left out.
_IN_HEAD = set("html head title base link meta style script noscript template".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup mover munder munderover mstyle".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An element of a kind ends an open one of these kinds before it, up to its container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = set("ul ol dl table".split())
# Words in class, id and role that hint at main text, and at what surrounds it.
_GOOD = set("article content post entry story main body text blog prose".split())
_BAD = set(
    "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tabs sidebar aside widget related recommended popular "
    "trending footer copyright legal header masthead logo ad ads advert advertisement sponsor sponsored promo promotion banner "
    "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup form search login comment comments "
    "reply replies respond discussion share social follow tags complementary contentinfo".split()
)
_TAGS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"p", "blockquote", "pre"},
         {"ul", "ol", "li", "dl", "dt", "dd"}, set("h1 h2 h3 h4 h5 h6".split()), {"section"}]
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "depth", "good", "bad", "order", "label", "texts", "links")

    def __init__(self, tag: str, parent: int, depth: int, order: int, attributes: dict[str, str | None]):
        self.tag, self.parent, self.depth, self.order = tag, parent, depth, order
        words = {w.lower() for name in ("class", "id", "role") for w in _WORD.findall(attributes.get(name) or "")}
        self.good = len(words & _GOOD) + (tag in _TAGS[0])
        self.bad = len(words & _BAD) + any(tag in kind for kind in _TAGS[1:6])
        self.label = attributes.get("data-main")
        self.texts: list[tuple[int, str]] = []
        self.links = 0


class Page(HTMLParser):
    """Block elements in page order, each with the texts directly in it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, 0, 0, {})]
        self._open, self._children = [0], [0]
        self._text: list[str] = []
        self._hidden: list[str] = []
        self._link, self._linked, self._texts = 0, 0, 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            element = self.elements[self._open[-1]]
            element.texts.append((self._texts, text))
            element.links += self._linked
            self._texts += 1
        self._text, self._linked = [], 0

    def _end(self, at: int) -> None:
        self._flush()
        del self._open[at:]
        self._link = 0

    def _end_before(self, tag: str) -> None:
        closes = _CLOSES.get(tag, set())
        for at in range(len(self._open) - 1, 0, -1):
            own = self.elements[self._open[at]].tag
            if own == "p" or own in closes:
                self._end(at)
            elif own in _CONTAINERS or not closes:
                break

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self._hidden[:1] == ["head"] and (tag == "body" or len(self._hidden) == 1 and tag not in _IN_HEAD):
            self._hidden.clear()
        if self._hidden == ["head"]:
            if tag in _HIDDEN and tag != "head":
                self._hidden.append(tag)
        elif self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.append(tag)
        elif tag in _HIDDEN:
            self._hidden.append(tag)
        elif tag == "a":
            self._link += 1
        elif tag == "br":
            self._text.append("\n")
        elif tag == "hr":
            self._flush()
        elif tag not in _INLINE and tag not in _VOID and tag not in ("html", "body"):
            self._flush()
            self._end_before(tag)
            parent = self._open[-1]
            self.elements.append(Element(tag, parent, len(self._open), self._children[parent], dict(attributes)))
            self._children[parent] += 1
            self._children.append(0)
            self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif tag == "head" or tag == "body":
                self._hidden.clear()
        elif tag == "a":
            self._link = max(0, self._link - 1)
        elif tag not in _INLINE:
            for at in range(len(self._open) - 1, 0, -1):
                if self.elements[self._open[at]].tag == tag:
                    self._end(at)
                    break

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if not self._hidden:
            self._text.append(data)
            if self._link:
                self._linked += len(data)


def features(page: Page) -> np.ndarray:
    """One row per element."""
    elements, n = page.elements, len(page.elements)
    own = np.zeros((n, 5))
    for i, e in enumerate(elements):
        texts = [t for _, t in e.texts]
        own[i] = sum(map(len, texts)), e.links, sum(t.count(".") + t.count(",") for t in texts), len(texts), 1
    whole = own.copy()
    children = np.zeros(n)
    for i in range(n - 1, 0, -1):
        whole[elements[i].parent] += whole[i]
        children[elements[i].parent] += 1
    above = np.zeros((n, 2))
    for i in range(1, n):
        up = elements[i].parent
        above[i] = max(above[up, 0], elements[up].bad > 0), max(above[up, 1], elements[up].good > 0)
    parent = np.array([max(0, e.parent) for e in elements])
    size = whole[:, 0]
    columns = [
        np.log1p(size), whole[:, 1] / np.maximum(1, size), whole[:, 2] / np.maximum(1, size), size / np.maximum(1, whole[:, 3]), size / whole[:, 4],
        size / np.maximum(1, size[0]), size / np.maximum(1, size[parent]), np.array([e.depth for e in elements]),
        np.array([e.order for e in elements]), children[parent], np.array([e.good for e in elements]), np.array([e.bad for e in elements]), above[:, 0], above[:, 1],
        *(np.array([e.tag in k for e in elements]) for k in _TAGS),
    ]
    return np.stack(columns, 1).astype(float)


def main_texts(pages: list[str | None], model: boosting.Boosted) -> list[str]:
    """Each page's kept texts in page order, one line each."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    described = [features(page) for page in parsed]
    odds = np.clip(model.score(np.concatenate(described)), -12, 12)
    keep, drop = (-np.log1p(np.exp(-odds))).tolist(), (-np.log1p(np.exp(odds))).tolist()
    out, at = [], 0
    for page in parsed:
        elements, n = page.elements, len(page.elements)
        best, gone = keep[at : at + n], drop[at : at + n]
        at += n
        for i in range(n - 1, 0, -1):
            up = elements[i].parent
            best[up] += max(best[i], gone[i])
            gone[up] += gone[i]
        kept = [True] * n
        for i in range(1, n):
            kept[i] = kept[elements[i].parent] and best[i] >= gone[i]
        out.append("\n".join(t for _, t in sorted(t for e, k in zip(elements, kept) if k for t in e.texts)))
    return out


def example_page(seed: int) -> str:
    """A made-up page; ``data-main`` tells whether an element holds main text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiou" if i % 2 else "bdlmnrst") for i in range(rng.randint(2, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(3, 18))).capitalize() + rng.choice("...!?")
    prose = lambda most=6: " ".join(sentence() for _ in range(rng.randint(1, most)))
    plain = lambda: rng.random() < 0.3

    def tag(name: str, main: int, inner: str, words: str = "") -> str:
        where = f' {rng.choice(["class", "class", "id"])}="{rng.choice(words.split("|"))}"' if words and not plain() else ""
        return f'<{name}{where} data-main="{main}">{inner}</{name}>'

    def links(main: int = 0) -> str:
        return tag(rng.choice(["ul", "ul", "div"]), main, "".join(tag("li", main, f'<a href="#">{word()} {word() if rng.random() < 0.5 else ""}</a>') for _ in range(rng.randint(2, 9))))

    def comments() -> str:
        each = lambda: tag(rng.choice(["div", "li", "article"]), 0, tag("p", 0, prose(4)) + (tag("div", 0, '<a href="#">Reply</a>', "reply") if rng.random() < 0.5 else ""), "comment|comment-body|reply")
        return tag(rng.choice(["section", "div", "ol"]), 0, tag("h3", 0, "Comments") + "".join(each() for _ in range(rng.randint(1, 6))), "comments|comment-list|discussion|respond")

    around = [
        lambda: tag("nav", 0, links(), "menu|nav|main-menu"), lambda: tag("div", 0, links(), "menu|navbar|breadcrumbs|pagination"),
        lambda: tag("div", 0, prose(3), "ad|ads|advert|sponsored|promo-box|banner"), lambda: tag("div", 0, tag("p", 0, prose(3)), "ad|advertisement|promo"),
        lambda: tag("div", 0, prose(2) + '<a href="#">OK</a>', "cookie-notice|consent|notice|alert|popup|newsletter"),
        lambda: tag("aside", 0, tag("h3", 0, word()) + (links() if rng.random() < 0.6 else tag("p", 0, prose(3))), "sidebar|widget|related"),
        lambda: tag("div", 0, tag("h4", 0, word()) + links() + tag("p", 0, prose(2)), "sidebar|related-posts|widget"),
        lambda: tag("form", 0, tag("p", 0, prose(1)) + f"<label>{word()}</label><input>", "search|signup|login-form"),
        lambda: tag("div", 0, "".join(f'<a href="#">{word()}</a> ' for _ in range(4)), "share|social|tags"),
    ]

    def article() -> str:
        parts = [tag(rng.choice(["h1", "h1", "h2"]), 1, sentence())] if rng.random() < 0.9 else []
        if parts and rng.random() < 0.2:
            parts = [tag("header", 1, parts[0])]
        for _ in range(rng.choice([1, 2, 4, 8, 16])):
            r = rng.random()
            if r < 0.74:
                parts.append(tag("p", 1, prose(8) if rng.random() < 0.85 else word().capitalize() + "."))
            elif r < 0.8:
                parts.append(tag("h2", 1, sentence()))
            elif r < 0.86:
                parts.append(tag("ul", 1, "".join(tag("li", 1, sentence()) for _ in range(rng.randint(2, 6)))))
            elif r < 0.9:
                parts.append(tag("blockquote", 1, tag("p", 1, prose(3))))
            elif r < 0.93:
                parts.append(tag("table", 1, "".join(tag("tr", 1, tag("td", 1, word()) + tag("td", 1, word())) for _ in range(3))))
            else:
                parts.append(rng.choice(around[2:])())
        inner = "".join(parts)
        name = rng.choice(["article", "article", "main", "div", "section"])
        made = tag(name, 1, inner, "content|post|article-body|entry-content|story|main|text" if name in ("div", "section") else "")
        return tag("div", 1, made, "content|main|container|wrapper") if rng.random() < 0.3 else made

    top = [tag("header", 0, tag("h1", 0, word()) * (rng.random() < 0.5) + prose(1) + links() * (rng.random() < 0.5), "header|masthead")] if rng.random() < 0.5 else []
    top += [rng.choice(around)() for _ in range(rng.randint(0, 3))]
    after = [rng.choice(around)() for _ in range(rng.randint(0, 3))] + [comments()] * (rng.random() < 0.4)
    rng.shuffle(after)
    foot = tag(rng.choice(["footer", "footer", "div"]), 0, f"&copy; {word()} {prose(2)}", "footer|copyright|site-footer")
    body = "".join([*top, article(), *after])
    body = tag("div", 1, body, "wrapper|page|container|site") if rng.random() < 0.4 else body
    return f"<html><head><title>{word()}</title></head><body>{body}{foot}</body></html>"


@cache
def fitted() -> boosting.Boosted:
    x, y = [], []
    for seed in range(PAGES):
        page = Page(example_page(seed))
        known = [i for i, e in enumerate(page.elements) if e.label]
        x.append(features(page)[known])
        y += [int(page.elements[i].label) for i in known]
    return boosting.fit(np.concatenate(x), np.array(y), rounds=40, depth=4)


def extract(pages: DataFrame) -> DataFrame:
    """``pages``: ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, the main ``text`` (character references
    decoded, white space in a block as one space, blocks joined by line feeds;
    empty for null pages and those without main text) and ``n_chars``.
    """
    model = fitted()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")
