"""Extracting the main text of web pages.

A page is read into a tree of its block elements. Boosted trees give each
element log-odds of holding main text, from its tag, the words in its
attributes and those above it, the text and link density of its subtree, its
depth and how it compares with its siblings. Elements are then chosen together:
one can only be kept if everything above it is, and among such choices the one
with the largest sum of log-odds wins, so an advert inside an article goes and
a paragraph inside a menu does not stay.

The trees learn from pages put together from known parts: articles and
boilerplate in many common forms, filled with text from the corpus itself.

A null or empty page has the text "". Markup may be broken: unknown end tags are
ignored, open elements and tags end with the page.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.boosting import BoostedTrees, boost
from staffwise.llm.columns import per_texts

# At most so many pages give their text to the training pages.
TRAINING_PAGES = 400

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template iframe object svg math head title select option button textarea canvas audio video".split())
RAW = frozenset("script style textarea title iframe noscript".split())
# What may stand in a head. Anything else ends it, also without an end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An element that a new one of the same kind ends, and where the search for it stops.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# Whatever is open at the end of the page ends there, so a search never fails after reading far ahead.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""", re.S)
_HINTS = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")

TAGS = "article main section div p h1 h2 h3 ul ol li nav header footer aside form table tr td blockquote pre figure figcaption dl body address".split()
# Word beginnings in attributes, by what they usually mark.
HINTS = {
    "text": "article body content entry main post story text prose markdown".split(),
    "menu": "nav menu breadcrumb tabs toolbar pagination pager toc sitemap skip".split(),
    "frame": "footer header masthead copyright sidebar widget aside rail column".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo banner dfp commercial".split(),
    "notice": "cookie consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall".split(),
    "reader": "comment comments commentlist respond reply replies disqus discussion review reviews".split(),
    "links": "share sharing social related recommended recommend more tags author byline trending popular".split(),
    "form": "form login search input field".split(),
}


@dataclass
class Element:
    tag: str
    parent: int
    hints: frozenset[str]
    depth: int
    text: int = 0
    linked: int = 0
    children: int = 0
    stops: int = 0


@dataclass
class Page:
    """Block elements in page order, and pieces of text or breaks with the element each belongs to."""

    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, str]] = field(default_factory=list)


def _hints(attributes: str) -> frozenset[str]:
    words = {w.lower() for m in _HINTS.finditer(attributes) for w in _SPLIT.split(m[1] or m[2] or m[3] or "")}
    return frozenset(kind for kind, starts in HINTS.items() for w in words if w in starts or len(w) > 4 and w.rstrip("s") in starts)


def read_page(source: str) -> Page:
    page = Page([Element("body", -1, frozenset(), 0)])
    open_: list[tuple[str, int]] = [("body", 0)]
    # How many elements of each tag are open: the list is searched only for those it holds.
    held = Counter()
    hidden, links, at, length = 0, 0, 0, len(source)

    def close(index: int) -> None:
        nonlocal hidden, links
        for tag, _ in open_[index:]:
            held[tag] -= 1
            hidden -= tag in UNSEEN
            links -= tag == "a"
            if tag not in INLINE:
                page.pieces.append((open_[index - 1][1], " "))
        del open_[index:]

    def end_head() -> None:
        if open_[-1][0] == "head":
            close(len(open_) - 1)

    def text(raw: str) -> None:
        if hidden and raw.strip():
            end_head()
        if raw and not hidden:
            decoded = html.unescape(raw)
            element = page.elements[open_[-1][1]]
            size = len(decoded.strip())
            element.text += size
            element.linked += size if links else 0
            element.stops += sum(map(decoded.count, ".,!?"))
            page.pieces.append((open_[-1][1], decoded))

    while at < length:
        m = _MARKUP.search(source, at)
        text(source[at:m.start() if m else length])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for k in range(len(open_) - 1, 0, -1) if held[tag] else ():
                if open_[k][0] == tag:
                    close(k)
                    break
                if tag in INLINE and open_[k][0] not in INLINE:
                    break
            continue
        if tag not in IN_HEAD:
            end_head()
        if tag in ("html", "body"):
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                page.pieces.append((open_[-1][1], " "))
            continue
        ended = SIBLINGS.get(tag, frozenset()) | ({"p"} if tag in ENDS_PARAGRAPH else frozenset())
        for k in range(len(open_) - 1, 0, -1) if any(held[t] for t in ended) else ():
            if open_[k][0] in ended:
                close(k)
                break
            if open_[k][0] in SCOPES.get(tag, ()) or (ended == {"p"} and open_[k][0] not in INLINE):
                break
        parent = open_[-1][1]
        held[tag] += 1
        if tag in INLINE or tag in UNSEEN:
            open_.append((tag, parent))
        else:
            page.pieces.append((parent, " "))
            page.elements.append(Element(tag, parent, _hints(m[3]), page.elements[parent].depth + 1))
            page.elements[parent].children += 1
            open_.append((tag, len(page.elements) - 1))
        hidden += tag in UNSEEN
        links += tag == "a"
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(source, at)
            at = end.start() if end else length
    return page


def features(page: Page) -> np.ndarray:
    """One row per element; see the module's description."""
    elements, n = page.elements, len(page.elements)
    parent = np.array([e.parent for e in elements])
    own = np.array([(e.text, e.linked, e.stops, 1) for e in elements], float)
    below = own.copy()
    for k in range(n - 1, 0, -1):
        below[parent[k]] += below[k]
    tags = np.zeros((n, 2 * len(TAGS)))
    hints = np.zeros((n, 2 * len(HINTS)))
    names, kinds = {t: k for k, t in enumerate(TAGS)}, {h: k for k, h in enumerate(HINTS)}
    order = np.zeros(n)
    seen = np.zeros(n)
    for k, e in enumerate(elements):
        if e.parent >= 0:
            tags[k, len(TAGS):] = np.maximum(tags[e.parent, :len(TAGS)], tags[e.parent, len(TAGS):])
            hints[k, len(HINTS):] = np.maximum(hints[e.parent, :len(HINTS)], hints[e.parent, len(HINTS):])
            order[k] = seen[e.parent]
            seen[e.parent] += 1
        if e.tag in names:
            tags[k, names[e.tag]] = 1
        for h in e.hints:
            hints[k, kinds[h]] = 1
    above = below[np.maximum(parent, 0)]
    siblings = np.array([elements[max(e.parent, 0)].children for e in elements], float)
    text, linked, stops, size = below.T
    return np.column_stack([
        np.log1p(text), np.log1p(own[:, 0]), linked / (text + 1), stops / (text + 1), text / size, text / (above[:, 0] + 1),
        text / (text[0] + 1), [e.depth for e in elements], [e.children for e in elements], siblings, order / np.maximum(siblings, 1), tags, hints])


def decode(log_odds: np.ndarray, parents: list[int]) -> np.ndarray:
    """Which elements to keep: the choice with the largest sum in which no element outlives its parent."""
    gain = log_odds.tolist()
    for k in range(len(gain) - 1, 0, -1):
        if gain[k] > 0:
            gain[parents[k]] += gain[k]
    kept = [True]
    for k in range(1, len(gain)):
        kept.append(kept[parents[k]] and gain[k] > 0)
    return np.array(kept)


def main_texts(sources: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page."""
    pages = [read_page(s) for s in sources]
    ends = np.cumsum([len(p.elements) for p in pages])
    log_odds = np.split(model.log_odds(np.concatenate([features(p) for p in pages])), ends[:-1])
    out = []
    for page, odds in zip(pages, log_odds):
        kept = decode(odds, [e.parent for e in page.elements])
        out.append(" ".join("".join(text for k, text in page.pieces if text == " " or kept[k]).split()))
    return out


class PageMaker:
    """Puts training pages together from paragraphs; every part is known to be main text or not."""

    def __init__(self, paragraphs: list[str], seed: int = 7):
        self.paragraphs = paragraphs or ["Text."]
        self.random = random.Random(seed)

    def _text(self, most: int | None = None) -> str:
        words = self.random.choice(self.paragraphs).split() or ["text"]
        return html.escape(" ".join(words[:most and self.random.randint(1, most)]))

    def _links(self, tag: str = "ul") -> str:
        count = self.random.randint(2, 9)
        if tag == "ul":
            return "<ul>" + "".join(f'<li><a href="/x">{self._text(3)}</a></li>' for _ in range(count)) + "</ul>"
        return " ".join(f'<a href="/x">{self._text(3)}</a>' for _ in range(count))

    def _marked(self, kind: str, tags: str, inside: str) -> str:
        """An element with a word of this kind in its class, id or role, or without one if its tag tells enough."""
        r = self.random
        tag = r.choice(tags.split())
        name = r.choice(HINTS[kind]) + r.choice(["", "", "-box", "-area", " wide", "_1"])
        plain = tag in ("nav", "footer", "header", "aside", "form", "article", "main") and r.random() < 0.5
        return f"<{tag}>{inside}</{tag}>" if plain else f'<{tag} {r.choice(["class", "class", "id"])}="{name}">{inside}</{tag}>'

    def boilerplate(self) -> str:
        r = self.random
        body = "".join(f"<p>{self._text()}</p>" for _ in range(r.randint(1, 3)))
        return r.choice([
            lambda: self._marked("menu", "nav nav div ul", self._links()),
            lambda: self._marked("frame", "header div", f"<h1>{self._text(4)}</h1>" * r.randint(0, 1) + self._links(r.choice(["ul", "p"]))),
            lambda: self._marked("frame", "aside aside div section", f"<h3>{self._text(3)}</h3>" + r.choice([self._links(), body])),
            lambda: self._marked("advert", "div div aside section", r.choice([self._text(), body, self._links("p")])),
            lambda: self._marked("notice", "div section aside", r.choice([self._text(30), f"<p>{self._text(30)}</p><button>OK</button>"])),
            lambda: self._marked("reader", "div section ol", f"<h3>{self._text(3)}</h3>" + "".join(
                f'<div class="{r.choice(["comment", "reply", "item"])}"><p>{self._text()}</p></div>' for _ in range(r.randint(1, 6)))),
            lambda: self._marked("links", "div section ul", r.choice([self._links(), self._links("p")])),
            lambda: self._marked("form", "form form div", f"<p>{self._text(8)}</p><label>{self._text(3)}</label><input name=q>"),
        ])()

    def closing(self) -> str:
        return self._marked("frame", "footer", r if (r := f"&copy; {self._text(25)}") and self.random.random() < 0.6 else self._links())

    def article(self) -> str:
        r = self.random
        parts = [f"<h1>{self._text(12)}</h1>"] * (r.random() < 0.8)
        for _ in range(r.choice([1, 1, 2, 3, 5, 9, 15])):
            parts.append(r.choice([
                *[lambda: f"<p>{self._text()}</p>"] * 8, lambda: f"<p><b>{self._text()}<br>", lambda: f"<p>{self._text(4)}</p>",
                lambda: f"<h2>{self._text(6)}</h2>", lambda: f"<blockquote><p>{self._text()}</p></blockquote>", lambda: f"<div>{self._text()}</div>",
                lambda: "<ul>" + "".join(f"<li>{self._text(20)}</li>" for _ in range(r.randint(2, 5))) + "</ul>",
                lambda: f"<table><tr><td>{self._text(5)}</td><td>{self._text(5)}</td></tr></table>", lambda: f"<pre>{self._text(30)}</pre>",
                lambda: f"<section><h2>{self._text(5)}</h2><p>{self._text()}</p></section>",
            ])())
        return "".join(f"\x01{p}\x02" if r.random() < 0.9 else f"\x01{p}\x02{self.boilerplate()}" for p in parts)

    def page(self) -> str:
        """Main parts stand between the characters 1 and 2."""
        r = self.random
        body = self._marked("text", "article article main div section", self.article()) if r.random() < 0.9 else f"<div>{self.article()}</div>"
        if r.random() < 0.3:
            body = f"<div>{body}{self.boilerplate() * r.randint(0, 1)}</div>"
        before = "".join(self.boilerplate() for _ in range(r.randint(0, 4)))
        after = "".join(self.boilerplate() for _ in range(r.randint(0, 3)))
        return f"<html><head><title>x</title></head><body>{before}{body}{after}{self.closing() * (r.random() < 0.8)}</body></html>"


def labelled(source: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a training page and, per element, whether main text lies in it."""
    page = read_page(source)
    inside, holds = False, np.zeros(len(page.elements))
    for k, text in page.pieces:
        for part in re.split("([\x01\x02])", text):
            if part in ("\x01", "\x02"):
                inside = part == "\x01"
            elif inside and part.strip():
                holds[k] = 1
    for k in range(len(holds) - 1, 0, -1):
        holds[page.elements[k].parent] = max(holds[page.elements[k].parent], holds[k])
    return features(read_page(source.replace("\x01", "").replace("\x02", ""))), holds


def fit_extractor(pages: DataFrame, key: str = "page_id", source: str = "html", most: int = TRAINING_PAGES, made: int = 1500) -> BoostedTrees:
    """Trees learned on ``made`` assembled pages, whose text comes from at most ``most`` pages of the corpus."""
    rows = pages.where(F.col(source).isNotNull()).select(F.xxhash64(key).alias("h"), F.col(source).alias("html"))
    # Keys are chosen first, so that only the chosen pages' texts move.
    chosen = rows.select("h").distinct().orderBy("h").limit(most)
    texts = sorted(r["html"] for r in rows.join(F.broadcast(chosen), "h").select("html").limit(most).collect())
    paragraphs = [p for t in texts for p in re.split(r"\s{2,}", " ".join(" " if x == " " else x for _, x in read_page(t).pieces)) if p.strip()]
    maker = PageMaker(paragraphs)
    rows, y = zip(*(labelled(maker.page()) for _ in range(made)))
    return boost(np.concatenate(rows), np.concatenate(y))


def extracted(source: Column, model: BoostedTrees) -> Column:
    """The main text of a page's HTML."""
    return per_texts(lambda: lambda group: main_texts([s.decode("utf-8", "replace") for s in group], model), "string", pa.string())(source)


def extract_pages(pages: DataFrame, key: str = "page_id", source: str = "html", model: BoostedTrees | None = None) -> DataFrame:
    """Per page its key and ``text``. Without a model, one is learned first. Other columns are not carried along."""
    return pages.select(F.col(key), extracted(F.col(source), model or fit_extractor(pages, key, source)).alias("text"))
