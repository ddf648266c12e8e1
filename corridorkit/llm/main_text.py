"""Main text of web pages, chosen by boosted trees over the elements of the page.

Every element and every block of text gets a chance of holding main text, from its text and
link density, its depth, its siblings and the words in its tag and attributes. The most
likely choice for the page as a whole is taken in which nothing is kept inside an element that is dropped.

The trees learn from layouts whose main text is known: text blocks of some real pages, set in markup
drawn from the elements and names that sites commonly use.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corridorkit.llm.batches import with_text_columns
from corridorkit.llm.boosting import BoostedTrees

# Different pages that lend their texts, at most, each of at most SAMPLE_CHARS; pages laid out from these texts.
SAMPLE_PAGES, SAMPLE_CHARS, LAYOUTS = 300, 500_000, 500

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|title)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*+)>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Elements without main text. One that is never closed ends where the next block begins.
SKIPPED = frozenset("svg select button object math".split())
CLOSINGS = re.compile(r"</(svg|select|button|object|math)\s*>", re.IGNORECASE)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
# An opening tag ends an open element of these names, unless one of the last stands between.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}

# What words in tags, classes, ids and roles say about an element.
MEANINGS = {
    "content": "article main content post entry story body text blog news",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip tabs",
    "header": "header masthead banner top logo branding",
    "footer": "footer foot bottom copyright colophon legal contentinfo",
    "aside": "aside sidebar side rail complementary widget widgets",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe message",
    "comments": "comment comments reply replies discussion disqus respond responses",
    "form": "form search login signup contact input",
    "related": "related recommended share sharing social tags more popular trending",
}
MEANING_OF = {w: k for k, words in enumerate(MEANINGS.values()) for w in words.split()}


class Page:
    """Elements and text blocks of a page in order; element 0 is the page, and a parent stands before its children."""

    def __init__(self, source: str) -> None:
        self.parents, self.depths, self.meanings, self.texts, self.linked, self.marked = [0], [0], [0], [None], [0], [False]
        self.stack, self.open = [("", 0)], Counter()
        self.run, self.in_link, self.link_chars = [], False, 0
        last = {found[1].lower(): found.start() for found in CLOSINGS.finditer(source)}
        end, skipped = 0, ""
        # No tag can end behind the last bracket, and none should be looked for there.
        cut = source.rfind(">") + 1
        source = source[:cut] + source[cut:].partition("<!--")[0].replace("<", "&lt;")
        for found in MARKUP.finditer(source):
            if not skipped:
                self.add_text(source[end : found.start()])
            end = found.end()
            tag, closing = (found[3] or "").lower(), bool(found[2])
            if skipped:
                closed = last.get(skipped, -1) >= found.start()
                if tag == skipped and closing or not closed and tag in BLOCKS:
                    skipped = ""
                if not tag or tag in SKIPPED or closed:
                    continue
            if skipped:
                continue
            if tag in SKIPPED:
                if not closing and not (found[4].endswith("/") and tag in ("svg", "math")):
                    skipped = tag
            elif tag:
                self.add_tag(tag, closing, found[4])
        if not skipped:
            self.add_text(source[end:])
        self.end_block()

    def add_text(self, raw: str) -> None:
        """Text of the current block."""
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.run.append(text)
            self.link_chars += len(text) * self.in_link

    def add_node(self, meaning: int, text: str | None, marked: bool) -> int:
        """A new child of the open element."""
        parent = self.stack[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.meanings.append(meaning)
        self.texts.append(text)
        self.linked.append(0 if text is None else min(len(text), self.link_chars))
        self.marked.append(marked or self.marked[parent])
        return len(self.parents) - 1

    def end_block(self) -> None:
        """Close the current block; one that holds more than white space becomes a node."""
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self.add_node(0, text, False)
            self.run, self.link_chars = [], 0

    def add_tag(self, tag: str, closing: bool, attributes: str) -> None:
        """Open or close an element; inline ones only mark links and spaces."""
        if tag in INLINE:
            if tag == "a":
                self.in_link = not closing
            elif tag == "br":
                self.run.append(" ")
            return
        self.end_block()
        if closing:
            if self.open[tag]:
                self.close((tag,), ())
            return
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.open[t] for t in ended):
            self.close(ended, within)
        if self.open["p"]:
            self.close(("p",), ("table", "button"))
        if tag in EMPTY:
            return
        names = " ".join(x for found in NAMES.findall(attributes) for x in found) if attributes else ""
        meaning = 0
        for word in [tag, *NAME_WORDS.findall(names)]:
            if (k := MEANING_OF.get(word.lower())) is not None:
                meaning |= 1 << k
        self.stack.append((tag, self.add_node(meaning, None, "main-text" in attributes)))
        self.open[tag] += 1

    def close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """Close elements down to the last open one of ``tags``, unless one of ``within`` is met first."""
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in tags:
                for tag, _ in self.stack[at:]:
                    self.open[tag] -= 1
                del self.stack[at:]
                return
            if self.stack[at][0] in within:
                return


class Elements:
    """The nodes of several pages in one table, with their features."""

    def __init__(self, pages: list[Page]) -> None:
        sizes = [len(p.parents) for p in pages]
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        join = lambda name: np.concatenate([np.array(getattr(p, name), np.int64) for p in pages])
        self.parents = join("parents") + np.repeat(self.first[:-1], sizes)
        self.depths, own = join("depths"), join("meanings")
        texts = [t for p in pages for t in p.texts]
        self.is_text = np.array([t is not None for t in texts])
        order = np.argsort(self.depths, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(self.depths))[:-1])
        chars = np.array([len(t or "") for t in texts], float)
        stops = np.array([sum(map(t.count, ".,;!?")) if t else 0 for t in texts], float)
        total, links, marks, nodes, blocks = map(self.summed, (chars, join("linked").astype(float), stops, np.ones(len(texts)), self.is_text.astype(float)))
        above = own.copy()
        for level in self.levels[1:]:
            above[level] |= above[self.parents[level]]
        children = np.bincount(self.parents, minlength=len(texts)) - (self.depths == 0)
        starts = np.repeat(self.first[:-1], sizes)
        flags = lambda bits: (bits[:, None] >> np.arange(len(MEANINGS)) & 1).astype(float)
        self.features = np.column_stack([
            self.depths, self.is_text, np.log1p(total), links / (total + 1), marks / (total + 1), np.log1p(total / nodes), np.log1p(total / (blocks + 1e-9)),
            children, children[self.parents], total / (total[self.parents] + 1), total / (total[starts] + 1),
            (np.arange(len(texts)) - starts) / np.repeat(sizes, sizes), np.log1p(total[self.parents]), links[self.parents] / (total[self.parents] + 1),
            flags(own), flags(above),
        ])

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node and all below it."""
        total = values.copy()
        for level in self.levels[:0:-1]:
            np.add.at(total, self.parents[level], total[level])
        return total

    def kept(self, chance: np.ndarray) -> np.ndarray:
        """The most likely choice of nodes in which a kept node's parent is kept too."""
        chance = np.clip(chance, 1e-6, 1 - 1e-6)
        drop, keep = self.summed(np.log(1 - chance)), np.log(chance)
        for level in self.levels[:0:-1]:
            np.add.at(keep, self.parents[level], np.maximum(keep, drop)[level])
        chosen = keep > drop
        for level in self.levels[1:]:
            chosen[level] &= chosen[self.parents[level]]
        return chosen


def layout(texts: list[str], draw: np.random.Generator) -> str:
    """A page of usual parts around a main text, which is marked by an attribute that no feature reads."""
    some = lambda options: options[draw.integers(len(options))]
    prose = lambda: html.escape(some(texts))
    words = lambda n: " ".join(some(texts).split()[:n])
    links = lambda n: "<ul>" + "".join(f'<li><a href="#">{html.escape(words(draw.integers(1, 5)))}</a></li>' for _ in range(n)) + "</ul>"
    named = lambda tag, names: f'<{tag} {some(["class", "id"])}="{some(names.split())}">'

    def part(meaning: str, tags: str, inside: str) -> str:
        tag = some(tags.split())
        own = named(tag, MEANINGS[meaning]) if tag in ("div", "section", "ul") or draw.random() < 0.3 else f"<{tag}>"
        return f"{own}{inside}</{tag}>"

    few = lambda low, high: range(int(draw.integers(low, high)))
    extras = {
        "navigation": lambda: part("navigation", "nav nav div", links(draw.integers(2, 12))),
        "header": lambda: part("header", "header div", f"<div>{words(4)}</div>" + (links(4) if draw.random() < 0.5 else "")),
        "advert": lambda: part("advert", "div div aside", some([prose, lambda: words(12)])()),
        "notice": lambda: part("notice", "div section", f"<p>{some([prose, lambda: words(15)])()}</p><a href='#'>{words(1)}</a>"),
        "aside": lambda: part("aside", "aside div", f"<h3>{words(3)}</h3>" + some([lambda: links(5), lambda: f"<p>{prose()}</p>"])()),
        "comments": lambda: part("comments", "div section", f"<h3>{words(2)}</h3>" + "".join(f"<div><b>{words(1)}</b><p>{prose()}</p></div>" for _ in few(1, 6))),
        "form": lambda: part("form", "form form div", f"<p>{words(6)}</p><input type=text>"),
        "related": lambda: part("related", "div aside section", f"<h3>{words(3)}</h3>{links(4)}"),
        "footer": lambda: part("footer", "footer footer div", f"&copy; {some([lambda: words(10), prose])()}" + (links(4) if draw.random() < 0.4 else "")),
    }
    pick = lambda names, share: "".join(extras[n]() for n in names.split() if draw.random() < share)
    body = f"<h1 main-text>{html.escape(words(9))}</h1>" if draw.random() < 0.9 else ""
    for _ in few(1, 14):
        body += some([
            lambda: f"<p main-text>{prose()}</p>", lambda: f"<p main-text>{prose()}</p>", lambda: f"<p main-text>{html.escape(words(draw.integers(1, 6)))}</p>",
            lambda: f"<p main-text><b>{html.escape(words(12))}<br>", lambda: f"<h2 main-text>{html.escape(words(4))}</h2>", lambda: f"<blockquote main-text>{prose()}</blockquote>",
            lambda: "<ul main-text>" + "".join(f"<li>{html.escape(words(9))}</li>" for _ in few(2, 6)) + "</ul>",
        ])()
        if draw.random() < 0.04:
            body += extras[some(["advert", "related", "notice", "form"])]()
    tag = some("article article main div div section".split())
    holder = f"<{tag}>" if draw.random() < 0.4 else named(tag, MEANINGS["content"])
    inside = f"{holder}{body}{pick('related comments', 0.15)}</{tag}>"
    if draw.random() < 0.3:
        inside = f"<div>{inside}{pick('aside', 0.6)}</div>"
    return f"<html><body>{pick('notice header navigation advert form', 0.5)}{inside}{pick('advert related comments aside notice footer', 0.5)}"


def sample_sources(pages: DataFrame, source: str) -> list[str]:
    """The sources of ``SAMPLE_PAGES`` different pages, the same ones however the pages are dealt.

    They are chosen by their hashes alone, so whole pages leave their partitions only once they are chosen.
    """
    hashed = pages.select(F.col(source).alias("source"), F.xxhash64(source).alias("hash")).where(F.length("source").between(1, SAMPLE_CHARS))
    chosen = [row[0] for row in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).collect()]
    return [row[0] for row in hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("source")).select("min(source)").collect()]


def fit(pages: DataFrame, source: str = "html", seed: int = 3) -> BoostedTrees:
    """Trees that tell main text, learned from ``LAYOUTS`` layouts of the texts of some pages."""
    texts = sorted({t[:2_000] for page in sample_sources(pages, source) for t in Page(page).texts if t and len(t) > 30}) or ["No text to learn from, so any sentence will do."]
    draw = np.random.default_rng(seed)
    made = [Page(layout(texts, draw)) for _ in range(LAYOUTS)]
    table = Elements(made)
    marked = np.concatenate([np.array(p.marked) for p in made]) & table.is_text
    return BoostedTrees().fit(table.features, (table.summed(marked.astype(float)) > 0).astype(float))


def main_texts(sources: list[str], trees: BoostedTrees) -> list[str]:
    """The main text of each page: its kept blocks in order, with an empty line between."""
    pages = [Page(s) for s in sources]
    table = Elements(pages)
    kept = table.kept(trees.chance(table.features)) & table.is_text
    return ["\n\n".join(p.texts[i] for i in np.flatnonzero(kept[a:b])) for p, a, b in zip(pages, table.first, table.first[1:])]


def with_main_text(pages: DataFrame, trees: BoostedTrees, source: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each instead of its source; a null or empty page has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)  # of fixed size

    def prepare() -> Callable[[list[str]], tuple[list[str]]]:
        return lambda sources: (main_texts(sources, shared.value),)

    return with_text_columns(pages, source, T.StructType([T.StructField(name, T.StringType())]), prepare)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page and its length; repeated rows are returned as often as they come."""
    return with_main_text(pages.select("page_id", "url", "html"), fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
