"""The main text of web pages, chosen by boosted trees over the nodes of the page.

A page becomes a tree of its block elements.  Every node is described by its place, its
tag, the words in its class, id and role, and how much text and link text its subtree
holds compared with its siblings and the page.  Trees estimate whether a node holds part
of the article.  Decoding then finds the likeliest choice in which a kept node never
stands inside a dropped one.

The trees are trained on pages composed from common layouts, whose text is invented.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.trees import BoostedTrees

ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that become nodes, by group.
GROUPS = {
    "article": ["article", "main"], "frame": ["nav", "footer", "aside", "menu"], "header": ["header"], "form": ["form", "fieldset", "dialog"],
    "list": ["ul", "ol", "dl"], "table": ["table"], "heading": ["h1", "h2", "h3", "h4", "h5", "h6"], "paragraph": ["p", "blockquote", "pre", "figure"],
    "box": ["div", "section", "body", "center", "details"],
}
GROUP_OF = {tag: i for i, tags in enumerate(GROUPS.values()) for tag in tags}
#: Elements that only separate blocks of text.
BREAKS = {"li", "dt", "dd", "tr", "td", "th", "hr", "caption", "figcaption", "html", "head", "summary", "address"}

_REST_OF_TAG = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"  # a quote counts only right after "="
_BLOCK_TAG = rf"</?(?:{'|'.join([*GROUP_OF, *sorted(BREAKS)])})[\s/>]"
#: Comments, elements without article text, and tags.  An element that is never closed ends at
#: the next block, except those whose content isn't markup.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(noscript|template|iframe|svg|select|button)(?=[\s/>]){_REST_OF_TAG}"
    rf"(?:(?<=/)>|>(?:(?:(?!<\2[\s/>]).)*?</\2\s*>|(?:(?!{_BLOCK_TAG}).)*+))"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_REST_OF_TAG}>)"
    r"|<[!?/][^>]*>|<[!?/a-z][^>]*\Z",
    re.S | re.I,
)
#: Words in class, id and role, by what they say about an element.
HINTS = {
    "content": ["article", "content", "post", "entry", "story", "main", "text", "prose", "body"],
    "menu": ["nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "toc", "tabs", "skip"],
    "frame": ["header", "footer", "masthead", "copyright", "legal", "contentinfo", "top", "bottom", "colophon"],
    "side": ["sidebar", "aside", "side", "related", "widget", "popular", "recommended", "share", "social", "tags", "complementary", "more", "trending"],
    "advert": ["ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner"],
    "notice": ["notice", "cookie", "cookies", "consent", "alert", "newsletter", "subscribe", "popup", "modal", "gdpr", "signup", "login", "search"],
    "comment": ["comment", "comments", "discussion", "replies", "reply", "respond", "disqus", "reviews"],
}
HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words}
N_GROUPS, N_HINTS = len(GROUPS), len(HINTS)


class Page:
    """The nodes of a page in document order, and its blocks of text with the node that holds each."""

    def __init__(self, html: str):
        self.parent, self.group, self.hints, self.depth = [-1], [GROUP_OF["body"]], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.links: list[int] = []
        stack, tags, buffer, linked, in_link, at = [0], ["body"], [], 0, False, 0
        for match in TOKEN.finditer(html):
            if match.start() > at:
                buffer.append(html[at : match.start()])
                linked += in_link and match.start() - at
            at = match.end()
            tag = (match[4] or "").lower()
            if tag == "a":
                in_link = not match[3]
            node = tag in GROUP_OF
            if not node and tag not in BREAKS:
                if tag == "br" or match[1] or match[2]:
                    buffer.append(" ")
                continue
            self._end_block(stack[-1], buffer, linked)
            buffer, linked = [], 0
            if not node or tag == "body":
                continue
            if match[3]:
                if tag in tags[1:]:
                    while tags.pop() != tag:
                        stack.pop()
                    stack.pop()
                continue
            if GROUP_OF[tags[-1]] in (GROUP_OF["p"], GROUP_OF["h1"]) and tags[-1] not in ("blockquote", "figure"):
                tags.pop()
                stack.pop()
            hints = 0
            if len(match[5]) > 1:
                for attribute in ATTRIBUTE.finditer(match[5]):
                    for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", attribute[1] or attribute[2] or attribute[3] or ""):
                        if (hint := HINT_OF.get(word.lower())) is not None:
                            hints |= 1 << hint
            self.parent.append(stack[-1])
            self.group.append(GROUP_OF[tag])
            self.hints.append(hints)
            self.depth.append(len(stack))
            stack.append(len(self.parent) - 1)
            tags.append(tag)
        self._end_block(stack[-1], [*buffer, html[at:]], linked)

    def _end_block(self, node: int, buffer: list[str], linked: int) -> None:
        text = "".join(buffer)
        if text and (text := " ".join(unescape(text).split())):
            self.blocks.append((node, text))
            self.links.append(min(linked, len(text)))

    def features(self) -> np.ndarray:
        """One row for each node."""
        n = len(self.parent)
        parent, own = np.array(self.parent), np.zeros((n, 4))
        for (node, text), linked in zip(self.blocks, self.links, strict=True):
            own[node] += len(text), linked, 1, text.count(".") + text.count(",")
        hints = (np.array(self.hints)[:, None] >> np.arange(N_HINTS)) & 1
        within, sums = hints.copy(), own.copy()
        place, children = np.zeros(n), np.zeros(n)
        for i in range(1, n):
            up = self.parent[i]
            within[i] |= within[up]
            place[i] = children[up]
            children[up] += 1
        for i in range(n - 1, 0, -1):
            sums[self.parent[i]] += sums[i]
        chars = sums[:, 0]
        above = np.maximum(parent, 0)
        group = np.eye(N_GROUPS)[self.group]
        return np.column_stack([
            group, group[above], hints, within, np.log1p(chars), np.log1p(chars / np.maximum(sums[:, 2], 1)), sums[:, 1] / np.maximum(chars, 1),
            np.log1p(sums[:, 2]), sums[:, 3] / np.maximum(chars, 1), chars / max(chars[0], 1), chars / np.maximum(chars[above], 1),
            self.depth, place, children[above], children,
        ])

    def chosen(self, p: np.ndarray) -> np.ndarray:
        """Which nodes to keep: the likeliest choice without a kept node inside a dropped one."""
        p = np.clip(p, 1e-4, 1 - 1e-4)
        keep, drop = np.log(p), np.log(1 - p)
        keep[0] = 0.0  # the page itself
        for i in range(len(p) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        kept = keep >= drop
        kept[0] = True
        for i in range(1, len(p)):
            kept[i] &= kept[self.parent[i]]
        return kept

    def text(self, kept: np.ndarray) -> str:
        return "\n\n".join(text for node, text in self.blocks if kept[node])


#: Marks article text in training pages.
MARK = "★"
#: Invented words of two to eight letters.
WORDS = [a + b for a in ("ba", "do", "li", "mer", "no", "sta", "tri", "ul") for b in ("", "n", "ra", "lo", "tis", "den", "mora", "selin")]


def training_page(rng: np.random.Generator) -> str:
    """A page in one of many layouts, with invented text; blocks of the article begin with the mark."""
    choose = lambda *options: options[rng.integers(len(options))]
    chance = lambda p: rng.random() < p
    word = lambda: WORDS[rng.integers(len(WORDS))]
    words = lambda n: " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), max(1, n)))
    sentence = lambda: words(int(rng.integers(1, 22))).capitalize() + "."
    prose = lambda: " ".join(sentence() for _ in range(rng.integers(1, 6)))
    link = lambda: f'<a href="/{word()}">{words(int(rng.integers(1, 4)))}</a>'

    def box(kind: str, tags: tuple[str, ...], inner: str, named: float = 0.95) -> str:
        tag = choose(*tags)
        name = choose(*HINTS[kind]) if tag in ("div", "section", "ul", "p") or chance(0.4) else ""
        name = name if chance(named) else ""
        return f"<{tag}{f' {choose("class", "id")}={chr(34)}{choose(word() + "-", "")}{name}{chr(34)}' if name else ''}>{inner}</{tag}>"

    def menu() -> str:
        items = "".join(f"<li>{link()}</li>" for _ in range(rng.integers(2, 9)))
        return box("menu", ("nav", "div", "nav"), f"<ul>{items}</ul>")

    def some(*makers) -> str:
        return "".join(make() for make in makers if chance(0.5))

    side = lambda: box("side", ("aside", "div", "section"), f"<h3>{words(2)}</h3>" + choose(f"<p>{prose()}</p>", "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(4)) + "</ul>"))
    advert = lambda: box("advert", ("div", "section", "aside"), choose(prose(), f"<p>{prose()}</p>", link()))
    notice = lambda: box("notice", ("div", "section", "p"), choose(prose(), f"<p>{prose()}</p>"))
    form = lambda: f"<form><p>{sentence()}</p><label>{word()}</label><input name='{word()}'></form>"
    comments = lambda: box("comment", ("section", "div"), "".join(f"<{t}><p>{prose()}</p></{t}>" for t in [choose("div", "article", "div class='comment'")] for _ in range(rng.integers(1, 5))))
    top = lambda: box("frame", ("header", "header", "div"), choose(f"<h1>{words(2)}</h1>", f"<p>{sentence()}</p>", link()) + choose("", menu()))
    bottom = lambda: box("frame", ("footer", "footer", "div"), choose(f"&copy; {words(3)}. {prose()}", f"<p>{prose()}</p>", link() + link()))
    block = lambda: choose(
        *[lambda: f"<p>{MARK}{prose()}</p>"] * 6, lambda: f"<p>{MARK}{sentence()}", lambda: f"<h2>{MARK}{words(3)}</h2>", lambda: f"<div>{MARK}{prose()}</div>",
        lambda: f"<ul><li>{MARK}{sentence()}</li><li>{MARK}{sentence()}</li></ul>", lambda: f"<blockquote><p>{MARK}{prose()}</p></blockquote>",
        lambda: f"<p>{MARK}{words(4)} {link()} {prose()}</p>", lambda: f"<table><tr><td>{MARK}{word()}<td>{MARK}{sentence()}</table>",
    )()
    title = choose("", f"<h1>{MARK}{words(int(rng.integers(1, 9)))}</h1>", f"<header><h1>{MARK}{words(5)}</h1></header>", f"<h1>{MARK}{sentence()}</h1>")
    inside = "".join(block() + (choose(advert, side, notice)() if chance(0.08) else "") for _ in range(rng.integers(0, 12)))
    article = box("content", ("article", "article", "main", "div"), title + inside + some(comments) * chance(0.3))
    middle = some(notice, advert, side) + article + some(comments, side, advert, form)
    if chance(0.4):
        middle = f"<div{choose('', ' id=wrapper', ' class=container', ' id=page')}>{middle}</div>"
    return f"<html><head><title>{word()}</title></head><body>{some(notice, top)}{some(menu)}{middle}{some(notice)}{bottom() if chance(0.8) else ''}</body></html>"


@cache
def trained_trees(pages: int = 800, seed: int = 3) -> BoostedTrees:
    """Trees fitted on ``pages`` composed pages; a node's label is whether it holds article text."""
    rng = np.random.default_rng(seed)
    x, y = [], []
    for _ in range(pages):
        page = Page(training_page(rng))
        held, filled = np.zeros(len(page.parent)), np.zeros(len(page.parent))
        for node, text in page.blocks:
            held[node] += MARK in text
            filled[node] += 1
        for i in range(len(held) - 1, 0, -1):
            held[page.parent[i]] += held[i]
            filled[page.parent[i]] += filled[i]
        rows = filled > 0
        x.append(page.features()[rows])
        y.append(held[rows] > 0)
    return BoostedTrees(depth=4, rounds=50).fit(np.concatenate(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The article text of each page; empty where there is none."""
    parsed = [Page(html) for html in pages]
    if not parsed:
        return []
    rows = [page.features() for page in parsed]
    parts = np.split(trees.predict(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
    return [page.text(page.chosen(p)) for page, p in zip(parsed, parts, strict=True)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id, url, text, n_chars``.

    Blocks of text are joined by an empty line, in page order; white space within a block
    becomes one space.  What browsers show only without scripts (``noscript``) is left out, like
    other notices.  One row per input row; null and empty pages have an empty text.
    """
    trees = trained_trees()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start : start + 500]
                texts = main_texts([html or "" for html in part["html"]], trees)
                yield pd.DataFrame({"page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(), "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
