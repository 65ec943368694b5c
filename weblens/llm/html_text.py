"""Main text of web pages, chosen by boosted trees over their document tree.

Each block element gets features of its subtree, names, depth and siblings;
trees tell how likely it holds main text.  A second pass over the document
tree picks the most likely choice in which whatever stands inside a dropped
element is dropped too.  The trees are fitted on generated pages of many
layouts (``sample_pages``), whose main text is known.
"""

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.boosted_trees import BoostedTrees
from weblens.llm.expressions import table
from weblens.llm.sample_pages import MAIN_TEXT, sample_pages

#: Elements that start a block of their own, in groups that share a feature.
TAG_GROUPS = [
    ["p", "blockquote", "pre", "figcaption"], ["h1", "h2"], ["h3", "h4", "h5", "h6"], ["ul", "ol", "dl"], ["li", "dt", "dd"],
    ["article"], ["main"], ["section"], ["div", "center"], ["nav", "menu"], ["header"], ["footer"], ["aside"], ["form", "fieldset"],
    ["table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"], ["html", "body", "figure", "address", "details", "summary", "dialog", "hr"],
]
TAG_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags}
#: Words in class, id and role names that tell what an element is for.
NAME_GROUPS = [
    {"article", "content", "main", "post", "entry", "story", "body", "text"},
    {"nav", "navbar", "menu", "navigation", "breadcrumb", "breadcrumbs", "pagination", "toc"},
    {"header", "masthead", "topbar", "banner", "logo", "branding"}, {"footer", "copyright", "legal", "bottom", "colophon"},
    {"sidebar", "side", "aside", "related", "widget", "recommended", "popular", "complementary"},
    {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion"},
    {"cookie", "cookies", "notice", "consent", "alert", "popup", "modal", "gdpr", "overlay"},
    {"form", "search", "login", "signup", "newsletter", "subscribe", "contact"},
    {"comment", "comments", "reply", "replies", "discussion", "respond", "disqus"}, {"share", "social", "tags", "meta", "author", "byline"},
]
NAME_GROUP = {name: i for i, names in enumerate(NAME_GROUPS) for name in names}
UNSEEN = {"script", "style", "noscript", "template", "svg", "head", "title", "button", "select", "textarea", "iframe", "object", "math", "canvas"}
VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: An opening element of the first kind ends an open one of the second.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME = re.compile("[a-z]+")


class PageTree(HTMLParser):
    """Block elements of a page, and its texts in order with the element each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.groups, self.names, self.inputs = [-1], [TAG_GROUP["html"]], [0], [0]
        self.open: list[tuple[str, int]] = []
        self.unseen = self.links = 0
        self.texts: list[tuple[int, list[str]]] = []
        self.linked: list[int] = [0]
        self.fresh = True
        self.feed(html)
        self.close()

    @property
    def at(self) -> int:
        return self.open[-1][1] if self.open else 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "input":
                self.inputs[self.at] += 1
            elif tag == "hr":
                self.fresh = True
            else:
                self.handle_data(" ")
            return
        if tag == "body":
            self._close_unseen()
        if tag in UNSEEN:
            self.unseen += 1
            self.open.append((tag, self.at))
            return
        if tag == "a":
            self.links += 1
        if tag not in TAG_GROUP:
            self.open.append((tag, self.at))
            return
        self._end_implied(tag)
        names = 0
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in NAME.findall(value.lower()):
                    names |= 1 << NAME_GROUP[name] if name in NAME_GROUP else 0
        self.parents.append(self.at)
        self.groups.append(TAG_GROUP[tag])
        self.names.append(names)
        self.inputs.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.fresh = True

    def _close_unseen(self) -> None:
        """A page body ends a head that was never closed."""
        while self.unseen:
            self._pop(len(self.open) - 1)

    def _end_implied(self, tag: str) -> None:
        """Blocks end an open paragraph; list items and table cells end the one before."""
        ended = ENDED_BY.get(tag, set())
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == "p" or name in ended:
                self._pop(k)
                if name == "p" and ended:
                    continue
                return
            if name in TAG_GROUP:
                return

    def _pop(self, k: int) -> None:
        for name, _ in self.open[k:]:
            self.unseen -= name in UNSEEN
            self.links -= name == "a"
        del self.open[k:]

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == tag:
                self.fresh |= tag in TAG_GROUP
                self._pop(k)
                return
            if name in TAG_GROUP and tag not in TAG_GROUP:
                return

    def handle_data(self, data):
        if self.unseen:
            return
        if self.fresh or self.texts[-1][0] != self.at:
            self.texts.append((self.at, []))
            self.fresh = False
        self.texts[-1][1].append(data)
        if self.links:
            self.linked[self.at] += len(data.strip())

    def blocks(self) -> list[tuple[int, str]]:
        """Texts with white space made single spaces, empty ones left out."""
        return [(node, text) for node, parts in self.texts if (text := " ".join("".join(parts).split()))]


def node_features(tree: PageTree, blocks: list[tuple[int, str]]) -> np.ndarray:
    """One row per element: subtree sizes and densities, names, depth and siblings."""
    n = len(tree.parents)
    own = np.zeros((n, 5))
    own[:, 3], own[:, 4] = tree.linked, tree.inputs
    for node, text in blocks:
        own[node, :3] += (len(text), 1, text.count(".") + text.count(","))
    whole, inside = own.tolist(), [1] * n
    depth, above, place, children = [0] * n, [0] * n, [0] * n, [0] * n
    for k in range(1, n):
        parent = tree.parents[k]
        depth[k] = depth[parent] + 1
        above[k] = above[parent] | tree.names[parent] | 1 << (12 + tree.groups[parent])
        place[k] = children[parent]
        children[parent] += 1
    for k in range(n - 1, 0, -1):
        parent = tree.parents[k]
        inside[parent] += inside[k]
        whole[parent] = [a + b for a, b in zip(whole[parent], whole[k], strict=True)]
    total = max(1.0, whole[0][0])
    rows = np.zeros((n, 11 + len(TAG_GROUPS) * 2 + len(NAME_GROUPS) * 2), np.float32)
    for k in range(n):
        chars, texts, marks, linked, inputs = whole[k]
        siblings = children[tree.parents[k]] if k else 1
        around = whole[tree.parents[k]][0] if k else chars
        rows[k, :11] = (
            chars, chars / total, chars / max(1, texts), marks / max(1, chars), linked / max(1, chars), inputs,
            depth[k], inside[k], siblings, place[k] / siblings, chars / max(1, around),
        )
    bits = np.arange(len(NAME_GROUPS))
    names, ups = np.array(tree.names), np.array(above)
    at = 11
    rows[np.arange(n), at + np.array(tree.groups)] = 1
    rows[:, at + len(TAG_GROUPS) : at + 2 * len(TAG_GROUPS)] = (ups[:, None] >> (12 + np.arange(len(TAG_GROUPS)))) & 1
    at += 2 * len(TAG_GROUPS)
    rows[:, at : at + len(bits)] = (names[:, None] >> bits) & 1
    rows[:, at + len(bits) :] = (ups[:, None] >> bits) & 1
    return rows


def kept_elements(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of elements in which no kept one stands inside a dropped one.

    Upwards, an element is worth its own log-odds and those of the children worth
    keeping; downwards, it stays if it is worth something and its parent stays.
    """
    worth = log_odds.tolist()
    for k in range(len(parents) - 1, 0, -1):
        worth[parents[k]] += max(0.0, worth[k])
    kept = np.zeros(len(parents), bool)
    kept[0] = worth[0] > 0
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and worth[k] > 0
    return kept


@lru_cache(maxsize=1)
def fit_page_model(pages: int = 800) -> BoostedTrees:
    """Boosted trees fitted on so many generated pages; always the same."""
    rows, labels = [], []
    for html in sample_pages(pages):
        tree = PageTree(html)
        blocks = tree.blocks()
        main = np.zeros(len(tree.parents), bool)
        for node, text in blocks:
            main[node] |= MAIN_TEXT in text
        for k in range(len(main) - 1, 0, -1):
            main[tree.parents[k]] |= main[k]
        rows.append(node_features(tree, blocks))
        labels.append(main)
    return BoostedTrees().fit(np.concatenate(rows).astype(float), np.concatenate(labels).astype(float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty for pages without one."""
    trees = [PageTree(html or "") for html in pages]
    blocks = [t.blocks() for t in trees]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([node_features(t, b) for t, b in zip(trees, blocks, strict=True)]))
    found, at = [], 0
    for tree, texts in zip(trees, blocks, strict=True):
        kept = kept_elements(tree.parents, odds[at : at + len(tree.parents)])
        at += len(tree.parents)
        found.append("\n".join(text for node, text in texts if kept[node]))
    return found


def extract_text(pages: DataFrame, html: str = "html", output: str = "text", model: BoostedTrees | None = None) -> DataFrame:
    """Pages with a column ``output``: the main text, blocks joined by line breaks.

    NULL, empty and text-free pages give an empty text.  A column named ``output``
    is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_page_model())

    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        found: list[str] = []
        for start in range(0, len(values), 200):
            found += main_texts(values.iloc[start : start + 200].tolist(), shared.value)
        return pd.Series(found, dtype=object)

    return pages.withColumn(output, extracted(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    extracted = extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
