"""Main text of web pages: boosted trees judge every block element of the page
tree, and the best set of elements in which no kept one lies in a dropped one
gives the text."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasflow.llm.boosting import BoostedTrees
from gasflow.llm.layouts import labelled_pages
from gasflow.llm.words import chunks

TRAINING_PAGES = 400

# As in browsers, a quote opens a quotation only where an attribute's value begins.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+)>"""
    r"""|<[!?/][^>]*>""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not page text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object", "select", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends an open element of these names, up to the nearest of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Kinds of elements, told by tag names and by words in class, id and role.
KINDS = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs toolbar tabs pagination pager toc skip links",
    "header": "header masthead topbar top logo branding banner head",
    "footer": "footer foot bottom copyright colophon legal imprint",
    "side": "aside sidebar side rail widget widgets related recommended popular trending more complementary",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion promoted teaser",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog warning message privacy",
    "form": "form search login signup subscribe newsletter button input fieldset contact poll survey",
    "comment": "comment comments reply replies respond discussion disqus feedback reviews thread",
    "share": "share sharing social follow facebook twitter tools meta tags",
    "article": "article main content post entry story body text page copy",
}
KIND_OF = {word: k for k, words in enumerate(KINDS.values()) for word in words.split()}
TAG_GROUPS = ({"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"}, {"table", "tr", "td"}, {"div", "section"})


class Page:
    """The block elements of a page in page order, and its pieces of text."""

    def __init__(self, source: str):
        self.tag, self.parent, self.depth, self.kinds = ["#page"], [-1], [0], [0]
        self.words, self.chars, self.link_chars, self.ends, self.inline = [0], [0], [0], [0], [0]
        self.pieces: list[tuple[int, int, str]] = []  # element, block and text
        self.open: list[tuple[str, int]] = [("#page", 0)]
        self.block = self.links = 0
        at, size = 0, len(source)
        while at < size:
            m = TAG.search(source, at)
            self.text(source[at : m.start() if m else size])
            if not m:
                break
            at = m.end()
            if m[2]:
                name = m[2].lower()
                if m[1]:
                    self.close(name)
                elif name in RAW:
                    if name != "svg" or not m[3].endswith("/"):
                        end = self.raw_end(name).search(source, at)
                        at = end.end() if end else size
                    self.block += name not in INLINE
                else:
                    self.start(name, m[3])

    def raw_end(self, name: str) -> re.Pattern:
        """What ends an element of RAW: its closing tag. An option may lack
        that and then ends before the next one or where an open element closes."""
        end = f"</{name}\\b[^>]*>"
        if name == "option":
            around = "|".join({re.escape(above) for above, _ in self.open})
            end += f"|(?=<(?:option|optgroup)\\b|</(?:{around})\\b)"
        return re.compile(end, re.IGNORECASE)

    def text(self, text: str) -> None:
        if not text or text.isspace() and not self.pieces:
            return
        text = html.unescape(text) if "&" in text else text
        node, n = self.open[-1][1], len(text.strip())
        self.pieces.append((node, self.block, text))
        self.words[node] += text.count(" ") + 1 if n else 0
        self.chars[node] += n
        self.link_chars[node] += n if self.links else 0
        self.ends[node] += text.count(".") + text.count("?") + text.count("!")

    def start(self, name: str, attributes: str) -> None:
        if name in INLINE:
            node = self.open[-1][1]
            self.inline[node] += 1
            if name == "br":
                self.pieces.append((node, self.block, " "))
            elif name not in VOID:
                self.open.append((name, node))
                self.links += name == "a"
            return
        self.block += 1
        self.end_open({"p"}, {"td", "th", "li", "button", "blockquote", "article", "section", "div"})
        if name in ENDS:
            self.end_open(*ENDS[name])
        if name in VOID:
            return
        parent = self.open[-1][1]
        kinds = 1 << KIND_OF[name] if name in KIND_OF else 0
        for value in NAMES.findall(attributes) if attributes else ():
            for word in NAME_PART.findall(value):
                if (kind := KIND_OF.get(word.lower())) is not None:
                    kinds |= 1 << kind
        self.open.append((name, len(self.tag)))
        for column, value in ((self.tag, name), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.kinds, kinds)):
            column.append(value)
        for column in (self.words, self.chars, self.link_chars, self.ends, self.inline):
            column.append(0)

    def end_open(self, names: set[str], limit: set[str]) -> None:
        """Close the innermost open element of these names, if no element of
        the limit stands inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            name = self.open[k][0]
            if name in names:
                return self.cut(k)
            if name in limit:
                return None

    def close(self, name: str) -> None:
        self.block += name not in INLINE
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == name:
                return self.cut(k)
            if name in INLINE and self.open[k][0] not in INLINE:
                return None

    def cut(self, k: int) -> None:
        self.links -= sum(name == "a" for name, _ in self.open[k:])
        del self.open[k:]

    def features(self) -> np.ndarray:
        """A row for each element: its kinds and its ancestors', tag group,
        depth, size and densities of its subtree, and how its siblings look."""
        n = len(self.tag)
        parent = np.array(self.parent)
        sums = np.array([self.words, self.chars, self.link_chars, self.ends, self.inline, [1] * n], float)
        above = list(self.kinds)
        order = [0] * n  # among the parent's elements
        children = [0] * n
        for k in range(1, n):
            p = self.parent[k]
            above[k] |= above[p]
            order[k] = children[p]
            children[p] += 1
        for k in range(n - 1, 0, -1):
            sums[:, self.parent[k]] += sums[:, k]
        words, chars, links, ends, inline, elements = sums
        up = np.maximum(parent, 0)
        siblings = np.maximum(np.array(children)[up], 1)
        bits = lambda values: (np.array(values)[:, None] >> np.arange(len(KINDS)) & 1).T
        groups = [[tag in group for tag in self.tag] for group in TAG_GROUPS]
        return np.array([
            *bits(self.kinds), *bits(above), *groups, np.array(self.depth), np.log1p(words), chars / elements,
            links / np.maximum(chars, 1), ends / np.maximum(words, 1), inline / elements, np.log1p(elements),
            np.array(order) / siblings, np.log1p(siblings), words * siblings / np.maximum(words[up], 1), chars / np.maximum(chars[0], 1),
        ], float).T

    def kept(self, log_odds: np.ndarray) -> np.ndarray:
        """The elements of the likeliest choice in which every kept element's
        parent is kept too. The page itself always is."""
        gain = log_odds.copy()
        for k in range(len(gain) - 1, 0, -1):
            if gain[k] > 0:
                gain[self.parent[k]] += gain[k]
        keep = gain > 0
        keep[0] = True
        for k in range(1, len(keep)):
            keep[k] &= keep[self.parent[k]]
        return keep

    def main_text(self, keep: np.ndarray) -> str:
        """The kept elements' text: one line for each block, white space as one space."""
        lines: dict[int, list[str]] = {}
        for node, block, text in self.pieces:
            if keep[node]:
                lines.setdefault(block, []).append(text)
        return "\n".join(line for parts in lines.values() if (line := " ".join("".join(parts).split())))


@lru_cache(maxsize=1)
def learn(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Learns from generated layouts, in which each main text is marked: an
    element is right if it holds some of it."""
    x, y = [], []
    for source, mark in labelled_pages(pages):
        page = Page(source)
        right = np.zeros(len(page.tag), bool)
        for node, _, text in page.pieces:
            right[node] |= mark in text
        for k in range(len(right) - 1, 0, -1):
            right[page.parent[k]] |= right[k]
        x.append(page.features())
        y.append(right)
    return BoostedTrees(np.concatenate(x), np.concatenate(y).astype(float))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page (page_id, url, html).

    A null or empty html gives an empty text. Other columns are ignored;
    repeated rows give repeated results.
    """
    model = learn()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            found = [Page(source or "") for source in batch["html"].to_pylist()]
            odds = model.log_odds(np.concatenate([page.features() for page in found]))
            odds = np.split(odds, np.cumsum([len(page.tag) for page in found])[:-1])
            texts = [page.main_text(page.kept(o)) for page, o in zip(found, odds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    columns = F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    return pages.select(*columns).mapInArrow(rows, "page_id long, url string, text string")
