"""Extract a web page's main text by the composite density of its elements.

Every element gets a density: its characters per tag, weighted up when few of them stand in
links. An element's density sum adds the densities of the blocks directly in it; it is highest for
the element that holds the article's paragraphs side by side. If it stands in an article element,
all of that is main text, short parts included; otherwise headings and plain paragraphs beside
it and its wrappers are. The lowest density on the way from the densest element up to the body is the
threshold that other parts of the page have to reach to count as main text too. Elements that by name or label never belong to an article (menus,
footers, forms, adverts, comments, scripts) are left out before densities are computed. A form
or a labelled element that holds most of the page's text is a wrapper around it and stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.S)
_LABEL = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe noframes noembed xmp".split())
# Elements that never hold article text.
_DROPPED = _RAW | frozenset("head nav footer aside button select template svg canvas object audio video dialog menu".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr img".split())
_CLOSES_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
                      "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
# An opening tag ends an open element of one of these names, unless a boundary stands between.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
_BOUNDARIES = frozenset("ul ol dl table article main section div body".split())
# Words in an element's class, id or role that mark menus, notices, adverts and comments.
_MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                   "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
                   "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Parts of an article that may be too short to be dense.
_SHORT_PARTS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote".split())
_NEVER_MARKED = frozenset(("html", "body", "article", "main"))


class _Page:
    """The page's elements in document order, without the dropped ones, and their pieces of text."""

    def __init__(self, source: str):
        self.names, self.parents, self.ends = ["#page"], [-1], [0]
        self.pieces: list[tuple[int, str]] = []
        self.marked: list[int] = []  # Forms and elements with a label in _MARKS.
        stack, names = [0], ["#page"]  # The open elements; a dropped one and all below it have number -1.
        opened = {"#page": 1}
        skipping = 0  # The depth of the outermost dropped element, 0 if none is open.
        at = 0

        def close(depth: int) -> None:
            while len(stack) > depth:
                node = stack.pop()
                opened[names[-1]] -= 1
                names.pop()
                if node >= 0:
                    self.ends[node] = len(self.names)
                    if self.names[node] not in _INLINE:
                        self.pieces.append((node, " "))

        while True:
            tag = _TAG.search(source, at)
            text = source[at:tag.start() if tag else len(source)]
            if text and not skipping:
                self.pieces.append((stack[-1], html.unescape(text) if "&" in text else text))
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                if opened.get(name):
                    close(len(names) - 1 - names[::-1].index(name))
                    if len(stack) <= skipping:
                        skipping = 0
            else:
                if name in _CLOSES_P and opened.get("p"):
                    close(len(names) - 1 - names[::-1].index("p"))
                for depth in range(len(names) - 1, 0, -1) if name in _SIBLINGS else ():
                    if names[depth] in _SIBLINGS[name]:
                        close(depth)
                        break
                    if names[depth] in _BOUNDARIES:
                        break
                if len(stack) <= skipping:
                    skipping = 0
                if name in _VOID:
                    if not skipping:
                        self._add(name, stack[-1])
                    continue
                drop = not skipping and self._drops(name, tag[3], opened)
                node = -1 if skipping or drop else self._add(name, stack[-1])
                if node >= 0 and self._is_marked(name, tag[3]):
                    self.marked.append(node)
                if drop:
                    skipping = len(stack)
                stack.append(node)
                names.append(name)
                opened[name] = opened.get(name, 0) + 1
                if name in _RAW:
                    end = re.compile(rf"</{name}\b", re.I).search(source, at)
                    at = end.start() if end else len(source)
        close(1)
        self.ends[0] = len(self.names)
        if self.marked:
            self._drop_marked()

    def _add(self, name: str, parent: int) -> int:
        self.names.append(name)
        self.parents.append(parent)
        self.ends.append(len(self.names))
        if name not in _INLINE:
            self.pieces.append((len(self.names) - 1, " "))
        return len(self.names) - 1

    @staticmethod
    def _drops(name: str, attributes: str, opened: dict[str, int]) -> bool:
        if name in _DROPPED or name == "header" and not (opened.get("article") or opened.get("main")):
            return True
        return bool(attributes) and name not in _NEVER_MARKED and bool(_HIDDEN.search(attributes))

    @staticmethod
    def _is_marked(name: str, attributes: str) -> bool:
        if name == "form":
            return True
        if not attributes or name in _NEVER_MARKED:
            return False
        return not _MARKS.isdisjoint(re.split(r"[^a-z0-9]+", " ".join("".join(x) for x in _LABEL.findall(attributes)).lower()))

    def _drop_marked(self) -> None:
        """Take out the marked elements, except those around most of the unlinked text and around any article beside them."""
        n = len(self.names)
        linked, chars = [False] * n, [0] * n
        for node in range(1, n):
            linked[node] = self.names[node] == "a" or linked[self.parents[node]]
        for node, text in self.pieces:
            if not linked[node] and not text.isspace():
                chars[node] += len(text)
        for node in range(n - 1, 0, -1):
            chars[self.parents[node]] += chars[node]
        articles = [k for k, name in enumerate(self.names) if name in ("article", "main") and chars[k]]
        stays = [True] * n
        gone = 0
        for node in self.marked:
            end = self.ends[node]
            if node < gone or 2 * chars[node] > chars[0] and all(k < end and self.ends[k] > node for k in articles):
                continue
            stays[node:end] = [False] * (end - node)
            gone = end
        kept = [k for k in range(n) if stays[k]]
        before = [0] * (n + 1)
        for k in range(n):
            before[k + 1] = before[k] + stays[k]
        self.names = [self.names[k] for k in kept]
        self.parents = [before[self.parents[k]] if k else -1 for k in kept]
        self.ends = [before[self.ends[k]] for k in kept]
        self.pieces = [(before[k], text) for k, text in self.pieces if stays[k]]


def densities(names: list[str], parents: list[int], pieces: list[tuple[int, str]]) -> tuple[list[float], list[float], list[int]]:
    """Each element's density, the sum of the densities of the blocks directly in it, and its characters."""
    n = len(names)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in pieces:
        chars[node] += len(text) if not text.isspace() else 0
    for node in range(n - 1, 0, -1):
        up = parents[node]
        if names[node] == "a":
            link_chars[node], link_tags[node] = chars[node], link_tags[node] + 1
        chars[up] += chars[node]
        link_chars[up] += link_chars[node]
        tags[up] += tags[node] + 1
        link_tags[up] += link_tags[node]
    linked = link_chars[0] / max(chars[0], 1)
    density, sums = [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        c, lc = chars[node], link_chars[node]
        if c:
            base = log(c / max(c - lc, 1) * lc + linked * c + e)
            weight = log(max(c / max(lc, 1) * max(tags[node], 1) / max(link_tags[node], 1), 1.0)) / log(max(base, 1.1))
            density[node] = c / max(tags[node], 1) * max(weight, 0.0)
        if node and names[node] not in _INLINE:
            sums[parents[node]] += density[node]
    return density, sums, chars


def _chosen(page: _Page) -> list[tuple[int, int]]:
    """The ranges of elements that hold the main text, in page order."""
    density, sums, chars = densities(page.names, page.parents, page.pieces)
    body = page.names.index("body") if "body" in page.names else 0
    best = max(range(body, page.ends[body]), key=lambda k: (sums[k], -k))
    path = [best]
    while path[-1] != body:
        path.append(page.parents[path[-1]])
    threshold = min(density[k] for k in path)
    for name in ("article", "main"):
        around = [k for k, node in enumerate(path) if page.names[node] == name]
        if around:
            path = path[around[-1]:]
            break
    if path == [body]:
        return [(body, page.ends[body])]

    def belongs(k: int) -> bool:
        plain = page.names[k] in _SHORT_PARTS and not around and "a" not in page.names[k:page.ends[k]]
        return bool(chars[k]) and (density[k] >= threshold or plain)

    ranges = [(path[0], page.ends[path[0]])]
    for up, inner in zip(path[1:], path):
        ranges += [(k, page.ends[k]) for k in range(up + 1, page.ends[up]) if page.parents[k] == up and k != inner and belongs(k)]
    return sorted(ranges)


def main_text(source: str | None) -> str:
    """The main text of one page, white space runs as single spaces; empty if there is none."""
    if not source:
        return ""
    page = _Page(source)
    inside = bytearray(len(page.names))
    for low, high in _chosen(page):
        inside[low:high] = b"\1" * (high - low)
    return " ".join("".join(text for node, text in page.pieces if inside[node]).split())


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with each page's main text in ``text_column`` in place of its html.

    A null or empty page gives an empty text. A column already called ``text_column`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    pages = pages.select(*kept, html_column)
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(text_column, T.StringType())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py()) for source in batch.column(html_column)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, text_column])

    return pages.mapInArrow(rows, schema)
