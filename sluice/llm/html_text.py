"""Main text of web pages, from a classifier over the nodes of the page.

Boosted trees judge for every block of a page whether it holds main text,
by its text and link density, its tag and attribute words, its depth and its
siblings. The page is then decoded from the root down: a block that is left
out takes everything inside with it, and the choice with the highest total
log-odds wins, so no block is kept inside one that is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from sluice.llm.boosted_trees import BoostedTrees
from sluice.llm.html_layouts import LABEL, layouts
from sluice.llm.rows import map_texts

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(?i)(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements whose contents are not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select", "object"}
# Pages often leave these open; what follows is then text of the page again.
OFTEN_OPEN = re.compile(r"""(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)(svg|object)(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*)>""")
INLINE = set("a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Annotated characters and pictures stand within a sentence too.
INLINE |= set("ruby rb rt rtc rp picture map slot nobr blink strike".split())
# Formulas are part of the sentence around them.
INLINE |= set("math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = set("area base col embed hr img input link meta param source track".split())
# An opening tag ends an open element of these kinds, up to the nearest element that contains both.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "p": {"p"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}

TAGS = [{"#text"}, {"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"article", "main"}, {"section"}, {"form", "fieldset"}, {"table", "tr", "td", "th", "tbody"}, {"blockquote", "pre", "figure", "figcaption"}, {"div"}, {"body", "html"}, {"head"}]
# Words of class, id and role attributes that tell what a block is for.
PURPOSES = [
    {"nav", "menu", "navigation", "breadcrumb", "breadcrumbs", "navbar", "toc", "pagination", "pager", "tabs", "skip"},
    {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "promotion", "outbrain", "taboola"},
    {"comment", "comments", "disqus", "reply", "replies", "respond", "discussion", "reactions"},
    {"sidebar", "side", "aside", "rail", "widget", "widgets", "complementary"},
    {"footer", "foot", "copyright", "contentinfo", "legal", "colophon"},
    {"header", "head", "masthead", "topbar", "logo", "branding"},
    {"cookie", "cookies", "consent", "notice", "gdpr", "alert", "popup", "modal", "overlay", "message", "dialog"},
    {"form", "search", "login", "signup", "subscribe", "newsletter", "register", "contact"},
    {"share", "social", "follow", "related", "recommended", "more", "popular", "trending", "tags", "meta", "author", "byline"},
    {"content", "article", "main", "post", "entry", "story", "text", "body", "page", "prose", "blog"},
]
# Elements whose meaning holds for everything inside them.
LANDMARKS = [{"article", "main"}, {"nav", "menu"}, {"footer"}, {"header"}, {"aside"}, {"form", "fieldset"}]
LANDMARK_OF = {tag: i for i, tags in enumerate(LANDMARKS) for tag in tags}
PURPOSE_OF = {word: i for i, words in enumerate(PURPOSES) for word in words}
TAG_OF = {tag: i for i, tags in enumerate(TAGS) for tag in tags}
# These start a block as well. Elements of any other name, such as a page's own, belong to the text around them.
BLOCKS = set(TAG_OF) | set("address audio br canvas caption center col colgroup details dialog dir frameset hgroup hr legend listing option optgroup plaintext search summary tfoot thead title video xmp".split())


def _closed(html: str) -> dict[int, int]:
    """Where the svg and object elements that have an end tag start and end, both after the tag."""
    opened: dict[str, list[int]] = {"svg": [], "object": []}
    ends = {}
    for m in OFTEN_OPEN.finditer(html):
        if m[3]:
            starts = opened[m[3].lower()]
            if not m[2]:
                if not m[4].endswith("/"):
                    starts.append(m.end())
            elif starts:
                ends[starts.pop()] = m.end()
    return ends


def _next_block(html: str, at: int) -> int:
    return next((m.start() for m in MARKUP.finditer(html, at) if m[2] and m[2].lower() in TAG_OF), len(html))


class Page:
    """The blocks of a page in document order; runs of text are leaves."""

    def __init__(self, html: str) -> None:
        self.parents, self.tags, self.attributes, self.texts, self.linked = [-1], ["html"], [""], [""], [0]
        self.labels: dict[int, str] = {}
        self._parse(html)

    def _add(self, parent: int, tag: str, attributes: str = "", text: str = "", linked: int = 0) -> int:
        for values, value in ((self.parents, parent), (self.tags, tag), (self.attributes, attributes), (self.texts, text), (self.linked, linked)):
            values.append(value)
        return len(self.parents) - 1

    def _parse(self, html: str) -> None:
        open_blocks, run, linked, in_link, at = [0], [], 0, False, 0
        opened: Counter[str] = Counter()  # names in open_blocks
        closed: dict[int, int] | None = None

        def end_run() -> None:
            nonlocal linked, in_link
            text = " ".join(unescape("".join(run)).split())
            if text:
                self._add(open_blocks[-1], "#text", text=text, linked=min(linked, len(text)))
            run.clear()
            linked = 0

        def close(first: int) -> None:
            opened.subtract(self.tags[b] for b in open_blocks[first:])
            del open_blocks[first:]

        while True:
            found = MARKUP.search(html, at)
            text = html[at : found.start() if found else len(html)]
            if text:
                run.append(text)
                linked += len(text) if in_link else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            closing, tag = found[1], found[2].lower()
            if tag in RAW:
                if closing or found[3].endswith("/"):
                    continue
                if tag in ("svg", "object"):
                    closed = _closed(html) if closed is None else closed
                    at = closed[at] if at in closed else _next_block(html, at)
                else:
                    end = re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(html, at)
                    at = end.end() if end else len(html)
                continue
            if tag in INLINE or tag not in BLOCKS:
                if tag == "a":
                    in_link = not closing
                elif tag == "mtd":
                    run.append(" ")
                continue
            end_run()
            if tag in VOID or tag == "br":
                continue
            in_link = False
            if closing:
                if opened[tag] > 0:
                    close(next(i for i in range(len(open_blocks) - 1, 0, -1) if self.tags[open_blocks[i]] == tag))
                continue
            # Any block ends an open paragraph.
            ends, scope = ENDS.get(tag, {"p"}) | {"p"}, SCOPES.get(tag, set())
            for i in range(len(open_blocks) - 1, 0, -1) if any(opened[name] > 0 for name in ends) else ():
                name = self.tags[open_blocks[i]]
                if name in scope:
                    break
                if name in ends:
                    close(i)
                    if tag not in SCOPES:
                        break
                elif tag not in SCOPES:
                    break
            words, label = [], None
            if found[3]:
                for name, *values in ATTRIBUTE.findall(found[3]):
                    value = "".join(values)
                    if name == LABEL:
                        label = value
                    else:
                        words.append(value)
            block = self._add(open_blocks[-1], tag, " ".join(words))
            if label is not None:
                self.labels[block] = label
            open_blocks.append(block)
            opened[tag] += 1
        end_run()

    def features(self) -> np.ndarray:
        """One row per block; see the module's description."""
        n = len(self.parents)
        parents = self.parents
        chars, links, runs, paragraphs, stops, blocks = ([0] * n for _ in range(6))
        for i in range(n - 1, -1, -1):
            text = self.texts[i]
            if text:
                chars[i] += len(text)
                links[i] += self.linked[i]
                runs[i] += 1
                stops[i] += text.count(". ") + text.count(", ") + (text[-1] in ".!?")
            blocks[i] += 1
            paragraphs[i] += self.tags[i] == "p"
            if i:
                for values in (chars, links, runs, paragraphs, stops, blocks):
                    values[parents[i]] += values[i]
        children: list[list[int]] = [[] for _ in range(n)]
        for i in range(1, n):
            children[parents[i]].append(i)
        out = np.zeros((n, len(TAGS) + 2 * len(PURPOSES) + len(LANDMARKS) + 18))
        depth, above, within, total = [0] * n, [()] * n, [()] * n, max(chars[0], 1)
        has_article = any(tag in LANDMARKS[0] for tag in self.tags)
        first_purpose = len(TAGS)
        for i in range(n):
            parent = parents[i]
            row = [0.0] * out.shape[1]
            kind = TAG_OF.get(self.tags[i], -1)
            if kind >= 0:
                row[kind] = 1.0
            inherited = set()
            if i:
                depth[i] = depth[parent] + 1
                inherited = set(above[parent])
            for p in inherited:
                row[first_purpose + len(PURPOSES) + p] = 1.0
            if self.attributes[i]:
                for word in WORD.findall(self.attributes[i]):
                    p = PURPOSE_OF.get(word.lower())
                    if p is not None:
                        row[first_purpose + p] = 1.0
                        inherited.add(p)
            above[i] = tuple(inherited)
            landmark = LANDMARK_OF.get(self.tags[i])
            within[i] = within[parent] if i else ()
            if landmark is not None and landmark not in within[i]:
                within[i] = (*within[i], landmark)
            for k in within[i]:
                row[-18 - len(LANDMARKS) + k] = 1.0
            row[-18:] = [
                has_article,
                depth[i], chars[i], links[i] / max(chars[i], 1), chars[i] / max(runs[i], 1), runs[i], paragraphs[i], stops[i] / max(chars[i], 1),
                chars[i] / total, blocks[i], chars[i] / blocks[i], TAG_OF.get(self.tags[parent], -1) if i else -1, 0, 0, 0, 0, 0, 0,
            ]
            out[i] = row
        for i in range(n):
            family = children[i]
            if family:
                size, same = len(family), {}
                for c in family:
                    same[self.tags[c]] = same.get(self.tags[c], 0) + 1
                for k, c in enumerate(family):
                    out[c, -6:] = [
                        size, k / size, same[self.tags[c]] / size, chars[i] / size,
                        chars[family[k - 1]] if k else 0, chars[family[k + 1]] if k + 1 < size else 0,
                    ]
        return out

    def targets(self) -> np.ndarray:
        """For labelled pages: 1 for blocks with main text in them."""
        main = np.zeros(len(self.parents))
        marked: list[str | None] = []
        for i, parent in enumerate(self.parents):
            marked.append(self.labels.get(i, marked[parent] if i else None))
        for i in range(len(self.parents) - 1, -1, -1):
            if self.texts[i] and marked[i] == "1":
                main[i] = 1
            if main[i] and i:
                main[self.parents[i]] = 1
        return main

    def decode(self, margins: np.ndarray) -> str:
        """The text of the best consistent choice of blocks for these log-odds."""
        n = len(self.parents)
        keep = margins.tolist()
        gain = [0.0] * n  # of keeping the block over dropping everything in it
        for i in range(n - 1, -1, -1):
            gain[i] += keep[i]
            if i and gain[i] > 0:
                gain[self.parents[i]] += gain[i]
        kept, out = [True] * n, []
        for i in range(1, n):
            kept[i] = kept[self.parents[i]] and gain[i] > 0
            if kept[i] and self.texts[i]:
                out.append(self.texts[i])
        return " ".join(out)


def train(pages: int = 500, seed: int = 7) -> BoostedTrees:
    """Fit the trees on ``pages`` labelled layouts."""
    parsed = [Page(html) for html in layouts(pages, seed)]
    return BoostedTrees(np.concatenate([p.features() for p in parsed]), np.concatenate([p.targets() for p in parsed]))


def extract(htmls: list[str], model: BoostedTrees) -> list[str]:
    pages = [Page(html) for html in htmls]
    margins = model.margins(np.concatenate([p.features() for p in pages]))
    ends = np.cumsum([len(p.parents) for p in pages])
    return [p.decode(m) for p, m in zip(pages, np.split(margins, ends[:-1]))]


def main_text(pages: DataFrame, model: BoostedTrees, keep: list[str], html: str = "html") -> DataFrame:
    """The columns ``keep`` of each page, its main ``text`` and ``n_chars``.

    White space within a block becomes one space and blocks are joined by
    one. Null and empty pages have an empty text; one row per input row.
    """

    def worker() -> Callable:
        def extracted(htmls: list[str]) -> tuple[None, list[list]]:
            texts = [t for i in range(0, len(htmls), 64) for t in extract(htmls[i : i + 64], model)]
            return None, [texts, list(map(len, texts))]

        return extracted

    return map_texts(pages, keep, html, [("text", "string"), ("n_chars", "long")], worker)
