"""Main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into blocks of text at block-level tags. Each block is described by its number
of words and share of linked words, the same of the blocks before and after it, and where it
stands: inside an element that is named as navigation, advert, comment or the like, and inside
the article. A small decision tree, trained on the labelled blocks below, says which belong to
the text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormgrid.llm.texts import with_text_columns

# Labelled blocks, written for this purpose. Columns: in a side element (0/1); in the article
# (1), outside it (-1), or in a page without one (0); words and share of linked words of the
# block, of the one before and of the one after it; part of the main text (0/1).
LABELLED_BLOCKS = """
1  1   4 1.0   0 0.0   5 1.0   0
1  1  12 0.0  60 0.0  45 0.0   0
1  1  80 0.1  70 0.0   0 0.0   0
1  1   2 0.0  30 0.0  25 0.0   0
1  1  40 0.0  90 0.1  20 0.0   0
1  0   6 1.0   3 1.0   8 1.0   0
1  0  45 0.0  50 0.0  70 0.0   0
1  0  20 0.2   0 0.0  90 0.0   0
1  0  90 0.0  12 0.0   4 0.0   0
1 -1   3 1.0   0 0.0   2 1.0   0
1 -1  15 0.0   1 1.0  10 0.0   0
1 -1  70 0.0  40 0.0   9 0.2   0
1 -1  30 0.1  85 0.0   0 0.0   0
0 -1   5 0.0   4 1.0   9 0.0   0
0 -1  25 0.0   3 0.0  12 0.0   0
0 -1  60 0.0   8 0.5  70 0.0   0
0 -1   3 1.0   2 1.0   4 1.0   0
0 -1  95 0.1  75 0.0   0 0.0   0
0  1   1 0.0  60 0.0  90 0.0   1
0  1   9 0.0   6 0.0  75 0.0   1
0  1   3 1.0  40 0.0  55 0.1   1
0  1  90 0.0   9 0.0  80 0.0   1
0  1  45 0.3  90 0.0   2 0.0   1
0  1  12 0.6   3 0.0   0 0.0   1
0  1 200 0.0   0 0.0   0 0.0   1
0  1   2 0.0   0 0.0   3 0.0   1
0  0   2 1.0   1 1.0   3 1.0   0
0  0   7 0.9   5 1.0   6 0.8   0
0  0  25 0.8   9 0.9  14 0.7   0
0  0   4 0.0   2 1.0   3 0.9   0
0  0   5 0.0  90 0.0   3 1.0   0
0  0   3 0.0   0 0.0   2 1.0   0
0  0   2 1.0   0 0.0  42 0.0   0
0  0   9 0.9   0 0.0  70 0.0   0
0  0  14 0.8  60 0.0  50 0.0   0
0  0  60 0.0   4 0.0  70 0.0   1
0  0  35 0.1   8 0.0  45 0.0   1
0  0  22 0.0  50 0.0  40 0.1   1
0  0   8 0.0  40 0.0  60 0.0   1
0  0   6 0.0   2 0.0  55 0.0   1
0  0  18 0.2  35 0.0   4 0.5   1
0  0 120 0.0   3 1.0   0 0.0   1
0  0   9 0.0  30 0.1  35 0.0   1
"""

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|object|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
# Words in class names and ids: those that mark an element beside the text whatever else the
# name says; those that in an article do so only next to words for a kind of box, since it may
# also have a section on related work or share prices; those that mark one alone, and those
# that speak against it.
ALWAYS_SIDE = frozenset("ad ads advert adverts advertisement sponsored disqus cookie consent".split())
OFTEN_TOPIC = frozenset("promo comment comments cookies newsletter subscribe related share sharing social".split())
BOX = frozenset("area articles bar block box button buttons container count form group icons inner item items links list panel posts reader row section thread tools user widget wrap wrapper".split())
OFTEN_SIDE = frozenset("nav navbar navigation menu header footer sidebar aside banner notice popup modal breadcrumb breadcrumbs widget widgets login toolbar masthead copyright pagination".split())
NOT_SIDE = frozenset("article body content entry has main no post story text with".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _beside(tag: str, rest: str, in_article: bool) -> bool:
    """Whether an element is named as something beside the text."""
    if tag in SIDE_TAGS or tag == "header" and not in_article:
        return True
    if not rest or tag in ("html", "body", "main"):
        return False
    for name, *values in ATTRIBUTE.findall(rest):
        name, value = name.lower(), next(filter(None, values), "")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and value.lower() in SIDE_ROLES:
            return True
        if name in ("class", "id"):
            for one in value.split():
                parts = {p.lower() for p in NAME_PART.findall(one)}
                topic = in_article and parts - OFTEN_TOPIC - OFTEN_SIDE - BOX
                if parts & ALWAYS_SIDE or parts & OFTEN_TOPIC and not topic or parts & OFTEN_SIDE and not parts & NOT_SIDE:
                    return True
    return False


def blocks(page: str) -> list[tuple[str, int, int, int, int]]:
    """Text blocks of a page in order: text, words, linked words, in a side element, in the article."""
    out, parts, linked, links = [], [], 0, 0
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, in a side element, in the article
    link, at = False, 0

    def text(end: int) -> None:
        nonlocal linked
        if end > at:
            parts.append(page[at:end])
            linked += len(parts[-1].split()) if link else 0

    def close() -> None:
        nonlocal linked
        found = " ".join(html.unescape("".join(parts)).split())
        if found:
            _, side, article = stack[-1] if stack else ("", False, False)
            out.append((found, found.count(" ") + 1, linked, int(side), int(article)))
        parts.clear()
        linked = 0

    for tag in TAG.finditer(page):
        text(tag.start())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name in INLINE:
            if name == "a":
                link = not tag["close"]
            elif name == "br":
                parts.append(" ")
            continue
        close()
        if tag["close"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif name not in VOID and not tag["rest"].endswith("/"):
            if name == "p" and stack and stack[-1][0] == "p":  # a paragraph ends where the next one begins
                stack.pop()
            _, side, article = stack[-1] if stack else ("", False, False)
            stack.append((name, side or _beside(name, tag["rest"], article), article or name in ("article", "main")))
    text(len(page))
    close()
    return out


def features(found: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    """One row of the labelled table's columns for each block."""
    has_article = any(article for *_, article in found)
    size = np.array([[words, linked / words] for _, words, linked, _, _ in found], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), size, np.zeros((1, 2))])
    place = [[side, 1 if article else -has_article] for _, _, _, side, article in found]
    return np.hstack([np.array(place, float).reshape(-1, 2), size, around[:-2], around[2:]])


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree by least Gini impurity: (column, limit, tree up to the limit, tree above) or a label."""
    label = int(2 * y.sum() >= len(y))
    if depth == 0 or len(set(y)) < 2:
        return label
    best = (len(y) * y.mean() * (1 - y.mean()), None, None)
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            left = x[:, column] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[left], y[~left]))
            if impurity < best[0] - 1e-9:
                best = (impurity, column, limit)
    if best[1] is None:
        return label
    left = x[:, best[1]] <= best[2]
    return best[1], best[2], grow(x[left], y[left], depth - 1), grow(x[~left], y[~left], depth - 1)


def trained_tree() -> tuple | int:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree: tuple | int) -> str:
    """The blocks that the tree keeps, with an empty line between them; empty for null or no such block."""
    found = blocks(page or "")
    kept = []
    for block, row in zip(found, features(found)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """`pages` with `text` in place of the HTML column, from the whole page. Repeated rows are read each."""
    tree = trained_tree()

    def read(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page, tree) for page in texts.to_pylist()], pa.string())]

    return with_text_columns(pages, read, "text string", column, keep=False)
