"""Main text of web pages from flat text blocks.

A page is read as a flat row of text blocks.  Each block is described by its
number of words, its share of link text, the same of the blocks before and
after it, the links in a row there, and where it lies on the page.  A decision tree, trained on a small
table of labelled blocks, tells the article from everything around it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelhouse.llm.arrow_text import annotate

#: what a tag holds after its name, up to the next tag if it is never closed
_REST = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>]|<(?![a-z/!]))*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>"
    r"|<(?:svg|math)(?=[\s/])" + _REST + r"(?<=/)>"  # closed in itself
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|math|textarea|select|title|object)(?=[\s/>])" + _REST + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>" + _REST + r")>",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: elements inside a line; all others end a block
INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr").split())
#: elements that have no end tag or whose end tag is often left out; they hold no other blocks
LEAVES = frozenset("p li dt dd tr td th option hr input meta link base col source track embed area param h1 h2 h3 h4 h5 h6".split())
#: elements around the article, wherever they stand
CHROME = frozenset("nav aside form footer menu dialog button fieldset".split())
#: names that mark such elements
CHROME_NAMES = frozenset((
    "ad ads advert adverts advertisement advertisements advertising adsense alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies discussion disqus footer gdpr login menu modal nav navbar "
    "navigation newsletter notice notices notification overlay pagination paywall popup promo promoted promotion "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription teaser toolbar widget widgets").split())

#: beginnings of names that tell how a page is laid out, such as has-sidebar
LAYOUT = ("has-", "no-", "with-", "without-")

#: share of link text from which a block counts as a link, and words of a long block
LINKED, LONG = 0.8, 20
#: Labelled blocks: words, link share, words and link share of the block before and after, links
#: in a row (with the block, or right after it), inside page furniture, inside an article element,
#: beside the page's article; and whether the block is main text.
LABELLED_BLOCKS = (
    (6, 1.0, 0, 0.0, 5, 1.0, 2, 1, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 3, 1, 0, 1, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, 0, 1, 0, 1, 0),
    (45, 0.0, 12, 0.0, 30, 0.0, 0, 1, 0, 1, 0),
    (80, 0.0, 60, 0.0, 4, 0.0, 0, 1, 0, 1, 0),
    (30, 0.1, 0, 0.0, 25, 0.0, 0, 1, 1, 0, 0),
    (12, 0.0, 70, 0.0, 15, 0.0, 0, 1, 1, 0, 0),
    (3, 0.3, 40, 0.0, 0, 0.0, 0, 1, 1, 0, 0),
    (8, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0, 1, 0),
    (5, 0.0, 8, 0.0, 90, 0.0, 0, 1, 0, 1, 0),
    (40, 0.0, 45, 0.0, 80, 0.0, 0, 1, 0, 1, 0),
    (15, 0.0, 3, 0.0, 50, 0.0, 0, 1, 1, 0, 0),
    (60, 0.0, 80, 0.0, 70, 0.0, 0, 1, 1, 0, 0),
    (2, 1.0, 55, 0.0, 45, 0.0, 1, 1, 0, 1, 0),
    (20, 0.2, 35, 0.0, 65, 0.1, 0, 1, 1, 0, 0),
    (8, 0.0, 6, 0.0, 60, 0.0, 0, 0, 1, 0, 1),
    (1, 0.0, 8, 0.0, 40, 0.0, 0, 0, 1, 0, 1),
    (2, 0.0, 50, 0.0, 3, 0.0, 0, 0, 1, 0, 1),
    (60, 0.0, 8, 0.0, 50, 0.0, 0, 0, 1, 0, 1),
    (90, 0.2, 60, 0.0, 0, 0.0, 0, 0, 1, 0, 1),
    (10, 0.6, 60, 0.0, 45, 0.1, 0, 0, 1, 0, 1),
    (4, 1.0, 30, 0.0, 50, 0.0, 1, 0, 1, 0, 1),
    (25, 0.0, 20, 0.0, 6, 0.0, 0, 0, 1, 0, 1),
    (2, 0.0, 3, 0.0, 4, 0.0, 0, 0, 1, 0, 1),
    (5, 0.0, 2, 0.0, 3, 0.0, 0, 0, 1, 0, 1),
    (12, 0.0, 6, 0.5, 14, 0.1, 0, 0, 1, 0, 1),
    (3, 1.0, 4, 1.0, 5, 1.0, 3, 0, 1, 0, 0),
    (6, 0.9, 2, 1.0, 8, 0.9, 3, 0, 1, 0, 0),
    (8, 1.0, 55, 0.0, 7, 1.0, 2, 0, 1, 0, 0),
    (7, 1.0, 2, 0.0, 9, 1.0, 2, 0, 1, 0, 0),
    (9, 1.0, 8, 1.0, 60, 0.0, 2, 0, 1, 0, 0),
    (6, 1.0, 7, 1.0, 12, 0.0, 2, 0, 1, 0, 0),
    (14, 0.8, 11, 0.9, 13, 0.8, 3, 0, 1, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 3, 0, 1, 0, 0),
    (2, 1.0, 1, 1.0, 2, 1.0, 3, 0, 1, 0, 0),
    (10, 1.0, 9, 1.0, 0, 0.0, 2, 0, 1, 0, 0),
    (2, 0.0, 55, 0.0, 7, 1.0, 2, 0, 1, 0, 0),
    (3, 0.0, 8, 1.0, 6, 1.0, 2, 0, 1, 0, 0),
    (6, 0.0, 12, 0.0, 14, 0.0, 0, 0, 1, 0, 1),
    (3, 0.0, 20, 0.0, 9, 0.0, 0, 0, 1, 0, 1),
    (7, 0.0, 15, 0.0, 7, 0.0, 0, 0, 1, 0, 1),
    (1, 0.0, 6, 0.0, 18, 0.0, 0, 0, 1, 0, 1),
    (4, 0.0, 0, 0.0, 11, 0.0, 0, 0, 1, 0, 1),
    (8, 0.0, 30, 0.0, 22, 0.1, 0, 0, 1, 0, 1),
    (2, 0.0, 9, 0.0, 6, 0.0, 0, 0, 1, 0, 1),
    (4, 0.0, 40, 0.0, 6, 1.0, 2, 0, 1, 0, 0),
    (2, 0.0, 12, 0.0, 3, 1.0, 2, 0, 1, 0, 0),
    (15, 0.0, 50, 0.0, 7, 1.0, 2, 0, 1, 0, 1),
    (20, 0.0, 60, 0.0, 5, 1.0, 2, 0, 1, 0, 1),
    (9, 0.0, 45, 0.0, 4, 1.0, 2, 0, 1, 0, 1),
    (12, 0.0, 25, 0.1, 8, 1.0, 2, 0, 1, 0, 1),
    (28, 0.1, 35, 0.0, 3, 1.0, 2, 0, 1, 0, 1),
    (9, 1.0, 70, 0.0, 8, 1.0, 2, 0, 1, 0, 0),
    (12, 1.0, 90, 0.0, 10, 1.0, 2, 0, 1, 0, 0),
    (7, 1.0, 110, 0.0, 9, 1.0, 2, 0, 1, 0, 0),
    (50, 0.0, 8, 0.0, 9, 1.0, 2, 0, 1, 0, 1),
    (45, 0.0, 7, 1.0, 30, 0.0, 0, 0, 1, 0, 1),
    (75, 0.0, 60, 0.0, 85, 0.0, 0, 1, 0, 0, 1),
    (55, 0.1, 90, 0.0, 65, 0.0, 0, 1, 0, 0, 1),
    (110, 0.0, 70, 0.1, 60, 0.0, 0, 1, 0, 0, 1),
    (65, 0.0, 75, 0.0, 95, 0.1, 0, 1, 0, 0, 1),
    (2, 1.0, 1, 1.0, 3, 1.0, 3, 1, 0, 1, 0),
    (4, 1.0, 3, 1.0, 2, 1.0, 3, 1, 0, 1, 0),
    (8, 1.0, 9, 1.0, 7, 1.0, 3, 1, 0, 1, 0),
    (1, 1.0, 2, 1.0, 1, 1.0, 3, 0, 0, 0, 0),
    (6, 1.0, 5, 1.0, 7, 1.0, 3, 0, 0, 0, 0),
    (11, 1.0, 12, 1.0, 9, 1.0, 3, 0, 0, 0, 0),
    (70, 0.0, 8, 0.0, 80, 0.1, 0, 0, 0, 0, 1),
    (120, 0.1, 70, 0.0, 90, 0.0, 0, 0, 0, 0, 1),
    (35, 0.0, 90, 0.0, 4, 1.0, 2, 0, 0, 0, 1),
    (20, 0.1, 40, 0.0, 35, 0.0, 0, 0, 0, 0, 1),
    (9, 0.0, 3, 1.0, 75, 0.0, 0, 0, 0, 0, 1),
    (5, 0.0, 60, 0.0, 70, 0.0, 0, 0, 0, 0, 1),
    (18, 0.0, 5, 0.0, 22, 0.0, 0, 0, 0, 0, 1),
    (3, 1.0, 3, 1.0, 3, 1.0, 3, 0, 0, 0, 0),
    (12, 0.9, 4, 1.0, 9, 0.8, 3, 0, 0, 0, 0),
    (25, 0.8, 12, 0.9, 10, 1.0, 3, 0, 0, 0, 0),
    (40, 0.7, 30, 0.9, 20, 0.8, 2, 0, 0, 0, 0),
    (5, 0.0, 3, 1.0, 4, 1.0, 2, 0, 0, 0, 0),
    (4, 0.0, 0, 0.0, 2, 1.0, 2, 0, 0, 0, 0),
    (6, 0.0, 5, 0.0, 3, 0.5, 0, 0, 0, 0, 0),
    (7, 0.2, 4, 0.8, 0, 0.0, 0, 0, 0, 0, 0),
    (2, 0.5, 90, 0.0, 3, 1.0, 2, 0, 0, 0, 0),
    (8, 0.0, 60, 0.0, 0, 0.0, 0, 0, 0, 0, 0),
    (4, 0.0, 3, 0.0, 5, 0.0, 0, 0, 0, 0, 0),
    (6, 0.0, 7, 0.0, 4, 0.0, 0, 0, 0, 0, 0),
    (85, 0.0, 90, 0.0, 100, 0.0, 0, 1, 0, 1, 0),
    (110, 0.0, 0, 0.0, 95, 0.0, 0, 1, 0, 1, 0),
    (70, 0.1, 80, 0.0, 0, 0.0, 0, 1, 0, 1, 0),
    (120, 0.0, 60, 0.0, 75, 0.0, 0, 1, 0, 1, 0),
    (60, 0.0, 70, 0.0, 55, 0.0, 0, 0, 0, 1, 0),
    (25, 0.0, 90, 0.0, 40, 0.0, 0, 0, 0, 1, 0),
    (95, 0.0, 3, 0.0, 110, 0.0, 0, 1, 1, 0, 0),
    (70, 0.0, 95, 0.0, 80, 0.0, 0, 1, 1, 0, 0),
    (3, 0.0, 60, 0.0, 12, 1.0, 1, 0, 1, 0, 1),
    (4, 0.0, 20, 0.0, 7, 1.0, 1, 0, 1, 0, 1),
    (2, 0.0, 45, 0.0, 5, 1.0, 1, 0, 1, 0, 1),
    (12, 1.0, 3, 0.0, 50, 0.0, 1, 0, 1, 0, 1),
    (6, 1.0, 4, 0.0, 8, 0.0, 1, 0, 1, 0, 1),
    (30, 1.0, 50, 0.0, 40, 0.0, 1, 0, 1, 0, 1),
    (8, 1.0, 70, 0.0, 0, 0.0, 1, 0, 1, 0, 1),
    (25, 1.0, 3, 0.0, 6, 0.0, 1, 0, 1, 0, 1),
    (3, 0.0, 16, 1.0, 0, 0.0, 0, 0, 1, 0, 1),
    (4, 0.0, 9, 1.0, 0, 0.0, 0, 0, 1, 0, 1),
    (5, 0.0, 12, 1.0, 30, 0.0, 0, 0, 1, 0, 1),
    (2, 0.0, 6, 1.0, 4, 0.0, 0, 0, 1, 0, 1),
)


def train_tree(rows: np.ndarray, labels: np.ndarray):
    """Decision tree by Gini impurity: a label, or ``(feature, threshold, tree up to it, tree above it)``."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, threshold, low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, float(threshold), train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def classify(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, threshold, below, above = tree
    low, out = rows[:, feature] <= threshold, np.zeros(len(rows), bool)
    out[low], out[~low] = classify(below, rows[low]), classify(above, rows[~low])
    return out


def names_furniture(attributes: str) -> bool:
    """Whether a class, id, role or label marks an element as page furniture."""
    names = (n for a in _ATTRIBUTE.findall(attributes) for n in a.lower().strip("\"'").split() if not n.startswith(LAYOUT))
    return any(CHROME_NAMES & set(re.split(r"[^a-z]+", n)) for n in names)


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """Blocks of a page in order: text, words, link share, in page furniture, in an article element."""
    blocks, parts, linked = [], [], []
    inside: list[tuple[str, bool, bool]] = []  # open elements: name, furniture, article
    in_link, at = False, 0

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words, links = len(text.split(" ")), len(html.unescape(" ".join(linked)).split())
            chrome, article = inside[-1][1:] if inside else (False, False)
            blocks.append((text, words, min(1.0, links / words), int(chrome), int(article)))
        parts.clear()
        linked.clear()

    def add(text: str):
        parts.append(text)
        if in_link:
            linked.append(text)

    for token in _TOKEN.finditer(page):
        add(page[at: token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not token["close"]
            elif name == "br":
                parts.append(" ")
            if name not in ("span", "label") or token["close"]:
                continue
        if name not in INLINE:
            end_block()
            in_link = False
        if token["close"]:
            if any(name == open_[0] for open_ in inside):
                while inside.pop()[0] != name:
                    pass
        elif name not in LEAVES and name not in INLINE and not token["attributes"].rstrip().endswith("/"):
            chrome, article = inside[-1][1:] if inside else (False, False)
            if name in ("main", "article") and not article:
                # a wrapper's name or a form around the page says nothing about the article in it
                chrome = any(open_[0] in ("nav", "aside", "footer", "menu", "dialog") for open_ in inside)
            named = name not in ("html", "body", "main", "article") and names_furniture(token["attributes"])
            chrome = chrome or name in CHROME or named or (name == "header" and not article)
            inside.append((name, chrome, article or name in ("article", "main")))
    add(page[at:])
    end_block()
    return blocks


def link_runs(blocks: list[tuple]) -> list[int]:
    """Per block: how many links stand in a row, with it or right after it."""
    runs, after = [0] * len(blocks), 0
    for i in range(len(blocks) - 1, -1, -1):
        linked = blocks[i][2] >= LINKED
        runs[i] = after = after + 1 if linked else after
        if not linked:
            after = 0
    for i in range(1, len(blocks)):
        if blocks[i][2] >= LINKED and blocks[i - 1][2] >= LINKED:
            runs[i] = runs[i - 1]
    return runs


def beside_article(blocks: list[tuple]) -> list[int]:
    """Whether each block lies outside the page's article element or, without one, in furniture around long text."""
    if any(b[4] for b in blocks):
        return [int(not b[4]) for b in blocks]
    text = any(not b[3] and b[1] >= LONG and b[2] < LINKED for b in blocks)
    return [int(text and b[3]) for b in blocks]


def main_text(pages: list[str | None], tree) -> list[str]:
    """Main text of each page: its article blocks, one per line."""
    texts, rows, first = [], [], [0]
    for page in pages:
        blocks = text_blocks(page or "")
        sizes = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
        texts += [b[0] for b in blocks]
        rows += [(*sizes[i + 1], *sizes[i], *sizes[i + 2], run, *b[3:], beside)
                 for i, (b, run, beside) in enumerate(zip(blocks, link_runs(blocks), beside_article(blocks)))]
        first.append(len(texts))
    chosen = classify(tree, np.array(rows, float).reshape(-1, 10))
    return ["\n".join(t for t, c in zip(texts[a:b], chosen[a:b]) if c) for a, b in zip(first, first[1:])]


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` plus ``text``, the main text of the whole page, and ``n_chars``, its code points.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line feed.  Null and empty pages, and pages
    without an article, have an empty text.  Rows and other columns pass through;
    columns named ``text`` or ``n_chars`` are replaced.
    """
    table = np.array(LABELLED_BLOCKS, float)
    tree = train_tree(table[:, :-1], table[:, -1])

    def extract(column: pa.Array) -> list[pa.Array]:
        texts = main_text(column.to_pylist(), tree)
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return annotate(pages, html_col, StructType([StructField("text", StringType()), StructField("n_chars", LongType())]), extract)
