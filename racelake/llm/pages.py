"""Main text of web pages from shallow features of their text blocks.

A page is read as a flat list of text blocks. Each block has its word count and
link density, those of the blocks before and after it, and the kind of element it
stands in. A decision tree, trained on the small labelled table below, tells the
article from everything around it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "template", "svg", "iframe", "object", "noscript", "textarea", "title", "noframes", "annotation", "annotation-xml"}
#: Elements that stand within a line and don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot "
             "mstyle msub msup msubsup munder mover munderover mtable mtr mtd".split())
#: Elements whose names say what they hold. Others, such as headings, are often named after their own text.
WRAPPERS = set("div section aside nav header footer form fieldset ul ol dl table center details article main".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names that mark what surrounds an article.
AROUND = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
AROUND_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation "
                   "newsletter notice notices popup promo related replies search share sharing sidebar skip social "
                   "sponsor sponsored subscribe toolbar widget".split())
#: Words that such a name may also hold: cookie-notice-box is around an article, related-work is a part of one.
PLACE_WORDS = set("area articles bar block body box button buttons container content footer form header headline inner item items left link links "
                  "list main menu outer overlay panel posts right row section side site slot stories text top bottom unit wrap wrapper".split())
#: What an article may be part of without being the page's own: lists of comments, teasers and the like. Other
#: wrappers are often named after what stands beside the article in them.
LISTS = {"nav", "aside", "footer", "button", "select", "dialog", "menu"}
LIST_NAMES = re.compile(r"(?:comments?|replies|disqus|related)(?:[_-](?!open|closed|on|off|enabled|disabled).*)?|commentlist|sidebar|widget|"
                        r"complementary|contentinfo|navigation")
#: Names that only say what a page has, such as has-sidebar or no-comments.
LAYOUT = re.compile(r"(?:has|no|with|without)[_-].*")
MAIN, MAIN_NAMES = {"article", "main"}, {"article", "main", "post", "entry", "story", "maincontent"}


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    inside: bool  # of an article or main element
    around: bool  # in a menu, footer, advert, form or the like


FEATURES = ["words", "linked", "words before", "linked before", "words after", "linked after", "inside", "around"]

#: Made-up blocks with their features in that order, and whether they are main text.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0), (8, 1.0, 0, 0.0, 12, 0.9, 0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 1, 0),
    (9, 0.0, 1, 1.0, 11, 0.0, 0, 1, 0), (40, 0.0, 60, 0.0, 6, 0.5, 0, 1, 0), (55, 0.1, 20, 0.0, 30, 0.0, 0, 1, 0),
    (12, 0.0, 80, 0.0, 0, 0.0, 0, 1, 0), (30, 0.0, 45, 0.0, 25, 0.0, 1, 1, 0), (6, 0.0, 70, 0.0, 40, 0.0, 1, 1, 0),
    (90, 0.0, 50, 0.0, 3, 0.0, 1, 1, 0), (2, 0.0, 1, 1.0, 60, 0.0, 1, 1, 0), (5, 0.0, 12, 0.0, 6, 0.0, 1, 1, 0),
    (7, 0.0, 9, 0.0, 1, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 1, 0.0, 1, 0, 1), (85, 0.0, 1, 0.0, 44, 0.0, 1, 0, 1),
    (140, 0.05, 30, 0.0, 9, 0.3, 1, 0, 1), (3, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (25, 0.4, 60, 0.0, 70, 0.0, 1, 0, 1),
    (2, 0.0, 1, 1.0, 1, 1.0, 1, 0, 1), (4, 1.0, 90, 0.0, 80, 0.0, 1, 0, 1), (1, 0.0, 1, 0.0, 6, 0.0, 1, 0, 1),
    (60, 0.0, 8, 0.0, 75, 0.0, 0, 0, 1), (95, 0.02, 60, 0.0, 40, 0.0, 0, 0, 1), (35, 0.0, 95, 0.0, 5, 0.9, 0, 0, 1),
    (28, 0.1, 40, 0.0, 66, 0.0, 0, 0, 1), (45, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1), (9, 0.0, 70, 0.0, 55, 0.0, 0, 0, 1),
    (6, 0.0, 2, 1.0, 62, 0.0, 0, 0, 1), (30, 0.9, 50, 0.0, 2, 1.0, 0, 0, 0), (22, 0.8, 3, 1.0, 20, 0.8, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 0.0, 0, 0, 0), (5, 0.0, 4, 0.0, 0, 0.0, 0, 0, 0), (8, 0.0, 6, 0.5, 7, 0.6, 0, 0, 0),
    (2, 1.0, 0, 0.0, 60, 0.0, 0, 0, 0), (3, 1.0, 70, 0.0, 0, 0.0, 0, 0, 0), (12, 1.0, 90, 0.0, 85, 0.0, 0, 0, 0),
    (1, 1.0, 55, 0.0, 1, 1.0, 0, 0, 0), (45, 1.0, 60, 0.0, 60, 0.0, 0, 0, 0), (3, 0.0, 5, 0.0, 4, 1.0, 0, 0, 0), (6, 0.5, 40, 0.0, 5, 1.0, 0, 0, 0), (2, 0.0, 3, 0.0, 2, 0.0, 0, 0, 0),
]


def _names(attributes: str) -> list[str]:
    return " ".join(next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)).lower().split()


def _surrounds(attributes: str) -> bool:
    """Whether a name says that an element stands around an article: all its words do, or only place it."""
    for name in _names(attributes):
        words = set(re.split(r"[_-]+|\d+", name)) - {""}
        if not LAYOUT.fullmatch(name) and not words.isdisjoint(AROUND_NAMES) and words <= AROUND_NAMES | PLACE_WORDS:
            return True
    return False


def _holds_main(attributes: str) -> bool:
    return any(not MAIN_NAMES.isdisjoint(re.split("[_-]+", x)) for x in _names(attributes) if not LAYOUT.fullmatch(x))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, with character references decoded and white space collapsed."""
    out: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # element, inside, around, in a list of other texts
    link, at = False, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            linked = len(html.unescape(" ".join(links)).split()) / words
            _, inside, around, _ = open_[-1] if open_ else ("", False, False, False)
            out.append(Block(text, words, min(1.0, linked), inside, around))
        parts.clear()
        links.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            links.append(text)

    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        closing, name, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3) or ""
        if not name:
            continue
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "a":
            link = not closing
        if name not in INLINE:
            flush()
            link = False
        elif name == "br":
            add(" ")
        if closing:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
        elif name not in VOID and name not in INLINE and name != "p":
            _, inside, around, listed = open_[-1] if open_ else ("", False, False, False)
            wrapper = name in WRAPPERS
            inside = inside or name in MAIN or wrapper and _holds_main(attributes)
            listed = listed or name in LISTS or wrapper and any(map(LIST_NAMES.fullmatch, _names(attributes)))
            if name in MAIN and not listed:
                around = False
            around = around or name in AROUND or name == "header" and not inside or (
                wrapper and name not in MAIN and _surrounds(attributes))
            open_.append((name, inside, around, listed))
    add(page[at:])
    flush()
    return out


def features(found: list[Block]) -> np.ndarray:
    own = np.array([(b.words, b.linked) for b in found], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.concatenate([none, own])[:-1], np.concatenate([own, none])[1:]
    return np.hstack([own, before, after, np.array([(b.inside, b.around) for b in found], float).reshape(-1, 2)])


def train(rows: np.ndarray, labels: np.ndarray, least: int = 1):
    """A decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    share = labels.mean()
    if share in (0.0, 1.0) or len(labels) <= least:
        return bool(share >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            cost = sum(p.size * p.mean() * (1 - p.mean()) for p in (labels[low], labels[~low]))
            best = min(best, (cost, feature, threshold))
    if best[0] == np.inf:
        return bool(share >= 0.5)
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    return feature, threshold, train(rows[low], labels[low], least), train(rows[~low], labels[~low], least)


def predict(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, threshold, below, above = tree
    return np.where(rows[:, feature] <= threshold, predict(below, rows), predict(above, rows))


@cache
def default_tree():
    table = np.array(LABELLED, float)
    return train(table[:, :-1], table[:, -1])


def main_text(page: str | None, tree=None) -> str:
    """The blocks of the article, in page order, with an empty line between them."""
    found = blocks(page or "")
    keep = predict(default_tree() if tree is None else tree, features(found))
    return "\n\n".join(b.text for b, k in zip(found, keep, strict=True) if k)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page; a null or empty page has an empty text."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(page) for page in frame.pop("html")]
            frame["n_chars"] = frame["text"].map(len).astype("int64")
            yield frame

    # ids travel as text, as pandas would turn a column with nulls into floats
    done = pages.selectExpr("string(page_id) page_id", "url", "html").mapInPandas(rows, "page_id string, url string, text string, n_chars long")
    return done.selectExpr("bigint(page_id) page_id", "url", "text", "n_chars")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
