"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut into a flat list of blocks, one for every run of text between tags that
start a new line. A block is described by its words and the share of them inside links,
the same numbers of the blocks before and after it, whether it is a heading, and what
the elements around it say: an article, page furniture, or neither. A decision tree,
trained on the labelled blocks below, keeps the main text.

Defined results for odd input: a page that is null, empty or without main text gives an
empty text. Unclosed tags, comments and quotes end where the page ends. Repeated rows
are pages of their own; an empty table gives an empty result. All other columns are
kept unless they carry the name of the result column, which is then replaced.
"""

import re
from collections import Counter
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.boosting import TreeEnsemble, fit_trees

# Elements whose text is never shown as running text.
HIDDEN = frozenset("script style template noscript iframe object svg math title textarea select button label legend datalist".split())
# Elements whose content is plain characters up to their end tag.
_RAW = frozenset("script style textarea title iframe noscript".split())
# Elements within a line; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

FURNITURE = frozenset("nav footer aside menu dialog".split())
# Words in class, id or role that mark page furniture; the first group also holds against an article inside it.
LASTING_MARKS = frozenset("comment comments respond replies disqus sidebar nav navigation navbar menu footer complementary".split())
MARKS = LASTING_MARKS | frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright "
    "disclaimer header masthead modal newsletter notice pager pagination popup promo promoted related search share sharing "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# What surrounds a block. FORM is settled when the whole page is known: some sites wrap every page in a form.
ARTICLE, PLAIN, OUTSIDE, FORM = 1, 0, -1, 2


def _role(name: str, attributes: str, outer: tuple[int, bool], articles: int) -> tuple[int, bool]:
    """What an element's content is, and whether that also holds for an article inside it."""
    marks, hidden = set(), False
    if attributes and name not in ("html", "body"):
        for key, *values in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values)
            if key == "style":
                hidden |= "display:none" in value.replace(" ", "").lower()
            elif key == "hidden":
                hidden = True
            else:
                marks.update(word.lower() for word in _WORD.findall(value))
    if hidden or outer[1]:
        return OUTSIDE, True
    if name in FURNITURE or marks & LASTING_MARKS and name != "main":
        return OUTSIDE, True
    if name in ("article", "main"):
        return (OUTSIDE, True) if name == "article" and articles else (ARTICLE, False)
    if name == "form" and outer[0] == PLAIN:
        return FORM, False
    if marks & MARKS or name == "form" or name == "header" and outer[0] != ARTICLE:
        return OUTSIDE, False
    return outer


class _Blocks:
    """Gathers (text, words, linked words, heading, role) of every block in page order."""

    def __init__(self):
        self.found, self.text, self.linked = [], [], 0
        self.open, self.count = [("", (PLAIN, False))], Counter()
        self.link = self.heading = 0

    def add(self, text: str):
        if text:
            self.text.append(text)
            self.linked += len(text.split()) if self.link else 0

    def end_block(self):
        words = "".join(self.text).split()
        if words:
            self.found.append((" ".join(words), len(words), min(self.linked, len(words)), self.heading > 0, self.open[-1][1][0]))
        self.text, self.linked = [], 0

    def start(self, name: str, attributes: str):
        if name in INLINE:
            self.link = 1 if name == "a" else self.link
            self.text.append(" " if name == "br" else "")
            return
        self.end_block()
        self.link = 0
        self.heading = name in _HEADINGS
        if name in _VOID or attributes.endswith("/"):
            return
        if name in _SELF_CLOSING and self.open[-1][0] == name:
            self.close(name)
        self.open.append((name, _role(name, attributes, self.open[-1][1], self.count["article"])))
        self.count[name] += 1

    def end(self, name: str):
        if name in INLINE:
            self.link = 0 if name == "a" else self.link
            return
        self.end_block()
        self.link = self.heading = 0
        if self.count[name]:
            self.close(name)

    def close(self, name: str):
        while True:
            last, _ = self.open.pop()
            self.count[last] -= 1
            if last == name:
                return


def text_blocks(page: str) -> list[tuple[str, int, int, bool, int]]:
    """The blocks of a page; reads every character a bounded number of times, however broken the markup is."""
    blocks, at, tag = _Blocks(), 0, _TAG
    missing = set()  # end marks that no longer occur
    skip_to = lambda mark, start: -1 if mark in missing else page.find(mark, start)
    while at < len(page):
        begin = page.find("<", at)
        if begin < 0:
            begin = len(page)
        blocks.add(unescape(page[at:begin]))
        follower = page[begin + 1 : begin + 2]
        if follower in ("!", "?"):
            mark = "-->" if page.startswith("<!--", begin) else ">"
            end = skip_to(mark, begin + 2)
            if end < 0:
                missing.add(mark)
            at = end + len(mark) if end >= 0 else len(page)
            continue
        if not follower.isalpha() and follower != "/":
            blocks.add("<" if begin < len(page) else "")
            at = begin + 1
            continue
        if skip_to(">", begin) < 0:
            break
        found = tag.match(page, begin)
        if found is None and tag is _TAG and page[begin + 1 : begin + 3].strip("/")[:1].isalpha():
            tag = _PLAIN_TAG  # a quote never ends: from here on quotes mean nothing
            found = tag.match(page, begin)
        if found is None:
            at = begin + 2
            continue
        closing, name, attributes = found.groups()
        name, at = name.lower(), found.end()
        if closing:
            blocks.end(name)
        elif name in _RAW:
            at = _after_element(page, name, at, missing)
        elif name in HIDDEN and not attributes.endswith("/"):
            at = _after_element(page, name, at, missing)
        else:
            blocks.start(name, attributes)
    blocks.end_block()
    return _settled(blocks.found)


def _settled(blocks: list) -> list:
    """A form around most of the text outside page furniture counts as no element at all, any other as furniture."""
    inside = sum(words for _, words, _, _, role in blocks if role == FORM)
    outside = sum(words for _, words, _, _, role in blocks if role in (ARTICLE, PLAIN))
    form = PLAIN if inside > outside else OUTSIDE
    return [(*block, form if role == FORM else role) for *block, role in blocks]


@cache
def _end_tag(name: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I)


def _after_element(page: str, name: str, at: int, missing: set) -> int:
    """Where a hidden element ends; one that is never closed hides nothing but itself, unless it is raw text."""
    found = None if name in missing else _end_tag(name).search(page, at)
    if found:
        return found.end()
    missing.add(name)
    return len(page) if name in _RAW else at


# Made-up pages for training: surroundings (A article, F furniture, - neither), h for a
# heading, words, words inside links, and + if the block belongs to the main text.
LABELLED_BLOCKS = """
news:      F 1 1 .  F 1 1 .  F 2 2 .  F 9 0 .  Ah 11 0 +  A 62 0 +  A 2 0 +  A 48 3 +  A 5 0 +  F 12 0 .  F 7 2 .
short:     F 1 1 .  F 2 2 .  F 25 0 .  Ah 4 0 +  A 3 0 +  A 2 0 +  F 21 0 .  F 30 0 .
links:     F 3 3 .  F 5 5 .  Ah 8 0 +  A 30 12 +  A 6 6 +  A 4 4 +  A 90 2 +  F 6 6 .  F 5 5 .  F 60 1 .
talk:      F 2 2 .  Ah 7 0 +  A 120 0 +  A 80 0 +  F 2 0 .  F 45 0 .  F 70 0 .  F 33 3 .  F 90 0 .
empty:     F 2 2 .  F 4 4 .  F 40 0 .  F 12 12 .  Fh 3 0 .  F 55 0 .
plain:     - 1 1 .  - 2 2 .  - 1 1 .  -h 9 0 +  - 55 0 +  - 70 4 +  - 18 0 +  - 64 0 +  - 3 3 .  - 4 4 .  - 6 2 .  - 5 0 .
old:       - 12 12 .  - 3 0 .  - 3 3 .  - 44 0 +  - 61 1 +  - 12 0 +  - 38 0 +  - 4 0 +  - 52 0 +  - 9 9 .  - 7 4 .  - 8 0 .
letter:    -h 5 0 +  - 28 0 +  - 33 0 +  - 3 0 +  - 47 0 +  - 26 2 +  - 5 5 .  - 2 2 .  - 4 0 .  - 3 3 .
portal:    - 2 2 .  - 3 3 .  - 4 0 .  - 5 5 .  - 8 8 .  - 6 0 .  - 14 13 .  - 6 6 .  - 3 0 .  - 3 3 .  - 11 11 .  - 4 4 .  - 6 0 .
manual:    - 3 3 .  - 2 2 .  -h 3 0 +  - 40 2 +  -h 4 0 +  - 35 0 +  - 22 0 +  - 58 6 +  - 1 1 .  - 4 3 .  - 7 0 .
note:      - 35 0 +
story:     - 2 2 .  - 21 1 +  - 3 0 +  - 19 0 +
column:    - 4 4 .  - 17 0 +  - 26 1 +  - 2 0 +  - 31 2 +  - 15 0 +  - 3 3 .  - 2 0 .
review:    - 6 5 .  - 90 1 +  - 18 1 +  - 5 4 .  - 3 0 .
notice:    - 1 1 .  - 30 0 +  - 5 0 +  - 41 0 +  - 6 0 +  - 2 2 .  - 5 0 .
"""


def block_features(blocks: list[tuple[int, int, bool, int]]) -> np.ndarray:
    """One row per (words, linked words, heading, role): words and link share of the block, of the one
    before and of the one after, heading, role."""
    words, linked, heading, role = np.array(blocks, float).reshape(-1, 4).T
    share = linked / np.maximum(words, 1)
    near = [np.concatenate(part) for x in (words, share) for part in (([0.0], x[:-1]), (x[1:], [0.0]))]
    return np.stack([words, share, *near, heading, role], axis=1)[: len(blocks)]


@cache
def block_tree() -> TreeEnsemble:
    """The decision tree fitted on LABELLED_BLOCKS."""
    roles = {"A": ARTICLE, "-": PLAIN, "F": OUTSIDE}
    features, labels = [], []
    for page in LABELLED_BLOCKS.strip().splitlines():
        cells = page.split()[1:]
        rows = list(zip(*(cells[k::4] for k in range(4))))
        features.append(block_features([(int(n), int(m), kind[1:] == "h", roles[kind[0]]) for kind, n, m, _ in rows]))
        labels += [label == "+" for *_, label in rows]
    return fit_trees(np.concatenate(features), labels, trees=1, depth=6, rate=1.0, smoothing=0.01, least_rows=1)


def main_text(page: str | None) -> str:
    """The blocks that belong to the main text, one a line."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    kept = block_tree().predict(block_features([block[1:] for block in blocks])) > 0.5
    return "\n".join(text for (text, *_), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", result_col: str = "text") -> DataFrame:
    """`pages` with the main text of each page in `result_col`, in place of `html_col`."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in column), pa.string())

    others = [pages[c] for c in pages.columns if c not in (html_col, result_col)]
    return pages.select(*others, extract(pages[html_col]).alias(result_col))
