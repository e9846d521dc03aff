"""Main text of web pages by a graphical model on the element tree.

Each element is either part of the main text or not. What it looks like (its tag, the
words in its class and id, how much of its text is links) speaks for one or the other, and
so does its parent: main text lies together. Unary potentials hold the first, parent-child
potentials the second. Sum-product message passing, once up the tree and once down, gives
the exact chance of each element to be main text, and text goes with its element.

Potentials are fitted on labelled pages.

Rules for odd input: a null page counts as an empty one and has no text; broken markup is
read as browsers do in the common cases (unclosed paragraphs and list items, end tags
without a start), and a tag that is not finished ends before the next one, so that a page is
passed over once; repeated rows are read one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.labelled_pages import PAGES

#: Where a comment, a declaration or a tag begins, and what a tag may hold between quotes.
_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/<>]*))")
_UNQUOTED = re.compile(r"""[^<>"']*""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LABEL = re.compile(r'data-label="(\w+)"')

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: No text in these, however deep, is seen as text of the page.
UNSEEN = frozenset("script style noscript template textarea title svg math iframe select option button form".split())
#: A form with one of these inside is wrapped around the page.
LEADING = frozenset("article main h1".split())
#: Elements inside a line of text; all others break it.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: A start tag of these closes an open element of the same set.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
KEEPERS = frozenset("article main section div body table ul ol dl nav aside header footer form blockquote td th li".split())

#: Words in class, id and role that tell what an element is for.
HINTS = {
    "advert": "ad ads advert advertisement banner promo sponsor sponsored sponsoring",
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs toc tabs pager pagination",
    "frame": "header masthead logo footer copyright imprint legal",
    "beside": "sidebar aside related widget popular recommended share sharing social tags complementary",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup login dialog",
    "readers": "comment comments reply replies discussion disqus respond reader",
    "main": "content article post entry story main text body",
}
_HINT = {word: hint for hint, words in HINTS.items() for word in words.split()}


def _chance(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


class Tree:
    """Elements in page order, each after its parent, and the text runs between tags."""

    def __init__(self, page: str):
        self.parents, self.tags, self.attributes = [-1], ["#page"], [""]
        self.runs: list[tuple[int, str]] = []  # element and text; -1 for the end of a line
        stack, at = [0], 0
        self.open = Counter()  # tags on the stack
        last = {sign: page.rfind(sign) for sign in "'\""}
        while at < len(page):
            found = _MARKUP.search(page, at)
            if found is None:
                self.runs.append((stack[-1], page[at:]))
                break
            if found.start() > at:
                self.runs.append((stack[-1], page[at : found.start()]))
            if not found[2]:
                close = "-->" if found[0] == "<!--" else ">"
                end = page.find(close, found.end())
                at = end + len(close) if end >= 0 else len(page)
                continue
            tag = found[2].lower()
            end = self._end_of_tag(page, found.end(), last)
            attributes, at = page[found.end() : end], end + (page[end : end + 1] == ">")
            if tag not in INLINE:
                self.runs.append((-1, ""))
            if found[1]:
                self._close(stack, tag)
                continue
            self._make_room(stack, tag)
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.attributes.append(attributes)
            if tag in ("script", "style", "textarea", "title"):
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
            if tag not in VOID and not attributes.endswith("/"):
                stack.append(len(self.tags) - 1)
                self.open[tag] += 1

    @staticmethod
    def _end_of_tag(page: str, at: int, last: dict[str, int]) -> int:
        """Where the tag ends whose attributes begin at ``at``. Quoted values may hold any
        sign; a quote that is not closed is a sign like others."""
        while True:
            at = _UNQUOTED.match(page, at).end()
            sign = page[at : at + 1]
            if sign in ("", "<", ">"):
                return at
            at = page.index(sign, at + 1) + 1 if at < last[sign] else at + 1

    def unseen(self) -> list[bool]:
        """Whether an element, or one around it, holds no text of the page."""
        around = set()
        for i, tag in enumerate(self.tags):
            if tag in LEADING:
                while i >= 0 and i not in around:
                    around.add(i)
                    i = self.parents[i]
        found = [False] * len(self.tags)
        for i in range(1, len(found)):
            found[i] = found[self.parents[i]] or (self.tags[i] in UNSEEN and not (self.tags[i] == "form" and i in around))
        return found

    def _cut(self, stack: list[int], depth: int) -> None:
        self.open.subtract(self.tags[i] for i in stack[depth:])
        del stack[depth:]

    def _close(self, stack: list[int], tag: str) -> None:
        if self.open[tag]:
            depth = len(stack) - 1
            while self.tags[stack[depth]] != tag:
                depth -= 1
            self._cut(stack, depth)

    def _make_room(self, stack: list[int], tag: str) -> None:
        """Closes the paragraph or list item that a start tag ends."""
        closes = next((s for s in SIBLINGS if tag in s), set())
        if tag not in INLINE and tag not in VOID:
            closes = closes | {"p"}
        if not any(self.open[t] for t in closes):
            return
        for depth in range(len(stack) - 1, 0, -1):
            open_tag = self.tags[stack[depth]]
            if open_tag in closes:
                self._cut(stack, depth)
                return
            if open_tag in KEEPERS:
                return

    def looks(self) -> list[tuple[str, str, str]]:
        """Of each element: its tag, the first hint in its names, and how much of the text
        in it is links."""
        text, linked = [0] * len(self.tags), [0] * len(self.tags)
        for element, run in self.runs:
            if element >= 0:
                text[element] += len(run.strip())
        for i in range(len(self.tags) - 1, 0, -1):
            linked[i] = text[i] if self.tags[i] == "a" else linked[i]
            text[self.parents[i]] += text[i]
            linked[self.parents[i]] += linked[i]
        found = []
        for tag, attributes, length, links in zip(self.tags, self.attributes, text, linked):
            amount = "none" if not length else "links" if links > 0.6 * length else "text"
            names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
            words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
            found.append((tag, next((_HINT[w] for w in words if w in _HINT), ""), amount))
        return found


def _sum(pair: list[list[float]], row: int, odds: float, turned: bool = False) -> float:
    """The log of a potential's sum over the other element, whose log odds are given."""
    zero, one = (pair[0][row], pair[1][row]) if turned else pair[row]
    one += odds
    return max(zero, one) + math.log1p(math.exp(-abs(zero - one)))


class MainTextModel:
    """Potentials for the states 0 (anything else) and 1 (main text): log odds for each
    feature of an element, and ``pair[parent][child]``. They are fitted to make the labels
    of the given pages likely: what the labels hold is compared with what the model
    expects, again and again, and the potentials are moved by the difference."""

    def __init__(self, pages: list[str], turns: int = 150, step: float = 0.2, shrink: float = 0.01):
        self.unary: dict[tuple[int, str], float] = {}
        self.pair = [[0.0, 0.0], [0.0, 0.0]]
        read = []
        for page in pages:
            tree, states = Tree(page), [0]
            for parent, attributes in zip(tree.parents[1:], tree.attributes[1:]):
                mark = _LABEL.search(attributes)
                states.append(int(mark[1] == "text") if mark else states[parent])
            read.append((tree, [list(enumerate(look)) for look in tree.looks()], states))
        for _ in range(turns):
            unary = {key: -shrink * value for key, value in self.unary.items()}
            pair = [[-shrink * value for value in row] for row in self.pair]
            for tree, looks, states in read:
                odds, above, below = self._pass(tree, looks)
                for i, (look, state) in enumerate(zip(looks, states)):
                    surprise = state - _chance(odds[i])
                    for key in look:
                        unary[key] = unary.get(key, 0.0) + surprise
                    if i:
                        joint = [[math.exp(s * above[i] + self.pair[s][t] + t * below[i]) for t in (0, 1)] for s in (0, 1)]
                        total = sum(map(sum, joint))
                        pair[states[tree.parents[i]]][state] += 1
                        for s in (0, 1):
                            for t in (0, 1):
                                pair[s][t] -= joint[s][t] / total
            for key, value in unary.items():
                self.unary[key] = self.unary.get(key, 0.0) + step * value
            for s in (0, 1):
                for t in (0, 1):
                    self.pair[s][t] += 0.1 * step * pair[s][t]

    def _pass(self, tree: Tree, looks: list) -> tuple[list[float], list[float], list[float]]:
        """Messages up the tree, then down. Returns each element's log odds, and for the
        link to its parent the log odds above and below it."""
        below = [sum(self.unary.get(key, 0.0) for key in look) for look in looks]
        upward = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):  # children come after their parents
            upward[i] = _sum(self.pair, 1, below[i]) - _sum(self.pair, 0, below[i])
            below[tree.parents[i]] += upward[i]
        odds, above = below.copy(), [0.0] * len(below)
        for i in range(1, len(below)):
            above[i] = odds[tree.parents[i]] - upward[i]
            odds[i] += _sum(self.pair, 1, above[i], True) - _sum(self.pair, 0, above[i], True)
        return odds, above, below

    def marginals(self, tree: Tree) -> list[float]:
        """The chance of each element to be main text."""
        odds, _, _ = self._pass(tree, [list(enumerate(look)) for look in tree.looks()])
        return [_chance(o) for o in odds]

    def text(self, page: str) -> str:
        """The main text, its blocks joined by a space."""
        tree = Tree(page)
        chosen = [chance > 0.5 for chance in self.marginals(tree)]
        for i, (parent, tag, unseen) in enumerate(zip(tree.parents, tree.tags, tree.unseen())):
            if unseen:
                chosen[i] = False
            elif tag in INLINE:  # part of a line, as the line is
                chosen[i] = chosen[parent]
        blocks = "".join("\n" if element < 0 else run if chosen[element] else "" for element, run in tree.runs)
        return " ".join(html.unescape(blocks).split())


def main_texts(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, with a model learned from
    ``labelled`` pages, by default those of this package."""
    model = MainTextModel(labelled or PAGES)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.text(page.as_py()) for page in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")))
    return rows.mapInArrow(extract, "page_id long, url string, text string")
