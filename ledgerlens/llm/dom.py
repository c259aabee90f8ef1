"""A small tree of HTML elements with the measures that tell an article from what surrounds it."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("title script style template noscript noframes svg iframe object select".split())
#: Tags that leave a head open; any other ends it, closed or not.
IN_HEAD = frozenset("html head base basefont bgsound link meta title script style template noscript noframes".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an opening tag of the same group closes.
CLOSED_BY = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in class, id and role that articles carry.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
#: Words in class, id and role that surroundings carry.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie cookies disqus footer form header"
    " legal login menu meta modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply replies"
    " respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
KINDS = ("article main", "nav menu", "header", "footer", "aside", "form button label fieldset", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "li ul ol dl dt dd", "a", "table tbody tr td th", "div section")
_KIND = {tag: k for k, tags in enumerate(KINDS) for tag in tags.split()}
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    good: int = 0
    bad: int = 0
    label: str | None = None
    text: list[tuple[int, int, str]] = field(default_factory=list)  # block, place on the page, text


class _Builder(HTMLParser):
    def __init__(self, unclosed: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.elements = [Element("", -1, 0)]
        self.open = [0]
        self.head = False
        self.unseen, self.nested = "", 0
        self.openers: dict[str, list[tuple[int, int]]] = {tag: [] for tag in UNSEEN}
        self.block = self.place = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            if self.getpos() not in self.unclosed:
                self.openers[tag].append(self.getpos())
                self.unseen = self.unseen or tag
                self.nested += tag == self.unseen
            return
        if self.unseen:
            return
        self.head = tag == "head" or (self.head and tag in IN_HEAD)
        if tag == "head":
            return
        if tag in BLOCKS:
            self.block += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        for at in range(len(self.open) - 1, 0, -1):
            here = self.elements[self.open[at]].tag
            if tag in CLOSED_BY.get(here, ()):
                del self.open[at:]
                break
            if here in BLOCKS:
                break
        words = {w for name, value in attrs if name in ("class", "id", "role") and value for w in re.split(r"[^a-z]+", value.lower())}
        parent = self.open[-1]
        self.elements.append(Element(tag, parent, len(self.open), len(words & ARTICLE_WORDS), len(words & AROUND_WORDS), dict(attrs).get("data-label")))
        self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN and self.openers[tag]:
            self.openers[tag].pop()
        if self.unseen:
            self.nested -= tag == self.unseen
            self.unseen = self.unseen if self.nested else ""
            return
        self.head = False
        if tag in BLOCKS:
            self.block += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.elements[self.open[at]].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen and not (self.head and data.isspace()):
            self.head = False
            self.place += 1
            self.elements[self.open[-1]].text.append((self.block, self.place, data))


def parse(html: str) -> list[Element]:
    """The page's elements in order, parents first; broken markup closes where browsers close it.

    An unseen element that is never closed hides nothing, as the rest of the page would go with it;
    only scripts and styles do, whose rest isn't markup.
    """
    builder = _Builder()
    builder.feed(html)
    builder.close()
    if builder.unseen:
        builder = _Builder(frozenset(at for tag, places in builder.openers.items() if tag not in builder.CDATA_CONTENT_ELEMENTS for at in places))
        builder.feed(html)
        builder.close()
    return builder.elements


def text_of(elements: list[Element], kept: np.ndarray | None = None) -> str:
    """Texts of the kept elements (all, if none are given) in page order: a line for each block, white space made single blanks."""
    blocks: dict[int, list[tuple[int, str]]] = {}
    for k, element in enumerate(elements):
        if kept is None or kept[k]:
            for block, order, part in element.text:
                blocks.setdefault(block, []).append((order, part))
    lines = (SPACE.sub(" ", "".join(part for _, part in sorted(blocks[b]))).strip() for b in sorted(blocks))
    return "\n".join(line for line in lines if line)


def features(elements: list[Element]) -> np.ndarray:
    """A row for each element: kind, depth, attribute words, text and link density below it, and how its siblings look."""
    n = len(elements)
    parent = np.array([e.parent for e in elements])
    own = np.array([sum(len(t) for *_, t in e.text) for e in elements], float)
    marks = np.array([sum(t.count(c) for *_, t in e.text for c in ".,;!?") for e in elements], float)
    link = np.array([e.tag == "a" for e in elements])
    size, chars, punctuation, links, linked = np.ones(n), own.copy(), marks, link.astype(float), np.where(link, own, 0)
    for k in range(n - 1, 0, -1):
        p = parent[k]
        size[p] += size[k]
        chars[p] += chars[k]
        punctuation[p] += punctuation[k]
        links[p] += links[k]
        linked[p] += linked[k] if not link[k] else chars[k]
    good, bad, depth = (np.array([getattr(e, a) for e in elements], float) for a in ("good", "bad", "depth"))
    kind = np.array([_KIND.get(e.tag, -1) for e in elements])
    above = np.zeros((n, 4))
    first, number = np.full(n, -1), np.zeros(n)
    count = np.bincount(parent[1:], minlength=n) if n > 1 else np.zeros(n)
    for k in range(1, n):
        p = parent[k]
        above[k] = above[p] + (good[p], bad[p], kind[p] == 0, kind[p] in (1, 2, 3, 4, 5))
        number[k] = 0 if first[p] < 0 else number[first[p]] + 1
        first[p] = k
    siblings = np.maximum(count[parent], 1)
    mean = np.where(parent >= 0, chars[parent] / siblings, chars)
    before = np.cumsum(own) - own
    columns = [
        depth, good, bad, *above.T, np.log1p(own), np.log1p(chars), np.log1p(size), chars / size, punctuation / np.maximum(chars, 1),
        linked / np.maximum(chars, 1), np.log1p(links), siblings, number / siblings, np.log1p(mean), chars / np.maximum(chars[0], 1), before / np.maximum(chars[0], 1), count,
    ]
    return np.column_stack([*(kind == k for k in range(len(KINDS))), *columns]).astype(np.float32)
