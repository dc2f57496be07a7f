"""Block structure of an HTML page, with features for every block element."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

BLOCK_TAGS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody tfoot "
    "caption blockquote pre figure figcaption header footer nav aside form fieldset address details summary dialog hr"
).split()
# Elements whose text is never shown as text of the page.
HIDDEN_TAGS = frozenset("head title script style template noscript iframe object svg select option textarea button".split())
# Tags that may stand in a page's head; any other ends a head left open.
HEAD_TAGS = frozenset("base head link meta noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TOKEN_BINS = 96
# An open element of the key is closed by a start tag of the value.
CLOSED_BY = {
    "p": frozenset(BLOCK_TAGS),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
}
LABEL = "data-main-text"
_TAG_NUMBER = {tag: i for i, tag in enumerate(BLOCK_TAGS)}
_TOKEN = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")


@dataclass(slots=True)
class Block:
    """A block element; ``own`` are its direct text blocks by number."""

    tag: str
    parent: int
    depth: int
    place: int
    tokens: list[str]
    label: str | None
    chars: int = 0
    linked: int = 0
    children: int = 0
    elements: int = 0
    before: int = 0
    own: list[int] = field(default_factory=list)


class PageTree(HTMLParser):
    """Parses a page into ``blocks``, parents before children, and ``texts``,
    the page's text blocks in order.  Unclosed and stray tags are tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1, 0, 0, [], None)]
        self.texts: list[str] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._hidden: list[str] = []
        self._links = 0
        self._pieces: list[str] = []
        self._seen = 0
        self.feed(html)
        self.close()
        self._flush()
        for block in reversed(self.blocks[1:]):
            parent = self.blocks[block.parent]
            parent.chars += block.chars
            parent.linked += block.linked
            parent.elements += block.elements + 1

    def _flush(self) -> None:
        if self._pieces:
            text = _SPACES.sub(" ", "".join(self._pieces)).strip()
            self._pieces = []
            if text:
                block = self.blocks[self._open[-1][1]]
                block.own.append(len(self.texts))
                block.chars += len(text)
                self._seen += len(text)
                self.texts.append(text)

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN_TAGS:
            if tag != "option":
                self._hidden.append(tag)
            return
        if self._hidden:
            if self._hidden[-1] != "head" or tag in HEAD_TAGS:
                return
            self._hidden.pop()
        if tag == "br":
            self._flush()
        elif tag == "a":
            self._links += 1
        if tag not in _TAG_NUMBER or tag == "html":
            return
        self._flush()
        while self._open[-1][0] in CLOSED_BY and tag in CLOSED_BY[self._open[-1][0]]:
            self._open.pop()
        if tag in VOID_TAGS:
            return
        parent = self._open[-1][1]
        named = dict(attrs)
        words = " ".join(named.get(k) or "" for k in ("class", "id", "role", "aria-label")).lower()
        above = self.blocks[parent]
        block = Block(tag, parent, above.depth + 1, above.children, _TOKEN.findall(words), named.get(LABEL))
        block.before = self._seen
        above.children += 1
        self._open.append((tag, len(self.blocks)))
        self.blocks.append(block)

    def handle_endtag(self, tag):
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag) :]
            return
        if tag == "a":
            self._links = max(0, self._links - 1)
        elif tag in _TAG_NUMBER and any(name == tag for name, _ in self._open[1:]):
            self._flush()
            while self._open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if not self._hidden:
            self._pieces.append(data)
            if self._links:
                self.blocks[self._open[-1][1]].linked += len(data.strip())

    def features(self) -> np.ndarray:
        """One row per block: size, link share, text per element, depth,
        place among siblings and in the page, tags of itself and its parent,
        and hashed words of its class, id and role."""
        total = max(1, self.blocks[0].chars)
        out = np.zeros((len(self.blocks), N_FEATURES), np.float32)
        for row, b in zip(out, self.blocks, strict=True):
            above = self.blocks[b.parent] if b.parent >= 0 else b
            row[:10] = (
                b.chars,
                b.chars / total,
                b.linked / max(1, b.chars),
                b.chars / (b.elements + 1),
                b.depth,
                b.place,
                above.children,
                b.children,
                b.before / total,
                above.linked / max(1, above.chars),
            )
            row[10 + _TAG_NUMBER[b.tag]] = 1
            row[10 + len(BLOCK_TAGS) + _TAG_NUMBER[above.tag]] = 1
            for token in b.tokens:
                row[10 + 2 * len(BLOCK_TAGS) + zlib.crc32(token.encode()) % TOKEN_BINS] = 1
        return out


N_FEATURES = 10 + 2 * len(BLOCK_TAGS) + TOKEN_BINS
