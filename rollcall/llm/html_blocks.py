"""Cut HTML pages into text blocks and describe each block by two hashed vectors."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

from rollcall.llm.spaces import Memo

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 256, 64, 5

# Elements without text of their own, inline elements that don't end a block, and elements whose text is never shown.
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark"),
    *("q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"),
    *("img", "picture", "source", "wbr"),
}
HIDDEN = {"iframe", "noscript", "object", "script", "style", "svg", "template", "title"}
# A new block ends an open paragraph; a new item ends the open one of its list or table.
ENDS = {
    **dict.fromkeys(("li",), ("li",)),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("tr",), ("tr",)),
}
CONTAINERS = {"article", "aside", "body", "div", "dl", "footer", "header", "main", "nav", "ol", "section", "table", "ul"}
# Elements that never belong to a drawing; inside svg all others are inline.
OUTSIDE_SVG = {*CONTAINERS, *ENDS, "p", "pre", "blockquote", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6"}
_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass
class Block:
    """Text with single spaces, the open elements around it, and how many of its characters are links."""

    text: str
    path: tuple[str, ...]
    linked: int


def element_name(tag: str, attributes: Iterable[tuple[str, str | None]]) -> str:
    """A tag with the words of its class, ID and role, such as 'div side bar'."""
    words = [word.lower() for name, value in attributes if name in ("class", "id", "role") and value for word in _NAMES.findall(value)]
    return " ".join([tag, *words])


class BlockParser(HTMLParser):
    """Collects the text blocks of a page; tolerates missing and surplus end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.hidden = self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, tuple(name for _, name in self.open), self.linked))
        self.parts, self.linked = [], 0

    def ends_block(self, tag: str) -> bool:
        """Whether a tag parts the text before it from the text after it."""
        if tag in INLINE or tag in HIDDEN:
            return False
        return not self.hidden or tag in OUTSIDE_SVG or all(name != "svg" for name, _ in self.open)

    def close_to(self, at: int) -> None:
        """Close the elements from position `at` on."""
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def close_open(self, tags: Iterable[str]) -> None:
        """Close the innermost open element of `tags`, unless a container stands in between."""
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag in tags:
                self.close_to(at)
                return
            if tag in CONTAINERS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if self.ends_block(tag):
            self.end_block()
            self.close_open(("p",))
            self.close_open(ENDS.get(tag, ()))
        if tag not in VOID:
            self.open.append((tag, element_name(tag, attrs)))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Left open, these would hide the text after them or make it a link.
        if tag in HIDDEN or tag == "a":
            self.close_to(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self.ends_block(tag):
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in their order."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


_WORD_BUCKETS = Memo(lambda word: _bucket(word, WORD_SIZE))


@lru_cache(maxsize=20_000)
def _path_buckets(path: tuple[str, ...]) -> list[int]:
    """Buckets of the tags and names on a path, and of its last block element apart."""
    words = {word for name in path for word in name.split()}
    inner = next((name.split()[0] for name in reversed(path) if name.split()[0] not in INLINE), "")
    return [_bucket(word, PATH_SIZE) for word in (*words, f"in:{inner}")]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, shares of hashed words, and the shape of the text."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + SHAPE_SIZE), dtype=np.float32)
    for row, block in zip(rows, blocks):
        row[_path_buckets(block.path)] = 1
        words = block.text.lower().split()
        buckets = np.fromiter(map(_WORD_BUCKETS.__getitem__, words), np.int64, len(words))
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(buckets, minlength=WORD_SIZE) / len(words)
        row[-SHAPE_SIZE:] = (
            np.log1p(len(words)) / 5,
            min(1.0, block.linked / len(block.text)),
            block.text[-1] in ".!?…\"”»",
            sum(map(block.text.count, "|›»•·©")) > 0,
            len(words) < 4,
        )
    return rows
