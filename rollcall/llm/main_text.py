"""Extract the main text of web pages with a recurrent block labeller.

The labeller is trained on pages that this module makes up: regions of many
kinds, named the ways sites name them, around an article. It reads each page's
blocks in both directions, so a block is judged within its whole page.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rollcall.llm.html_blocks import PATH_SIZE, SHAPE_SIZE, WORD_SIZE, block_vectors, page_blocks
from rollcall.llm.lstm import BlockLabeller
from rollcall.llm.rows import TextFunction, map_texts

# How sites mark up their regions: element and class. The first group is wanted, the others are not.
ARTICLES = ["article", "main", "div content", "div post", "div entry-content", "div article-body", "section story", "div text"]
MENUS = ["nav", "div menu", "div navbar", "ul nav-list", "div breadcrumb", "div navigation", "nav main-menu", "div toc"]
HEADERS = ["header", "div header", "div masthead", "div top-bar", "header site-header", "div page-header"]
FOOTERS = ["footer", "div footer", "div site-footer", "footer page-footer", "div bottom", "div copyright", "div legal"]
SIDEBARS = ["aside", "div sidebar", "aside widget", "div related", "div recommended", "section trending", "div side-bar"]
NOTICES = ["div cookie", "div notice", "div cookie-banner", "div consent", "div alert", "div gdpr", "section newsletter"]
ADVERTS = ["div ad", "div ads", "div advert", "aside advertisement", "div sponsored", "div promo", "div banner-ad"]
FORMS = ["form", "form search", "form login", "form subscribe", "div search-form", "form contact"]
COMMENTS = ["section comments", "div comments", "div comment", "ol comment-list", "div disqus", "section responses", "div replies"]
BLOCK_WORDS = "home about contact login register search menu share privacy terms cookies accept subscribe reply comment \
read more copyright rights reserved newsletter sponsored advertisement follow next previous related popular".split()


class PageMaker:
    """Makes random pages; wanted blocks are remembered by their texts."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.wanted: set[str] = set()

    def words(self, low: int, high: int, known: float = 0.0) -> str:
        """A sentence of invented words; a share of them may be words that menus and notices use."""
        draw = self.random
        invented = lambda: "".join(draw.choices("etaonrishdlucmfpgwybvéäñ", k=draw.randint(1, 9)))
        words = [draw.choice(BLOCK_WORDS) if draw.random() < known else invented() for _ in range(draw.randint(low, high))]
        return " ".join(words).capitalize() + draw.choice([".", ".", ".", "!", "?", ""])

    def element(self, kind: str, inside: str) -> str:
        tag, *names = kind.split()
        mark = self.random.choice(["class", "class", "id"])
        return f'<{tag} {mark}="{" ".join(names)}">{inside}</{tag}>' if names else f"<{tag}>{inside}</{tag}>"

    def prose(self, wanted: bool) -> str:
        """Headings, paragraphs, lists, quotes and cells."""
        parts = []
        for _ in range(self.random.choice([1, 2, 4, 8, 14])):
            tag = self.random.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "div", "figcaption"])
            text = self.words(1, self.random.choice([3, 12, 60]))
            if wanted:
                self.wanted.add(text)
            bold = self.random.random() < 0.1
            inner = f"<b>{text}</b>" if bold else text
            parts.append({"li": f"<ul><li>{inner}</ul>", "td": f"<table><tr><td>{inner}</table>"}.get(tag, f"<{tag}>{inner}</{tag}>"))
        return "".join(parts)

    def unwanted(self, kinds: list[str]) -> str:
        """A region around the article: links, fields, short notes or prose."""
        draw, known = self.random, self.random.choice([0.0, 0.3, 0.8])
        links = "".join(f'<li><a href="/">{self.words(1, 4, known)}</a></li>' for _ in range(draw.randint(1, 8)))
        if kinds is FORMS:
            inside = f"<label>{self.words(1, 4, known)}</label><input><button>{self.words(1, 2, known)}</button>"
        elif kinds is COMMENTS:
            inside = f"<h3>{self.words(1, 3, known)}</h3>" * draw.randint(0, 1) + self.prose(False)
        else:
            text = self.words(2, draw.choice([8, 25, 50]), known)
            inside = draw.choice([f"<ul>{links}</ul>", links, text, f"<p>{text}</p>", f"<h3>{self.words(1, 4)}</h3><ul>{links}</ul>"])
            if kinds in (MENUS, HEADERS):
                inside = draw.choice([f"<ul>{links}</ul>", links, inside])
        return self.element(draw.choice(kinds), inside)

    def page(self) -> str:
        draw = self.random
        some = lambda groups, chance: "".join(self.unwanted(kinds) for kinds in groups if draw.random() < chance)
        title = self.words(2, 12)
        self.wanted.add(title)
        heading = f"<h1>{title}</h1>"
        body = draw.choice([heading, heading, f"<header>{heading}</header>"]) + self.prose(True)
        if draw.random() < 0.3:
            body += self.unwanted(draw.choice([ADVERTS, SIDEBARS, FORMS, COMMENTS])) + self.prose(True)
        if draw.random() < 0.2:
            body += self.unwanted(COMMENTS)
        article = self.element(draw.choice(ARTICLES), body) if draw.random() < 0.9 else body
        if draw.random() < 0.3:
            article = self.element(draw.choice(["main", "div container", "div wrapper", "div page"]), article + some([SIDEBARS, COMMENTS], 0.4))
        before = some([NOTICES, HEADERS, MENUS, FORMS, ADVERTS, SIDEBARS], 0.45)
        after = some([COMMENTS, SIDEBARS, ADVERTS, FORMS, FOOTERS, NOTICES], 0.45)
        return f"<html><body>{before}{article}{after}</body></html>"


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 2400) -> BlockLabeller:
    """The labeller, trained once per Python process on `pages` made-up pages."""
    sequences, labels = [], []
    for seed in range(pages):
        maker = PageMaker(seed)
        blocks = page_blocks(maker.page())
        sequences.append(block_vectors(blocks))
        labels.append(np.array([block.text in maker.wanted for block in blocks], dtype=np.float32))
    labeller = BlockLabeller(PATH_SIZE + WORD_SIZE + SHAPE_SIZE)
    labeller.fit(sequences, labels)
    return labeller


def text_extractor(labeller: BlockLabeller) -> Callable[[list[str]], list[str]]:
    """A function from pages to their main texts."""

    def extract(pages: list[str]) -> list[str]:
        blocks = list(map(page_blocks, pages))
        texts = [""] * len(pages)
        for i, wanted in labeller.label(list(map(block_vectors, blocks))):
            texts[i] = "\n".join(block.text for block, keep in zip(blocks[i], wanted) if keep)
        return texts

    return extract


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Main text of every whole page: ID, text, n_chars (code points).

    Blocks stand in page order, one per line, with single spaces inside. Null
    and empty pages and pages without main text give ''; repeated rows each give
    a row; an empty table gives no rows; other columns are ignored.
    """
    labeller = trained_labeller()

    def start() -> TextFunction:
        extract = text_extractor(labeller)

        def function(htmls: list[str]) -> list[list]:
            texts = extract(htmls)
            return [texts, list(map(len, texts))]

        return function

    return map_texts(pages, id_col, html_col, StructType([StructField("text", StringType()), StructField("n_chars", LongType())]), start)
