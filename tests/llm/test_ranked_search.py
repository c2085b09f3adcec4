"""Ranked search against scores of all documents; the texts are made up."""

from __future__ import annotations

import math
import random
import re

import pytest

from rollcall.llm.ranked_search import rank_documents

DOCS = "doc_id long, text string, length int, query string, score int"
ITEMS = "item_id long, text string, rank string, doc_id int"


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(texts: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    held = [(doc_id, words_of(text)) for doc_id, text in texts]
    many, length = sum(1 for _, words in held if words), sum(len(words) for _, words in held)
    answers = []
    for item_id, text in items:
        scored = []
        for doc_id, words in held:
            norm, score = 10 + 90 * len(words) * many // max(1, length), 0
            for term in set(words_of(text)) & set(words):
                holding = sum(1 for _, others in held if term in others)
                weight = math.floor(1000 * math.log((2 * many + 2) / (2 * holding + 1)))
                score += weight * (10**9 * words.count(term) // (1000 * words.count(term) + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id))
        answers += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:count], 1)]
    return sorted(answers)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcé漢7", k=draw.randint(1, 3))) for _ in range(150)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    made = [" ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 4, 20, 90]))) for _ in range(700)]
    return list(enumerate([*made, *made[:40], None, "", "-- !", "The THE the", "the " * 5000]))


def test_ranks_match_scores_of_all_documents(spark, texts):
    items = [(i, text) for i, (_, text) in enumerate(texts[::25])] + [(900, None), (901, ""), (902, "unknown"), (903, "THE!")]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in texts], DOCS)
    asked = spark.createDataFrame([(*row, "x", 1) for row in items], ITEMS)
    want = expected(texts, items, 10)
    for options in ({}, {"shard_postings": 500, "block_chars": 400}):
        found = rank_documents(docs, asked, **options)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == want


def test_windows_and_blocks_change_no_rank(monkeypatch):
    import numpy as np

    from rollcall.llm import block_lists

    monkeypatch.setattr(block_lists, "WINDOW", 64)
    monkeypatch.setattr(block_lists, "BLOCK", 8)
    draw = np.random.default_rng(2)
    for _ in range(20):
        lists, total = [], np.zeros(1000, np.int64)
        for share in (0.9, 0.5, 0.2, 0.05, 0.01):
            documents = np.flatnonzero(draw.random(1000) < share)
            values, weight = draw.integers(1, 9, len(documents)), int(1 / share)
            if len(documents):
                lists.append((weight, block_lists.BlockList.of(documents, values)))
                total[documents] += weight * values
        best = sorted(np.flatnonzero(total), key=lambda i: (-total[i], i))[:10]
        found, scores = block_lists.best_documents(lists, 1000, 10)
        assert found.tolist() == best and scores.tolist() == total[best].tolist()


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "x", 2), (1, "a b", 1, "x", 2), (None, "a", 1, "x", 2), (3, "c", 1, "x", 2)], DOCS)
    asked = spark.createDataFrame([(7, "b", "x", 1), (7, "b", "x", 1)], ITEMS)
    assert [row.doc_id for row in rank_documents(docs, asked).collect()] == [1] * 4
    assert rank_documents(docs.limit(0), asked).collect() == []
    assert rank_documents(docs, asked.limit(0)).collect() == []
