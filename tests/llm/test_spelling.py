"""Spelling variants against a comparison of all words; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm.reduced_words import neighbour_keys, word_keys
from rollcall.llm.spelling import group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def expected(texts: list[str | None]) -> set[tuple]:
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    lower = Counter("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    n = {word: count for word, count in lower.items() if len(word) >= 7 and count >= 2}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    best = {word: min(others, key=lambda other: (-n[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 10 * n[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def test_variants_match_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " ", "Straße STRASSE ÀÉÎ", "Straßen " * 40 + "Straßem " * 3, "aaaaaaaa aaaaaaa " * 2]
    # Each word is ten times as frequent as the next one, a letter away.
    texts += ["lanterns " * 2500, "lantern " * 240, "lanterï " * 22, "lantexï " * 2, "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999]
    for _ in range(60):
        words = ["".join(draw.choices("abÉé", k=draw.randint(6, 9))) for _ in range(6)]
        texts.append(" ".join(word for word in words for _ in range(draw.choice([1, 2, 30]))))
    docs = spark.createDataFrame([(i, text, "w", 1, 2) for i, text in enumerate(texts)], "doc_id long, text string, word string, n int, key int")
    found = group_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(texts)
    assert ("lantexï", "lanterns") in {(row.word, row.root) for row in found}
    assert group_variants(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        group_variants(docs, times=1)


def test_neighbourhoods_hold_all_words_one_edit_away():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 4))) for _ in range(300)]
    keys = word_keys(words, 3)
    places, found = neighbour_keys(words, 3, lambda keys: np.ones(keys.shape, bool))
    around = set(zip(places.tolist(), found.tolist()))
    assert len(around) == len(places)
    assert all((i, int(keys[j])) in around for i, a in enumerate(words) for j, b in enumerate(words) if a == b or one_edit(a, b))
