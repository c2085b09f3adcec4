"""Predict the language of whole texts from character n-grams.

A multinomial logistic regression on TF-IDF weights of the n-grams inside
words, trained by follow-the-regularised-leader with an elastic-net penalty, so
that most weights are exactly zero, and calibrated by one temperature. Term
frequencies are shares of the text's n-grams. A text's scores are therefore the
sum of its words' scores, and each distinct word is scored only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rollcall.llm.rows import TextFunction, map_texts

UNKNOWN = "und"
_LETTERS = regex.compile(r"\p{L}+")


def word_grams(word: str) -> list[str]:
    """Letters, pairs and triples of a word's runs of letters, with a space at both ends."""
    grams: list[str] = []
    for run in _LETTERS.findall(word.lower()):
        marked = f" {run} "
        grams += run
        grams += [marked[at : at + 2] for at in range(len(marked) - 1)]
        grams += [marked[at : at + 3] for at in range(len(marked) - 2)]
    return grams


@dataclass
class LanguageModel:
    """Weights per n-gram, one for each language; n-grams without weights are left out."""

    languages: list[str]
    grams: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0


class TextScorer:
    """Scores texts by a model; remembers the sums of a limited number of words."""

    def __init__(self, model: LanguageModel, limit: int = 200_000):
        self.model, self.limit = model, limit
        self.rows: dict[str, int] = {}
        # Per word: the sum of its n-grams' weights per language, and the number of its n-grams.
        self.sums = np.zeros((0, len(model.languages) + 1))
        # One more row of zeros, for n-grams without weights.
        self.weights = np.vstack([model.weights, np.zeros(len(model.languages))])

    def learn(self, words: set[str], together: int = 2000) -> None:
        if len(self.rows) + len(words) > self.limit:
            self.rows, self.sums = {}, self.sums[:0]
        new = list(words - self.rows.keys())
        if not new:
            return
        # A few words at a time, as their n-grams take far more memory than their sums.
        sums = [self.word_sums(new[at : at + together]) for at in range(0, len(new), together)]
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.sums = np.vstack([self.sums, *sums])

    def word_sums(self, words: list[str]) -> np.ndarray:
        grams = list(map(word_grams, words))
        get, none = self.model.grams.get, len(self.weights) - 1
        # Each word starts with a row of zeros, so that words without letters have a sum too.
        at = [index for of_word in grams for index in (none, *[get(gram, none) for gram in of_word])]
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        return np.column_stack([np.add.reduceat(self.weights[at], starts, axis=0), sizes])

    def scores(self, texts: list[str]) -> list[np.ndarray | None]:
        """Per text its scores per language, or None if it has no letter."""
        split = list(map(str.split, texts))
        self.learn(set().union(*split))
        found = []
        for words in split:
            total = self.sums[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
            found.append(self.model.bias + total[:-1] / total[-1] if total[-1] else None)
        return found


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(
    texts: Sequence[str],
    languages: Sequence[str],
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
    scale: float = 50.0,
) -> LanguageModel:
    """Fit a model to labelled texts; every fifth text is kept out to set the temperature."""
    names = sorted(set(languages))
    rows = [Counter(gram for word in text.split() for gram in word_grams(word)) for text in texts]
    labelled = [(row, names.index(name)) for row, name in zip(rows, languages) if row]
    if not labelled:
        return LanguageModel([], {}, np.zeros((0, 0)), np.zeros(0))
    seen = Counter(gram for row, _ in labelled for gram in row)
    grams = {gram: i for i, gram in enumerate(sorted(gram for gram, documents in seen.items() if documents > 1))}
    idf = np.array([1 + np.log(len(labelled) / seen[gram]) for gram in grams])

    def vector(row: Counter) -> tuple[np.ndarray, np.ndarray]:
        known = [(grams[gram], count) for gram, count in row.items() if gram in grams]
        at, counts = np.array(known, dtype=np.int64).reshape(-1, 2).T
        return at, scale * idf[at] * counts / row.total()

    data = [(*vector(row), label) for row, label in labelled]
    learned = {label for i, (*_, label) in enumerate(data) if i % 5}
    # A language that has only texts to keep out is learned from them all the same.
    fit, kept_out = [x for i, x in enumerate(data) if i % 5 or x[-1] not in learned], data[::5]
    z, n = np.zeros((2, len(grams) + 1, len(names)))  # the last row is the bias
    truth = np.eye(len(names))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(fit)):
            at, values, label = fit[i]
            at, values = np.append(at, len(grams)), np.append(values, 1.0)
            now = weights(at)
            gradient = np.outer(values, softmax(values @ now) - truth[label])
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * now
            n[at] += gradient**2

    final = weights(slice(None))
    used = np.flatnonzero(final[:-1].any(axis=1))
    known = list(grams)
    model = LanguageModel(
        names, {known[i]: row for row, i in enumerate(used)}, scale * idf[used, None] * final[used], final[-1]
    )
    scores = np.array([values @ final[at] + final[-1] for at, values, _ in kept_out])
    # Targets a little below 1, as if one more text of each language had been seen, keep the chances honest.
    smooth = 1 / (len(kept_out) + 2)
    targets = truth[[label for *_, label in kept_out]] * (1 - smooth) + smooth / len(names)

    def loss(temperature: float) -> float:
        return -(targets * np.log(softmax(scores / temperature) + 1e-300)).sum()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def choose_sample(labelled: DataFrame, rows: int) -> list[int]:
    """Hashes (`_at`) of `rows` rows, or half as many more if rare languages need them; only hashes and labels are sorted.

    Of languages that are rare among the first rows, the first ones of each are
    taken instead, so that every label is learned.
    """
    marks = labelled.select("_at", "lang")
    chosen = marks.orderBy("_at", "lang").limit(rows).collect()
    if len(chosen) < rows:
        return [row["_at"] for row in chosen]
    least = max(1, rows // 30)
    common = [lang for lang, count in Counter(row["lang"] for row in chosen).items() if count >= least]
    place = F.row_number().over(Window.partitionBy("lang").orderBy("_at"))
    ranked = marks.where(~F.col("lang").isin(common)).withColumn("_place", place).where(F.col("_place") <= least)
    rare = [row["_at"] for row in ranked.orderBy("_place", "_at", "lang").limit(rows // 2).collect()]
    return [*[row["_at"] for row in chosen if row["lang"] in common][: rows - len(rare)], *rare]


def train_on(docs: DataFrame, usable: Column, text_col: str, lang_col: str, id_col: str, rows: int = 3000) -> LanguageModel:
    """Train on `rows` labelled rows at most, chosen evenly by a hash of the ID; every language is among them.

    Only the chosen texts come to the driver. Rows that share an ID count as one,
    with the smallest text.
    """
    labelled = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(id_col).alias("_at"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    chosen = docs.sparkSession.createDataFrame([(at,) for at in set(choose_sample(labelled, rows))], "_at long")
    sample = labelled.join(F.broadcast(chosen), "_at").groupBy("_at").agg(F.min(F.struct("text", "lang")).alias("row"))
    learned = [row["row"] for row in sorted(sample.collect())]
    return train([row["text"] for row in learned], [row["lang"] for row in learned])


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every whole text: ID, lang_pred, score (the calibrated probability, 0 to 1).

    Texts that are null, empty or without a letter are 'und' with score 0, and so
    are all texts if the model has seen no label. Repeated rows each give a row;
    an empty table gives no rows; other columns are ignored.
    """

    def start() -> TextFunction:
        scorer = TextScorer(model)

        def predict(scores: np.ndarray | None) -> tuple[str, float]:
            if scores is None or not model.languages:
                return UNKNOWN, 0.0
            chances = softmax(scores / model.temperature)
            return model.languages[int(chances.argmax())], float(chances.max())

        return lambda texts: list(zip(*map(predict, scorer.scores(texts)))) if texts else [[], []]

    result = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_texts(docs, id_col, text_col, result, start)
