"""A toxicity score that doesn't lean on who a text is about.

The classifier is a logistic regression on the words and word beginnings that a text holds. It is
fitted on labelled texts together with their counterfactuals, in which every identity term is
swapped for another of its group: a change of score between the two is penalised, so that naming
a group can't make a neutral text toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.llm.memory import frees_memory

#: Terms of a group stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("black", "white", "asian", "latino"), ("africans", "europeans", "asians", "americans"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("disabled", "elderly", "young"),
)
SAMPLE_ROWS = 16_000
FEATURES = 128
#: Word beginnings of these lengths catch inflected forms.
STEMS = (4, 5, 6)
_WORDS = re.compile(r"\w+")
#: One table of swaps for each distance between two terms of a group.
_SWAPS = [{term: group[(i + step) % len(group)] for group in IDENTITY_TERMS
           for i, term in enumerate(group)} for step in range(1, max(map(len, IDENTITY_TERMS)))]


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def text_words(text: str) -> set[str]:
    return set(_WORDS.findall(text.lower()))


def text_features(words: set[str]) -> set[str]:
    return {f for w in words for f in word_features(w)}


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The words with every identity term swapped, once for each other term of its group."""
    if _SWAPS[0].keys().isdisjoint(words):
        return []
    return [{swap.get(w, w) for w in words} for swap in _SWAPS]


_IDENTITY_FEATURES = frozenset(f for term in _SWAPS[0] for f in word_features(term))


#: Most runs of text whose features a task remembers.
CACHE_ENTRIES = 1 << 17


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None], hits: _Hits | None = None) -> list[float]:
        """Chances between 0 and 1; null counts as an empty text. ``hits`` keeps what was learnt
        about words from one call to the next."""
        cache, known = _Hits(self) if hits is None else hits, self.weights
        sums = []
        for text in texts:
            runs = set(text.split()) if text else ()
            held = set().union(*filter(None, map(cache.__getitem__, runs)))
            sums.append(sum(known[f] for f in sorted(held)))
        return (1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -500, 500)))).tolist()


class _Hits(dict):
    """The model's features in a run of text without white space."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, run: str) -> tuple[str, ...]:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        known = self.model.weights
        found = self[run] = tuple(f for w in _WORDS.findall(run.lower())
                                  for f in word_features(w) if f in known)
        return found


def fit_weights(held: np.ndarray, changes: np.ndarray, toxic: np.ndarray, ridge: float = 0.05,
                fairness: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the log loss, a small ridge, and ``fairness`` times the
    squared differences of score along ``changes``; by Newton's method."""
    x = np.c_[held, np.ones(len(held))]
    change = np.c_[changes, np.zeros(len(changes))]
    penalty = 2 * fairness * change.T @ change + ridge * np.diag(np.r_[np.ones(held.shape[1]), 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        w -= step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                 fairness: float = 10.0) -> ToxicityModel:
    """Fits the model on labelled texts, a table of bounded size (see ``SAMPLE_ROWS``).

    Rows without a label are left out and null texts count as empty. If one of the two labels is
    missing, every text gets the share of toxic rows as its score.
    """
    rows = labelled.select(F.coalesce(labelled[text_column], F.lit("")).alias("text"),
                           labelled[label_column].cast("int").alias("toxic")).where(
                               "toxic is not null").persist()
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        rows.unpersist()
        return ToxicityModel({}, float(np.log((toxic + 0.5) / (clean + 0.5))))

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text_features(text_words(text)))
        yield pd.DataFrame(counts.items(), columns=["feature", "n"])

    least = max(2, toxic // 400)
    frequent = (rows.where("toxic = 1").mapInPandas(tally, "feature string, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    candidates = {r["feature"]: r["n"] for r in frequent.toLocalIterator()}

    def tally_known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text_features(text_words(text)) & candidates.keys())
        yield pd.DataFrame(counts.items(), columns=["feature", "n"])

    in_clean = {r["feature"]: r["n"] for r in
                rows.where("toxic = 0").mapInPandas(tally_known, "feature string, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).collect()}

    def gain(feature: str) -> float:
        """Signed chi-square of the feature and the label."""
        a, b = candidates[feature], in_clean.get(feature, 0)
        expected = toxic * (a + b) / (toxic + clean)
        return (a - expected) * abs(a - expected) / expected

    chosen = sorted(candidates, key=lambda f: (-gain(f), f))[:FEATURES]
    names = sorted({*chosen, *_IDENTITY_FEATURES})
    place = {f: i for i, f in enumerate(names)}

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = lambda words: sorted(place[f] for f in text_features(words) & place.keys())
        for batch in batches:
            words = [text_words(text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": [at(w) for w in words],
                                "swapped": [[at(c) for c in counterfactuals(w)] for w in words]})

    found = rows.mapInPandas(
        locate, "toxic int, held array<int>, swapped array<array<int>>").toPandas()
    rows.unpersist()
    held = np.zeros((len(found), len(names)), np.float32)
    changes = np.zeros((int(found["swapped"].map(len).sum()), len(names)), np.float32)
    row = 0
    for i, (at, swapped) in enumerate(zip(found["held"], found["swapped"])):
        held[i, at] = 1
        for other in swapped:
            changes[row, at] += 1
            changes[row, other] -= 1
            row += 1
    weights, bias = fit_weights(held, changes, found["toxic"].to_numpy(), fairness=fairness)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column,
                    id_column: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, picked by a hash of the id.

    ``usable`` is a condition on the labels. The picked labels are few enough to broadcast.
    """
    picked = (labels.where(usable & labels["toxic"].isNotNull())
              .select(labels[id_column].alias("labelled"), "toxic").distinct()
              .orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(rows))
    return docs.select(docs[id_column].alias("id"), docs["text"].alias("text")).join(
        F.broadcast(picked), F.col("id") == F.col("labelled")).select("text", "toxic")


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text. What a task learns about words is dropped when it ends."""

    @F.pandas_udf("double")
    @frees_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = _Hits(model)
        for texts in batches:
            yield pd.Series(model.scores(texts, hits), dtype="float64")

    return score(text)
