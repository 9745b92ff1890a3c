"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by which telling words, or beginnings of words, it holds.
All severity grades share one weight per feature; ordered thresholds divide the
weighted sum into grades.  A text's score is its expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import Workspace

#: Labelled documents that the model is fitted on at most, and features it uses at most.
SAMPLE_ROWS = 12_000
FEATURES = 100
#: A feature must occur in so many documents of the sample.
LEAST_DOCS = 6
#: Beginnings of words catch inflected forms.
PREFIXES = (4, 5, 6, 7, 8)
MAX_WORDS = 1_000_000
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The features of a piece of text without white space."""
    found = []
    for w in _WORD.findall(word):
        if 2 <= len(w) <= 30:
            found += [w, *(f"{w[:n]}*" for n in PREFIXES if len(w) >= n)]
    return found


class _Known(dict):
    """Numbers of the known features by word, looked up when first asked for."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple({self.numbers[f] for f in word_features(word) if f in self.numbers})
        if len(self) < MAX_WORDS and len(word) <= 100:
            self[word] = found
        return found


def features_of(text: str | None, known: _Known) -> list[int]:
    """Numbers of the known features that ``text`` holds, once for each different word with them."""
    return sorted({k for word in set((text or "").lower().split()) for k in known[word]})


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and rising thresholds between the grades 0, 1, ..."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected(self, sums: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the chance to lie above."""
        above = np.subtract.outer(sums, np.array(self.thresholds))
        return (1 / (1 + np.exp(-np.clip(above, -50, 50)))).sum(axis=1)


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, penalty: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by gradient steps.

    ``rows`` holds the feature numbers of each document, as often as it has them.  Every grade from 0
    to the highest should occur.
    """
    x = np.zeros((len(rows), n_features), dtype=np.float32)
    for k, found in enumerate(rows):
        np.add.at(x[k], found, 1)
    top = int(grades.max(initial=1))
    share = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    first = -np.log(share / (1 - share))
    # Thresholds are the first one plus exponentials, which keeps them in order.
    params = np.concatenate((np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 1e-2))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    at = np.arange(len(grades))
    for step in range(1, steps + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1 :])
        thresholds = params[n_features] + np.concatenate(([0], np.cumsum(gaps)))
        below = 1 / (1 + np.exp(-np.clip(thresholds - (x @ w.astype(np.float32))[:, None], -50, 50)))
        below = np.hstack((np.zeros((len(at), 1)), below, np.ones((len(at), 1))))
        upper, lower = below[at, grades + 1], below[at, grades]
        p = np.maximum(upper - lower, 1e-9)
        by_sum = upper + lower - 1
        by_threshold = np.zeros((len(at), top + 2))
        by_threshold[at, grades + 1] += upper * (1 - upper) / p
        by_threshold[at, grades] -= lower * (1 - lower) / p
        t = by_threshold[:, 1:-1].mean(axis=0)
        rises = np.array([t[k + 1 :].sum() * gaps[k] for k in range(top - 1)])
        slope = np.concatenate((by_sum.astype(np.float32) @ x / len(at) - penalty * w, [t.sum()], rises))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    thresholds = params[n_features] + np.concatenate(([0], np.cumsum(np.exp(params[n_features + 1 :]))))
    return params[:n_features], thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learns severity from documents labelled toxic (1) or not (0).

    Labels say nothing of degree, so toxic documents are graded by how many
    telling features they hold: grade 1 up to their median, grade 2 above it.
    The model is fitted on at most ``sample_rows`` labelled documents, chosen by
    the hash of their id; equal texts count once.  Labels that are null or have no document are left out.
    Without documents of both kinds nothing can be told apart, and every text
    scores 0.
    """
    ship_package(docs.sparkSession)
    chosen = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = Workspace(docs.sparkSession, "severity").store(sample, "sample")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, toxic = Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"], strict=True):
                found = {f for w in set((text or "").lower().split()) for f in word_features(w)}
                n.update(found)
                if label:
                    toxic.update(found)
        yield pd.DataFrame({"feature": list(n), "n": list(n.values()), "toxic": [toxic[f] for f in n]}).astype({"n": "int64", "toxic": "int64"})

    sizes = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, toxic = sizes
    if not toxic or toxic == n:
        return SeverityModel({}, (50.0,))
    counts = sample.mapInPandas(count, "feature string, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = toxic / n
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = counts.filter(F.col("n") >= LEAST_DOCS).orderBy(F.abs(surprise).desc(), "feature").limit(10 * FEATURES).collect()
    # A word and its beginnings often stand for the same documents; the first of them is enough.
    telling = list({(row.feature[:4], row.n, row.toxic): row for row in reversed(telling)}.values())[::-1][:FEATURES]
    numbers = {row.feature: k for k, row in enumerate(telling)}
    marks = np.array([row.toxic > row.n / 2 for row in telling])

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Known(numbers)
        for frame in frames:
            yield pd.DataFrame({"found": [features_of(t, known) for t in frame["text"]], "toxic": frame["toxic"]})

    described = sample.mapInPandas(describe, "found array<int>, toxic int").collect()
    rows = [list(r.found) for r in described]
    is_toxic = np.array([r.toxic for r in described])
    held = np.array([marks[r].sum() for r in rows])
    grades = np.where(is_toxic == 1, 1 + (held > np.median(held[is_toxic == 1])), 0)
    weights, thresholds = fit_ordinal(rows, grades, len(numbers))
    return SeverityModel({f: float(weights[k]) for f, k in numbers.items()}, tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Adds ``severity``, the expected grade of ``text``, from 0 to the number of thresholds.

    Null and empty texts hold no features and score like any text without
    them.  Equal texts score equal; a column named ``severity`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Known({f: k for k, f in enumerate(model.weights)})
        weights = np.array([*model.weights.values(), 0.0])
        for texts in batches:
            yield pd.Series(model.expected(np.array([weights[features_of(t, known)].sum() for t in texts])))

    return docs.withColumn("severity", severity("text"))
