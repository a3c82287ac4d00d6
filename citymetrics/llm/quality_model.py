"""Score text quality with a classifier learnt from positive and unlabelled documents.

Trusted good documents are known; web text without labels mixes good and bad.  With
the share of good text (the class prior) estimated, the loss on the bad class can be
written as the unlabelled loss minus the good part of it.  A flexible model drives
that difference below zero by overfitting, so it is held at zero: the non-negative
unbiased risk.  The model is a small neural network over counts taken from the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most trusted and most unlabelled documents that the model is fitted on, taken by the hash of their ids.
FIT_DOCUMENTS = 15_000
HIDDEN, FIT_STEPS, LEARNING_RATE, DECAY = 16, 600, 0.02, 1e-4
#: The estimated prior is lowered by this factor: a prior just too high leaves kinds of bad text
#: unexplained by the risk, one just too low only takes a little off good scores.
PRIOR_CAUTION = 0.95

#: Character groups whose share of the text is a feature.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>{}[]\\/=_", b"#*$%&@~^+", b"\n"]


def _features(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    follows = sum(map(bytes.__eq__, words, words[1:]))
    shares = [(len(data) - len(data.translate(None, group))) / size for group in GROUPS]
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        *np.sqrt(shares),
        np.log1p(len(words)),
        size / n / 10,
        follows / n,
        # Distinct words grow more slowly than the text; this exponent evens that out.
        len(set(words)) / n**0.9,
        1 - len(set(lines)) / max(1, len(lines)),
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([_features(t) for t in texts], np.float64).reshape(len(texts), len(GROUPS) + 5)


class PositiveUnlabelled:
    """One hidden layer, fitted on the non-negative risk with the logistic loss."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.centre, self.spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        p, u = self._scaled(positive), self._scaled(unlabelled)
        width = p.shape[1]
        self.weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        x = np.concatenate((p, u))
        for step in range(1, FIT_STEPS + 1):
            hidden = np.tanh(x @ self.weights[0] + self.weights[1])
            good = 1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3])))
            good_p, good_u = good[: len(p)], good[len(p) :]
            bad_loss = -np.log1p(-np.minimum(good_u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(good_p, 1 - 1e-12)).mean()
            # Slopes of the loss by the output: as good for the trusted, as bad for the rest less its good part.
            as_good, as_bad = prior * (good_p - 1) / len(p), np.concatenate((-prior * good_p / len(p), good_u / len(u)))
            slope = as_bad if bad_loss >= 0 else -as_bad
            if bad_loss >= 0:
                slope[: len(p)] += as_good
            inner = np.outer(slope, self.weights[2]) * (1 - hidden**2)
            slopes = [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for i, g in enumerate(slopes):
                g = g + DECAY * self.weights[i]
                first[i], second[i] = 0.9 * first[i] + 0.1 * g, 0.999 * second[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh(self._scaled(x) @ self.weights[0] + self.weights[1])
        return 1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3])))


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> PositiveUnlabelled | None:
    """Fit on documents that meet ``usable`` (a condition on doc_id).

    ``labels.quality`` is 1 for good documents.  Their share among the labelled
    documents estimates the class prior.  Returns None without any trusted or any
    unlabelled document.
    """
    known = labels.filter(usable & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    order = F.xxhash64("doc_id")
    trusted = known.filter("quality = 1").select("doc_id", F.lit(True).alias("trusted")).orderBy(order).limit(FIT_DOCUMENTS)
    ids = docs.filter(usable & F.col("doc_id").isNotNull()).select("doc_id")
    rest = ids.join(labels.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(False).alias("trusted"))
    chosen = trusted.union(rest.orderBy(order).limit(FIT_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * FIT_DOCUMENTS ids
    rows = texts.select("trusted", F.pandas_udf(lambda t: pd.Series(list(_matrix(t))), "array<double>")("text").alias("x")).toPandas()
    x = {kind: np.array(list(rows.loc[rows["trusted"] == kind, "x"])) for kind in (True, False)}
    if not len(x[True]) or not len(x[False]):
        return None
    return PositiveUnlabelled(x[True], x[False], PRIOR_CAUTION * prior)


def score(docs: DataFrame, model: PositiveUnlabelled | None) -> DataFrame:
    """doc_id and ``score`` from 0 to 1, higher for better text; a missing text counts as empty.

    Without a model every document scores 0.5.
    """

    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(model.score(_matrix(texts)) if model else np.full(len(texts), 0.5))

    run.__annotations__ = {"series": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.select("doc_id", F.pandas_udf(run, "double")("text").alias("score"))
