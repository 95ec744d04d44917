"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model is a logistic
regression on the words of a text and on the probabilities of the categories
before it. For training, those earlier probabilities come from models that did
not see the row (out-of-fold), so a later model learns how far it can trust
them; for scoring they come from models fitted on all training rows.

Spark picks the training rows and counts which features tell the categories
apart; only the chosen features of a bounded number of rows reach the driver.
Scoring is one pass over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventsieve.llm.corpus import releasing, stored, text_bytes

#: Labelled rows used for fitting, at most; they are drawn by a hash of their id.
TRAINING_ROWS = 20_000
FOLDS = 3
#: Features per category, at most, each in at least MIN_DOCUMENTS training rows.
FEATURES = 1000
MIN_DOCUMENTS = 5
STEM = 5
PENALTY = 1e-4
STEPS = 150


def features(text: bytes) -> set[str]:
    """The distinct words of a text in lower case, and the stems of the longer ones."""
    words = set(re.findall(r"[^\W\d_]+", text.decode("utf-8", "replace").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, width: int) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, by accelerated gradient steps.

    (row, column, value) lists the inputs' non-zero entries; the first column is the constant.
    """
    n = max(len(y), 1)

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * w[columns], minlength=len(y))

    def back(e: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * e[rows], minlength=width) / n

    probe = np.ones(width)
    for _ in range(10):  # the largest curvature sets the step
        probe = back(forward(probe / np.linalg.norm(probe)))
    step = 1 / (0.25 * 1.1 * np.linalg.norm(probe) + PENALTY)
    weights = ahead = np.zeros(width)
    for k in range(STEPS):
        new = ahead - step * (back(sigmoid(forward(ahead)) - y) + PENALTY * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


@dataclass
class ToxicityChain:
    """Fitted weights of the categories, in prediction order.

    ``weights[k]`` holds the constant, one weight per feature and one per earlier category.
    """

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, text: bytes) -> list[float]:
        known = self.vocabulary.get
        at = [i for i in map(known, features(text)) if i is not None]
        found: list[float] = []
        for w in self.weights:
            earlier = w[1 + len(self.vocabulary) :] @ np.array(found) if found else 0.0
            found.append(float(sigmoid(w[0] + w[1:][at].sum() + earlier)))
        return found

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, one probability per category) of every row; null texts have no words.

        Repeated rows and null ids are scored as they are, an empty table gives
        no rows, other columns are ignored.
        """
        scored = docs.select(docs[id_col].alias("id"), self.column(text_col).alias("p"))
        return scored.select(F.col("id").alias(id_col), *[F.col("p")[k].alias(c) for k, c in enumerate(self.categories)])

    def column(self, text_col: str):
        """An array column with the probabilities, in the order of the categories."""

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        @releasing
        def chain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield batch.map(self.probabilities)

        return chain(text_bytes(text_col))


@F.pandas_udf(T.ArrayType(T.StringType()))
def features_of(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: sorted(features(text)))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityChain:
    """Fit the chain on at most ``training_rows`` labelled documents.

    ``labels`` has the id and a 0/1 column per category; rows with a null id or
    label aren't used. Without labelled rows every probability is one half.
    """
    marks = [f"y{k}" for k in range(len(categories))]
    known = labels.select(
        F.col(id_col).alias("key"), *[F.col(c).cast("double").alias(y) for c, y in zip(categories, marks)]
    ).dropna()
    sample = known.orderBy(F.xxhash64("key"), "key").limit(training_rows)
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    # training_rows bounds the sample, so it can be sent to the texts.
    rows = stored(
        texts.join(F.broadcast(sample), F.col("id") == F.col("key")).select("key", *marks, features_of("text").alias("found")),
        "toxicity-features",
    )
    total = rows.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in marks]).first()
    counts = rows.select(F.explode("found").alias("feature"), *marks).groupBy("feature")
    counts = counts.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in marks]).where(F.col("n") >= MIN_DOCUMENTS)
    chosen: set[str] = set()
    for y in marks:
        rate = (total[y] or 0) / max(total["n"], 1)
        surprise = F.abs(F.col(y) - F.col("n") * rate) / F.sqrt(F.col("n"))
        chosen |= {r["feature"] for r in counts.orderBy(surprise.desc(), "feature").limit(FEATURES).collect()}
    vocabulary = {feature: k for k, feature in enumerate(sorted(chosen))}

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def places(found: pd.Series) -> pd.Series:
        return found.map(lambda f: [vocabulary[x] for x in f if x in vocabulary])

    table = rows.select("key", *marks, places("found").alias("at")).toPandas().sort_values(["key", *marks])
    lengths = table["at"].map(len).to_numpy(dtype=np.int64)
    n = len(table)
    row = np.r_[np.arange(n), np.repeat(np.arange(n), lengths)]
    column = np.r_[np.zeros(n, np.int64), 1 + np.concatenate([np.zeros(0, np.int64), *table["at"]]).astype(np.int64)]
    value = np.ones(len(row))
    width = 1 + len(vocabulary)
    fold = np.arange(n) % FOLDS

    weights = []
    for k, y in enumerate(table[m].to_numpy(dtype=float) for m in marks):
        weights.append(fit_logistic(row, column, value, y, width))
        if k + 1 < len(marks):
            unseen = np.zeros(n)
            for f in range(FOLDS):
                own = fold[row] != f
                number = np.cumsum(fold != f) - 1
                w = fit_logistic(number[row[own]], column[own], value[own], y[fold != f], width)
                unseen += np.where(fold == f, sigmoid(np.bincount(row, value * w[column], minlength=n)), 0)
            row, column = np.r_[row, np.arange(n)], np.r_[column, np.full(n, width)]
            value, width = np.r_[value, unseen], width + 1
    return ToxicityChain(categories, vocabulary, weights)
