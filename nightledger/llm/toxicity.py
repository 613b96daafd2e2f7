"""Toxicity by logistic regression over hashed word pairs, trained by FTRL-proximal steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from nightledger.llm.labelled import labelled_sample
from nightledger.llm.words import NOT_ALPHANUMERIC, mix, word_slices

_BITS = 22
_SHIFT = np.uint64(64 - _BITS)


def features(hashes: np.ndarray) -> list[np.ndarray]:
    """Feature numbers of words, of neighbours, and of words with one word between them."""
    double = hashes + hashes
    return [(hashes >> _SHIFT).astype(np.int64),
            *[(mix(double[:-gap] + np.uint64(gap) ^ hashes[gap:]) >> _SHIFT).astype(np.int64) for gap in (1, 2)]]


@dataclass
class SparseWeights:
    """The features with a weight other than 0, sorted, and their weights."""

    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; a feature counts once in a text."""
        out = np.full(len(texts), self.bias)
        known = np.zeros(1 << _BITS, bool)
        known[self.numbers] = True
        for at, words in word_slices(texts, NOT_ALPHANUMERIC, lower=True):
            documents = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            found = []
            for gap, numbers in enumerate(features(words.hash)):
                hit = np.flatnonzero(known[numbers])
                hit = hit[documents[hit] == documents[hit + gap]]
                found.append((documents[hit] << _BITS) + numbers[hit])
            found = np.unique(np.concatenate(found))
            weights = self.weights[np.searchsorted(self.numbers, found & ((1 << _BITS) - 1))]
            out[at : at + len(words.first) - 1] += np.bincount(found >> _BITS, weights, len(words.first) - 1)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train(examples: list[tuple[bytes, int]], epochs: int = 5, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 6.0, l2: float = 0.1) -> SparseWeights:
    """Fit the regression one text at a time.

    Each feature has its own learning rate, which falls with the gradients it has seen, and keeps
    weight 0 until their sum exceeds ``l1``. Every fifth example is left out of this and settles
    the bias instead (see ``balanced_bias``). Without examples the answer is 0.5 throughout.
    """
    examples, aside = [x for i, x in enumerate(examples) if i % 5], examples[::5]
    z, n = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
    bias_z = bias_n = bias = 0.0
    seen = [np.unique(np.concatenate(features(words.hash)))
            for text, _ in examples for _, words in word_slices(pa.array([text], pa.binary()), NOT_ALPHANUMERIC, True)]

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for numbers, (_, label) in zip(seen, examples, strict=True):
            w = weight(z[numbers], n[numbers])
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            sigma = (np.sqrt(n[numbers] + g * g) - np.sqrt(n[numbers])) / alpha
            z[numbers] += g - sigma * w
            n[numbers] += g * g
            bias_z += g - (np.sqrt(bias_n + g * g) - np.sqrt(bias_n)) / alpha * bias
            bias_n += g * g
            bias = -bias_z / ((beta + np.sqrt(bias_n)) / alpha)
    weights = weight(z, n)
    numbers = np.flatnonzero(weights)
    return balanced_bias(SparseWeights(numbers, weights[numbers], float(bias)), aside)


def balanced_bias(model: SparseWeights, examples: list[tuple[bytes, int]]) -> SparseWeights:
    """Shift the bias so that a probability of 0.5 is where precision and recall are best balanced.

    Sparse weights leave texts with a single telling word under the plain model's 0.5. The cut lies
    midway between the two neighbouring texts whose division has the highest F1 score.
    """
    labels = np.array([label for _, label in examples], bool)
    if not labels.any() or labels.all():
        return model
    chance = model.scores(pa.array([text for text, _ in examples], pa.binary()))
    logits = np.log(chance / (1 - chance))
    order = np.argsort(-logits, kind="stable")
    logits, right = logits[order], np.cumsum(labels[order])
    f1 = 2 * right / (np.arange(len(order)) + 1 + labels.sum())
    f1[:-1][logits[:-1] == logits[1:]] = 0
    best = int(f1.argmax())
    cut = (logits[best] + logits[min(best + 1, len(order) - 1)]) / 2
    return SparseWeights(model.numbers, model.weights, model.bias - float(cut))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 8000,
                   max_bytes: int = 16384) -> SparseWeights:
    """Learn ``labels.toxic`` from a bounded sample of labelled documents outside the held-out rows."""
    return train(labelled_sample(documents, labels, "toxic", max_documents, max_bytes))


def toxicity_score(text: Column, weights: SparseWeights) -> Column:
    """Probability, from 0 to 1, that a whole text is toxic; nulls count as empty texts."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(weights.scores(texts))

    return score(text)
