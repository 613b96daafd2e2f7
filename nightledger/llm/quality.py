"""Text quality by a small convolutional network over bytes, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from nightledger.llm.labelled import labelled_sample
from nightledger.llm.words import text_slices

WIDTH = 5
CHUNK = 512
_CHUNKS_AT_ONCE = 64


@dataclass
class ByteNetwork:
    """``filters[k, b, f]`` is what byte ``b`` at place ``k`` of a window adds to filter ``f``.

    A document is cut into chunks that overlap by a window less one byte. A chunk's features are
    each filter's highest response in it, at least 0; a document's are their mean and their maximum
    over its chunks. ``weights`` and ``bias`` turn these into one logit.
    """

    filters: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def chunks(data: np.ndarray) -> np.ndarray:
        """The chunks of a text, padded with zero bytes; a single empty one for an empty text."""
        n = max(1, -(-len(data) // CHUNK))
        padded = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
        padded[: len(data)] = data
        return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter's response at every place: chunks x CHUNK x filters."""
        out = np.take(self.filters[0], chunks[:, :CHUNK], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.filters[k], chunks[:, k : k + CHUNK], axis=0)
        return out

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.concatenate([self.responses(chunks[i : i + _CHUNKS_AT_ONCE]).max(axis=1)
                               for i in range(0, len(chunks), _CHUNKS_AT_ONCE)])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        out = np.zeros(len(texts))
        for at, data, bounds in text_slices(texts):
            cut = [self.chunks(data[bounds[i] : bounds[i + 1]]) for i in range(len(bounds) - 1)]
            counts = np.array([len(c) for c in cut])
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            pooled = np.maximum(self.pooled(np.concatenate(cut)), 0)
            mean = np.add.reduceat(pooled, starts) / counts[:, None]
            logit = np.hstack([mean, np.maximum.reduceat(pooled, starts)]) @ self.weights + self.bias
            out[at : at + len(counts)] = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return out


def train(examples: list[tuple[bytes, int]], filters: int = 16, epochs: int = 8, batch: int = 16,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; without examples it answers 0.5 throughout."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32),
                      rng.normal(0, 0.1, 2 * filters).astype(np.float32), 0.0)
    net.filters[:, 0] = 0
    if not examples:
        net.weights[:] = 0
        return net
    cut = [net.chunks(np.frombuffer(text, np.uint8)) for text, _ in examples]
    labels = np.array([label for _, label in examples], np.float32)
    share = np.clip(labels.mean(), 0.01, 0.99)
    net.bias = float(np.log(share / (1 - share)))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (net.filters, net.weights, np.zeros(1, np.float32))]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(net.filters), np.zeros_like(net.weights), np.zeros(1, np.float32)]
            for i in order[at : at + batch]:
                chunks = cut[i]
                responses = net.responses(chunks)
                places = responses.argmax(axis=1)
                pooled = np.maximum(np.take_along_axis(responses, places[:, None], 1)[:, 0], 0)
                features = np.concatenate([pooled.mean(axis=0), pooled.max(axis=0)])
                error = 1 / (1 + np.exp(-(features @ net.weights + net.bias))) - labels[i]
                grads[1] += error * features
                grads[2] += error
                back = np.repeat(error * net.weights[None, :filters] / len(chunks), len(chunks), axis=0)
                back[pooled.argmax(axis=0), np.arange(filters)] += error * net.weights[filters:]
                back *= pooled > 0
                for k in range(WIDTH):
                    seen = np.take_along_axis(chunks, places + k, axis=1)
                    np.add.at(grads[0][k], (seen, np.arange(filters)[None]), back)
            step += 1
            bias = np.array([net.bias], np.float32)
            for x, g, m in zip((net.filters, net.weights, bias), grads, moments, strict=True):
                g /= batch
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                x -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
            net.filters[:, 0] = 0
            net.bias = float(bias[0])
    return net


def train_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 3000,
                  max_bytes: int = 16384) -> ByteNetwork:
    """Learn ``labels.quality`` from a bounded sample of labelled documents outside the held-out rows."""
    return train(labelled_sample(documents, labels, "quality", max_documents, max_bytes))


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability, from 0 to 1, that a whole text is of good quality.

    Nulls count as empty texts, which get the score of a text without any filter's response.
    """
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return score(text)
