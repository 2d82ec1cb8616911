"""Document quality by a small convolutional network over bytes.

Learned filters slide over overlapping 16-byte chunks of the whole text; the
strongest response of each filter anywhere in the document goes into a logistic
output. The network is plain numpy, so that it travels with the job.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Bytes from one chunk to the next; a chunk is two of these.
STRIDE = 8
CHANNELS = 8
FILTERS = 24
#: Strides taken at a time, to bound memory on very long texts.
SLICE = 1 << 15


@dataclass
class ByteNetwork:
    """Weights: a vector per byte value, filters over a chunk, and the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        return cls(
            draw(256, CHANNELS, scale=0.5),
            draw(2, STRIDE * CHANNELS, FILTERS, scale=0.1),
            np.zeros(FILTERS, np.float32),
            draw(FILTERS, scale=0.3),
            np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.offset]

    def pooled(self, strides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter and the chunk that gave it."""
        most, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        both = np.concatenate((self.filters[0], self.filters[1]), axis=1)
        for i in range(0, len(strides) - 1, SLICE):
            part = self.embedding[strides[i : i + SLICE + 1]].reshape(-1, STRIDE * CHANNELS) @ both
            chunks = part[:-1, :FILTERS] + part[1:, FILTERS:]
            at = chunks.argmax(axis=0)
            top = chunks[at, np.arange(FILTERS)]
            where = np.where(top > most, at + i, where)
            most = np.maximum(most, top)
        return np.tanh(most + self.bias), where

    def score(self, text: str | None) -> float:
        """Probability of the label 1."""
        return float(_sigmoid(self.pooled(byte_strides(text))[0] @ self.output + self.offset[0]))

    def gradients(self, strides: np.ndarray, label: float) -> list[np.ndarray]:
        """Of the log loss of one document; only the chunks that won the pooling count."""
        pooled, where = self.pooled(strides)
        error = _sigmoid(pooled @ self.output + self.offset[0]) - label
        into = error * self.output * (1 - pooled**2)
        embedding, filters = np.zeros_like(self.embedding), np.empty_like(self.filters)
        for half in (0, 1):
            won = strides[where + half]
            filters[half] = self.embedding[won].reshape(FILTERS, -1).T * into
            back = (self.filters[half] * into).T.reshape(FILTERS * STRIDE, CHANNELS)
            np.add.at(embedding, won.ravel(), back)
        return [embedding, filters, into, error * pooled, np.array([error])]


def byte_strides(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text in rows of ``STRIDE``, filled up with zeros to two rows at least."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    rows = max(2, -(-len(data) // STRIDE))
    return np.pad(data, (0, rows * STRIDE - len(data))).reshape(rows, STRIDE)


def train(texts: list[str | None], labels: list[int], epochs: int = 8, batch: int = 16, rate: float = 0.004, seed: int = 0) -> ByteNetwork:
    """A network fitted by Adam to 0/1 labels, both classes weighing the same."""
    network, random = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    data, truth = [byte_strides(t) for t in texts], np.array(labels, float)
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3) if len(truth) else 0.5
    weight = np.where(truth == 1, 0.5 / share, 0.5 / (1 - share))
    first, second = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    step, steps = 0, epochs * -(-len(data) // batch)
    for _ in range(epochs):
        order = random.permutation(len(data))
        for i in range(0, len(order), batch):
            step += 1
            rows = order[i : i + batch]
            each = [[g * weight[r] for g in network.gradients(data[r], truth[r])] for r in rows]
            pace = rate * (1 - step / (steps + 1))
            for w, m, v, *g in zip(network.weights(), first, second, *each, strict=True):
                mean = sum(g) / len(rows)
                m += 0.1 * (mean - m)
                v += 0.01 * (mean**2 - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of either label, the same ones every time.

    ``labels`` has the id and ``label`` (0 or 1). Null ids and labels are passed over.
    """
    picked = [
        labels.where(F.col("label") == label).select(id_col, "label").orderBy(F.xxhash64(id_col), id_col).limit(per_class)
        for label in (0, 1)
    ]
    few = F.broadcast(picked[0].union(picked[1]).dropDuplicates([id_col]))
    return docs.select(id_col, F.col(text_col).alias("text")).join(few, id_col).select("text", "label")


def train_on(sample: DataFrame) -> ByteNetwork:
    """A network fitted to a bounded table of ``text`` and ``label``."""
    rows = sorted(sample.collect(), key=lambda r: (r["text"] or "", r["label"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def quality_score(network: ByteNetwork, text: Column) -> Column:
    """Each text's probability of the label 1; null counts as empty, which has a score too."""

    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(t) for t in texts], dtype=float)

    return F.pandas_udf(batch, DoubleType())(text)


def _sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
