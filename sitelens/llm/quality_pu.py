"""A quality classifier learned from trusted good documents and unlabelled text.

Positive-unlabelled learning: no document is labelled as bad.  A small network
minimises the non-negative unbiased risk

    prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)),

where R+ and R- are the logistic losses of calling a text good or bad and
``prior`` is the estimated share of good documents.  The features describe a
text's bytes and words, not which words they are.

NULL and empty texts get the score of a text without bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.samples import labelled_sample

GROUPS = [b"#*$%&|<>", b"!?", b".,;:", b"\n", b" \t\r\x0b\x0c", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)),
          b"@/_=+~^\\{}[]", bytes(range(128, 256)), bytes(range(9)) + bytes(range(14, 32))]
OF_BYTE = np.array([[b in g for g in GROUPS] for b in range(256)], float)


def features(text: str | None) -> np.ndarray:
    data = (text or "").encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ OF_BYTE / size
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.array([*np.sqrt(shares), np.sqrt(again), len(set(words)) / n, np.log1p(len(words)) / 10,
                     min(1.0, size / n / 20)])


@dataclass
class Network:
    """One hidden layer; ``center`` and ``scale`` standardise the features."""

    center: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def hidden(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.center) / self.scale, -5, 5)
        return np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.inner)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of features."""
        h = self.hidden(x)
        return 1 / (1 + np.exp(-np.clip(np.column_stack([h, np.ones(len(h))]) @ self.outer, -30, 30)))


def train(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 12, rounds: int = 600,
          rate: float = 0.02) -> Network:
    """Minimise the non-negative risk with Adam; without any rows all texts score ``prior``."""
    random = np.random.default_rng(0)
    both = np.concatenate([positive, unlabelled])
    width = both.shape[1]
    if not len(positive) or not len(unlabelled):
        flat = np.append(np.zeros(units), np.log(prior / (1 - prior)))
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), flat)
    center, scale = both.mean(0), both.std(0) + 1e-3
    net = Network(center, scale, random.normal(0, 0.5, (width + 1, units)), random.normal(0, 0.1, units + 1))
    rows = np.column_stack([np.clip((both - center) / scale, -5, 5), np.ones(len(both))])
    p, u = len(positive), len(unlabelled)
    mean = [[np.zeros_like(x), np.zeros_like(x)] for x in (net.inner, net.outer)]
    for t in range(1, rounds + 1):
        h = np.tanh(rows @ net.inner)
        h1 = np.column_stack([h, np.ones(len(h))])
        z = np.clip(h1 @ net.outer, -30, 30)
        good = 1 / (1 + np.exp(-z))
        negative = np.logaddexp(0, z)  # loss of calling a row bad
        rest = negative[p:].mean() - prior * negative[:p].mean()
        up = np.zeros(len(z))
        if rest >= 0:
            up[:p] = prior * (good[:p] - 1) / p - prior * good[:p] / p
            up[p:] = good[p:] / u
        else:  # undo the overfit of the negative part only
            up[:p] = prior * good[:p] / p
            up[p:] = -good[p:] / u
        slopes = [rows.T @ (up[:, None] * net.outer[:-1] * (1 - h**2)) + 1e-5 * net.inner, h1.T @ up + 1e-5 * net.outer]
        for weights, slope, m in zip((net.inner, net.outer), slopes, mean):
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.99 * m[1] + 0.01 * slope**2
            weights -= rate * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-8)
    return net


def score_quality(text: Column, net: Network) -> Column:
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [features(x) for x in texts]
            yield pd.Series(net.score(np.array(rows)) if rows else np.zeros(0))

    return scored.asNondeterministic()(text)  # or each use of the score would run it again


def network_from_labels(docs: DataFrame, labels: DataFrame, where: Column, most: int = 4000) -> Network:
    """Train on at most ``most`` good documents of ``labels.quality`` and as many of ``docs``, unlabelled.

    The prior is the share of good documents among the labels that ``where`` admits.
    """
    share = labels.where(where).agg(F.avg("quality")).first()[0]
    prior = min(max(0.5 if share is None else share, 0.05), 0.95)
    good = labelled_sample(docs, labels.where("quality = 1"), "quality", where, most)
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(most)
    web = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    width = len(GROUPS) + 4
    web = web.orderBy("doc_id").select("text").toPandas()
    return train(np.array([features(x) for x in good["text"]]).reshape(-1, width),
                 np.array([features(x) for x in web["text"]]).reshape(-1, width), prior)
