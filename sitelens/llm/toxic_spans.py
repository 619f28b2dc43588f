"""Toxic spans in documents, tagged word by word.

Labels exist for whole documents only, so ``train`` first labels words: it
looks for the few word forms and beginnings of words that explain the toxic
documents and that clean ones lack.  A linear-chain conditional random field
is then trained on the words around them.  Forward-backward gives every word
its probability of being toxic; a logistic curve turns their sum and maximum
into the document's score, and words of at least ``SPAN`` form the spans.

NULL and empty texts get the score of a text without toxic words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.chain import Chain, fit, odds, padded
from sitelens.llm.samples import labelled_sample

WORD = re.compile(r"\w+")
BITS = 20  # features are hashed into 2**BITS weights
STARTS = (3, 4, 5, 6)  # lengths of the beginnings of words used as features
AROUND, SPAN = 8, 0.5
NOTICED = 0.1  # less likely words don't add up, however long a text is
KNOWN_WORDS = 200_000  # a task that remembers the odds of more starts anew
RESULT = "score double, toxic_words double, spans array<struct<start:int,end:int>>"


def forms(word: str) -> list[str]:
    """The word, closed by a blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in STARTS if len(word) >= n)]


def features(words: list[str]) -> np.ndarray:
    """The hashed ``forms`` of each word, a row each; 0 is the constant feature and fills up short words."""
    found = np.full((2 + len(STARTS), len(words)), -1)
    found[1] = [crc32(f"{w} ".encode()) for w in words]
    for row, n in enumerate(STARTS, 2):
        found[row] = [crc32(w[:n].encode()) if len(w) >= n else -1 for w in words]
    return np.where(found < 0, 0, found % ((1 << BITS) - 1) + 1).T


@dataclass
class Tagger:
    chain: Chain
    curve: np.ndarray  # of 1, log of the sum, logit of the maximum

    def __post_init__(self) -> None:
        self.known: dict[str, float] = {}

    def word_odds(self, words: list[str]) -> list[float]:
        """The odds of each word by itself."""
        ids, weights = features(words).T, self.chain.weights
        total = weights[ids[1]]
        for form in ids[2:]:
            total = total + np.where(form > 0, weights[form], 0)
        return [odds(x) for x in (weights[0] + total).tolist()]

    def marginals(self, text: str) -> list[float]:
        words = WORD.findall(text.lower())
        if new := list(set(words).difference(self.known)):
            if len(self.known) >= KNOWN_WORDS:
                self.known, new = {}, list(set(words))
            self.known.update(zip(new, self.word_odds(new)))
        return self.chain.marginals_of_odds([self.known[w] for w in words])

    def judge(self, text: str | None) -> tuple[float, float, list[tuple[int, int]]]:
        """Score, expected number of toxic words, spans of characters."""
        text = text or ""
        found = self.marginals(text)
        most = max(found, default=0.0)
        total = sum(p for p in found if p >= NOTICED) if most >= NOTICED else 0
        score = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.curve @ curve_inputs(total, most))))))
        return score, total, spans(text, found) if most >= SPAN else []


def curve_inputs(total: float, most: float) -> np.ndarray:
    most = min(max(most, 1e-6), 1 - 1e-6)
    return np.array([1.0, math.log(total + 1e-3), math.log(most / (1 - most))])


def spans(text: str, found: list[float]) -> list[tuple[int, int]]:
    """Character ranges of neighbouring toxic words; none where lower case changes the words' number."""
    places = [m.span() for m in WORD.finditer(text)]
    if len(places) != len(found):
        return spans(text.lower(), found) if text != text.lower() else []
    out: list[tuple[int, int]] = []
    last = -2
    for i, (place, p) in enumerate(zip(places, found)):
        if p >= SPAN:
            out[-1:] = [(out[-1][0], place[1])] if last == i - 1 else [*out[-1:], place]
            last = i
    return out


def toxic_forms(docs: list[list[str]], labels: np.ndarray, purity: float = 0.95, most: int = 400) -> set[str]:
    """Forms of words that together explain the toxic documents.

    Greedy: the next form is the one in the most toxic documents, where a
    document counts half for each form found in it before.  So a word that a
    few copies of one toxic text share is not taken for a toxic one.
    """
    toxic, clean = defaultdict(list), Counter()
    for i, words in enumerate(docs):
        seen = {f for w in set(words) for f in forms(w)}
        if labels[i]:
            for f in seen:
                toxic[f].append(i)
        else:
            clean.update(seen)
    names = [f for f, at in toxic.items() if len(at) >= 3 and len(at) >= purity * (len(at) + clean[f])]
    names.sort(key=lambda f: (-len(f), f))  # of equally frequent forms, the longest
    if not names:
        return set()
    which = np.repeat(np.arange(len(names)), [len(toxic[f]) for f in names])
    where = np.concatenate([toxic[f] for f in names])
    weight = np.where(labels > 0, 1.0, 0.0)
    least = max(1.5, 0.004 * weight.sum())
    found: set[str] = set()
    for _ in range(most):
        gain = np.bincount(which, weight[where], len(names))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        found.add(names[best])
        weight[toxic[names[best]]] *= 0.5
        which, where = which[keep := which != best], where[keep]
    return found


def train(sample: pd.DataFrame, windows: int = 10_000) -> Tagger:
    """The tagger from documents with a text and a label (1: toxic).

    The field learns from at most ``windows`` passages, drawn at random from
    those around all toxic words and from others anywhere in the texts.

    Without toxic or without clean documents all get the same score: the share
    of toxic ones, or 0.05 for an empty sample.
    """
    labels = sample["label"].to_numpy(dtype=int)
    share = min(max(labels.mean() if len(labels) else 0.05, 0.01), 0.99)
    flat = Tagger(Chain(np.zeros(1 << BITS), np.zeros((2, 2))), np.array([math.log(share / (1 - share)), 0, 0]))
    docs = [WORD.findall(x.lower()) for x in sample["text"]]
    if len(set(labels)) < 2 or not (known := toxic_forms(docs, labels)):
        return flat
    cuts: list[tuple[list[str], bool]] = []
    random = np.random.default_rng(0)
    for words, label in zip(docs, labels):
        marked = [i for i, w in enumerate(words) if label and not known.isdisjoint(forms(w))]
        for i in [*marked, *random.integers(0, max(1, len(words)), 4)]:
            cuts.append((words[max(0, i - AROUND) : i + AROUND], bool(label)))
    cuts = [cuts[i] for i in random.permutation(len(cuts))[:windows] if cuts[i][0]]
    ids = padded([features(words) for words, _ in cuts])
    marks = padded([np.array([int(toxic and not known.isdisjoint(forms(w))) for w in words]) for words, toxic in cuts])
    mask = padded([np.ones(len(words)) for words, _ in cuts])
    values = (ids > 0).astype(float)
    values[..., 1:] *= ((random.random(marks.shape) < 0.7) | (marks == 1))[..., None]  # clean words that nobody knows
    values[..., 0] = 1
    tagger = Tagger(fit(ids, values, marks, mask, 1 << BITS, rounds=40, rate=0.5, ridge=1e-6), flat.curve)
    found = [tagger.marginals(x) for x in sample["text"]]
    inputs = np.array([curve_inputs(sum(p for p in m if p >= NOTICED), max(m, default=0.0)) for m in found])
    tagger.curve = logistic(inputs, labels)
    tagger.chain.weights = tagger.chain.weights.astype(np.float32)  # half as much to send to the tasks
    tagger.known = {}
    return tagger


def logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - p) - ridge * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def score_toxicity(text: Column, tagger: Tagger) -> Column:
    """A struct column: score, expected number of toxic words, their spans in characters."""

    @F.pandas_udf(RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [tagger.judge(x) for x in texts]
            yield pd.DataFrame({
                "score": [r[0] for r in rows], "toxic_words": [r[1] for r in rows],
                "spans": [[{"start": a, "end": b} for a, b in r[2]] for r in rows],
            })

    return judged.asNondeterministic()(text)  # or a filter on the result would run it twice


def tagger_from_labels(docs: DataFrame, labels: DataFrame, where: Column, per_class: int = 2000) -> Tagger:
    """Train on at most ``per_class`` toxic and as many clean documents of the labels that ``where`` admits."""
    return train(labelled_sample(docs, labels, "toxic", where, per_class))
