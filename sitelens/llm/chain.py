"""A linear-chain conditional random field with two labels, 0 and 1.

A position's features give label 1 a score against label 0; a 2 x 2 table
scores neighbouring labels.  ``fit`` learns both from labelled sequences with
numpy; ``marginals`` (forward-backward) and ``best_path`` (Viterbi) read one
sequence of any length in linear time and constant extra memory per position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LIMIT = 30.0  # scores are clipped here, so that exp() stays finite


def odds(score: float) -> float:
    """Of label 1 against label 0, for a position by itself."""
    return math.exp(max(-LIMIT, min(LIMIT, score)))


@dataclass
class Chain:
    weights: np.ndarray  # score of each feature for label 1
    links: np.ndarray  # links[a, b]: score of label b after label a

    def marginals(self, scores: list[float]) -> list[float]:
        """P(label 1) at every position, given the scores of label 1."""
        return self.marginals_of_odds([odds(s) for s in scores])

    def marginals_of_odds(self, each: list[float]) -> list[float]:
        """P(label 1) at every position, given the ``odds`` of the positions by themselves."""
        if not each:
            return []
        (a00, a01), (a10, a11) = np.exp(self.links).tolist()
        ahead, ratio = [], each[0]
        for e in each[1:]:
            ahead.append(ratio)
            ratio = e * (a01 + a11 * ratio) / (a00 + a10 * ratio)
        ahead.append(ratio)
        back, found = 1.0, []
        for ratio, e in zip(reversed(ahead), reversed(each)):
            both = ratio * back
            found.append(both / (1.0 + both))
            e *= back
            back = (a10 + a11 * e) / (a00 + a01 * e)
        found.reverse()
        return found

    def best_path(self, scores: list[float]) -> list[int]:
        """The likeliest label sequence; ties go to label 0."""
        if not scores:
            return []
        (a00, a01), (a10, a11) = self.links.tolist()
        zero, one, came = 0.0, scores[0], []
        for s in scores[1:]:
            from0, from1 = one + a10 > zero + a00, one + a11 > zero + a01
            came.append((from0, from1))
            zero, one = max(zero + a00, one + a10), s + max(zero + a01, one + a11)
        label = int(one > zero)
        path = [label]
        for step in reversed(came):
            label = int(step[label])
            path.append(label)
        return path[::-1]


def fit(ids: np.ndarray, values: np.ndarray, labels: np.ndarray, mask: np.ndarray, size: int,
        rounds: int = 120, rate: float = 0.2, ridge: float = 1e-3) -> Chain:
    """Maximum-likelihood weights for sequences padded to one length.

    ``ids`` and ``values`` have the shape (sequences, positions, features),
    ``labels`` and ``mask`` (sequences, positions); the mask is 1 up to a
    sequence's end.  With no sequence every weight is zero.
    """
    weights, links = np.zeros(size), np.zeros((2, 2))
    n, length = mask.shape
    if not n or not mask.any():
        return Chain(weights, links)
    mask = mask.astype(float)
    total = mask.sum()
    joined = mask[:, 1:]  # 1 where a position follows another
    seen = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            seen[a, b] = ((labels[:, :-1] == a) * (labels[:, 1:] == b) * joined).sum()
    square_w, square_l = np.full(size, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        scores = np.clip((weights[ids] * values).sum(-1), -LIMIT, LIMIT)
        emit = np.stack([np.ones_like(scores), np.exp(scores)], -1)
        emit = np.where(mask[..., None] > 0, emit, 1.0)
        step = np.exp(links)
        forward = np.empty((length, n, 2))
        forward[0] = emit[:, 0]
        forward[0] /= forward[0].sum(-1, keepdims=True)
        for t in range(1, length):
            here = forward[t - 1] @ step * emit[:, t]
            here /= here.sum(-1, keepdims=True)
            forward[t] = np.where(mask[:, t, None] > 0, here, forward[t - 1])
        back = np.ones((n, 2))
        found = np.empty((n, length))
        pairs = np.zeros((2, 2))
        for t in range(length - 1, -1, -1):
            both = forward[t] * back
            found[:, t] = both[:, 1] / both.sum(-1)
            if t:
                ahead = emit[:, t] * back
                pair = forward[t - 1][:, :, None] * step * ahead[:, None, :]
                pair /= pair.sum((1, 2), keepdims=True)
                pairs += (pair * mask[:, t, None, None]).sum(0)
                before = ahead @ step.T
                before /= before.sum(-1, keepdims=True)
                back = np.where(mask[:, t, None] > 0, before, back)
        error = (labels - found) * mask
        slope = np.bincount(ids.ravel(), (error[..., None] * values).ravel(), size) / total - ridge * weights
        slope_l = (seen - pairs) / total - ridge * links
        square_w += slope**2
        square_l += slope_l**2
        weights += rate * slope / np.sqrt(square_w)
        links += rate * slope_l / np.sqrt(square_l)
    return Chain(weights, links)


def padded(rows: list[np.ndarray], fill: float = 0) -> np.ndarray:
    """Arrays of different lengths stacked, filled up at their ends."""
    length = max((len(r) for r in rows), default=0)
    if not length:
        return np.zeros((0, 1))
    out = np.full((len(rows), length, *rows[0].shape[1:]), fill, rows[0].dtype)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out
