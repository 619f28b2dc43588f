"""Quality rules for documents: counts, and lines labelled as content or boilerplate.

``score_lines`` adds one struct column.  A few counts reject texts that are too
short or mostly repeat themselves.  Of the others, a linear-chain conditional
random field labels every line; its Viterbi path marks the boilerplate, and a
document stays if enough of its characters stand in content lines.

A NULL or empty text has no words and fails the length rule.  Repeated rows
get the same verdict each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.chain import Chain, fit, padded
from sitelens.llm.samples import labelled_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def repeated_words(words: list[str]) -> int:
    """Words in three-word windows that the text has twice or more, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def line_features(line: str, repeated: bool) -> tuple[float, ...]:
    """What a line looks like, each value from 0 to about 1."""
    words = line.split()
    n = max(1, len(words))
    chars = max(1, len(line))
    upper = sum(map(str.isupper, line)) / chars
    marks = sum(map(line.count, SYMBOLS)) / n
    return (
        1.0,
        min(1.0, len(words) / 20),
        float(len(words) < 4),
        min(1.0, marks),
        float(marks > 0.2),
        upper,
        float(upper > 0.4),
        min(1.0, line.count("!") / n),
        min(1.0, sum(map(str.isdigit, line)) / chars * 3),
        1 - len(set(words)) / n,
        float(1 - len(set(words)) / n > 0.6),
        float(line.rstrip().endswith((".", "!", "?", ":", '"'))),
        float(repeated),
        float("http" in line or "www." in line),
    )


FEATURES = len(line_features("", False))


def lines_of(text: str) -> tuple[list[str], list[bool]]:
    """The lines with a word, and whether each equals an earlier one."""
    lines = [x for x in text.split("\n") if WORD.search(x)]
    if len(set(lines)) == len(lines):
        return lines, [False] * len(lines)
    seen: set[str] = set()
    again = []
    for x in lines:
        again.append(x in seen)
        seen.add(x)
    return lines, again


def train(sample: pd.DataFrame, lines_at_once: int = 30) -> Chain:
    """The field from labelled documents: label 1 marks boilerplate.

    ``sample`` has a text and a label (0: bad document) per row.  All lines of a
    bad document count as boilerplate; ordinary lines among them are outweighed
    by those of good documents.  Documents are learned whole, in sequences of at
    most ``lines_at_once`` lines.  Without bad or good documents nothing is
    learned and every line is content.
    """
    if sample["label"].nunique() < 2:
        return Chain(np.zeros(FEATURES), np.zeros((2, 2)))
    rows, marks = [], []
    for text, label in zip(sample["text"], sample["label"]):
        lines, again = lines_of(text)
        found = np.array([line_features(x, r) for x, r in zip(lines, again)])
        for at in range(0, len(lines), lines_at_once):
            rows.append(found[at : at + lines_at_once])
            marks.append(np.full(len(rows[-1]), 1 - int(label)))
    if not rows:
        return Chain(np.zeros(FEATURES), np.zeros((2, 2)))
    values, labels = padded(rows), padded(marks)
    mask = padded([np.ones(len(m)) for m in marks])
    ids = np.broadcast_to(np.arange(FEATURES), values.shape)
    return fit(ids, values, labels, mask, FEATURES, rounds=100)


def judge(text: str | None, model: Chain, min_content: float) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    n, repeat = len(words), repeated_words(words)
    lines, again = lines_of(text)
    failed = n < MIN_WORDS or 100 * repeat > MAX_REPEAT_PERCENT * n
    share = 0.0
    if lines:
        weights = model.weights.tolist()
        path = model.best_path([sum(map(float.__mul__, weights, line_features(x, r))) for x, r in zip(lines, again)])
        sizes = [len(x) for x in lines]
        share = sum(s for s, mark in zip(sizes, path) if not mark) / sum(sizes)
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), sum(again), repeat,
            failed, share, not failed and share >= min_content)


def kept(texts: list[str | None], model: Chain, min_content: float = 0.5) -> list[bool]:
    return [judge(x, model, min_content)[-1] for x in texts]


def score_lines(text: Column, model: Chain, min_content: float = 0.5) -> Column:
    """A struct column with the counts, the share of content and ``kept`` (see ``RESULT``)."""
    names = [x.split()[0] for x in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(x, model, min_content) for x in texts], columns=names)

    return judged.asNondeterministic()(text)  # or a filter on the result would run it twice


def model_from_labels(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> Chain:
    """Train on at most ``per_class`` good and as many bad documents of ``labels.quality``."""
    return train(labelled_sample(docs, labels, "quality", F.lit(True), per_class))


