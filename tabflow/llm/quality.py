"""Quality scores: boosted trees over statistics of a document's bytes and words."""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from tabflow.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from tabflow.llm.texts import bounded_sample, filter_texts, labelled, map_texts

TRAINING_ROWS = 20_000
MARKS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b"|", b"*#%&$@^~=+<>{}[]\\/_", b"\n", b"'\"()-:;", bytes(range(128, 256))]
_CLASSES = np.array([[c in m for m in MARKS] for c in range(256)], np.float64)
STATISTICS = len(MARKS) + 6


def statistics(texts: list[bytes | None]) -> np.ndarray:
    """One row of statistics per text: the share of each kind of byte, the logarithm of the
    number of words, their mean length, the share of distinct words, of words equal to the
    one before, and of words equal to the one two before, and the words per line. Null and
    blank texts give their limits: zeros."""
    out = np.zeros((len(texts), STATISTICS))
    for row, text in zip(out, texts):
        if not text:
            continue
        words = text.split()
        n = max(len(words), 1)
        row[:len(MARKS)] = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / len(text)
        row[len(MARKS):] = (np.log1p(len(words)), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                            sum(map(eq, words, words[2:])) / n, n / (1 + text.count(b"\n")))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit to about ``limit`` labelled documents outside the held-out fold; the driver
    receives their statistics, not their texts."""
    names = [f"s{i}" for i in range(STATISTICS)]
    sample = bounded_sample(labelled(docs, labels, label), "doc_id", limit)
    rows = map_texts(sample, lambda: lambda t: list(statistics(t).T), ", ".join(f"{n} double" for n in names),
                     keys=("label",)).toPandas()
    return fit_boosted_trees(rows[names].to_numpy(float), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of every document and its ``score``, 0 to 1; null and empty texts are
    scored as texts without words."""
    return map_texts(docs, lambda: lambda t: [model.score(statistics(t))], "score double", keys)


def keep_good(docs: DataFrame, model: BoostedTrees, bar: float) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``bar``."""
    return filter_texts(docs, lambda: lambda texts: model.score(statistics(texts)) >= bar)
