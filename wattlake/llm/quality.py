"""Filter documents by quality rules and an isolation forest on their statistics.

A few rules reject a document outright. For the rest, an isolation forest
measures how unusual the rule statistics are: random splits separate an odd
document from the others after a short path. Labelled rows say how often a
statistic is split on, so that harmless oddities such as length count little,
and set the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import labelled_texts, map_texts
from wattlake.session import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a whole text; null counts as empty.

    Words are runs without ASCII white space. A repeated line holds a word and
    equals an earlier line; repeated words lie in a window of three words that
    the text holds twice or more.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated = 0
    if len(words) > 3:
        codes, _ = pd.factorize(np.array(words, object))
        codes = codes.astype(np.int64)
        pairs, _ = pd.factorize(codes[:-1] * len(words) + codes[1:])
        windows, _ = pd.factorize(pairs[:-1].astype(np.int64) * len(words) + codes[2:])
        twice = np.bincount(windows)[windows] > 1
        if twice.any():
            covered = np.zeros(len(words), bool)
            for i in range(3):
                covered[i:len(words) - 2 + i] |= twice
            repeated = int(covered.sum())
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def base_failed(rows: np.ndarray) -> np.ndarray:
    """Too short, or more than half of the words repeated."""
    return (rows[:, 0] < 50) | (100 * rows[:, 4] > 50 * rows[:, 0])


def _features(rows: np.ndarray) -> np.ndarray:
    words = np.maximum(rows[:, 0], 1)
    return np.stack([np.log1p(rows[:, 0]), rows[:, 1] / words, np.log1p(100 * rows[:, 2] / words),
                     np.log1p(100 * rows[:, 3] / words), np.log1p(100 * rows[:, 4] / words)], 1)


def _expected_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a search in a random tree of ``n`` rows ends."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    (n == 2) * 1.0)


@dataclass
class IsolationForest:
    """Trees as arrays over the places of a full binary tree: the feature to
    split on (-1 at a leaf), the threshold, and a leaf's path length."""
    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    usual: float

    @classmethod
    def fit(cls, rows: np.ndarray, weights: np.ndarray, trees: int = 200, sample: int = 256,
            seed: int = 0) -> IsolationForest:
        """``weights``: how often each feature is split on, against the others."""
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, threshold, path = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        for tree in range(trees):
            open_nodes = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)])]
            while open_nodes:
                node, level, held = open_nodes.pop()
                low, high = (held.min(0), held.max(0)) if len(held) else (np.zeros(1), np.zeros(1))
                splits = np.flatnonzero((high > low) & (weights > 0)) if len(held) else []
                if level == depth or not len(splits):
                    path[tree, node] = level + _expected_path(len(held))
                    continue
                on = rng.choice(splits, p=weights[splits] / weights[splits].sum())
                at = rng.uniform(low[on], high[on])
                feature[tree, node], threshold[tree, node] = on, at
                left = held[:, on] <= at
                open_nodes += [(2 * node + 1, level + 1, held[left]), (2 * node + 2, level + 1, held[~left])]
        return cls(feature, threshold, path, float(max(_expected_path(sample), 1e-9)))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """2 to the power of minus the mean path over the usual one: near 1 for odd
        rows, under 0.5 for common ones."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path):
            node = np.zeros(len(rows), int)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                on = feature[node]
                node = np.where(on < 0, node, 2 * node + 1 + (rows[every, on] > threshold[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float = 1.0

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        return np.zeros(len(rows)) if self.forest is None else self.forest.anomaly(_features(rows))


def _telling(feature: np.ndarray, good: np.ndarray) -> float:
    """How well a high value tells bad rows from good ones: 0 not at all, 1 always."""
    rank = pd.Series(feature).rank().to_numpy()
    n_bad, n_good = (good == 0).sum(), (good == 1).sum()
    return max(0.0, 2 * (rank[good == 0].sum() - n_bad * (n_bad + 1) / 2) / (n_bad * n_good) - 1)


def fit_quality(rows: np.ndarray, good: np.ndarray, weight: np.ndarray, rare: float = 0.02) -> QualityModel:
    """Grow the forest on half of the labelled rows that pass the base rules and
    set the threshold on the other half, where it makes the fewest mistakes.
    ``rare`` is the share of bad rows that trees grow on; ``weight`` is the number of rows that a row stands for."""
    passed = ~base_failed(rows)
    rows, good, weight = rows[passed], good[passed], weight[passed]
    if (good == 1).sum() < 4 or (good == 0).sum() < 4:
        return QualityModel(None)
    features, rng = _features(rows), np.random.default_rng(0)
    grown = np.zeros(len(good), bool)
    for kind in (0, 1):
        grown[rng.permutation(np.flatnonzero(good == kind))[::2]] = True
    telling = np.array([_telling(f, good[grown]) ** 4 for f in features[grown].T])
    if not telling.any():
        return QualityModel(None)
    # Odd rows must be rare where the trees grow, or they would shield each other.
    odd = (good == 0)[grown]
    share = np.where(odd, rare / odd.sum(), (1 - rare) / (~odd).sum())
    drawn = rng.choice(np.flatnonzero(grown), 20_000, p=share)
    forest = IsolationForest.fit(features[drawn], telling)
    score, label, weight = forest.anomaly(features[~grown]), good[~grown], weight[~grown]
    levels, at = np.unique(score, return_inverse=True)
    lost = (weight * label).sum() - np.cumsum(np.bincount(at, weight * label))
    missed = np.cumsum(np.bincount(at, weight * (1 - label)))
    best = int(np.argmin(lost + missed))
    return QualityModel(forest, float(levels[best] + levels[min(best + 1, len(levels) - 1)]) / 2)


def assess_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with the rule statistics, ``base_failed``, ``anomaly`` (0 to 1,
    higher is odder) and ``kept``. Null and empty texts fail the base rules.
    Columns of these names are replaced."""
    def rows(texts: list[str | None]) -> list[pa.Array]:
        values = np.array([statistics(t) for t in texts], np.int64).reshape(len(texts), len(STATISTICS))
        failed, anomaly = base_failed(values), model.anomaly(values)
        return [*map(pa.array, values.T), pa.array(failed), pa.array(anomaly),
                pa.array(~failed & (anomaly <= model.threshold))]

    longs = ", ".join(f"{name} long" for name in STATISTICS)
    return map_texts(docs, text, f"{longs}, base_failed boolean, anomaly double, kept boolean", lambda: rows)


def fit_on_labels(docs: DataFrame, labels: DataFrame, each: int = 4000) -> QualityModel:
    """Fit on at most ``each`` good and ``each`` bad labelled texts. Without rows
    of both kinds only the base rules decide."""
    sample = labelled_texts(docs, labels, "quality", each)
    values = np.array([statistics(t) for t in sample["text"]], np.int64).reshape(len(sample), len(STATISTICS))
    return fit_quality(values, sample["quality"].to_numpy(int), sample["stands_for"].to_numpy(float))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assess_quality(docs, fit_on_labels(docs, read_table(spark, folder, "labels"))).drop("text")
