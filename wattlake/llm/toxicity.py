"""Score texts for toxicity with a bidirectional gated recurrent network.

A text is read in overlapping windows of words, all of them. Each word enters
with what its whole form and its character n-grams say about toxicity; a
forward and a backward recurrent layer read the window, attention pools their
states, and the window of highest score speaks for the text. The network is
trained in numpy on a bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import labelled_texts, map_texts, unused_name
from wattlake.session import read_table

WINDOW, STRIDE, HIDDEN = 32, 16, 8
N_BUCKETS = 1 << 18
WIDTH = 24  # bytes of the longest word that is read in one piece
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+")
BREAKS = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters.

    Where a script has no spaces, every three characters in a row are a word. Other
    runs of over ``WIDTH`` bytes are cut into pieces that overlap by half."""
    text = text.lower()
    if not text.isascii():
        text = UNSPACED.sub(lambda m: f" {' '.join(m[0][i:i + 3] for i in range(max(1, len(m[0]) - 1)))} ", text)
    words = text.encode("utf-8", "replace").translate(BREAKS).split()
    if max(map(len, words), default=0) <= WIDTH:
        return words
    return [w[i:i + WIDTH] for w in words for i in range(0, max(1, len(w) - WIDTH // 2), WIDTH // 2)]


def _ngram_buckets(words: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's n-grams of 4 bytes and of its beginnings of 3
    to 6 bytes, and which of them exist. Words count up to ``width`` bytes."""
    letters = np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width).astype(np.uint64)
    length = (letters > 0).sum(1)
    hashes, real = [], []
    for size in (3, 4, 5, 6):
        code = np.zeros(len(words), np.uint64)
        for i in range(size):
            code = code * np.uint64(0x100000001B3) + letters[:, i]
        hashes.append(code + np.uint64(size))
        real.append(length >= size)
    for at in range(1, width - 3):
        if not (length >= at + 4).any():
            break
        code = np.zeros(len(words), np.uint64)
        for i in range(4):
            code = code * np.uint64(0x100000001B3) + letters[:, at + i]
        hashes.append(code + np.uint64(99))
        real.append(length >= at + 4)
    mixed = np.stack(hashes, 1) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(46)).astype(np.int64), np.stack(real, 1)


@dataclass
class Lexicon:
    """How much likelier than average a text with this word, or this character
    n-gram, is toxic: log ratios, drawn to 0 where few texts hold it."""
    words: dict[bytes, float] = field(default_factory=dict)
    ngrams: np.ndarray = field(default_factory=lambda: np.zeros(N_BUCKETS, np.float32))

    @classmethod
    def fit(cls, texts: list[list[bytes]], toxic: np.ndarray, prior: float = 4.0) -> Lexicon:
        rate = toxic.mean()
        seen, hits = {}, {}
        grams = np.zeros((2, N_BUCKETS))
        for words, label in zip(texts, toxic):
            unique = list(set(words))
            for word in unique:
                seen[word] = seen.get(word, 0) + 1
                if label:
                    hits[word] = hits.get(word, 0) + 1
            if unique:
                buckets, real = _ngram_buckets(unique)
                found = np.unique(buckets[real])
                grams[0, found] += 1
                grams[1, found] += label
        ratio = lambda n, k: np.log((k + prior * rate) / ((n + prior) * rate))
        return cls({w: float(ratio(n, hits.get(w, 0))) for w, n in seen.items() if n > 1},
                   ratio(*grams).astype(np.float32))

    def features(self, words: list[bytes]) -> np.ndarray:
        """Word ratio, and the highest and the mean n-gram ratio, one row a word;
        the last row is for places without a word."""
        rows = np.zeros((len(words) + 1, 4), np.float32)
        if words:
            rows[:-1, 0] = [self.words.get(w, 0.0) for w in words]
            buckets, real = _ngram_buckets(words)
            values = np.where(real, self.ngrams[buckets], np.float32(0))
            rows[:-1, 1] = values.max(1)
            rows[:-1, 2] = values.sum(1) / np.maximum(real.sum(1), 1)
            rows[:-1, 3] = 1
        return rows


def windows(texts: list[list[bytes]], lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Word features of all overlapping windows, (place, window, feature), and each
    text's first window. Every text has a window, an empty one if need be."""
    lengths = np.array([len(t) for t in texts])
    codes, unique = pd.factorize(np.array([w for t in texts for w in t], object))
    features = lexicon.features(list(unique))
    codes = np.append(codes, np.full(WINDOW, len(unique))).astype(np.int64)
    counts = np.maximum(1, -(-(lengths - STRIDE) // STRIDE))
    first = np.concatenate([[0], np.cumsum(counts)])
    begins = np.concatenate([[0], np.cumsum(lengths)])
    text = np.repeat(np.arange(len(texts)), counts)
    at = begins[text] + (np.arange(first[-1]) - first[text]) * STRIDE
    places = at[None, :] + np.arange(WINDOW)[:, None]
    held = np.where(places < begins[text + 1][None, :], codes[np.minimum(places, len(codes) - 1)],
                    len(unique))
    return features[held], first[:-1]


def _sigmoid(x):
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class Network:
    """Two recurrent layers, one for each direction, and attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {"w": size(2, 4, 3 * HIDDEN), "u": size(2, HIDDEN, 3 * HIDDEN),
                        "b": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                        "attend": size(2 * HIDDEN), "out": size(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, keep: bool = False):
        """Scores (log-odds) of windows; with ``keep`` also what training needs."""
        p, steps, h = self.weights, [], HIDDEN
        both = np.stack([x, x[::-1]], 1)  # place, direction, window, feature
        state = np.zeros((2, x.shape[1], h), np.float32)
        states = np.empty((WINDOW, 2, x.shape[1], h), np.float32)
        for t in range(WINDOW):
            given, held = both[t] @ p["w"] + p["b"], state @ p["u"]
            gates = _sigmoid(given[..., :2 * h] + held[..., :2 * h])
            z, r = gates[..., :h], gates[..., h:]
            new = np.tanh(given[..., 2 * h:] + r * held[..., 2 * h:])
            if keep:
                steps.append((state, z, r, new, held[..., 2 * h:]))
            state = new + z * (state - new)
            states[t] = state
        every = np.concatenate([states[:, 0], states[::-1, 1]], -1)
        score = every @ p["attend"] - 30 * (x[..., 3] == 0)
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnh->nh", share, every)
        logit = pooled @ p["out"] + p["bias"]
        return (logit, (both, steps, every, share, pooled)) if keep else logit

    def gradients(self, x: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted logistic loss, back through time."""
        p, h = self.weights, HIDDEN
        logit, (both, steps, every, share, pooled) = self.forward(x, keep=True)
        d = ((_sigmoid(logit) - target) * weight / weight.sum()).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"], g["bias"] = pooled.T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * p["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, every)
        d_score = share * (d_share - (share * d_share).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, every)
        d_every = share[..., None] * d_pooled + d_score[..., None] * p["attend"]
        d_states = np.stack([d_every[..., :h], d_every[::-1, :, h:]], 1)
        d_state = np.zeros_like(d_states[0])
        for t in reversed(range(WINDOW)):
            state, z, r, new, held = steps[t]
            d_state = d_state + d_states[t]
            d_new = d_state * (1 - z) * (1 - new ** 2)
            d_z = d_state * (state - new) * z * (1 - z)
            d_r = d_new * held * r * (1 - r)
            d_given = np.concatenate([d_z, d_r, d_new], -1)
            d_held = np.concatenate([d_z, d_r, d_new * r], -1)
            g["w"] += both[t].transpose(0, 2, 1) @ d_given
            g["b"] += d_given.sum(1, keepdims=True)
            g["u"] += state.transpose(0, 2, 1) @ d_held
            d_state = d_state * z + d_held @ p["u"].transpose(0, 2, 1)
        return g


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    network: Network | None
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity of each text; 0 where no model could be fitted."""
        if self.network is None or not texts:
            return np.zeros(len(texts))
        x, first = windows([words_of(t or "") for t in texts], self.lexicon)
        best = np.maximum.reduceat(self.network.forward(x), first)
        odds = np.clip(self.slope * best.astype(float) + self.shift, -500, 500)
        return np.round(1 / (1 + np.exp(-odds)), 5)  # further digits depend on the batch


def fit_toxicity(texts: list[str], toxic: list[int], weights: list[float] | None = None,
                 rounds: int = 6, seed: int = 0) -> ToxicityModel:
    """Train on whole texts with one label each.

    The lexicon that a training text is read with comes from the other half of
    the sample, so the network never sees a ratio that the text itself has set.
    In each round the window of highest score stands for its text.
    """
    label, words = np.array(toxic, np.float32), [words_of(t) for t in texts]
    if len(label) < 4 or label.min() == label.max():
        return ToxicityModel(Lexicon(), None)
    weight = np.ones(len(label)) if weights is None else np.array(weights, float)
    rng = np.random.default_rng(seed)
    half = np.empty(len(label), int)
    for value in (0, 1):
        own = rng.permutation(np.flatnonzero(label == value))
        half[own] = np.arange(len(own)) % 2
    parts = []
    for side in (0, 1):
        other, own = np.flatnonzero(half != side), np.flatnonzero(half == side)
        x, first = windows([words[i] for i in own],
                           Lexicon.fit([words[i] for i in other], label[other]))
        parts.append((own, x, np.append(first, x.shape[1])))
    network = Network(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    balance = np.where(label == 1, 0.5 / (label == 1).mean(), 0.5 / (label == 0).mean())
    step = 0
    for _ in range(rounds):
        best, x, order = _speakers(network, parts, len(label))
        for _ in range(max(6, 20_000 // len(label))):
            mixed = rng.permutation(len(label))
            for i in range(0, len(mixed), 256):
                own = mixed[i:i + 256]
                step += 1
                for k, g in network.gradients(x[:, own], label[order[own]], balance[order[own]]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    network.weights[k] -= (0.01 * (m / (1 - 0.9 ** step))
                                           / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    best, _, order = _speakers(network, parts, len(label))
    slope, shift = _calibrate(best, label[order], weight[order])
    return ToxicityModel(Lexicon.fit(words, label), network, slope, shift)


def _speakers(network: Network, parts: list, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's highest score and that window's features, and the texts' order."""
    scores, chosen, order = [], [], []
    for own, x, first in parts:
        logit = np.concatenate([network.forward(x[:, i:i + 20_000]) for i in range(0, x.shape[1], 20_000)])
        top = np.array([a + logit[a:b].argmax() for a, b in zip(first[:-1], first[1:])])
        scores.append(logit[top])
        chosen.append(x[:, top])
        order.append(own)
    return np.concatenate(scores), np.concatenate(chosen, 1), np.concatenate(order)


def _calibrate(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the texts' scores, by Newton's method."""
    rows = np.stack([score, np.ones_like(score)], 1).astype(float)
    fit = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (weight * (p - label)) + 0.01 * fit
        fit -= np.linalg.solve(rows.T * (weight * p * (1 - p)) @ rows + 0.01 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def fit_on_labels(docs: DataFrame, labels: DataFrame, each: int = 2000) -> ToxicityModel:
    """Train on at most ``each`` toxic and ``each`` clean texts. Rows whose
    crc32 of the id as text is divisible by 5 are held out."""
    learnt = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    rows = labelled_texts(docs, learnt, "toxic", each)
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].tolist(), rows["stands_for"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, the probability that the whole text is toxic.

    A null text is scored as the empty one, as are texts without words. Repeated
    rows get equal scores. An existing column of that name is replaced.
    """
    return map_texts(docs, text, f"`{name}` double",
                     lambda: lambda texts: [pa.array(model.scores(texts), pa.float64())])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``, unchanged."""
    score = unused_name("score", docs)
    scored = score_toxicity(docs, fit_on_labels(docs, labels), name=score)
    return scored.where(F.col(score) < threshold).drop(score)
