"""Language identification by a small convolutional network over bytes, in numpy.

Bytes are embedded, filters two, three and four bytes wide slide over a window, each
filter's largest response is kept and a softmax layer gives the languages. A text is cut
into overlapping windows of fixed length that cover all of it, and its prediction is the
mean of theirs by length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.texts import bounded_sample, hash_fold, map_texts

WINDOW = 256
WIDTH = 4
STRIDE = WINDOW - WIDTH + 1
EMBEDDING = 8
FILTERS = (8, 8, 8)  # two, three and four bytes wide
TRAINING_ROWS = 2_000
CHUNK = 64
_LETTER = regex.compile(rb"[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]")  # all but the signs for times and division
_ANY_LETTER = regex.compile(r"\p{L}")


def has_letter(text: bytes | None) -> bool:
    return bool(text) and bool(_LETTER.search(text) or _ANY_LETTER.search(text.decode()))


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts (padded with zeros), the text each belongs to, and how many
    new bytes of it each holds."""
    counts = np.array([max(1, -(-(len(t) - WIDTH + 1) // STRIDE)) for t in texts])
    cut = np.zeros((counts.sum(), WINDOW), np.uint8)
    at = 0
    for text, n in zip(texts, counts.tolist()):
        padded = np.frombuffer(text.ljust(n * STRIDE + WIDTH - 1, b"\0"), np.uint8)
        cut[at:at + n] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]
        at += n
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    left = np.array([len(t) for t in texts])[owner] - (np.arange(at) - first) * STRIDE
    return cut, owner, np.clip(left, 1, STRIDE)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        n = sum(FILTERS)
        reach = np.repeat([2, 3, 4], FILTERS)
        self.languages = languages
        self.used = (np.repeat(np.arange(WIDTH), EMBEDDING)[:, None] < reach).astype(np.float32)
        self.weights = [x.astype(np.float32) for x in (
            rng.normal(0, 0.5, (256, EMBEDDING)), rng.normal(0, 0.25, (WIDTH * EMBEDDING, n)) * self.used,
            np.zeros(n), rng.normal(0, 0.2, (n, len(languages))), np.zeros(len(languages)))]

    def _respond(self, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Patches (position, window, bytes x embedding) and the filters' responses."""
        embedded = self.weights[0][cut.T]
        patches = np.concatenate([embedded[i:STRIDE + i] for i in range(WIDTH)], axis=2)
        return patches, (patches.reshape(-1, WIDTH * EMBEDDING) @ self.weights[1]).reshape(STRIDE, len(cut), -1)

    def _classify(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(peaks + self.weights[2], 0)
        logits = hidden @ self.weights[3] + self.weights[4]
        e = np.exp(logits - logits.max(1, keepdims=True))
        return hidden, e / e.sum(1, keepdims=True)

    def probabilities(self, cut: np.ndarray) -> np.ndarray:
        return np.concatenate([self._classify(self._respond(cut[i:i + CHUNK])[1].max(0))[1] for i in range(0, len(cut), CHUNK)])

    def gradients(self, cut: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of one batch."""
        patches, response = self._respond(cut)
        peak = response.argmax(0)
        hidden, p = self._classify(np.take_along_axis(response, peak[None], 0)[0])
        p[np.arange(len(cut)), wanted] -= 1
        p /= len(cut)
        back = (p @ self.weights[3].T) * (hidden > 0)
        row = np.arange(len(cut))[:, None]
        filters = np.einsum("nfk,nf->kf", patches[peak, row], back) * self.used
        spread = back[..., None] * self.weights[1].T
        embedding = np.zeros_like(self.weights[0])
        for i in range(WIDTH):
            np.add.at(embedding, cut[row, peak + i], spread[..., i * EMBEDDING:(i + 1) * EMBEDDING])
        return [embedding, filters, back.sum(0), hidden.T @ p, p.sum(0)]

    def fit(self, cut: np.ndarray, wanted: np.ndarray, epochs: int = 5, rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(cut))
            for i in range(0, len(order), CHUNK):
                batch, step = order[i:i + CHUNK], step + 1
                for w, g, m, s in zip(self.weights, self.gradients(cut[batch], wanted[batch]), mean, square):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def fit_language_network(docs: DataFrame, limit: int = TRAINING_ROWS, folds: int = 4, held_out: int = 2) -> ByteNetwork | None:
    """Train on two passages of each of about ``limit`` documents with a known language
    outside the held-out fold; None without any. Passages start at a place drawn from the
    document's id, so that no part of the texts is favoured."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (hash_fold("doc_id", folds) != held_out))
    place = lambda i: F.pmod(F.xxhash64(F.lit(i), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    sample = bounded_sample(known.select("doc_id", "text", "lang"), "doc_id", limit)
    rows = sample.select("lang", *[F.substr("text", place(i), F.lit(WINDOW)).alias(f"t{i}") for i in range(2)]).collect()
    texts = [(r["lang"], t.encode()[:WINDOW]) for r in rows for t in (r["t0"], r["t1"]) if has_letter(t.encode())]
    if not texts:
        return None
    languages = sorted({lang for lang, _ in texts})
    network = ByteNetwork(languages)
    network.fit(windows([t for _, t in texts])[0], np.array([languages.index(lang) for lang, _ in texts]))
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's probability) for every row.
    Texts that are null or hold no letter get ``und`` with score 0, as does every text
    if there was nothing to learn from."""
    def start() -> Callable:
        def predict(texts: list[bytes | None]):
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            at = [i for i, t in enumerate(texts) if has_letter(t)] if network else []
            if at:
                cut, owner, size = windows([texts[i] for i in at])
                sums = np.zeros((len(at), len(network.languages)))
                np.add.at(sums, owner, network.probabilities(cut) * size[:, None])
                shares = sums / np.bincount(owner, size)[:, None]
                for i, best, share in zip(at, shares.argmax(1), shares.max(1)):
                    names[i], scores[i] = network.languages[best], min(float(share), 1.0)
            return names, scores
        return predict

    return map_texts(docs, start, "lang_pred string, score double")
