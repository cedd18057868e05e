"""Benchmark passages in a corpus, found by latent semantic retrieval and then checked.

Benchmark texts are cut into passages and weighted by TF-IDF, with document frequencies
counted over the whole corpus. A randomised singular value decomposition of the passages,
computed from sums over Spark partitions, gives a small latent space. Every document is cut
into overlapping windows; windows whose latent vectors point the way of a benchmark
passage are candidates. A candidate counts if the passage's words occur in it in order
(longest common subsequence) and so does the passage's end, which holds the answer.

Directions miss passages: common words have none, and a few dimensions cannot keep thousands
of passages apart. So each passage's rarest words are looked up as well, enough of them that
no text with the passage's words in order can be without them. Whether a passage is found
then depends on neither its length, nor its frequency, nor the size of either table.

The space is spanned by the benchmark's passages rather than the corpus's: common words
would fill the leading directions of the latter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.texts import filter_texts, map_texts
from tabflow.session import materialize

HALF = 32           # words; windows are two halves long and start at every half
PASSAGE = 48        # longest piece of a benchmark text
DIMENSIONS = 128
COSINE = 0.4
IN_ORDER = 0.7      # share of a passage's words found in order
ANSWER = 0.6        # the same for its last quarter
COMMON = 0.1        # words in a larger share of the documents have no direction
SHARED = 6          # rare words that a text must share with a passage to be compared
BLOCK_ITEMS = 5_000
PIECE = 4_096       # windows compared at once
CELLS = 1 << 20     # windows x passages whose shared words are counted at once
_PLAIN = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or b"").decode().lower().encode().translate(_PLAIN).split()


class WordOrder:
    """A passage's words, ready for comparing with many texts."""

    def __init__(self, words: list[bytes]):
        self.size = len(words)
        self.places: dict[bytes, int] = {}
        for i, w in enumerate(words):
            self.places[w] = self.places.get(w, 0) | 1 << i
        self.known = frozenset(words)

    def most(self, text: list[bytes]) -> int:
        """How many of the words occur in ``text`` in any order."""
        return sum(self.places[w].bit_count() for w in self.known.intersection(text))

    def common(self, text: list[bytes]) -> int:
        """Length of the longest common subsequence, with one bit per word of the passage."""
        places, full = self.places, (1 << self.size) - 1
        free = full
        for w in text:
            if w in places:
                hit = free & places[w]
                free = (free + hit | free - hit) & full
        return self.size - free.bit_count()


class RareWords:
    """The rarest words of each passage, by term.

    Of ``n`` words in a passage, ``spare`` may be absent where it counts as found. Among any
    ``spare + k`` of its words at least ``k`` are then present."""

    def __init__(self, passages: list[list[bytes]], terms: dict[bytes, int], share: np.ndarray):
        marks, self.least = [], np.empty(len(passages), np.int32)
        for p, words in enumerate(passages):
            needed = math.ceil(Fraction(str(IN_ORDER)) * len(words))
            self.least[p] = least = min(SHARED, needed)
            rarest = sorted((terms[w] for w in words), key=lambda t: (share[t], t))[:len(words) - needed + least]
            marks += [(t, p, times) for t, times in Counter(rarest).items()]
        term, self.passage, self.times = np.array(sorted(marks), np.int64).T
        self.first = np.searchsorted(term, np.arange(len(terms) + 1))

    def near(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window and passage of each pair with enough rare words from the half before the window
        to the half after it. ``ids`` holds the terms of all halves, as for ``candidates``."""
        n, step = len(self.least), max(16, CELLS // len(self.least))
        blank = np.full((1, HALF), -1, ids.dtype)
        ids = np.concatenate([blank, ids, blank, blank])
        for begin in range(0, len(ids) - 3, step):
            part = ids[begin:begin + step + 3]
            half, place = np.nonzero(part >= 0)
            half, term = np.divmod(np.unique(half * len(self.first) + part[half, place]), len(self.first))
            size = self.first[term + 1] - self.first[term]
            at = np.arange(size.sum()) + np.repeat(self.first[term] - np.cumsum(size) + size, size)
            cells = np.repeat(half * n, size) + self.passage[at]
            shared = np.bincount(cells, self.times[at], len(part) * n).reshape(-1, n)
            shared = shared[:-3] + shared[1:-2] + shared[2:-1] + shared[3:]
            window, passage = np.nonzero(shared >= self.least)
            yield from zip((window + begin).tolist(), passage.tolist())


@dataclass
class LatentSpace:
    """Benchmark passages and what it takes to compare windows with them."""
    items: list[int]
    passages: list[tuple[WordOrder, WordOrder]]  # whole, and the last quarter
    terms: dict[bytes, int]
    rare: RareWords
    directed: np.ndarray  # whether a term has a direction
    vectors: np.ndarray   # terms x dimensions, weighted
    targets: np.ndarray   # dimensions x passages, of length 1


def document_frequencies(docs: DataFrame, terms: set[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many of all documents each of ``terms`` occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(terms.intersection(plain_words(text)))
                seen[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r["term"]): r["n"] for r in counts.collect()}
    return found, found.pop(b"", 0)


def _latent_basis(rows: DataFrame, terms: dict[bytes, int], weight: np.ndarray, dimensions: int, rounds: int = 3) -> np.ndarray:
    """An orthonormal basis (terms x dimensions) of the leading right singular vectors of the
    weighted passages ``rows``: subspace iteration from a random start."""
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(terms), dimensions)))[0]
    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for words in batch.column(0).to_pylist():
                    at = [terms[w] for w in words]
                    np.add.at(total, at, weight[at, None] * (weight[at] @ basis[at]))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        sums = rows.select("words").mapInArrow(multiply, "total binary").toLocalIterator()
        basis = np.linalg.qr(reduce(np.add, (np.frombuffer(r["total"]).reshape(basis.shape) for r in sums)))[0]
    return basis


def latent_space(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> LatentSpace | None:
    """The space of the passages of ``benchmark`` (item_id, text); None if they have no words."""
    def cut(texts: list[bytes | None]):
        pieces = []
        for words in map(plain_words, texts):
            n = -(-len(words) // PASSAGE)
            pieces.append([words[len(words) * i // n:len(words) * (i + 1) // n] for i in range(n)])
        return [pieces]

    rows = materialize(map_texts(benchmark.where("item_id IS NOT NULL"), lambda: cut, "pieces array<array<binary>>", keys=("item_id",))
                       .select("item_id", F.explode("pieces").alias("words")), "benchmark-passages")
    found = rows.orderBy("item_id").collect()
    if not found:
        return None
    passages = [[bytes(w) for w in r["words"]] for r in found]
    terms = {w: i for i, w in enumerate(sorted(set().union(*passages)))}
    frequency, total = document_frequencies(docs, set(terms))
    share = np.array([frequency.get(w, 0) for w in terms]) / max(total, 1)
    weight = np.where(share > COMMON, 0.05, np.log(1 / np.maximum(share, 1 / (total + 1))) + 0.05)
    basis = _latent_basis(rows, terms, weight, min(dimensions, len(terms), len(found)))
    vectors = (weight[:, None] * basis).astype(np.float32)
    targets = np.stack([vectors[[terms[w] for w in p]].sum(0) for p in passages], axis=1)
    targets /= np.maximum(np.linalg.norm(targets, axis=0), 1e-9)
    orders = [(WordOrder(p), WordOrder(p[-max(3, len(p) // 4):])) for p in passages]
    return LatentSpace([r["item_id"] for r in found], orders, terms, RareWords(passages, terms, share), share <= COMMON, vectors, targets)


def candidates(ids: np.ndarray, space: LatentSpace) -> Iterator[tuple[int, int]]:
    """Window and passage of each pair that points the same way. ``ids`` holds the terms of all halves
    (halves x ``HALF``, -1 for other words); window i is the halves i and i + 1."""
    for begin in range(0, len(ids) - 1, PIECE):
        part = ids[begin:begin + PIECE + 1].ravel()
        at = np.flatnonzero((part >= 0) & space.directed[part])
        if not len(at):
            continue
        sums = np.zeros((len(part) // HALF, space.vectors.shape[1]), np.float32)
        filled, starts = np.unique(at // HALF, return_index=True)
        sums[filled] = np.add.reduceat(space.vectors[part[at]], starts, axis=0)
        windows = sums[:-1] + sums[1:]
        length = np.maximum(np.linalg.norm(windows, axis=1), 1e-6)
        window, passage = np.nonzero(windows @ space.targets > COSINE * length[:, None])
        yield from zip((window + begin).tolist(), passage.tolist())


def overlaps(texts: list[bytes | None], space: LatentSpace) -> list[list[dict]]:
    """For each text the benchmark items in it, with the best share of words in order."""
    documents = [plain_words(t) for t in texts]
    halves = [len(d) // HALF + 2 for d in documents]  # one at least is blank, so that no window joins two texts
    owner, first = np.repeat(np.arange(len(texts)), halves).tolist(), np.cumsum([0, *halves]).tolist()
    ids = np.full(first[-1] * HALF, -1, np.int32)
    for words, begin in zip(documents, first):
        ids[begin * HALF:begin * HALF + len(words)] = list(map(space.terms.get, words, repeat(-1)))
    found: list[dict[int, float]] = [{} for _ in texts]
    ids = ids.reshape(-1, HALF)
    for window, p in chain(candidates(ids, space), space.rare.near(ids)):
        d = owner[window]
        (whole, tail), begin = space.passages[p], (window - first[d]) * HALF
        here = documents[d][max(0, begin - HALF):begin + 3 * HALF]
        if whole.most(here) < IN_ORDER * whole.size:
            continue
        share = whole.common(here) / whole.size
        if share >= IN_ORDER and tail.common(here) >= ANSWER * tail.size:
            found[d][space.items[p]] = max(share, found[d].get(space.items[p], 0))
    return [[{"item_id": i, "in_order": s} for i, s in sorted(f.items())] for f in found]


def spaces(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> Iterator[LatentSpace]:
    """A space for each block of about ``block_items`` items, so that what tasks hold is
    bounded for a benchmark of any size."""
    blocks = max(1, -(-benchmark.count() // block_items))
    for i in range(blocks):
        space = latent_space(docs, benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i))
        if space:
            yield space


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``in_order`` (the share of the passage's words found in order) of
    every document and the benchmark texts that it holds.

    Null and empty texts match nothing; items without words or id are never found."""
    parts = [docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("in_order")).where(F.lit(False))]
    for space in spaces(docs, benchmark):
        start = lambda space=space: lambda texts: [overlaps(texts, space)]
        rows = map_texts(docs, start, "found array<struct<item_id: long, in_order: double>>")
        parts.append(rows.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.item_id", "f.in_order"))
    return reduce(DataFrame.unionByName, parts)


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark text."""
    for space in list(spaces(docs, benchmark)):
        docs = filter_texts(docs, lambda space=space: lambda texts: [not found for found in overlaps(texts, space)])
    return docs
