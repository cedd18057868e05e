"""Language-model scores of texts from a log-frequency Bloom filter.

The filter holds the quantised count of every n-gram of the training texts: one entry for
each power of ``BASE`` up to the count. Its probes stop at the first entry that is missing,
which gives the count back to within that factor. The counts of an n-gram and of its context
are smoothed with those of the shorter n-grams.

N-grams are counted in pieces of the hash space, each of which becomes a Bloom filter of its own
size, so the model grows with the corpus and no task holds more than a piece. Workers get the
pieces by broadcast, at most ``SEGMENT_BYTES`` at once: a larger filter is probed
in several passes over the texts, which keep the counts found so far."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabflow.llm.texts import slices
from tabflow.session import materialize

BASE = 2.0            # counts are kept to within this factor
BITS, PROBES = 8, 4   # for each entry; about 2.4% of absent entries seem present
PIECE_TOKENS = 2_000_000
SEGMENT_BYTES = 128 << 20
BUFFERED = 4_000_000  # n-grams that a task adds up before it passes them on
FREQUENT = 1_000_000  # words above this share of all tokens are broadcast: never more than this many
PRIOR = 4.0           # weight of the shorter n-gram's probability, in counts
END = np.uint64(0x9E3779B97F4A7C15)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of ``texts`` as 64-bit hashes, one text after the other, and each text's number of
    tokens. Tokens are words between white space with A-Z in lower case, then one end."""
    # Lower case comes before the cast: Arrow garbles a slice of texts that was cast first.
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()))
    words = pc.list_flatten(lists)
    full = pc.greater(pc.binary_length(words), 0)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[full.to_numpy(zero_copy_only=False)]
    coded = words.filter(full).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    keys = np.full(len(row) + len(texts), END)
    keys[np.arange(len(row)) + row] = hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(row) else 0
    return keys, np.bincount(row, minlength=len(texts)) + 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit keys evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_keys(keys: np.ndarray, sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """For lengths 1 to ``order`` the key of the n-gram that ends at each token. Texts begin after
    an end token; where an n-gram would reach further back, it has the key 0."""
    place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, shifted = [_mix(keys)], keys
    for n in range(2, order + 1):
        shifted = np.concatenate([[END], shifted[:-1]])
        longer = _mix(found[-1] * np.uint64(3) + _mix(shifted + np.uint64(n)))
        found.append(np.where(place >= n - 2, longer, np.uint64(0)))
    return found


def _piece(keys: np.ndarray, pieces: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(pieces)).astype(np.int64)


def _level(counts: np.ndarray) -> np.ndarray:
    """The number of entries for ``counts`` of at least 1."""
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


def _count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts with as many entries; 0 for none."""
    return np.where(levels > 0, (BASE ** (levels - 1.0) + np.maximum(np.ceil(BASE ** levels) - 1, 1)) / 2, 0)


def _places(keys: np.ndarray, level: int | np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
    """The bits to set or probe for each key's entry ``level`` among its piece's ``bits``."""
    entry = _mix(keys + np.asarray(level).astype(np.uint64) * END)
    step = _mix(entry) | np.uint64(1)
    for i in range(PROBES):
        yield ((entry + np.uint64(i) * step) % bits).astype(np.int64)


def _bloom(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Bloom filter of one piece, as bytes."""
    levels = _level(counts)
    size = -(-int(levels.sum()) * BITS // 8)
    bits = np.zeros(size * 8, bool)
    for level in range(1, levels.max(initial=0) + 1):
        for at in _places(keys[levels >= level], level, np.uint64(size * 8)):
            bits[at] = True
    return np.packbits(bits, bitorder="little")


def _sum_keys(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


@dataclass
class NgramModel:
    pieces: DataFrame     # piece, bloom: the filter
    vocabulary: DataFrame  # word, trained: exact counts, words that only unseen texts have included
    number: int           # of pieces
    order: int
    tokens: int           # in the training texts
    words: int            # different ones among them
    total: int            # tokens in all texts


def fit_ngrams(docs: DataFrame, trained: Column, order: int = 2, text: str = "text") -> NgramModel:
    """Count the words of all ``docs``, and the n-grams up to ``order`` of those where
    ``trained`` holds. Null texts count as empty; without training texts every count is 0."""
    rows = docs.select(F.col(text).cast("string").alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))

    def count_words(batches):
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                keys, sizes = token_keys(part.column(0))
                learn = np.repeat(part.column(1).to_numpy(zero_copy_only=False), sizes)
                unique, at = np.unique(keys, return_inverse=True)
                held.append((unique, np.bincount(at), np.bincount(at, learn).astype(np.int64)))
                size += len(unique)
                if size > BUFFERED:
                    yield from merge(held)
                    held, size = [], 0
        yield from merge(held)

    def merge(held):
        if held:
            keys, n, learn = map(np.concatenate, zip(*held))
            unique, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), *[pa.array(np.bincount(at, x).astype(np.int64)) for x in (n, learn)]],
                                             ["word", "n", "trained"])

    words = rows.mapInArrow(count_words, "word long, n long, trained long")
    words = materialize(words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "vocabulary")
    total = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    pieces = total[0] * order // PIECE_TOKENS + 1

    def count_ngrams(batches):
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                found = np.concatenate(ngram_keys(*token_keys(part.column(0)), order))
                held.append(np.unique(found, return_counts=True))
                size += len(held[-1][0])
                if size > BUFFERED:
                    yield from deal(held)
                    held, size = [], 0
        yield from deal(held)

    def deal(held):
        if held:
            keys, counts = _sum_keys(*map(np.concatenate, zip(*held)))
            piece = _piece(keys, pieces)
            order = np.argsort(piece, kind="stable")
            cuts = np.searchsorted(piece[order], np.arange(pieces + 1))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), *[pa.array([x[order[cuts[i]:cuts[i + 1]]].tobytes() for i in some], pa.binary()) for x in (keys, counts)]],
                ["piece", "keys", "counts"])

    def build(group: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
        keys, counts = _sum_keys(read("keys", np.uint64), read("counts", np.int64))
        some = keys != 0
        return pa.table({"piece": group.column("piece")[:1], "bloom": pa.array([_bloom(keys[some], counts[some]).tobytes()], pa.binary())})

    dealt = rows.where("trained").mapInArrow(count_ngrams, "piece long, keys binary, counts binary")
    blooms = dealt.groupBy("piece").applyInArrow(build, "piece long, bloom binary")
    return NgramModel(materialize(blooms, "ngram-filter"), words, pieces, order, *total)


def _probe(keys: np.ndarray, pieces: int, first: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The number of entries in a row that the broadcast pieces hold for each key. Keys that repeat, as
    those of frequent words do, are looked up once."""
    keys, back = np.unique(keys, return_inverse=True)
    piece = _piece(keys, pieces)
    levels, level = np.zeros(len(keys), np.uint8), 0
    live = np.flatnonzero((sizes[piece] > 0) & (keys != 0))
    keys, start, size = keys[live], first[piece[live]], sizes[piece[live]].astype(np.uint64) * np.uint64(8)
    while len(live):
        level += 1
        present = np.ones(len(live), bool)
        for at in _places(keys, level, size):
            present &= (bits[start + (at >> 3)] >> (at & 7) & 1).astype(bool)
        live, keys, start, size = live[present], keys[present], start[present], size[present]
        levels[live] = level
    return levels[back]


def _log_probability(levels: np.ndarray, keys: list[np.ndarray], tokens: int, words: int) -> np.ndarray:
    """log10 of each token's probability after the tokens before it, from the ``levels`` of its n-grams."""
    counts = _count(np.arange(256))[levels]
    p = (counts[0] + 1) / (tokens + words + 1)
    for n in range(1, len(counts)):
        context = np.roll(counts[n - 1], 1)  # the last token is an end, which also stands before the first text
        longer = (np.minimum(counts[n], context) + PRIOR * p) / (context + PRIOR)
        p = np.where(keys[n] != 0, longer, p)
    return np.log10(np.minimum(p, 1))


def score_texts(docs: DataFrame, model: NgramModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """For every row the columns ``keep``, ``n_tokens``, ``score`` (the model's log10 probability of the
    whole text), ``n_known`` (tokens seen in training) and ``base_score`` (log10 probability by exact word counts
    alone, with one added to each count). Null texts have one token, the end."""
    rows = docs.select(*keep, F.col(text).cast("string").alias("__text"), F.lit(None).cast("binary").alias("__levels"))
    kept = rows.columns[:-2]
    common = model.vocabulary.where(F.col("n") > model.total / FREQUENT).toArrow()
    order = np.argsort(common.column("word").to_numpy())
    words, trained = (common.column(c).to_numpy()[order] for c in ("word", "trained"))
    sizes = {r[0]: r[1] for r in model.pieces.select("piece", F.octet_length("bloom")).collect()}
    segments = _segments(sizes)
    for i, segment in enumerate(segments):
        blooms = {r[0]: r[1] for r in model.pieces.where(F.col("piece").between(segment[0], segment[-1])).collect()} if segment else {}
        held = np.array([len(blooms.get(p, b"")) for p in range(model.number)])
        bits = np.frombuffer(b"".join(bytes(blooms[p]) for p in sorted(blooms)), np.uint8)
        sent = rows.sparkSession.sparkContext.broadcast((words, trained, np.cumsum(held) - held, held, bits))
        rows = materialize(_pass(rows, model, sent, kept, i == len(segments) - 1), "ngram-scores")
        sent.unpersist()
    return _with_rare_words(rows.withColumn("__row", F.monotonically_increasing_id()), model).select(
        *kept, "n_tokens", "n_known", "base_score", "score")


def _segments(sizes: dict[int, int]) -> list[list[int]]:
    """Runs of pieces that fit into ``SEGMENT_BYTES`` together; one empty run if there are none."""
    runs, room = [[]], SEGMENT_BYTES
    for piece in sorted(sizes):
        if runs[-1] and sizes[piece] > room:
            runs.append([])
            room = SEGMENT_BYTES
        runs[-1].append(piece)
        room -= sizes[piece]
    return runs


def _pass(rows: DataFrame, model: NgramModel, sent, kept: list[str], last: bool) -> DataFrame:
    """Probes the broadcast pieces for all texts; the ``last`` pass returns the scores."""
    pieces, order, tokens, total = model.number, model.order, model.tokens, model.tokens + model.words + 1
    model_words = model.words
    n = len(kept)
    result = "n_tokens long, score double, n_known long, base_score double, __rare array<long>" if last else "__text string, __levels binary"
    schema = StructType(rows.schema.fields[:n] + StructType.fromDDL(result).fields)
    arrow = to_arrow_schema(schema)

    def score(part, values):
        keys, sizes = token_keys(part.column(n))
        ngrams, ends = ngram_keys(keys, sizes, order), np.cumsum(sizes)
        levels = np.stack([_probe(k, pieces, *values[2:]) for k in ngrams])
        before = part.column(n + 1)
        if before.null_count < len(before):
            levels = np.maximum(levels, np.concatenate([np.frombuffer(b, np.uint8).reshape(order, -1) for b in before.to_pylist()], axis=1))
        if not last:
            return [part.column(n), [levels[:, e - s:e].tobytes() for e, s in zip(ends, sizes)]]
        words, trained = values[:2]
        signed = keys.view(np.int64)
        at = np.minimum(np.searchsorted(words, signed), max(len(words) - 1, 0))
        common = words[at] == signed if len(words) else np.zeros(len(keys), bool)
        count = trained[at] if len(words) else np.zeros(len(keys))
        add = lambda x: np.add.reduceat(x, ends - sizes)
        base = add(np.where(common, np.log10((count + 1) / total), 0.0))
        rare = np.concatenate([[0], np.cumsum(~common)])
        return [sizes, add(_log_probability(levels, ngrams, tokens, model_words)), add((common & (count > 0)).astype(np.int64)), base,
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], rare[ends]]), pa.int32()), pa.array(signed[~common]))]

    def run(batches):
        values = sent.value
        for batch in batches:
            for part in slices(batch, n):
                new = [v.cast(t) if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(score(part, values), arrow.types[n:])]
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *new], schema=arrow)

    return rows.mapInArrow(run, schema)


def _with_rare_words(rows: DataFrame, model: NgramModel) -> DataFrame:
    """Adds what the words that were not broadcast give to ``base_score`` and ``n_known``. Each of
    them makes up less than a millionth of all tokens, so the join has no hot key."""
    found = (rows.select("__row", F.explode("__rare").alias("word")).join(model.vocabulary, "word", "left")
             .select("__row", F.coalesce("trained", F.lit(0)).alias("c")))
    sums = found.groupBy("__row").agg(F.count_if(F.col("c") > 0).alias("__known"), F.sum(
        F.log10((F.col("c") + 1) / F.lit(model.tokens + model.words + 1))).alias("__base"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rows.join(sums, "__row", "left").select("*", plus("n_known", "__known").alias("k"), plus("base_score", "__base").alias("b")).drop(
        "n_known", "base_score").withColumnsRenamed({"k": "n_known", "b": "base_score"})
