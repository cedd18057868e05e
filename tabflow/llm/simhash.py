"""Near duplicates by SimHash: fingerprints that differ in few bits are linked.

Links are searched in a hierarchical index over Gray-ordered fingerprints. A link at
``distance`` bits leaves at least ``shared`` of ``blocks`` bit blocks untouched, so
every choice of ``shared`` blocks deals the fingerprints out by those blocks' bits;
within one such group they are sorted by Gray rank, neighbours are gathered into nodes
that keep the bits all of them share (mask and pattern), nodes into upper nodes, and
whole pairs of nodes are skipped once their shared bits already differ too often.
No link is lost, and no group gives all of its pairs: a group returns a spanning forest
of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import component_roots
from tabflow.llm.texts import map_texts
from tabflow.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 3
GROUP_LIMIT = 20_000
FANOUT = 32
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer: bit i is set if it is set in over
    half of the hashes of the text's word shingles. Null and blank texts give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(width, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    counts = np.zeros((8, 256), np.int64)
    for i, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts[i] = np.bincount(byte, minlength=256)
    return int(np.packbits((counts @ _BITS).ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    return map_texts(docs, lambda: lambda texts: [[fingerprint(t, width) for t in texts]], "fingerprint long", keys)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray order."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def group_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between distinct ``values`` of one group."""
    order = np.argsort(gray_rank(values), kind="stable")
    values = values[order]
    n = len(values)
    root = np.arange(n)
    levels = [(np.full(n, ~np.uint64(0)), values)]
    while len(levels[-1][0]) > 1:
        mask, pattern = levels[-1]
        cuts = np.arange(0, len(mask), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(mask & pattern, cuts), np.bitwise_and.reduceat(mask & ~pattern, cuts)
        levels.append((ones | zeros, ones))
    a, b = [], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            continue
        mask, pattern = levels[level - 1]
        left, right = (np.arange(k * FANOUT, min((k + 1) * FANOUT, len(mask))) for k in (i, j))
        apart = np.bitwise_count((pattern[left, None] ^ pattern[right]) & mask[left, None] & mask[right])
        near = apart <= distance
        if i == j:
            near &= left[:, None] <= right
        if level == 1:
            near &= root[left][:, None] != root[right]
        x, y = np.nonzero(near)
        if level > 1:
            stack += [(level - 1, p, q) for p, q in zip(left[x].tolist(), right[y].tolist())]
            continue
        for p, q in zip(left[x].tolist(), right[y].tolist()):
            s, t = find(p), find(q)
            if s != t:
                root[max(s, t)] = min(s, t)
                a.append(p)
                b.append(q)
        for p in {*left.tolist(), *right.tolist()}:
            root[p] = find(p)
    return values[a], values[b]


def _block_key(blocks: int, shared: int) -> Column:
    """One key per choice of ``shared`` bit blocks: the choice's number and those blocks' bits."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in c) for c in combinations(range(blocks), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])


def _links(rows: DataFrame, distance: int) -> DataFrame:
    """Links within the groups of rows (key, fingerprint)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def found(table: np.ndarray) -> pa.RecordBatch:
            """All groups of ``table``: small ones together by shifts, larger ones by the index."""
            new = np.flatnonzero((table[1:, :2] != table[:-1, :2]).any(1)) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(table)]
            values, group = table[:, 2].astype(np.uint64), np.repeat(np.arange(len(starts)), ends - starts)
            pairs = []
            small = (ends - starts <= 8)[group]
            for shift in range(1, 8):
                at = np.flatnonzero((group[shift:] == group[:-shift]) & small[shift:])
                at = at[np.bitwise_count(values[at] ^ values[at + shift]) <= distance]
                pairs.append((values[at], values[at + shift]))
            pairs += [group_links(values[s:e], distance) for s, e in zip(starts, ends) if e - s > 8]
            return pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*pairs)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            before = int((table[:, :2] != table[-1, :2]).any(1).sum())  # rows of other keys than the last one
            if before or (kept and (kept[0][0, :2] != table[-1, :2]).any()):
                yield found(np.concatenate([*kept, table[:before]]))
                kept = []
            kept.append(table[before:])
        if kept:
            yield found(np.concatenate(kept))

    keyed = rows.select(F.col("key.choice").cast("long").alias("choice"), "key.bits", "fingerprint")
    return keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits").mapInArrow(run, "a long, b long")


def fingerprint_links(values: DataFrame, distance: int = DISTANCE, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of distinct ``fingerprint``
    values within ``distance`` bits.

    Groups above ``limit`` values are dealt out anew by more blocks, which leaves 24 bits
    open at a distance of 3 and so bounds every group."""
    key = _block_key(distance + 2, 2)
    rows = materialize(values.select("fingerprint", F.explode(key).alias("key")), "fingerprint-keys")
    hot = materialize(rows.groupBy("key").count().where(F.col("count") > limit).select("key"), "hot-fingerprint-keys")
    if hot.isEmpty():
        return _links(rows, distance)
    large = rows.join(hot, "key", "left_semi").select("fingerprint").distinct()
    finer = large.select("fingerprint", F.explode(_block_key(distance + 5, 5)).alias("key"))
    return _links(rows.join(hot, "key", "left_anti"), distance).unionByName(_links(finer, distance))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = DISTANCE,
                          keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """For every row of ``docs`` its ``keys`` (doc_id and what else names it), ``fingerprint`` (16 hex
    digits), ``component_id``, the smallest doc_id of all documents that links at ``distance``
    bits or fewer connect with it, and ``group``, a number that only its component has.

    Null, empty and blank texts share fingerprint 0. A group without any doc_id has a null
    component_id."""
    prints = materialize(fingerprints(docs, width, keys), "fingerprints")
    values = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(values, distance)).select(F.col("node").alias("fingerprint"), "root")
    linked = values.join(roots, "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint"))
    first = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    members = linked.select("fingerprint", "group").join(first, "group")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(members, "fingerprint").select(*keys, hexadecimal, "component_id", "group")


def one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id."""
    named = docs.withColumn("__text", F.xxhash64("text"))
    groups = near_duplicate_groups(named, width, distance, ("doc_id", "__text"))
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__text")).alias("first"))
    first = first.select(F.coalesce("first.doc_id", F.lit(-1)).alias("__id"), F.col("first.doc_id").isNull().alias("__null"), F.col("first.__text").alias("__text"))
    key = ["__id", "__null", "__text"]
    keyed = named.withColumn("__id", F.coalesce("doc_id", F.lit(-1))).withColumn("__null", F.col("doc_id").isNull())
    return keyed.join(first, key, "left_semi").dropDuplicates(key).select(*docs.columns)
