"""Exact top-k search by inner product with MaxScore pruning.

Vectors are packed into blocks; every block of queries meets every block of vectors as
one small row, is searched there, and the blocks' best hits are merged per query.

A query term is a dimension with the query's sign: its posting list holds the vectors
whose component has that sign, and its bound is the largest product in the block. With
the terms in descending order of bound, the trailing ones whose bounds together cannot
reach the k-th best score so far are non-essential: only vectors in an essential
posting list are candidates, and the remaining terms are probed for a candidate only
while its partial score and the bounds ahead can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_ROWS = 4096
QUERY_ROWS = 512
STEP = 8
HITS = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, scale: int = 256, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component as double. Vectors that
    are null or hold a null, NaN or infinite component are left out; so are null ids.
    Repeated rows count once."""
    x = F.col(column).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return (vectors.where(F.col(key).isNotNull() & x.isNotNull() & F.forall(x, finite))
            .select(F.col(key).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
            .distinct())


def packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of up to ``rows`` vectors: ids and components as bytes, shorter vectors padded
    with zeros."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, rows):
                part = batch.slice(i, rows)
                sizes = np.diff(part.column(1).offsets.to_numpy())
                flat = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
                flat[np.arange(flat.shape[1]) < sizes[:, None]] = part.column(1).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy().tobytes()], pa.binary()), pa.array([flat.tobytes()], pa.binary())],
                    names=[f"{name}_ids", f"{name}_values"])

    return vectors.mapInArrow(run, f"{name}_ids binary, {name}_values binary")


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query, as query_id, vec_id, score. ``vectors``
    and ``ids`` are in ascending order of id, so equal scores keep the smaller id."""
    width = min(queries.shape[1], vectors.shape[1])
    columns = np.ascontiguousarray(vectors[:, :width].T)
    low, high = columns.min(1), columns.max(1)
    out = []
    for q, own in zip(queries[:, :width], query_ids):
        bounds = np.maximum(np.maximum(q * low, q * high), 0)
        terms = np.argsort(-bounds, kind="stable")
        ahead = np.r_[np.cumsum(bounds[terms][::-1])[::-1], 0]
        first = vectors[:k + 1, :width] @ q
        first = np.sort(first[ids[:k + 1] != own])[::-1]
        best = first[k - 1] if len(first) >= k else -np.inf
        essential = int((ahead >= best).sum()) if best > 0 else width
        essential = min(max(essential, 1), width)
        now = terms[:essential]
        partial = q[now] @ columns[now]
        alive = np.flatnonzero((partial + ahead[essential] >= best) & (ids != own))
        partial = partial[alive]
        for i in range(essential, width, STEP):
            now = terms[i:i + STEP]
            partial = partial + q[now] @ columns[np.ix_(now, alive)]
            if len(alive) > k:
                best = max(best, np.partition(partial, -k)[-k] - _drop(q, low, high, terms[i + STEP:]))
            keep = partial + ahead[min(i + STEP, width)] >= best
            alive, partial = alive[keep], partial[keep]
        top = np.lexsort((ids[alive], -partial))[:k]
        out.append((np.full(len(top), own), ids[alive[top]], partial[top]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _drop(q: np.ndarray, low: np.ndarray, high: np.ndarray, terms: np.ndarray) -> float:
    """The most that the remaining ``terms`` can take away from a partial score."""
    return float(np.maximum(-np.minimum(q[terms] * low[terms], q[terms] * high[terms]), 0).sum())


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` (vec_id, vector of integers) its k best rows of ``vectors``
    other than those with its own id: query_id, rank from 1, vec_id and score. Ties go to the
    smaller id; fewer rows are returned only where fewer exist."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "vector_ids"))
                q, v = (np.frombuffer(row[c], np.int64).reshape(len(i), -1)
                        for c, i in (("query_values", query_ids), ("vector_values", ids)))
                order = np.argsort(ids, kind="stable")
                width = max(q.shape[1], v.shape[1])
                exact = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * width < 2 ** 53
                kind = np.float64 if exact else np.int64
                hits = max_score(q.astype(kind), query_ids, v.astype(kind)[order], ids[order], k)
                yield pa.RecordBatch.from_arrays([pa.array(h.astype(np.int64)) for h in hits], names=["query_id", "vec_id", "score"])

    asked = packed(queries, QUERY_ROWS, "query")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = asked.withColumn("deal", F.pmod(F.xxhash64("query_ids"), F.lit(blocks)))
    stored = packed(vectors, VECTOR_ROWS, "vector").withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    hits = asked.join(stored, "deal").drop("deal").repartition(F.xxhash64("query_ids", "vector_ids")).mapInArrow(run, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
