"""Exact, seeded, partitioning-independent sampling, splitting and fold assignment.

Rows are ranked by the md5 hex of ``'<seed>:<salt>:<key>'`` (ties by key). Taking
the ``k`` smallest needs no global sort: a histogram of the first three hex
digits of the hash (at most 4,096 counts, gathered to the driver; it also gives
the row count) locates the bucket that holds the k-th row; the histogram is
refined three digits at a time inside that bucket only until it holds at most
``EXACT_BUCKET_ROWS`` rows, whose distinct (hash, key) pairs with their counts
are then gathered and ranked exactly. Lower-case hex prefixes of equal length
sort like the numbers they spell, so buckets are plain substrings of the hash.
The final result is one filter on (hash prefix, hash, key). Each pass reads only
the key column.

Copies of one record share a key, hence a hash. If the k-th row falls inside a
group of copies, only as many copies as needed are kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.scalars import hash_bits, md5_rank_key
from tabflow.operators.ordering import add_row_index

HASH_DIGITS = 32
LEVEL_DIGITS = 3
EXACT_BUCKET_ROWS = 10_000

_H = "__rank_hash"


@dataclass
class Threshold:
    """Where the k-th smallest (hash, key) lies."""

    n: int                      # rows with a non-null key
    k: int                      # rows to take
    level: int = 0              # prefix length in hex digits of the boundary bucket
    bucket: str | None = None   # boundary bucket prefix
    hash_t: str | None = None   # hash of the boundary record
    key_t: object = None        # key of the boundary record
    take_t: int = 0             # copies of the boundary record to take
    count_t: int = 0            # copies of the boundary record present


def key_text_col(df: DataFrame, key: str) -> Column:
    """The key as hashed: integral floating keys (an id widened to double) are
    written as their integer, so a widened id hashes like the original."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(key).cast("bigint")
    return F.col(key)


def _keyed(df: DataFrame, key: str, seed, salt: str) -> DataFrame:
    h = md5_rank_key(seed, salt, key_text_col(df, key))
    return df.withColumn(_H, h)


def _prefix(level: int) -> Column:
    return F.substring(F.col(_H), 1, level)


def find_threshold(keyed: DataFrame, key: str, k_of_n) -> Threshold:
    """Locate the k-th smallest (hash, key); ``k_of_n`` maps the row count to k.
    The first histogram also gives the row count, so no separate count pass runs."""
    keyed = keyed.where(F.col(key).isNotNull())
    hashed = keyed.select(_H)
    hist = [(r["p"], r["count"], None, None) for r in hashed.groupBy(_prefix(LEVEL_DIGITS).alias("p")).count().orderBy("p").collect()]
    n = sum(h[1] for h in hist)
    th = Threshold(n=n, k=max(0, min(int(k_of_n(n)), n)))
    if th.k == 0 or th.k == n:
        return th
    level, bucket, need, c, one_hash = 0, None, th.k, n, False
    # A bucket whose rows all share one hash (copies of one record) needs no
    # further refinement, however many rows it holds. The first histogram covers all rows and
    # only counts them: the smallest and largest text of each bucket would have to be sorted.
    while c > EXACT_BUCKET_ROWS and level < HASH_DIGITS and not one_hash:
        nxt = min(level + LEVEL_DIGITS, HASH_DIGITS)
        if level > 0:
            hist = _histogram(hashed.where(_prefix(level) == F.lit(bucket)), nxt)
        cum = 0
        for p, c, lo, hi in hist:
            if cum + c >= need:
                break
            cum += c
        need -= cum
        level, bucket, one_hash = nxt, p, lo is not None and lo == hi
    th.level, th.bucket = level, bucket
    cand = keyed if bucket is None else keyed.where(_prefix(level) == F.lit(bucket))
    rows = cand.groupBy(_H, key).count().collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    cum = 0
    for h, kv, c in rows:
        if cum + c >= need:
            th.hash_t, th.key_t, th.take_t, th.count_t = h, kv, need - cum, c
            break
        cum += c
    return th


def _histogram(hashed: DataFrame, digits: int) -> list[tuple]:
    """Sorted (prefix, rows, smallest hash, largest hash) over the first ``digits``
    hex digits of the hash."""
    agg = hashed.groupBy(_prefix(digits).alias("p")).agg(F.count(F.lit(1)), F.min(_H), F.max(_H))
    return sorted(tuple(r) for r in agg.collect())


def _up_to(th: Threshold, df: DataFrame, key: str, boundary: bool) -> Column:
    """Rows before the boundary record, and its copies if ``boundary``. One comparison of pairs, so that a filter
    computes each row's hash once."""
    row = F.struct(F.col(_H).alias("h"), F.col(key).alias("k"))
    last = F.struct(F.lit(th.hash_t).alias("h"), F.lit(th.key_t).cast(df.schema[key].dataType).alias("k"))
    return F.col(key).isNotNull() & (row <= last if boundary else row < last)


def _at(th: Threshold, key: str) -> Column:
    return F.coalesce((F.col(_H) == F.lit(th.hash_t)) & (F.col(key) == F.lit(th.key_t)), F.lit(False))


def smallest_by_hash(df: DataFrame, key: str, seed, salt: str, k_of_n) -> DataFrame:
    """The k rows with the smallest md5 rank of ``key``; k = k_of_n(row count)."""
    keyed = _keyed(df, key, seed, salt)
    th = find_threshold(keyed, key, k_of_n)
    cols = df.columns
    if th.k == 0:
        return df.where(F.lit(False))
    if th.k == th.n:
        return keyed.where(F.col(key).isNotNull()).select(*cols)
    if th.take_t == th.count_t:
        return keyed.where(_up_to(th, df, key, True)).select(*cols)
    copies = add_row_index(keyed.where(_at(th, key)).select(*cols), "__copy")
    part_copies = copies.where(F.col("__copy") <= F.lit(th.take_t)).select(*cols)
    return keyed.where(_up_to(th, df, key, False)).select(*cols).unionByName(part_copies)


def round_half_even(x: Fraction) -> int:
    return int(round(x))


def sample_exact(df: DataFrame, fraction: float = 0.4, seed: int = 42, key: str = "flight_id") -> DataFrame:
    """Seeded sample of exactly round(fraction * n) rows (halves to even), the same
    rows under any partitioning."""
    frac = Fraction(str(fraction))
    return smallest_by_hash(df, key, seed, "sample", lambda n: round_half_even(frac * n))


def cap_rows(df: DataFrame, max_rows: int = 1_000_000, seed: int = 42, key: str = "flight_id") -> DataFrame:
    """All rows if there are at most ``max_rows``, else exactly ``max_rows`` seeded rows."""
    return smallest_by_hash(df, key, seed, "cap", lambda n: min(n, max_rows))


def train_test_split(df: DataFrame, test_share: float = 0.3, seed: int = 42,
                     key: str = "flight_id", split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'test' for the ceil(test_share * n) rows with the smallest
    seeded rank, else 'train'. Every input row is kept."""
    share = Fraction(str(test_share))
    keyed = _keyed(df, key, seed, "split")
    th = find_threshold(keyed, key, lambda n: math.ceil(share * n))
    cols = df.columns
    if th.k == 0 or th.k == th.n:
        label = F.when(F.col(_H).isNotNull() & F.lit(th.k > 0), F.lit("test")).otherwise(F.lit("train"))
        return keyed.select(*cols, label.alias(split_col))
    if th.take_t == th.count_t:
        label = F.when(_up_to(th, df, key, True), F.lit("test")).otherwise(F.lit("train"))
        return keyed.select(*cols, label.alias(split_col))
    # The boundary falls inside a group of identical copies: number those copies
    # (spread over partitions, however many there are) and take the first ones.
    rest = keyed.where(~_at(th, key)).select(
        *cols, F.when(_up_to(th, df, key, False), F.lit("test")).otherwise(F.lit("train")).alias(split_col))
    copies = add_row_index(keyed.where(_at(th, key)).select(*cols), "__copy").select(
        *cols, F.when(F.col("__copy") <= F.lit(th.take_t), F.lit("test")).otherwise(F.lit("train")).alias(split_col))
    return rest.unionByName(copies)


def fold_of(key, k: int = 8, seed: int = 42, salt: str = "fold") -> Column:
    """Seeded fold number in [0, k) that depends only on seed and key."""
    return F.pmod(hash_bits(md5_rank_key(seed, salt, key)), F.lit(k)).cast("int")


def kfold_assign(df: DataFrame, k: int = 8, seed: int = 42, key: str = "flight_id",
                 fold_col: str = "fold", salt: str = "fold") -> DataFrame:
    """Add a seeded cross-validation fold; copies of a record share their fold."""
    return df.withColumn(fold_col, fold_of(key_text_col(df, key), k, seed, salt))
