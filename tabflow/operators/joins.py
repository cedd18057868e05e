"""Lookup joins with a checked broadcast.

A side is broadcast only after counting it and finding it under a row limit;
beyond the limit the join stays a shuffle join, where adaptive execution splits
skewed partitions. Join keys compare null-safely when asked (missing keys then
match each other), and repeated right-hand keys multiply left rows, as in a plain
left join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The side is persisted before counting, so a computed side (an aggregate) is
    not computed twice; if an executor is lost its blocks are recomputed.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def attach(left: DataFrame, right: DataFrame, on: list[str], broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join per-group values ``right`` (unique on ``on``) to ``left`` on equal,
    null-safe keys of the same names; the right-hand key columns are not repeated."""
    r = right.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(on)],
                     *[c for c in right.columns if c not in on])
    cond = None
    for i, c in enumerate(on):
        e = F.col(c).eqNullSafe(F.col(f"__k{i}"))
        cond = e if cond is None else cond & e
    joined = left.join(checked_broadcast(r, broadcast_max_rows), cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(on))])


def lookup_join(left: DataFrame, right: DataFrame, left_on: list, right_on: list,
                how: str = "left", null_safe: bool = True, suffix: str | None = None,
                broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join ``right`` to ``left`` on pairs of columns, keeping both sides' keys.

    ``left_on`` entries are column names or Columns over ``left`` (for example a
    parsed date); ``right_on`` likewise over ``right``. When ``suffix`` is given,
    right-hand columns whose names collide with left-hand ones are renamed with it.
    Output columns: all left columns, then all right columns.
    """
    if suffix:
        taken = set(left.columns)
        right = right.select(*[F.col(c).alias(c + suffix if c in taken else c) for c in right.columns])
        right_on = [c + suffix if isinstance(c, str) and c in taken else c for c in right_on]
    r = right.alias("__r")
    l_ = left.alias("__l")
    conds = []
    for lk, rk in zip(left_on, right_on):
        lc = F.col(f"__l.`{lk}`") if isinstance(lk, str) else lk
        rc = F.col(f"__r.`{rk}`") if isinstance(rk, str) else rk
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    rb = checked_broadcast(r, broadcast_max_rows) if broadcast_max_rows else r
    joined = l_.join(rb, cond, how)
    return joined.select(*[F.col(f"__l.`{c}`") for c in left.columns],
                         *[F.col(f"__r.`{c}`") for c in right.columns])
