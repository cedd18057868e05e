"""Exact interpolated quantiles without holding a column in one task.

``exact_quantiles`` (whole columns): one aggregation gives each column's count,
minimum, maximum and approximate number of distinct values. Columns with few
distinct values (at most ``EXACT_ROWS`` / 2 by the estimate) are finished by
Spark's exact ``percentile`` aggregate, whose per-task buffer is a map of
distinct values combined map-side, so a hot value is one entry. Every other
requested rank is located by histogram refinement on the raw column: each pass
splits the current value interval of each rank into ``BUCKETS`` equal-width
buckets and counts them in one aggregation (partial aggregation keeps the
shuffle at buckets x intervals rows, however many rows there are; only those
counts reach the driver) and narrows the interval to the bucket holding the
rank. An interval with one value, or at most ``EXACT_ROWS`` rows, is resolved by
collecting its (value, count) pairs. A unique id column is thus never shuffled
row by row.

``grouped_quantiles`` (one value per group and probability): (group, value)
counts are pre-aggregated, range-partitioned by (group, value) and written out,
so a group with many distinct values spans several partitions instead of one
task. A running count inside each (group, partition) slice plus the slice's
offset (the group's counts in earlier partitions, from a table of one row per
group and partition) gives each value's global running count in its group, which
locates the two order statistics around each rank.

Both interpolate linearly between order statistics: position p * (n - 1) over the
sorted non-null, non-NaN values (the median of 1, 2, 3, 10 is 2.5).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.operators.joins import checked_broadcast
from tabflow.session import materialize

BUCKETS = 4096
EXACT_ROWS = 20_000
DISTINCT_ERROR = 0.2     # only chooses between two exact ways; a smaller one makes buffers too wide for many columns
WIDE_VALUES = 10_000     # distinct values of a column that every group may keep in memory
LARGE_GROUP = 100_000    # rows
ENCLOSING_SHARE = 0.0005  # of a group's rows, on either side of its median


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, cnt) over the non-null, non-NaN values of ``columns``."""
    exprs = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).cast("double").alias("value"))
             for c in columns]
    long = df.select(F.explode(F.array(*exprs)).alias("x")).select("x.*")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))


def _rank_targets(n: int, probs: list[float]):
    """For each probability, (lower rank, upper rank, weight of the upper)."""
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def _value(c: str) -> Column:
    return nan_to_null(F.col(c)).cast("double")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict:
    """{column: {"count", "min", "max", "quantiles": [value per prob]}}; quantiles
    are None for a column without values."""
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        v = _value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
                 F.approx_count_distinct(v, DISTINCT_ERROR).alias(f"d{i}")]
    st = df.agg(*aggs).collect()[0]
    result, small, targets = {}, [], {}
    for i, c in enumerate(columns):
        n = int(st[f"n{i}"])
        result[c] = {"count": n, "min": st[f"lo{i}"], "max": st[f"hi{i}"]}
        if n == 0:
            result[c]["quantiles"] = [None] * len(probs)
        elif st[f"d{i}"] <= EXACT_ROWS // 2:
            small.append(c)
        else:
            result[c]["ranks"] = _rank_targets(n, probs)
            for lo_r, hi_r, _ in result[c]["ranks"]:
                for r in (lo_r, hi_r):
                    # [column, rank, interval low, interval high, rows below the interval, value]
                    targets.setdefault((c, r), [c, r, st[f"lo{i}"], st[f"hi{i}"], 0, None])
    if small:
        pa = F.array(*[F.lit(float(p)) for p in probs])
        row = df.agg(*[F.percentile(_value(c), pa).alias(f"q{i}") for i, c in enumerate(small)]).collect()[0]
        for i, c in enumerate(small):
            result[c]["quantiles"] = list(row[f"q{i}"])
    if targets:
        _resolve(df, targets)
    for c in columns:
        if "ranks" in result[c]:
            qs = []
            for lo_r, hi_r, w in result[c].pop("ranks"):
                a, b = targets[(c, lo_r)][5], targets[(c, hi_r)][5]
                qs.append(a + (b - a) * w if w else a)
            result[c]["quantiles"] = qs
    return result


def _interval_rows(df: DataFrame, intervals: list[tuple], with_bucket: bool) -> DataFrame:
    """One row (iid, value[, b]) per row value falling inside each interval
    (column, low, high); ``b`` is its equal-width bucket in [0, BUCKETS)."""
    items = []
    for i, (c, lo, hi) in enumerate(intervals):
        v = _value(c)
        fields = [F.lit(i).alias("iid"), v.alias("value")]
        if with_bucket:
            # Halves keep (v - lo) / (hi - lo) finite for bounds near the double range.
            frac = (v * 0.5 - F.lit(lo * 0.5)) / F.lit(hi * 0.5 - lo * 0.5)
            fields.append(F.least(F.floor(frac * BUCKETS), F.lit(BUCKETS - 1)).cast("int").alias("b"))
        items.append(F.when(v.between(F.lit(lo), F.lit(hi)), F.struct(*fields)))
    return (df.select(F.explode(F.array(*items)).alias("x")).where(F.col("x").isNotNull()).select("x.*"))


def _resolve(df: DataFrame, targets: dict) -> None:
    while True:
        active = [t for t in targets.values() if t[5] is None]
        for t in active:
            if t[2] == t[3]:
                t[5] = t[2]
        active = [t for t in active if t[5] is None]
        if not active:
            return
        # Targets sharing a column and interval share one histogram.
        intervals = sorted({(t[0], float(t[2]), float(t[3])) for t in active})
        index = {iv: i for i, iv in enumerate(intervals)}
        hist = _interval_rows(df, intervals, True).groupBy("iid", "b").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
        by_i: dict = {}
        for r in hist:
            by_i.setdefault(r["iid"], []).append(r)
        exact = {}
        for t in active:
            need = t[1] - t[4]
            cum = 0
            for r in sorted(by_i[index[(t[0], float(t[2]), float(t[3]))]], key=lambda r: r["b"]):
                if cum + r["n"] > need:
                    t[2], t[3], t[4] = r["lo"], r["hi"], t[4] + cum
                    if r["lo"] == r["hi"]:
                        t[5] = r["lo"]
                    elif r["n"] <= EXACT_ROWS:
                        exact.setdefault((t[0], float(t[2]), float(t[3])), []).append(t)
                    break
                cum += r["n"]
        if exact:
            ivs = sorted(exact)
            vals = (_interval_rows(df, ivs, False).groupBy("iid", "value").agg(F.count(F.lit(1)).alias("cnt"))
                    .collect())
            per: dict = {}
            for r in vals:
                per.setdefault(r["iid"], []).append((r["value"], r["cnt"]))
            for i, iv in enumerate(ivs):
                pairs = sorted(per[i])
                for t in exact[iv]:
                    need = t[1] - t[4]
                    cum = 0
                    for v, c in pairs:
                        if cum + c > need:
                            t[5] = v
                            break
                        cum += c


def exact_median_map(df: DataFrame, columns: list[str]) -> dict:
    """{column: interpolated median or None}."""
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c]["quantiles"][0] for c in columns}


def grouped_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float], count: str | None = None) -> DataFrame:
    """One row per group that has a value, with one column per entry of ``probs``
    holding the interpolated quantile. Groups without values are absent; a left
    join back to the rows gives them NULL. With a column ``count`` each row stands for
    that many rows."""
    v = nan_to_null(F.col(value_col)).cast("double")
    counts = (df.select(*group_cols, v.alias("__v"), (F.lit(1) if count is None else F.col(count)).alias("__n"))
              .where(F.col("__v").isNotNull()).groupBy(*group_cols, "__v").agg(F.sum("__n").alias("__c")))
    return counted_quantiles(counts, group_cols, probs)


def counted_quantiles(counts: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """As ``grouped_quantiles``, from one row per group and value ``__v`` that stands for ``__c`` rows."""
    # Fix the range partitioning once: partition ids must mean the same slices in
    # the running counts and in the offset table built from them.
    sliced = materialize(counts.repartitionByRange(*[F.col(g) for g in group_cols], F.col("__v"))
                         .withColumn("__pid", F.spark_partition_id()), "quantile_slices")
    in_slice = Window.partitionBy(*group_cols, "__pid").orderBy("__v")
    local = sliced.withColumn("__cum", F.sum("__c").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    by_pid = Window.partitionBy(*group_cols).orderBy("__pid")
    offsets = (sliced.groupBy(*group_cols, "__pid").agg(F.sum("__c").alias("__t"))
               .withColumn("__off", F.coalesce(F.sum("__t").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
               .withColumn("__n", F.sum("__t").over(Window.partitionBy(*group_cols)))
               .select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)], F.col("__pid").alias("__p"),
                       "__off", "__n"))
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group_cols)] + [F.col("__pid") == F.col("__p")]
    ranked = (local.join(checked_broadcast(offsets), cond)
              .select(*group_cols, "__v", "__c", (F.col("__cum") + F.col("__off")).alias("__cum"), "__n"))
    aggs = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("__n") - 1)
        r_lo = F.floor(pos)
        r_hi = F.least(r_lo + 1, F.col("__n") - 1)
        hit_lo = (F.col("__cum") - F.col("__c") <= r_lo) & (r_lo < F.col("__cum"))
        hit_hi = (F.col("__cum") - F.col("__c") <= r_hi) & (r_hi < F.col("__cum"))
        aggs += [F.max(F.when(hit_lo, F.col("__v"))).alias(f"__lo_{name}"),
                 F.max(F.when(hit_hi, F.col("__v"))).alias(f"__hi_{name}"),
                 F.max(pos - r_lo).alias(f"__w_{name}")]
    picked = ranked.groupBy(*group_cols).agg(*aggs)
    out = [picked[c] for c in group_cols]
    for name in probs:
        lo, hi, wt = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__w_{name}")
        out.append(F.when(wt == 0, lo).otherwise(lo + (hi - lo) * wt).alias(name))
    return picked.select(*out)


def wide_columns(df: DataFrame, columns: list[str], limit: int = WIDE_VALUES) -> list[str]:
    """The ``columns`` with more than about ``limit`` distinct values."""
    if not columns:
        return []
    distinct = df.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).collect()[0]
    return [c for c in columns if distinct[c] > limit]


def grouped_medians(df: DataFrame, group: str, columns: list[str], wide: list[str], large: int = LARGE_GROUP) -> DataFrame:
    """One row per group with the exact median of each of ``columns`` (double, without NaN).

    Spark's ``percentile`` keeps a group's distinct values in memory. For the columns ``wide`` of groups above ``large``
    rows, approximate quantiles first enclose the median; values outside them only count as lower or
    higher, so a group keeps about a thousandth of its rows."""
    value = {c: F.col(c) for c in columns}
    if wide:
        sizes = df.groupBy(group).agg(F.count("*").alias("__n")).where(F.col("__n") > large).select(group)
        ends = F.array(F.lit(0.5 - ENCLOSING_SHARE), F.lit(0.5 + ENCLOSING_SHARE))
        enclosing = df.join(checked_broadcast(sizes), group).groupBy(F.col(group).alias("__k")).agg(
            *[F.percentile_approx(c, ends, int(5 / ENCLOSING_SHARE)).alias(f"__e{i}") for i, c in enumerate(wide)])
        df = df.join(checked_broadcast(enclosing), F.col(group) == F.col("__k"), "left")
        for i, c in enumerate(wide):
            low, high = F.col(f"__e{i}")[0], F.col(f"__e{i}")[1]
            value[c] = F.when(F.col(c) < low, F.lit(-math.inf)).when(F.col(c) > high, F.lit(math.inf)).otherwise(F.col(c))
    return df.groupBy(group).agg(*[F.percentile(v, F.lit(0.5)).alias(c) for c, v in value.items()])
