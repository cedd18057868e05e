"""Categorical and numeric encodings: indicators, crosses, cardinality routing,
out-of-fold target encoding, quantile bins and quantile transforms."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.operators.joins import checked_broadcast
from tabflow.operators.quantiles import exact_quantiles
from tabflow.session import materialize


def indicator_names(column: str, values: list[str]) -> list[str]:
    """Column names ``<column>_<value>`` for values sorted in binary order, every
    character other than a letter, digit or underscore replaced by '_'; names that
    then collide case-insensitively get suffixes _2, _3, ... in value order."""
    names, used = [], set()
    for v in values:
        base = column + "_" + re.sub(r"\W", "_", v)
        name, i = base, 2
        while name.lower() in used:
            name, i = f"{base}_{i}", i + 1
        used.add(name.lower())
        names.append(name)
    return names


def vocabularies_of(df: DataFrame, columns: list[str]) -> dict:
    """{column: distinct non-null values in binary order} for several columns in one
    job. Each value becomes a column, so the driver lists them all."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                for c in columns]))
    found = (df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct().collect())
    out = {c: [] for c in columns}
    for c, v in found:
        out[c].append(v)
    for vals in out.values():
        vals.sort(key=lambda s: s.encode("utf-8"))
    return out


def one_hot(df: DataFrame, columns: list[str], vocabularies: dict | None = None) -> DataFrame:
    """Replace each of ``columns`` by one int 0/1 column per distinct value
    (exact comparison), appended after the other columns; NULL gives all zeros.

    ``vocabularies`` fixes the value lists (for scoring new rows with a fitted
    encoding); otherwise they are read from ``df``.
    """
    keep = [F.col(c) for c in df.columns if c not in columns]
    vocab = dict(vocabularies or {})
    todo = [c for c in columns if c not in vocab]
    if todo:
        vocab.update(vocabularies_of(df, todo))
    new = []
    for c in columns:
        vals = vocab[c]
        for v, name in zip(vals, indicator_names(c, vals)):
            new.append(F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(name))
    return df.select(*keep, *new)


def cross_value(columns: list[str]) -> Column:
    """One string per row that is equal for two rows exactly when every part is:
    each part is written as its length and text, NULL as '~'."""
    parts = []
    for c in columns:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("~")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat_ws("|", *parts)


def category_crosses(df: DataFrame, columns: list[str], max_depth: int = 3, keep=("flight_id",)) -> DataFrame:
    """Add one combined column per pair, triple, ... (up to ``max_depth``) of
    ``columns`` in the given order, named by joining the names with '__'."""
    combos = [combo for d in range(2, max_depth + 1) for combo in itertools.combinations(columns, d)]
    return df.select(*keep, *[cross_value(list(c)).alias("__".join(c)) for c in combos])


def encode_by_cardinality(df: DataFrame, columns: list[str], limit: int = 10) -> DataFrame:
    """Plan of encodings: (column_name, value, method, index). Columns with at most
    ``limit`` distinct non-null values are one-hot encoded, one row per value with
    its 0-based rank by descending frequency then value; larger ones go to target
    encoding, one row with NULL value and index."""
    exprs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*exprs)).alias("x")).select("x.*").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    card = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    w = Window.partitionBy("column_name").orderBy(F.col("freq").desc(), F.col("value").asc())
    small = (freq.join(card.where(F.col("distinct_count") <= limit), "column_name")
             .select("column_name", "value", F.lit("one_hot").alias("method"),
                     (F.row_number().over(w) - 1).cast("int").alias("index")))
    large = card.where(F.col("distinct_count") > limit).select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit("target").alias("method"),
        F.lit(None).cast("int").alias("index"))
    return small.unionByName(large)


def target_encoding_stats(df: DataFrame, category: str, target: str, fold_col: str,
                          smoothing: float = 10.0) -> tuple[DataFrame, float]:
    """(stats, prior): stats holds one row per (category, fold) with the smoothed
    mean ``te`` = (s + a * prior) / (m + a) of the target outside that fold, where
    s and m are the target sum and count of the category in the other folds.

    One aggregation to (category, fold) sums pre-aggregates a hot category; the
    per-category totals are a second, much smaller aggregation of those sums."""
    y = nan_to_null(F.col(target))
    rows = df.where(y.isNotNull())
    prior = rows.agg(F.avg(y).alias("p")).collect()[0]["p"]
    per = rows.groupBy(F.col(category).alias("__cat"), F.col(fold_col).alias("__fold")).agg(
        F.sum(y).alias("__s"), F.count(F.lit(1)).alias("__m"))
    tot = per.groupBy(F.col("__cat").alias("__tcat")).agg(F.sum("__s").alias("__ts"), F.sum("__m").alias("__tm"))
    stats = per.join(tot, F.col("__cat").eqNullSafe(F.col("__tcat"))).select(
        "__cat", "__fold",
        ((F.col("__ts") - F.col("__s") + F.lit(smoothing) * F.lit(prior))
         / (F.col("__tm") - F.col("__m") + F.lit(smoothing))).alias("te"))
    return stats, prior


def attach_target_encoding(df: DataFrame, stats: DataFrame, prior: float, category: str, fold_col: str,
                           out_col: str = "te") -> DataFrame:
    """Join ``target_encoding_stats`` output to ``df`` on (category, fold); a
    category seen only in the row's own fold has no outside rows and gets the prior."""
    joined = df.join(checked_broadcast(stats), F.col(category).eqNullSafe(F.col("__cat"))
                     & (F.col(fold_col) == F.col("__fold")), "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(F.col("te"), F.lit(float(prior))).alias(out_col))


def target_encode_oof(df: DataFrame, category: str, target: str, fold_col: str,
                      smoothing: float = 10.0, key: str = "flight_id", k: int | None = None) -> DataFrame:
    """Out-of-fold smoothed target mean per row with a target, as column ``te``
    (see ``target_encoding_stats``). The category compares null-safely (NULL is
    its own category)."""
    rows = df.where(nan_to_null(F.col(target)).isNotNull())
    stats, prior = target_encoding_stats(rows, category, target, fold_col, smoothing)
    return attach_target_encoding(rows, stats, prior, category, fold_col)


def target_encode_classes(df: DataFrame, categories: list[str], class_col: str, classes: list[str], fold_col: str,
                          smoothing: float = 10.0) -> DataFrame:
    """Add a column ``category_class`` for every category and class: the smoothed share of the class among the
    rows of other folds with the same value, (s + a * prior) / (m + a) with the class's share of all rows of
    other folds as prior. Null is a value of its own; without rows in other folds the encoding is null.

    The rows are counted once per category, value, fold and class; only these counts are regrouped."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in categories]))
    ones = [F.count_if(F.col(class_col) == k).alias(f"c{i}") for i, k in enumerate(classes)]
    counts = materialize(df.select(cells.alias("x"), fold_col, class_col).groupBy("x.name", "x.value", F.col(fold_col).alias("__fold")).agg(*ones), "class-counts")
    sums = [F.sum(f"c{i}").alias(f"t{i}") for i in range(len(classes))]
    per_fold = counts.where(F.col("name") == categories[0]).groupBy("__fold").agg(*sums).collect()
    total = [sum(r[f"t{i}"] for r in per_fold) for i in range(len(classes))]
    others = {r["__fold"]: [t - r[f"t{i}"] for i, t in enumerate(total)] for r in per_fold}
    prior = df.sparkSession.createDataFrame(
        [(f, [n / sum(o) if sum(o) else None for n in o]) for f, o in others.items()], "__fold int, prior array<double>")
    values = counts.groupBy(F.col("name").alias("n"), F.col("value").alias("v")).agg(*sums)
    left = [F.col(f"t{i}") - F.col(f"c{i}") for i in range(len(classes))]
    stats = (counts.join(values, (F.col("name") == F.col("n")) & F.col("value").eqNullSafe(F.col("v"))).join(F.broadcast(prior), "__fold")
             .select("name", "value", "__fold", *[((s + smoothing * F.col("prior")[i]) / (sum(left[1:], left[0]) + smoothing)).alias(f"e{i}")
                                                  for i, s in enumerate(left)]))
    stats = materialize(stats, "class-encodings")
    for c in categories:
        own = stats.where(F.col("name") == c).drop("name").withColumnsRenamed({f"e{i}": f"{c}_{k}" for i, k in enumerate(classes)})
        df = df.join(checked_broadcast(own), F.col(c).cast("string").eqNullSafe(F.col("value")) & (F.col(fold_col) == F.col("__fold")), "left").drop("value", "__fold")
    return df


def quantile_edges(df: DataFrame, column: str, bins: int = 10) -> list[float]:
    """Distinct interpolated quantiles at 1/bins, ..., (bins-1)/bins of the column."""
    probs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(df, [column], probs)[column]["quantiles"]
    return sorted({v for v in q if v is not None})


def quantile_bin(df: DataFrame, column: str, bins: int = 10, out_col: str = "bin",
                 edges: list[float] | None = None) -> DataFrame:
    """Equal-frequency bin: the number of edges at or below the value (0 to bins-1);
    NULL and NaN give NULL."""
    e = edges if edges is not None else quantile_edges(df, column, bins)
    v = nan_to_null(F.col(column))
    b = F.lit(0)
    for edge in e:
        b = b + (v >= F.lit(float(edge))).cast("int")
    return df.withColumn(out_col, F.when(v.isNotNull(), b).cast("int"))


def probit(u: Column) -> Column:
    """Standard normal quantile of u in (0, 1) (rational approximation, relative
    error about 1e-9), as a Column expression."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    p_low = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out

    q_tail = F.sqrt(-2 * F.log(u))
    low = poly(c, q_tail) / (poly(d, q_tail) * q_tail + 1)
    q_hi = F.sqrt(-2 * F.log(1 - u))
    high = -poly(c, q_hi) / (poly(d, q_hi) * q_hi + 1)
    q = u - 0.5
    r = q * q
    mid = poly(a, r) * q / (poly(b, r) * r + 1)
    return F.when(u < p_low, low).when(u > 1 - p_low, high).otherwise(mid)


def quantile_transform(df: DataFrame, column: str, output: str = "uniform", out_col: str = "q",
                       grid_size: int = 2000, accuracy: int = 100_000) -> DataFrame:
    """Map a value to its empirical rank share u = (below + equal / 2) / count, or to
    the standard normal quantile of u clipped to [1e-7, 1 - 1e-7].

    u is read off a grid of ``grid_size`` approximate quantiles (bounded sketches,
    so no column is gathered anywhere): the share of grid points below the value
    plus half of those equal to it, which keeps ties together; its error is about
    1 / grid_size + 1 / accuracy.
    """
    v = nan_to_null(F.col(column)).cast("double")
    probs = [(i + 0.5) / grid_size for i in range(grid_size)]
    grid = df.select(F.percentile_approx(v, probs, accuracy).alias("g")).collect()[0]["g"] or []
    garr = F.array(*[F.lit(float(x)) for x in grid]) if grid else F.array().cast("array<double>")
    halves = F.array(*[F.lit(2 ** i) for i in reversed(range(len(grid).bit_length()))])

    def count(passes):  # grid points at the front for which ``passes`` holds, by bisection
        step = lambda n, half: F.when((n + half <= len(grid)) & passes(F.get(garr, n + half - 1)), n + half).otherwise(n)
        return F.aggregate(halves, F.lit(0), step) if grid else F.lit(0)

    u = (count(lambda g: g < v) + count(lambda g: g <= v)) / F.lit(2.0 * max(len(grid), 1))
    if output == "normal":
        u = probit(F.least(F.greatest(u, F.lit(1e-7)), F.lit(1 - 1e-7)))
    elif output != "uniform":
        raise ValueError("output must be 'uniform' or 'normal'")
    return df.withColumn(out_col, F.when(v.isNotNull(), u))
