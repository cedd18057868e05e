"""Feature selection: boosted-tree gain importance, forward selection and
permutation importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import hash_bits, md5_rank_key
from tabflow.models.cross_products import fold_products, ridge_line, squared_error
from tabflow.models.workflows import FeatureSpec, fit_one, gbt

SHUFFLE_BUCKET_ROWS = 100_000


def gain_importance(train: DataFrame, spec: FeatureSpec, label: str = "Arr_Delay", trees: int = 30,
                    depth: int = 5, seed: int = 42) -> dict:
    """Each feature's share of the total split gain of a boosted-tree fit (sums to 1)."""
    model = fit_one(gbt("plain", trees=trees, seed=seed, label=label, maxDepth=depth), spec, train)
    imp = model.featureImportances.toArray()
    return {c: float(v) for c, v in zip(spec.columns, imp)}


def forward_select(train: DataFrame, spec: FeatureSpec, ranking: list[str], label: str, fold_col: str,
                   max_features: int | None = None, reg_param: float = 0.01):
    """Walk ``ranking``; keep a candidate when adding it lowers the validation
    (fold 0) mean squared error of ridge regression below the best so far. One pass over the
    rows serves all candidates. Returns rows (column, step, val_mse, kept)."""
    products = fold_products(train, FeatureSpec(list(ranking), spec.fills), label, [fold_col])
    held, rest = (products.total(lambda f, own=own: (f == 0) == own) for own in (True, False))
    kept, best, out = [], None, []
    for step, c in enumerate(ranking):
        if max_features is not None and len(kept) >= max_features:
            out.append((c, step + 1, None, False))
            continue
        err = squared_error(ridge_line(rest, reg_param, kept + [step]), held)
        keep = best is None or err < best
        if keep:
            kept.append(step)
            best = err
        out.append((c, step + 1, err, keep))
    return out


def shuffled(df: DataFrame, column: str, key: str, seed: int, n_rows: int) -> DataFrame:
    """``df`` with ``column``'s values moved to other rows: rows are ordered by a
    seeded hash of (column, key) inside hash buckets of bounded size and each row
    takes the value of the next row of its bucket (the last takes the first's).
    The values are a permutation of the original ones."""
    h = hash_bits(md5_rank_key(seed, f"shuffle:{column}", F.col(key)))
    buckets = max(1, -(-n_rows // SHUFFLE_BUCKET_ROWS))
    x = df.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets)))
    w = Window.partitionBy("__b").orderBy("__h", key)
    nxt = F.lead(F.col(column)).over(w)
    first = F.first(F.col(column)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return x.withColumn(column, F.when(F.row_number().over(w) == F.count(F.lit(1)).over(
        Window.partitionBy("__b")), first).otherwise(nxt)).drop("__h", "__b")


def permutation_importance(df: DataFrame, predict, label: str, columns: list[str], key: str,
                           seed: int = 42) -> list[tuple]:
    """Rise in mean squared error of ``predict`` (a function from a DataFrame to a
    prediction Column) when each column is shuffled across rows."""
    df = df.withColumn("__e0", F.pow(F.col(label) - predict(df), 2)).cache()
    n = df.count()
    out = []
    for c in columns:
        # The row's own unshuffled error rides along, so the rise is averaged per
        # row: a column the predictor ignores scores exactly zero.
        s = shuffled(df, c, key, seed, n)
        rise = s.agg(F.avg(F.pow(F.col(label) - predict(s), 2) - F.col("__e0"))).collect()[0][0]
        out.append((c, float(rise)))
    df.unpersist()
    return out
