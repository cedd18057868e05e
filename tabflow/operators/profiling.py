"""Column profiles and pairwise correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.operators.quantiles import exact_quantiles

STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe_numeric(df: DataFrame, columns: list[str]) -> list[tuple]:
    """(column_name, statistic, value) for count, mean, sample std, min, quartiles
    (linear interpolation) and max over non-null, non-NaN values. One aggregation
    gives the moments; the quartiles come from ``exact_quantiles``."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c)).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    mom = df.agg(*aggs).collect()[0]
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(columns):
        n = int(mom[f"n{i}"])
        qs = q[c]["quantiles"]
        vals = [float(n), mom[f"m{i}"], mom[f"s{i}"] if n > 1 else None, q[c]["min"], *qs, q[c]["max"]]
        for stat, v in zip(STATISTICS, vals):
            rows.append((c, stat, None if v is None or n == 0 and stat != "count" else float(v)))
    return rows


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, a = b included: Pearson r over rows
    where both values are present and not NaN; NULL with fewer than two such rows
    or a constant column.

    Each partition computes its pairwise-complete co-moment matrices with NumPy
    (values centred on the column means, so large offsets such as ids lose no
    precision); the partitions' sums are added on the cluster and only one p x p
    set of totals reaches the driver.
    """
    spark = df.sparkSession
    p = len(columns)
    clean = df.select(*[nan_to_null(F.col(c)).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    means = clean.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(p)]).collect()[0]
    shift = np.array([0.0 if means[i] is None else float(means[i]) for i in range(p)])

    def moments(batches):
        n = np.zeros((p, p)); sx = np.zeros((p, p)); sxx = np.zeros((p, p)); sxy = np.zeros((p, p))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.nan_to_num(x, nan=0.0)
            n += m.T @ m
            sx += x0.T @ m          # [a, b]: sum of a over rows where b is present
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        yield pd.DataFrame({"n": [n.ravel().tolist()], "sx": [sx.ravel().tolist()],
                            "sxx": [sxx.ravel().tolist()], "sxy": [sxy.ravel().tolist()]})

    schema = "n array<double>, sx array<double>, sxx array<double>, sxy array<double>"
    # The per-partition sums are added on the cluster, entry by entry, so the
    # driver receives p x p rows whatever the number of partitions.
    keys = ("n", "sx", "sxx", "sxy")
    cells = (clean.mapInPandas(moments, schema)
             .select(F.posexplode(F.arrays_zip(*keys)).alias("pos", "v"))
             .groupBy("pos").agg(*[F.sum(f"v.{k}").alias(k) for k in keys]).collect())
    tot = {k: np.zeros(p * p) for k in keys}
    for r in cells:
        for k in keys:
            tot[k][r["pos"]] = r[k]
    tot = {k: v.reshape(p, p) for k, v in tot.items()}
    out = []
    for a in range(p):
        for b in range(p):
            n = tot["n"][a, b]
            r = None
            if n >= 2:
                cov = tot["sxy"][a, b] - tot["sx"][a, b] * tot["sx"][b, a] / n
                va = tot["sxx"][a, b] - tot["sx"][a, b] ** 2 / n
                vb = tot["sxx"][b, a] - tot["sx"][b, a] ** 2 / n
                # What rounding leaves of a constant column's variance is relative to its squares.
                if va > 1e-12 * tot["sxx"][a, b] and vb > 1e-12 * tot["sxx"][b, a]:
                    r = float(max(-1.0, min(1.0, cov / np.sqrt(va * vb))))
            out.append((columns[a], columns[b], r))
    return spark.createDataFrame(out, "col_a string, col_b string, r double")
