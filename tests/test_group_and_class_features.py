"""Group statistics from triplets and class encodings against pandas, on the tables with odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabflow.operators.encoding import target_encode_classes
from tabflow.operators.quantiles import grouped_medians, wide_columns
from tabflow.plans import features
from tabflow.plans.features import legs


def same(found, wanted):
    assert len(found) == len(wanted)
    for c in wanted.columns:
        a, b = found[c].reindex(wanted.index), wanted[c]
        assert (a.isna() == b.isna()).all(), c
        if b.dtype == object:
            assert (a.dropna() == b.dropna()).all(), c
        else:
            np.testing.assert_allclose(a.dropna().astype(float), b.dropna().astype(float), rtol=1e-9, atol=1e-9, err_msg=c)


def test_default_triplets_equal_pandas(spark, odd_dir):
    found = features.group_statistic_features(spark, odd_dir).toPandas().set_index("flight_id")
    rows = legs(spark, odd_dir).toPandas().set_index("flight_id")
    assert found.shape == (len(rows), 5 * 5 * 5 + 5 * 4 * 2) and found.index.is_unique
    wanted = {}
    for name in found.columns:
        g, f, t = name.split("__")
        value = rows[f] if t in ("mode", "is_mode") else rows[f].astype(float)
        groups = value.groupby(rows[g])
        if t in ("mode", "is_mode"):
            mode = rows[g].map(groups.agg(lambda v: min(v.mode(), default=None)))
            wanted[name] = mode if t == "mode" else ((value == mode) & value.notna()).astype(int)
        elif t.startswith("delta"):
            wanted[name] = value - groups.transform(t[6:])
        else:
            wanted[name] = groups.transform(t)
    same(found, rows.assign(**wanted)[list(wanted)])


def test_class_encodings_equal_pandas_and_ignore_their_own_fold(spark, odd_dir):
    found = features.target_encode_classes(spark, odd_dir).toPandas().set_index("flight_id")
    rows = legs(spark, odd_dir).where("Arr_Delay IS NOT NULL").toPandas().set_index("flight_id")
    fold, late = rows.index.to_numpy() % 8, np.digitize(rows["Arr_Delay"].astype(float), [15, 60])
    wanted = {"fold": fold}
    for c in ("Airline", "Tail_Number", "Dep_Airport", "Arr_Airport"):
        value = rows[c].fillna("missing").to_numpy()
        for i, name in enumerate(("under_15", "15_to_60", "from_60")):
            encoded = np.empty(len(rows))
            for f in range(8):
                other = fold != f
                prior = (late[other] == i).mean()
                hits, n = {}, {}
                for v, x in zip(value[other], late[other]):
                    n[v], hits[v] = n.get(v, 0) + 1, hits.get(v, 0) + (x == i)
                encoded[~other] = [(hits.get(v, 0) + 10 * prior) / (n.get(v, 0) + 10) for v in value[~other]]
            wanted[f"{c}_{name}"] = encoded
    same(found, rows.assign(**wanted)[list(wanted)])


def test_class_encodings_need_other_folds(spark):
    rows = spark.createDataFrame([(1, "a", "x", 0), (2, None, "y", 0)], "id long, c string, k string, fold int")
    assert all(r["c_x"] is None for r in target_encode_classes(rows, ["c"], "k", ["x", "y"], "fold").collect())
    two = target_encode_classes(rows.withColumn("fold", F.col("id").cast("int")), ["c"], "k", ["x", "y"], "fold").orderBy("id").collect()
    assert [(r["c_x"], r["c_y"]) for r in two] == [(0.0, 1.0), (1.0, 0.0)]


def test_medians_of_large_groups_are_exact_though_few_values_are_kept(spark):
    rng = np.random.default_rng(3)
    group = np.where(rng.random(60_000) < 0.9, "hot", rng.choice(list("abc"), 60_000))
    wide = rng.lognormal(0, 4, len(group)) * rng.choice([-1, 1], len(group))
    few = np.where(rng.random(len(group)) < 0.1, np.nan, rng.integers(0, 9, len(group)))
    rows = pd.DataFrame({"g": group, "wide": wide, "few": few})
    df = spark.createDataFrame(rows).repartition(7).withColumn("few", F.nanvl("few", F.lit(None)))
    assert wide_columns(df, ["wide", "few"], 1000) == ["wide"]
    found = grouped_medians(df, "g", ["wide", "few"], ["wide"], large=10_000).toPandas().set_index("g")
    same(found, rows.groupby("g").median())
