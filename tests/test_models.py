import itertools
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.models import workflows
from tabflow.models.label_means import fit_label_means
from tabflow.models.selection import forward_select
from tabflow.models.workflows import (FeatureSpec, fit_feature_spec, fit_folds, fit_one, gbt, mse_of, ridge,
                                      validation_errors)
from tabflow.plans import modelling as M


@pytest.fixture(scope="module")
def table(spark, small_dir):
    return M.model_table(spark, small_dir)


def test_split_and_folds_are_exact(table):
    n = table.rows.count()
    assert table.test.count() == math.ceil(0.3 * n)
    folds = {r.fold for r in table.train.select("fold").distinct().collect()}
    assert folds <= set(range(8))
    assert "flight_id" not in table.features and "Arr_Delay" not in table.features


def test_one_feature_ols_matches_least_squares(spark, table):
    rows = table.train.select("Delay_LastAircraft", "Arr_Delay").toPandas()
    x, y = rows.Delay_LastAircraft.to_numpy(), rows.Arr_Delay.to_numpy()
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    icpt = y.mean() - slope * x.mean()
    spec = FeatureSpec(["Delay_LastAircraft"], {"Delay_LastAircraft": 0.0})
    m = fit_one(ridge(0.0), spec, table.train)
    assert abs(m.coefficients[0] - slope) < 1e-6 * max(1, abs(slope))
    assert abs(m.intercept - icpt) < 1e-6 * max(1, abs(icpt))


def test_oof_fold_ignores_its_own_labels(spark, table):
    spec = fit_feature_spec(table.train, table.features)
    _, oof = fit_folds(table.train, spec, ridge(0.01), "fold", 8)
    changed = table.train.withColumn("Arr_Delay", F.when(F.col("fold") == 3, F.lit(500.0)).otherwise(F.col("Arr_Delay")))
    _, oof2 = fit_folds(changed, spec, ridge(0.01), "fold", 8)
    a = {r.flight_id: r.oof_prediction for r in oof.where("fold = 3").collect()}
    b = {r.flight_id: r.oof_prediction for r in oof2.where("fold = 3").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_fold_average_scoring_is_partition_independent(spark, table):
    spec = fit_feature_spec(table.train, table.features)
    models, _ = fit_folds(table.train, spec, ridge(0.01), "fold", 8)
    # Repeated flight ids may carry different sequence features, so compare the
    # sorted (id, prediction) lists rather than a dict keyed by id.
    a = sorted((r.flight_id, r.prediction) for r in models.predict(table.test).collect())
    b = sorted((r.flight_id, r.prediction) for r in models.predict(table.test.repartition(3)).collect())
    nulls = table.test.withColumn("Delay_LastAircraft", F.lit(None).cast("double"))
    c = models.predict(nulls).collect()
    assert [k for k, _ in a] == [k for k, _ in b]
    assert all(abs(x[1] - y[1]) < 1e-9 for x, y in zip(a, b))
    assert all(r.prediction is not None for r in c)


def test_permutation_importance_expectation(spark, mid_dir):
    from tabflow.plans.features import legs
    rows = {r.column_name: r.importance for r in M.permutation_importance(spark, mid_dir).collect()}
    assert rows["Flight_Duration"] == 0.0
    f = legs(spark, mid_dir).where("Arr_Delay IS NOT NULL AND Dep_Delay IS NOT NULL AND "
                                   "Delay_LastAircraft IS NOT NULL AND Flight_Duration IS NOT NULL")
    pdf = f.select("Arr_Delay", "Dep_Delay", "Delay_LastAircraft").toPandas().astype(float)
    p = pdf.Dep_Delay + 0.5 * pdf.Delay_LastAircraft
    r = pdf.Arr_Delay - p
    base = float((r ** 2).mean())
    for c, w in (("Dep_Delay", 1.0), ("Delay_LastAircraft", 0.5)):
        x = pdf[c]
        expected = 2 * w * w * x.var(ddof=0) + 2 * w * ((r - r.mean()) * (x - x.mean())).mean()
        assert abs(rows[c] - expected) <= 0.05 * abs(expected) + 0.01 * base, (c, rows[c], expected)


def test_text_columns_are_used_without_the_labels_of_the_fold_left_out(spark, table, tmp_path):
    fit = lambda rows: M.fit_ensemble(rows, table.features[:3], learners=("ridge",), k=4, texts=M.TEXTS)
    train = table.train.withColumn("fold", F.col("fold") % 4)
    train = train.withColumn("Arr_Delay", F.when(F.col("Arr_Airport") < "M", 100.0).otherwise(10.0) + F.col("fold"))  # made up
    ensemble = fit(train)
    error = mse_of(ensemble.oof, "Arr_Delay", "__ridge")
    assert error < 0.7 * train.agg(F.var_pop("Arr_Delay")).first()[0]
    changed = fit(train.withColumn("Arr_Delay", F.when(F.col("fold") == 3, 500.0).otherwise(F.col("Arr_Delay"))))
    a, b = (sorted((r.flight_id, r["__ridge"]) for r in e.oof.where("fold = 3").collect()) for e in (ensemble, changed))
    assert a and all(x[0] == y[0] and x[1] == pytest.approx(y[1]) for x, y in zip(a, b))
    ensemble.save(str(tmp_path / "kept"))
    new = table.test.withColumn("Tail_Number", F.lit("new")).drop("fold")  # an aircraft not seen in training
    one, two = (sorted(r.prediction for r in e.predict(new).collect()) for e in (ensemble, M.load_ensemble(spark, str(tmp_path / "kept"))))
    assert one == pytest.approx(two) and None not in one


@pytest.fixture
def filled_values(spark, monkeypatch):
    """Counts how often a value of column ``a`` is filled on its way into a feature vector."""
    seen, fill = spark.sparkContext.accumulator(0), workflows.nan_to_null

    def count(value):
        seen.add(1)
        return value

    counted = F.udf(count, "double")
    monkeypatch.setattr(workflows, "nan_to_null", lambda c: counted(c) if str(c) == str(F.col("a")) else fill(c))
    return seen


@pytest.fixture
def few_rows(spark):
    return spark.range(60).select(F.sin("id").alias("a"), F.cos("id").alias("b"), F.concat(F.lit("t"), F.col("id") % 3).alias("text"),
                                  (F.col("id") % 4).cast("int").alias("fold"), (F.col("id") % 7).cast("double").alias("Arr_Delay")).repartition(3)


def test_folds_with_texts_share_the_vector_of_the_other_features(few_rows, filled_values):
    spec = FeatureSpec(["a", "b"], means=fit_label_means(few_rows, ["text"], "Arr_Delay", "fold"))
    models, oof = fit_folds(few_rows, spec, ridge(0.01), "fold", 4)
    assert filled_values.value == 60 and oof.count() == 60
    assert all(m.numFeatures == 3 for m in models.models)


def test_a_single_fit_fills_its_rows_once(few_rows, filled_values):
    model = fit_one(gbt("plain", trees=2, maxDepth=2), FeatureSpec(["a", "b"]), few_rows)
    assert filled_values.value == 60 and model.numFeatures == 2


def test_tune_caps_and_single_best(spark, small_dir):
    out = M.tune_params(spark, small_dir, max_trials=3).collect()
    assert len(out) == 3 and sum(r.best for r in out) == 1
    best = min(out, key=lambda r: (r.val_mse, r.trial))
    assert best.best


def test_forward_selection_keeps_what_separate_fits_keep(table):
    spec, ranking = fit_feature_spec(table.train, table.features), table.features[:8]
    kept, best = [], math.inf
    for column, _, error, keep in forward_select(table.train, spec, ranking, "Arr_Delay", "fold"):
        wanted = validation_errors(table.train, FeatureSpec(kept + [column]), [ridge(0.01)], "Arr_Delay", "fold", [0])[0]
        assert error == pytest.approx(wanted, rel=1e-5) and keep == (error < best)
        kept, best = (kept + [column], error) if keep else (kept, best)
    assert [r[3] for r in forward_select(table.train, spec, ranking, "Arr_Delay", "fold", 1)] == [True] + [False] * 7


def every_blend(A, b, yy, least):
    """The least error over all choices of weights that are none, at the floor or free."""
    best = math.inf
    for state in itertools.product((0, 1, 2), repeat=len(b)):
        floor, free = ([i for i, s in enumerate(state) if s == x] for x in (1, 2))
        w = np.zeros(len(b))
        w[floor] = least
        if free:
            system = np.block([[A[np.ix_(free, free)], np.ones((len(free), 1))], [np.ones((1, len(free))), np.zeros((1, 1))]])
            w[free] = np.linalg.lstsq(system, np.append(b[free] - A[free] @ w, 1 - w.sum()), rcond=None)[0][:-1]
        if abs(w.sum() - 1) < 1e-9 and all(w[i] >= least - 1e-9 for i in free):
            best = min(best, yy - 2 * w @ b + w @ A @ w)
    return best


def test_gain_importances_are_shares(spark, small_dir):
    rows = M.select_by_gain(spark, small_dir).collect()
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert all(r.keep == (r.importance > 0) for r in rows)
