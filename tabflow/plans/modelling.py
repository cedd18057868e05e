"""Model training queries on the prepared JFK feature table.

Every query starts from the same training table: the prepared features with
incomplete rows removed, a seeded 30% holdout (``split``) and seeded folds over
the training rows (``fold``), checkpointed once because many fits read it.
Features are all numeric columns except the id and the label.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import regression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.models.blending import blend_weights, blended
from tabflow.models.cross_products import fold_products, penalty_errors, ridge_line, squared_error
from tabflow.models.label_means import fit_label_means, load_label_means
from tabflow.models.selection import forward_select as forward_walk
from tabflow.models.selection import gain_importance, permutation_importance as permute
from tabflow.models.tuning import PENALTIES, choose_ridge_penalty, tune
from tabflow.models.workflows import (FeatureSpec, FoldModels, fit_feature_spec, fit_folds, fit_one, forest,
                                      gbt, numeric_features, ridge)
from tabflow.operators.cleaning import drop_null_rows
from tabflow.operators.sampling import kfold_assign, train_test_split
from tabflow.plans.features import legs
from tabflow.plans.preparation import build_feature_table, read_raw
from tabflow.session import ensure_checkpoint_dir, work_dir

LABEL = "Arr_Delay"
KEY = "flight_id"
# Text columns of the feature table that a model can use; the others repeat these or have one value.
TEXTS = ("Tail_Number", "Arr_Airport")


@dataclass
class ModelTable:
    rows: DataFrame          # every complete prepared row, with split and fold
    features: list

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def build_model_table(prepared: DataFrame, seed: int = 42, k: int = 8, test_share: float = 0.3,
                      fold_seed: int | None = None) -> ModelTable:
    """Drop incomplete rows, split off the holdout, assign folds, checkpoint."""
    complete = drop_null_rows(prepared)
    split = train_test_split(complete, test_share, seed, key=KEY)
    folded = kfold_assign(split, k, seed if fold_seed is None else fold_seed, key=KEY)
    ensure_checkpoint_dir(folded.sparkSession)
    folded = folded.checkpoint(eager=True)
    return ModelTable(folded, numeric_features(folded, LABEL, exclude=(KEY, "fold")))


def model_table(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 8) -> ModelTable:
    return build_model_table(build_feature_table(*read_raw(spark, data_dir), seed=seed), seed, k)


# ---- single learners -------------------------------------------------------------------

def fit_ridge(spark: SparkSession, data_dir: str, penalties=PENALTIES) -> DataFrame:
    """Ridge regression with the penalty chosen on the training rows' validation fold."""
    t = model_table(spark, data_dir)
    spec = fit_feature_spec(t.train, t.features)
    lam, _ = choose_ridge_penalty(t.train, spec, LABEL, "fold", penalties)
    model = fit_one(ridge(lam, LABEL), spec, t.train)
    scored = FoldModels(spec, [model]).predict(t.test)
    return scored.select(KEY, "prediction", F.lit(float(lam)).alias("penalty"))


def fit_gbt(spark: SparkSession, data_dir: str, preset: str = "leafwise", trees: int = 50, seed: int = 42) -> DataFrame:
    """Boosted regression trees with a preset (leafwise, symmetric or plain)."""
    t = model_table(spark, data_dir)
    spec = fit_feature_spec(t.train, t.features)
    model = fit_one(gbt(preset, trees=trees, seed=seed, label=LABEL), spec, t.train)
    return FoldModels(spec, [model]).predict(t.test).select(KEY, "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str, trees: int = 50, depth: int = 8, seed: int = 42) -> DataFrame:
    """Random forest regression."""
    t = model_table(spark, data_dir)
    spec = fit_feature_spec(t.train, t.features)
    model = fit_one(forest(trees, depth, seed, LABEL), spec, t.train)
    return FoldModels(spec, [model]).predict(t.test).select(KEY, "prediction")


def oof_predictions(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """Every training row predicted by a ridge model fitted on the other seven folds."""
    t = model_table(spark, data_dir)
    spec = fit_feature_spec(t.train, t.features)
    _, oof = fit_folds(t.train, spec, ridge(reg_param, LABEL), "fold", 8)
    return oof.select(KEY, "fold", LABEL, "oof_prediction")


def score_new_flights(spark: SparkSession, data_dir: str, reg_param: float = 0.01) -> DataFrame:
    """Holdout rows scored by the mean of eight fold models."""
    t = model_table(spark, data_dir)
    spec = fit_feature_spec(t.train, t.features)
    models, _ = fit_folds(t.train, spec, ridge(reg_param, LABEL), "fold", 8)
    return models.predict(t.test).select(KEY, "prediction")


# ---- the ensemble ----------------------------------------------------------------------------

@dataclass
class DelayEnsemble:
    """Fold models per learner and their blend weights."""

    members: list            # FoldModels, in the order fitted
    weights: dict            # member name -> weight
    oof: DataFrame | None    # training rows with one oof column per member and the blend

    def save(self, path: str) -> None:
        """Keep the fitted fold models, feature specs and weights in the folder ``path``."""
        spark = SparkSession.active()
        for m in self.members:
            for i, model in enumerate(m.models):
                model.write().overwrite().save(f"{path}/{m.name}/{i}")
        means = self.members[0].spec.means  # the members share one feature spec
        texts = (list(means.tables), means.fold_col, means.smoothing, {f: [float(x) for x in s] for f, s in means.folds.items()}) if means else ([], "", 0.0, {})
        about = [(m.name, i, len(m.models), self.weights[m.name], type(m.models[0]).__name__, m.spec.columns,
                  {c: float(v) for c, v in m.spec.fills.items() if v is not None}, *texts) for i, m in enumerate(self.members)]
        spark.createDataFrame(about, "name string, position int, folds int, weight double, kind string, columns array<string>, "
                              "fills map<string, double>, texts array<string>, fold_col string, smoothing double, "
                              "fold_sums map<int, array<double>>").coalesce(1).write.mode("overwrite").parquet(f"{path}/members")
        if means:
            means.save(f"{path}/texts")

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        x = df
        for m in self.members:
            x = m.predict(x, f"__{m.name}")
        expr = blended({f"__{n}": w for n, w in self.weights.items()})
        return x.select(*df.columns, expr.alias(out))


def load_ensemble(spark: SparkSession, path: str) -> DelayEnsemble:
    """An ensemble that ``save`` has kept, for scoring new rows; it has no training rows."""
    about = sorted(spark.read.parquet(f"{path}/members").collect(), key=lambda r: r["position"])
    load = lambda r, i: getattr(regression, r["kind"]).load(f"{path}/{r['name']}/{i}")
    r = about[0]
    means = load_label_means(spark, f"{path}/texts", r["texts"], r["fold_sums"], r["fold_col"], r["smoothing"]) if r["texts"] else None
    members = [FoldModels(FeatureSpec(r["columns"], r["fills"], means), [load(r, i) for i in range(r["folds"])], r["name"]) for r in about]
    return DelayEnsemble(members, {r["name"]: r["weight"] for r in about}, None)


LEARNERS = ("ridge", "forest", "gbt")


def fit_ensemble(train: DataFrame, features: list, minutes: float = 10.0, seed: int = 42, k: int = 8,
                 fold_col: str = "fold", learners=("ridge", "forest"), parallelism: int = 8, texts=()) -> DelayEnsemble:
    """Fit ``learners`` in order (from ``LEARNERS``): the first always finishes, the
    others only while time remains. The members' out-of-fold predictions fix
    nonnegative blend weights (each 0 or at least 0.05). The columns ``texts`` take part as the mean label of
    their values, learned anew for each fold."""
    deadline = time.monotonic() + 60.0 * minutes
    spec = fit_feature_spec(train, features)
    if texts:
        spec.means = fit_label_means(train, list(texts), LABEL, fold_col)
    make = {"ridge": lambda: ridge(0.01, LABEL), "forest": lambda: forest(40, 8, seed, LABEL),
            "gbt": lambda: gbt("plain", trees=15, seed=seed, label=LABEL, maxDepth=4, stepSize=0.3,
                               minInstancesPerNode=10)}
    plan = [(name, make[name]()) for name in learners]
    members, oof = [], train
    for i, (name, est) in enumerate(plan):
        res = fit_folds(oof, spec, est, fold_col, k, parallelism, None if i == 0 else deadline, name)
        if res is None:
            break
        members.append(res[0])
        oof = res[1].withColumnRenamed("oof_prediction", f"__{name}")  # the same rows, one column more
        if time.monotonic() > deadline:
            break
    names = [f"__{m.name}" for m in members]
    w = blend_weights(oof, LABEL, names) if len(names) > 1 else {names[0]: 1.0}
    return DelayEnsemble(members, {n[2:]: v for n, v in w.items()}, oof)


def fit_delay_ensemble(spark: SparkSession, data_dir: str, minutes: float = 10.0, seed: int = 42) -> DataFrame:
    """Holdout predictions of the time-limited ensemble. Its models are kept in a new folder of the shared
    work folder, for ``load_ensemble``."""
    t = model_table(spark, data_dir, seed)
    ens = fit_ensemble(t.train, t.features, minutes, seed, texts=TEXTS)
    ens.save(work_dir(spark, "delay-models"))
    return ens.predict(t.test).select(KEY, LABEL, "prediction")


# ---- search, nesting, stacking ------------------------------------------------------------------

def tune_params(spark: SparkSession, data_dir: str, mode: str = "holdout", max_trials: int = 350,
                max_seconds: float = 3600.0, seed: int = 42) -> DataFrame:
    """One row per hyperparameter trial of the boosted-tree model, best flagged. The search ends
    after ``max_trials`` settings, or with the first trial that passes ``max_seconds``."""
    t = model_table(spark, data_dir, seed)
    spec = fit_feature_spec(t.train, t.features)
    trials, best, _ = tune(t.train, spec, LABEL, mode, "fold", 8, max_trials, max_seconds, seed)
    rows = [(i, p, float(s), i == best) for i, p, s in trials]
    return spark.createDataFrame(rows, "trial int, params string, val_mse double, best boolean")


def nested_cv(spark: SparkSession, data_dir: str, outer_k: int = 10, inner_k: int = 10, seed: int = 42) -> DataFrame:
    """Outer-fold error of ridge regression whose penalty is chosen by inner folds
    drawn inside each outer fold's remaining rows. All fits come from one pass over the rows."""
    t = build_model_table(build_feature_table(*read_raw(spark, data_dir), seed=seed), seed, outer_k)
    train = kfold_assign(t.train, inner_k, seed, key=KEY, fold_col="inner", salt="inner-fold")
    products = fold_products(train, FeatureSpec(t.features), LABEL, ["fold", "inner"])  # complete rows: nothing to fill
    rows = []
    for f in range(outer_k):
        held = products.total(lambda outer, _: outer == f)
        rest = lambda outer, _: outer != f
        errors = penalty_errors(products, PENALTIES, range(inner_k), rest)
        penalty = min(zip(errors, PENALTIES), key=lambda e: (e[0], -e[1]))[1]
        n = int(held[0, 0])
        rows.append((f, n, squared_error(ridge_line(products.total(rest), penalty), held) if n else None))
    return spark.createDataFrame(rows, "fold int, n_rows bigint, mse double")


def stack_models(spark: SparkSession, data_dir: str, skip_conn: bool = True, seed: int = 42) -> DataFrame:
    """Second-level ridge over first-level ridge and random-forest out-of-fold
    predictions (plus the original features when ``skip_conn``)."""
    t = model_table(spark, data_dir, seed)
    spec = fit_feature_spec(t.train, t.features)
    level1 = [("ridge", ridge(0.01, LABEL)), ("forest", forest(40, 8, seed, LABEL))]
    train2, test2, names = t.train, t.test, []
    for name, est in level1:
        fm, oof = fit_folds(train2, spec, est, "fold", 8, name=name)
        train2 = oof.withColumnRenamed("oof_prediction", f"l1_{name}")
        test2 = fm.predict(test2, f"l1_{name}")
        names.append(f"l1_{name}")
    test2 = test2.checkpoint(eager=True)
    cols = names + (t.features if skip_conn else [])
    spec2 = fit_feature_spec(train2, cols)
    lam, _ = choose_ridge_penalty(train2, spec2, LABEL, "fold", folds=list(range(8)))
    model = fit_one(ridge(lam, LABEL), spec2, train2)
    return FoldModels(spec2, [model]).predict(test2).select(KEY, "prediction")


# ---- feature selection --------------------------------------------------------------------------

def select_by_gain(spark: SparkSession, data_dir: str, cutoff: float = 0.0, seed: int = 42) -> DataFrame:
    """Gain importance share of every candidate feature and whether it is kept."""
    t = model_table(spark, data_dir, seed)
    spec = fit_feature_spec(t.train, t.features)
    imp = gain_importance(t.train, spec, LABEL, seed=seed)
    rows = [(c, imp[c], imp[c] > cutoff) for c in t.features]
    return spark.createDataFrame(rows, "column_name string, importance double, keep boolean")


def forward_select(spark: SparkSession, data_dir: str, max_features: int | None = None, seed: int = 42) -> DataFrame:
    """Features added in gain-importance order, kept when validation error falls."""
    t = model_table(spark, data_dir, seed)
    spec = fit_feature_spec(t.train, t.features)
    imp = gain_importance(t.train, spec, LABEL, seed=seed)
    ranking = sorted(t.features, key=lambda c: (-imp[c], c))
    rows = forward_walk(t.train, spec, ranking, LABEL, "fold", max_features)
    return spark.createDataFrame([(c, s, e, k) for c, s, e, k in rows],
                                 "column_name string, step int, val_mse double, kept boolean")


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rise in squared error of a fixed predictor when each input is shuffled."""
    cols = ["Dep_Delay", "Delay_LastAircraft", "Flight_Duration"]
    f = legs(spark, data_dir, LABEL, *cols).where(F.col(LABEL).isNotNull() & F.col("Dep_Delay").isNotNull()
                                    & F.col("Delay_LastAircraft").isNotNull() & F.col("Flight_Duration").isNotNull())
    f = f.select(KEY, LABEL, *cols)

    def predict(d):
        return F.col("Dep_Delay") + 0.5 * F.col("Delay_LastAircraft") + 0.0 * F.col("Flight_Duration")

    rows = permute(f, predict, LABEL, cols, KEY, seed)
    return spark.createDataFrame([(c, float(v)) for c, v in rows], "column_name string, importance double")
