"""Fold-wise model fitting on Spark MLlib.

A ``FeatureSpec`` fixes the feature columns and the fill value of each (the
training median), so any rows — including rows with missing features — can be
scored. Estimators are plain MLlib regressors over an assembled ``features``
vector. Fold models are fitted on all rows outside their fold and the fits run
concurrently from driver threads (each fit is itself a distributed MLlib job).
Out-of-fold predictions are the union of each fold's rows scored by the model
that did not see them; new rows are scored by the mean of the fold models.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.scalars import nan_to_null
from tabflow.models.label_means import LabelMeans
from tabflow.operators.quantiles import exact_median_map

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
SHARED = "__shared_features"


@dataclass
class FeatureSpec:
    columns: list
    fills: dict = field(default_factory=dict)
    means: LabelMeans | None = None  # of text columns, which become features too

    def attach(self, df: DataFrame) -> DataFrame:
        """The part of ``assemble`` that all folds share: the whole vector, or the one without the texts if these differ by fold."""
        return self._vector(df, self.columns, "features") if self.means is None else self.means.attach(self._vector(df, self.columns, SHARED))

    def for_fold(self, attached: DataFrame, left_out: int | None, training: bool = True, out: str = "features") -> DataFrame:
        """The vectors of attached rows for the model that leaves out a fold."""
        if self.means is None:
            return attached
        return self._vector(self.means.encode(attached, left_out, training), self.means.features, out, [SHARED])

    def assemble(self, df: DataFrame, out: str = "features") -> DataFrame:
        if self.means is not None:
            return self.for_fold(self.attach(df), None, out=out)
        return self._vector(df, self.columns, out)

    def _vector(self, df: DataFrame, columns: list, out: str, before=()) -> DataFrame:
        """The vectors ``before`` and the filled ``columns`` as one vector."""
        filled = df.withColumns({c: F.coalesce(nan_to_null(F.col(c)).cast("double"),
                                               F.lit(float(self.fills.get(c) or 0.0))) for c in columns})
        return VectorAssembler(inputCols=[*before, *columns], outputCol=out).transform(filled)


def numeric_features(df: DataFrame, label: str, exclude=("flight_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name != label and f.name not in exclude]


def fit_feature_spec(train: DataFrame, columns: list[str]) -> FeatureSpec:
    """Feature columns with their training medians as fill values."""
    return FeatureSpec(list(columns), exact_median_map(train, list(columns)))


# ---- estimators -------------------------------------------------------------------

# Boosted-tree presets: leaf-wise (deep, regularised, row and feature subsampling),
# symmetric (depth 10) and plain (library defaults).
GBT_PRESETS = {
    "leafwise": dict(maxDepth=8, stepSize=0.05, minInstancesPerNode=50, subsamplingRate=0.8,
                     featureSubsetStrategy="0.8"),
    "symmetric": dict(maxDepth=10, stepSize=0.05),
    "plain": dict(),
}


def ridge(reg_param: float = 0.01, label: str = "Arr_Delay") -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg_param, elasticNetParam=0.0,
                            standardization=True, maxIter=100)


def gbt(preset: str = "plain", trees: int = 50, seed: int = 42, label: str = "Arr_Delay", **over) -> GBTRegressor:
    params = {"maxIter": trees, **GBT_PRESETS[preset], **over}
    return GBTRegressor(featuresCol="features", labelCol=label, seed=seed, **params)


def forest(trees: int = 50, depth: int = 8, seed: int = 42, label: str = "Arr_Delay") -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth,
                                 subsamplingRate=0.8, featureSubsetStrategy="onethird", seed=seed)


# ---- fold workflows ------------------------------------------------------------------

@dataclass
class FoldModels:
    """Models fitted without one fold each, with the feature spec they share."""

    spec: FeatureSpec
    models: list
    name: str = "model"

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Mean prediction of the fold models for every row of ``df``."""
        means = self.spec.means
        x = self.spec.assemble(df, "__features") if means is None else self.spec.attach(df)
        cols = []
        for i, m in enumerate(self.models):
            m = m.copy()
            m.setFeaturesCol("__features")
            if means is not None:  # a single model has learned from all folds
                x = self.spec.for_fold(x.drop("__features"), i if len(self.models) > 1 else None, False, "__features")
            m.setPredictionCol(f"__p{i}")
            x = m.transform(x)
            cols.append(F.col(f"__p{i}"))
        mean = cols[0]
        for c in cols[1:]:
            mean = mean + c
        return x.select(*df.columns, (mean / len(cols)).alias(out))


def assembled(spec: FeatureSpec, rows: DataFrame, *columns: str) -> DataFrame:
    """The vectors of ``rows`` and ``columns``, persisted: a fit reads them several times, and filling and
    assembling them costs more than most of its passes. The caller unpersists them."""
    return spec.assemble(rows).select("features", *columns).persist(StorageLevel.MEMORY_AND_DISK)


def fit_one(estimator, spec: FeatureSpec, rows: DataFrame):
    x = assembled(spec, rows, estimator.getLabelCol())
    try:
        return estimator.copy().fit(x)
    finally:
        x.unpersist()


def fit_folds(train: DataFrame, spec: FeatureSpec, estimator, fold_col: str = "fold", k: int = 8,
              parallelism: int = 8, deadline: float | None = None, name: str = "model"):
    """Fit one model per fold on the other folds. Returns (FoldModels, oof) where
    oof holds every training row with ``oof_prediction`` from the model that did
    not see it. Returns None when the deadline passes before all folds finish.

    The assembled training rows are persisted once and shared by the k fits."""
    x = spec.attach(train).persist(StorageLevel.MEMORY_AND_DISK)
    x.count()  # before the fits run side by side, or several executors would assemble the same rows

    def fit(f):
        if deadline is not None and time.monotonic() > deadline:
            return None
        return estimator.copy().fit(spec.for_fold(x.where(F.col(fold_col) != f), f))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            models = list(pool.map(fit, range(k)))
        if any(m is None for m in models):
            return None
        parts = []
        for f, m in enumerate(models):
            m = m.copy()
            m.setPredictionCol("oof_prediction")
            parts.append(m.transform(spec.for_fold(x.where(F.col(fold_col) == f), f)).select(*train.columns, "oof_prediction"))
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        # Later steps read the out-of-fold table many times (blending, second-level
        # fits): materialise it once, in as many partitions as the rows came in, and
        # cut the k-way lineage.
        oof = oof.coalesce(x.rdd.getNumPartitions()).checkpoint(eager=True)
    finally:
        x.unpersist()
    return FoldModels(spec, models, name), oof


def validation_errors(train: DataFrame, spec: FeatureSpec, estimators: list, label: str, fold_col: str,
                      folds: list[int], parallelism: int = 8) -> list[float]:
    """Mean over ``folds`` of the validation MSE of each estimator fitted on the
    other folds. The assembled rows are persisted once for all fits, and up to
    ``parallelism`` (estimator, fold) fits run as concurrent Spark jobs; each fit
    is independent, so the result does not depend on the order they finish in."""
    x = spec.assemble(train).persist(StorageLevel.MEMORY_AND_DISK)

    def error(pair):
        est, f = pair
        m = est.copy().fit(x.where(F.col(fold_col) != f))
        return mse_of(m.transform(x.where(F.col(fold_col) == f)), label, "prediction")

    try:
        pairs = [(est, f) for est in estimators for f in folds]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            errs = list(pool.map(error, pairs))
        n = len(folds)
        return [sum(errs[i * n:(i + 1) * n]) / n for i in range(len(estimators))]
    finally:
        x.unpersist()


def mse_of(df: DataFrame, label: str, prediction: str) -> float:
    return float(df.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).collect()[0][0])
