"""A delay model for every departure airport, and a shared one for those with little history.

All models come from one pass over the training legs: sums of products per airport and fold are
all that ridge regression needs. The folds tell, from training legs alone, whether an airport's
own model or the shared one predicts it better."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.models.cross_products import fold_products, ridge_line, squared_error
from tabflow.models.workflows import FeatureSpec
from tabflow.operators.joins import checked_broadcast
from tabflow.plans.forecasting import LABEL, NUMBERS, PENALTY, leg_features
from tabflow.session import materialize, work_dir
from tabflow.sources.tables import read_flights, read_weather

FOLDS = 4
LEAST_ROWS = 200  # training legs that an airport's own model needs
MODELS = "Dep_Airport string, model string, train_rows bigint, mean double, weights array<double>"


@dataclass
class AirportModels:
    """``table`` holds a row for each airport with the weights (a constant, then ``columns``) that predict it; the
    shared model's has no airport. ``fills`` replace missing values."""

    table: DataFrame
    fills: dict[str, float]

    def predict(self, legs: DataFrame) -> DataFrame:
        """Add ``prediction``, ``model``, ``train_rows`` and ``mean`` (the training legs' delay) to each leg."""
        shared = self.table.where("Dep_Airport IS NULL").first()
        own = self.table.where("Dep_Airport IS NOT NULL").withColumnRenamed("Dep_Airport", "__airport")
        x = [F.lit(1.0), *[F.coalesce(nan_to_null(F.col(c)).cast("double"), F.lit(v)) for c, v in self.fills.items()]]
        weights = F.coalesce("weights", F.array(*map(F.lit, shared["weights"])))
        dot = F.aggregate(F.zip_with(weights, F.array(*x), lambda w, v: w * v), F.lit(0.0), lambda s, v: s + v)
        joined = legs.join(checked_broadcast(own), F.col("Dep_Airport") == F.col("__airport"), "left")
        return joined.select(*legs.columns, F.least(F.greatest(dot, F.lit(0.0)), F.lit(120.0)).alias("prediction"),
                             F.coalesce("model", F.lit("shared")).alias("model"), F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
                             F.coalesce("mean", F.lit(shared["mean"])).alias("mean"))

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(f"{path}/weights")
        fills = self.table.sparkSession.createDataFrame(list(enumerate(self.fills.items())), "place int, fill struct<name: string, value: double>")
        fills.coalesce(1).write.mode("overwrite").parquet(f"{path}/fills")


def load_airport_models(spark: SparkSession, path: str) -> AirportModels:
    """What ``save`` has kept, for scoring new legs."""
    fills = sorted(spark.read.parquet(f"{path}/fills").collect())
    return AirportModels(spark.read.schema(MODELS).parquet(f"{path}/weights"), {r["fill"]["name"]: r["fill"]["value"] for r in fills})


def fit_airport_models(history: DataFrame, columns=NUMBERS, penalty: float = PENALTY, least_rows: int = LEAST_ROWS) -> AirportModels:
    """Models from legs with a known delay. The driver holds one small matrix for each airport and fold."""
    spark = history.sparkSession
    means = history.agg(*[F.avg(c).alias(c) for c in columns]).first()
    fills = {c: float(means[c] or 0.0) for c in columns}
    airports = sorted(r[0] for r in history.select("Dep_Airport").distinct().collect())
    codes = spark.createDataFrame(list(enumerate(airports)), "code int, Dep_Airport string")
    rows = history.join(F.broadcast(codes), "Dep_Airport").withColumn("fold", F.pmod(F.xxhash64("flight_id"), F.lit(FOLDS)))
    sums = fold_products(rows, FeatureSpec(list(columns), fills), LABEL, ["code", "fold"]).sums
    total = sum(sums.values())
    in_fold = [sum((s for (_, f), s in sums.items() if f == fold), np.zeros_like(total)) for fold in range(FOLDS)]
    without = cache(lambda fold: ridge_line(total - in_fold[fold], penalty))
    weights = lambda line: [float(-w) for w in line[:-1]]
    shared = weights(ridge_line(total, penalty))
    table = [(None, "shared", int(total[0, 0]), float(total[0, -1] / total[0, 0]), shared)]
    for code, airport in enumerate(airports):
        folds = {f: sums[code, f] for f in range(FOLDS) if (code, f) in sums}
        mine = sum(folds.values())
        n = int(mine[0, 0])
        own = False
        if n >= least_rows and len(folds) == FOLDS:
            error = lambda line_of: sum(squared_error(line_of(f), s) * s[0, 0] for f, s in folds.items())
            own = error(lambda f: ridge_line(mine - folds[f], penalty)) < error(without)
        table.append((airport, "own" if own else "shared", n, float(mine[0, -1] / n), weights(ridge_line(mine, penalty)) if own else shared))
    return AirportModels(spark.createDataFrame(table, MODELS), fills)


def airport_delay_models(spark: SparkSession, data_dir: str, cutoff: str = "2023-12-01") -> DataFrame:
    """Error of the model that predicts each departure airport, and of its mean delay, on the legs from ``cutoff`` on.
    The models are kept in a new folder of the shared work folder, for ``load_airport_models``."""
    legs = materialize(leg_features(read_flights(spark, data_dir), read_weather(spark, data_dir), None).where(F.col(LABEL).isNotNull()), "airport-legs")
    new = F.col("FlightDate") >= F.lit(cutoff).cast("date")
    history = legs.where(~new)
    if history.isEmpty():
        raise ValueError(f"no leg before {cutoff} with a known arrival delay")
    models = fit_airport_models(history)
    models.save(work_dir(spark, "airport-models"))
    error = lambda guess: F.avg((F.col(LABEL) - F.col(guess)) ** 2)
    return models.predict(legs.where(new)).groupBy("Dep_Airport", "train_rows", "model").agg(
        F.count("*").alias("test_rows"), error("mean").alias("baseline_mse"), error("prediction").alias("mse")).select(
        "Dep_Airport", F.col("train_rows").cast("bigint"), "test_rows", "model", "baseline_mse", "mse")
