"""The whole delay job: profile, prepare, split, train, evaluate, export.

Outputs (all replaced on a rerun, so a rerun after a stop leaves no duplicates):
  <out>/profile_flight_legs, <out>/profile_airport_weather   headed CSV profiles
  <out>/features, <out>/prepared, <out>/preview               prepared features (Parquet, CSV) and the first rows
  <out>/correlations                                          of all numeric prepared columns (CSV)
  <out>/models                                                the fitted ensemble, for ``load_ensemble``
  <out>/metrics                                               MSE, MAE, R2, RMSLE (out of fold, holdout)
  <out>/predictions                                           the prediction report (CSV)
Metrics and the report are left empty, with a message, if any holdout label or
prediction is missing.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.models.blending import blended
from tabflow.models.workflows import numeric_features
from tabflow.operators.metrics import null_guard, regression_metrics, report_prediction
from tabflow.operators.profiling import correlation_matrix
from tabflow.plans.ingestion import profile_rows, write_profiles
from tabflow.plans.modelling import LABEL, TEXTS, build_model_table, fit_ensemble
from tabflow.plans.preparation import build_feature_table, write_features
from tabflow.session import work_dir
from tabflow.sources.csv import write_csv
from tabflow.sources.tables import read_table

log = logging.getLogger(__name__)

METRICS = "metric string, value double"
REPORT_COLUMNS = ["FlightDate", "Dep_Airport", "Arr_Airport", "Tail_Number", "Flight_Order", LABEL]


def _report(scored: DataFrame) -> DataFrame:
    """The model table holds every feature as double; the report restores the
    prepared table's integer leg order."""
    return scored.select(*[F.col(c).cast("int").alias(c) if c == "Flight_Order" else F.col(c) for c in REPORT_COLUMNS],
                         report_prediction(F.col("prediction")).alias("Predicted_Arr_Delay"))


def run_delay_job(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42, minutes: float = 10.0,
                  threads: int = 8, file_format: str = "parquet") -> DataFrame | None:
    """Run the job; returns the prediction report, or None when metrics and the
    export were skipped. ``threads`` caps concurrent model fits; ``file_format`` "csv" reads
    headed CSV tables."""
    flights, weather, geo = (read_table(spark, data_dir, t, file_format) for t in ("flight_legs", "airport_weather", "airport_geo"))
    write_profiles(profile_rows(spark, flights, weather), out_dir)
    prepared = write_features(build_feature_table(flights, weather, geo, seed=seed), out_dir)
    write_csv(prepared, os.path.join(out_dir, "prepared"))
    write_csv(correlation_matrix(prepared, numeric_features(prepared, "")).coalesce(1), os.path.join(out_dir, "correlations"))

    table = build_model_table(prepared, seed)
    ens = fit_ensemble(table.train, table.features, minutes, seed, parallelism=threads, texts=TEXTS)
    ens.save(os.path.join(out_dir, "models"))
    scored = ens.predict(table.test, "prediction").checkpoint(eager=True)

    guard = null_guard(scored, LABEL, "prediction").collect()[0]
    if guard["has_missing"]:
        log.warning("holdout has %s missing labels and %s missing predictions: metrics and export skipped",
                    guard["n_missing_label"], guard["n_missing_prediction"])
        # Empty tables take the place of an earlier run's.
        write_csv(spark.createDataFrame([], METRICS), os.path.join(out_dir, "metrics"))
        write_csv(_report(scored.limit(0)), os.path.join(out_dir, "predictions"))
        return None
    hold = regression_metrics(scored, LABEL, "prediction").collect()[0]
    oof = ens.oof.withColumn("__blend", blended({f"__{n}": w for n, w in ens.weights.items()}))
    oof_m = regression_metrics(oof, LABEL, "__blend").collect()[0]
    metrics = spark.createDataFrame(
        [("mse", hold["mse"]), ("mae", hold["mae"]), ("r2", hold["r2"]), ("rmsle_oof", oof_m["rmsle"]),
         ("rmsle_holdout", hold["rmsle"])], METRICS)
    write_csv(metrics.coalesce(1), os.path.join(out_dir, "metrics"))

    report = _report(scored)
    write_csv(report, os.path.join(out_dir, "predictions"))
    return report


def delay_prediction_job(spark: SparkSession, data_dir: str, seed: int = 42, minutes: float = 10.0) -> DataFrame:
    """The prediction report of the whole job, run into a fresh output folder."""
    report = run_delay_job(spark, data_dir, work_dir(spark, "delay_job"), seed, minutes)
    if report is None:
        raise RuntimeError("a holdout label or prediction is missing; no report was exported")
    return report
