import os
import tempfile

from pyspark.sql import functions as F

from tabflow.plans import features as FT
from tabflow.plans.job import REPORT_COLUMNS, run_delay_job


def test_delay_job_outputs_and_rerun(spark, small_dir):
    out = tempfile.mkdtemp(prefix="job-")
    report = run_delay_job(spark, small_dir, out, seed=42, minutes=5)
    assert report.columns == REPORT_COLUMNS + ["Predicted_Arr_Delay"]
    rows = report.collect()
    assert rows and all(r.Predicted_Arr_Delay >= 0 for r in rows)
    assert all(abs(r.Predicted_Arr_Delay * 10 - round(r.Predicted_Arr_Delay * 10)) < 1e-6 for r in rows)
    for name in ("profile_flight_legs", "profile_airport_weather", "prepared", "preview", "metrics", "predictions"):
        assert os.path.isdir(os.path.join(out, name)), name
    metrics = {r[0]: float(r[1]) for r in spark.read.option("header", True).csv(os.path.join(out, "metrics")).collect()}
    assert set(metrics) == {"mse", "mae", "r2", "rmsle_oof", "rmsle_holdout"}
    first = spark.read.option("header", True).csv(os.path.join(out, "predictions")).count()
    run_delay_job(spark, small_dir, out, seed=42, minutes=5)
    assert spark.read.option("header", True).csv(os.path.join(out, "predictions")).count() == first == len(rows)


def test_score_encodings_choices(spark, small_dir):
    rows = FT.score_encodings(spark, small_dir).collect()
    cols = {r.column_name for r in rows}
    assert cols == set(FT.SCORED_NUMERIC + FT.SCORED_CATEGORIES)
    for c in cols:
        mine = [r for r in rows if r.column_name == c]
        assert all(0 <= r.score <= 1 for r in mine)
        chosen = [r for r in mine if r.chosen]
        assert len(chosen) <= 1
        if chosen:
            assert chosen[0].score == max(r.score for r in mine) and chosen[0].decision == chosen[0].encoding
        else:
            assert all(r.decision == "drop" for r in mine)
