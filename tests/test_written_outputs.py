"""Outputs that queries write beside the rows they return."""

import pytest

from tabflow.plans import preparation
from tabflow.sources.csv import read_csv


def test_prepared_features_and_preview_replace_an_earlier_run(spark, odd_dir, tmp_path):
    out = str(tmp_path / "prepared")
    for _ in range(2):
        prepared = preparation.prepare_features(spark, odd_dir, out)
    assert spark.read.parquet(f"{out}/features").count() == prepared.count() > 0
    preview = read_csv(spark, f"{out}/preview", prepared.schema)
    first = preparation.preview_rows(prepared)
    assert [r.flight_id for r in preview.collect()] == [r.flight_id for r in first.collect()]
