"""Cases that once lost or changed rows: merges of null partitions, text in CSV, columns in small
units, wide vocabularies, repeated ids under the models."""

import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F
from tabflow.operators.encoding import one_hot
from tabflow.operators.profiling import correlation_matrix
from tabflow.operators.sampling import sample_exact
from tabflow.plans.analytics import airline_delay_summary
from tabflow.plans.modelling import fit_ensemble, load_ensemble
from tabflow.sources.csv import read_csv, write_csv


def folder() -> str:
    return tempfile.mkdtemp(prefix="tabflow-test-") + "/table"


def test_csv_keeps_white_space_and_line_breaks(spark):
    rows = [(1, "Evening "), (2, " a, \"b\" "), (3, "two\nlines"), (4, None)]
    path = folder()
    table = spark.createDataFrame(rows, "id long, text string")
    write_csv(table, path)
    assert sorted(tuple(r) for r in read_csv(spark, path, table.schema).collect()) == rows


def test_correlation_of_columns_in_small_units(spark):
    table = spark.range(50).select((F.col("id") * 1e-9).alias("a"), (F.col("id") * -3e-8).alias("b"), F.lit(0.1).alias("same"))
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(table, table.columns).collect()}
    assert found["a", "b"] == pytest.approx(-1) and found["a", "a"] == pytest.approx(1)
    assert found["a", "same"] is None and found["same", "same"] is None


def test_copies_collapse_without_sorting(spark, small_dir, capsys):
    airline_delay_summary(spark, small_dir).explain()
    assert "HashAggregate" in (plan := capsys.readouterr().out) and "SortAggregate" not in plan


def test_every_category_gets_a_column(spark):
    table = spark.range(1200).select("id", F.concat(F.lit("v"), "id").alias("c"))
    wide = one_hot(table, ["c"])
    assert len(wide.columns) == 1201
    assert wide.where("id = 7").select("c_v7", "c_v8").first() == (1, 0)


@pytest.fixture(scope="module")
def repeated(spark):
    """Training rows whose ids repeat while other columns differ."""
    x = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 100
    table = spark.range(400).select((F.col("id") / 4).cast("long").alias("flight_id"), x(1).alias("a"), x(2).alias("b"), F.lit(1.0).alias("one"),
                                    F.pmod("id", F.lit(3)).cast("int").alias("fold"), x(3).alias("noise"))
    return table.withColumn("Arr_Delay", 3 * F.col("a") - F.col("b") + F.col("noise")).drop("noise").checkpoint()


def test_ensemble_learns_from_each_row_once_and_can_be_kept(spark, repeated):
    ensemble = fit_ensemble(repeated, ["a", "b"], minutes=5, k=3)
    assert len(ensemble.members) == 2
    assert ensemble.oof.select(repeated.columns).exceptAll(repeated).count() == 0 and ensemble.oof.count() == 400
    path = folder()
    ensemble.save(path)
    both = load_ensemble(spark, path).predict(ensemble.predict(repeated, "before"), "after")
    assert both.where("abs(before - after) > 1e-9 or after is null").count() == 0


def test_ranking_rows_needs_no_sort_and_hashes_each_row_once(spark, capsys):
    rows = spark.range(3000).withColumnRenamed("id", "flight_id")
    copies = rows.unionByName(rows.limit(40)).unionByName(spark.createDataFrame([(None,)], "flight_id long"))
    ids = [r[0] for r in copies.where("flight_id IS NOT NULL").collect()]
    wanted = sorted(ids, key=lambda i: (hashlib.md5(f"42:sample:{i}".encode()).hexdigest(), i))[:round(0.4 * len(ids))]
    taken = sample_exact(copies, 0.4)
    assert sorted(r[0] for r in taken.collect()) == sorted(wanted)
    sample_exact(rows, 0.4).explain("simple")
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and plan.count("md5(") == 1
