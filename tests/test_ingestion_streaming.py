import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabflow.plans import ingestion as I
from tabflow.sources.csv import read_csv, write_csv
from tabflow.sources.tables import FLIGHT_LEGS_SCHEMA, read_flights
from tabflow.streaming import feeds
from tests.frames import assert_same_rows

SQL_BACKED = [
    (I.ingest_flight_legs, I.INGEST_FLIGHT_LEGS_SQL),
    (I.ingest_airport_weather, I.INGEST_AIRPORT_WEATHER_SQL),
    (I.ingest_airport_geo, I.INGEST_AIRPORT_GEO_SQL),
    (I.profile_raw_tables, I.PROFILE_RAW_TABLES_SQL),
    (feeds.stream_daily_departures, feeds.STREAM_DAILY_DEPARTURES_SQL),
    (feeds.stream_upsert_flight_legs, feeds.STREAM_UPSERT_FLIGHT_LEGS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_BACKED, ids=[q.__name__ for q, _ in SQL_BACKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_csv_tokens_and_quotes(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "t.csv")
    with open(path, "w") as fh:
        fh.write('n,s\n1,"x ""y"", z"\nNA,plain\n,\n')
    df = read_csv(spark, path, schema=__import__("pyspark.sql.types", fromlist=["x"]).StructType.fromJson(
        {"type": "struct", "fields": [{"name": "n", "type": "double", "nullable": True, "metadata": {}}]}))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(1.0, 'x "y", z'), (None, "plain"), (None, None)]


def test_stream_restart_and_replay_equal_batch(spark, small_dir, duck_small):
    src = tempfile.mkdtemp(prefix="feed-")
    f = read_flights(spark, small_dir)
    halves = f.randomSplit([0.5, 0.5], seed=7)
    halves[0].coalesce(1).write.parquet(os.path.join(src, "a"))
    out = tempfile.mkdtemp(prefix="stream-")
    target, ckpt = os.path.join(out, "t"), os.path.join(out, "c")
    # First run sees half the feed, a restart sees the rest; the result equals the batch query.
    feeds.run_daily_departures(spark, os.path.join(src, "*"), target, ckpt)
    halves[1].coalesce(1).write.parquet(os.path.join(src, "b"))
    feeds.run_daily_departures(spark, os.path.join(src, "*"), target, ckpt)
    got = spark.read.schema(feeds.DEPARTURES_SCHEMA).parquet(target)
    assert_same_rows(got, duck_small, feeds.STREAM_DAILY_DEPARTURES_SQL)
    up_target, up_ckpt = os.path.join(out, "u"), os.path.join(out, "uc")
    feeds.run_upsert(spark, os.path.join(src, "*"), up_target, up_ckpt, max_files_per_trigger=1)
    feeds.run_upsert(spark, os.path.join(src, "*"), up_target, up_ckpt)
    legs = spark.read.schema(feeds.upsert_schema()).parquet(up_target).select(*feeds.UPSERT_COLUMNS)
    assert_same_rows(legs, duck_small, feeds.STREAM_UPSERT_FLIGHT_LEGS_SQL)


def test_prepared_roundtrip_keeps_values(spark, small_dir):
    from tabflow.plans.preparation import build_feature_table, read_raw
    prepared = build_feature_table(*read_raw(spark, small_dir))
    back = I.roundtrip_csv(prepared, os.path.join(tempfile.mkdtemp(prefix="rt-"), "p"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in prepared.schema]
    assert back.exceptAll(prepared).count() == 0 and prepared.exceptAll(back).count() == 0
