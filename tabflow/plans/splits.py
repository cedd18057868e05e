"""Sampling, splitting and fold queries over the flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators import sampling as X
from tabflow.sources.tables import read_flights


def sample_flights_exact(spark: SparkSession, data_dir: str, fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """Exactly round(fraction * n) seeded legs."""
    f = read_flights(spark, data_dir)
    return X.sample_exact(f, fraction, seed).select("flight_id", "FlightDate", "Dep_Airport", "Arr_Delay")


SAMPLE_FLIGHTS_EXACT_SQL = """
SELECT flight_id, FlightDate, Dep_Airport, Arr_Delay FROM (
  SELECT *, row_number() OVER (ORDER BY md5('42:sample:' || CAST(flight_id AS VARCHAR)), flight_id) AS rn,
         count(*) OVER () AS n
  FROM flight_legs)
WHERE rn <= round_even(0.4 * n, 0)
"""


def train_test_split(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Every leg labelled 'test' (ceil(0.3 n) seeded legs) or 'train'."""
    f = read_flights(spark, data_dir)
    return X.train_test_split(f, test_share, seed).select("flight_id", "Arr_Delay", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT flight_id, Arr_Delay, CASE WHEN rn <= ceil(n * 3 / 10) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT *, row_number() OVER (ORDER BY md5('42:split:' || CAST(flight_id AS VARCHAR)), flight_id) AS rn,
         count(*) OVER () AS n
  FROM flight_legs)
"""


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """A seeded fold in [0, k) for every leg, fixed by seed and flight id."""
    return X.kfold_assign(read_flights(spark, data_dir), k, seed).select("flight_id", "fold")


KFOLD_ASSIGN_SQL = """
SELECT flight_id,
       CAST(CAST(('0x' || substr(md5('42:fold:' || CAST(flight_id AS VARCHAR)), 1, 15)) AS BIGINT) % 8 AS INTEGER)
         AS fold
FROM flight_legs
"""


def cap_rows(spark: SparkSession, data_dir: str, max_rows: int = 1_000_000, seed: int = 42) -> DataFrame:
    """At most ``max_rows`` seeded legs (all of them when the table is smaller)."""
    return X.cap_rows(read_flights(spark, data_dir), max_rows, seed).select("flight_id", "Arr_Delay")


CAP_ROWS_SQL = """
SELECT flight_id, Arr_Delay FROM (
  SELECT *, row_number() OVER (ORDER BY md5('42:cap:' || CAST(flight_id AS VARCHAR)), flight_id) AS rn
  FROM flight_legs)
WHERE rn <= 1000000
"""
