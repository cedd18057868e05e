"""Schemas of the three raw tables of the flight-delay workload and their readers.

Reading with an explicit schema avoids inference passes over the data and fixes the
types jobs rely on; a file with a missing or mistyped column fails at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabflow.sources.csv import read_csv

FLIGHT_LEGS_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("FlightDate", T.StringType()),
    T.StructField("Day_Of_Week", T.LongType()),
    T.StructField("Airline", T.StringType()),
    T.StructField("Tail_Number", T.StringType()),
    T.StructField("Dep_Airport", T.StringType()),
    T.StructField("Dep_CityName", T.StringType()),
    T.StructField("DepTime_label", T.StringType()),
    T.StructField("Dep_Delay", T.LongType()),
    T.StructField("Dep_Delay_Tag", T.LongType()),
    T.StructField("Arr_Airport", T.StringType()),
    T.StructField("Arr_CityName", T.StringType()),
    T.StructField("Arr_Delay", T.DoubleType()),
    T.StructField("Flight_Duration", T.LongType()),
    T.StructField("Delay_Carrier", T.LongType()),
    T.StructField("Delay_Weather", T.LongType()),
    T.StructField("Delay_NAS", T.LongType()),
    T.StructField("Delay_Security", T.LongType()),
    T.StructField("Delay_LastAircraft", T.DoubleType()),
])

AIRPORT_WEATHER_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("tavg", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("prcp", T.DoubleType()),
    T.StructField("snow", T.DoubleType()),
    T.StructField("wdir", T.DoubleType()),
    T.StructField("wspd", T.DoubleType()),
    T.StructField("pres", T.DoubleType()),
    T.StructField("airport_id", T.StringType()),
])

AIRPORT_GEO_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
])

SCHEMAS = {
    "flight_legs": FLIGHT_LEGS_SCHEMA,
    "airport_weather": AIRPORT_WEATHER_SCHEMA,
    "airport_geo": AIRPORT_GEO_SCHEMA,
}

# Numeric columns of the raw tables, in table order.
FLIGHT_NUMERIC_COLUMNS = [f.name for f in FLIGHT_LEGS_SCHEMA.fields
                          if isinstance(f.dataType, (T.LongType, T.DoubleType))]
WEATHER_NUMERIC_COLUMNS = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "pres"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one of the raw tables from ``data_dir`` with its declared schema: Parquet, or for
    ``file_format`` "csv" the headed CSV file or folder ``<name>.csv``."""
    if file_format == "csv":
        return read_csv(spark, os.path.join(data_dir, f"{name}.csv"), SCHEMAS[name]).select(*SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_legs")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_weather")


def read_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_geo")
