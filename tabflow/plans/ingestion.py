"""Ingestion, profiling and file round-trip queries.

The ingestion queries run the jobs of ``tabflow.sources.ingest`` into a fresh
folder under the session's checkpoint folder and return the written tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.profiling import STATISTICS, describe_numeric
from tabflow.session import work_dir
from tabflow.sources import ingest
from tabflow.sources.csv import read_csv_inferred, write_csv
from tabflow.sources.tables import (FLIGHT_NUMERIC_COLUMNS, SCHEMAS, WEATHER_NUMERIC_COLUMNS, read_flights, read_geo,
                                    read_table, read_weather, table_path)
from tabflow.plans.preparation import build_feature_table, read_raw


def ingest_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed flight legs, one row per flight_id, written partitioned by date."""
    out = work_dir(spark, "ingest_flight_legs")
    return ingest.ingest_flight_legs(spark, read_flights(spark, data_dir), os.path.join(out, "clean"),
                                     os.path.join(out, "quarantine"), os.path.join(out, "_staging"))


INGEST_FLIGHT_LEGS_SQL = """
SELECT DISTINCT flight_id, CAST(FlightDate AS DATE) AS FlightDate, Day_Of_Week, Airline, Tail_Number, Dep_Airport,
       Dep_CityName, DepTime_label, Dep_Delay, Dep_Delay_Tag, Arr_Airport, Arr_CityName,
       CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay END AS Arr_Delay, Flight_Duration, Delay_Carrier,
       Delay_Weather, Delay_NAS, Delay_Security,
       CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft END AS Delay_LastAircraft
FROM flight_legs
WHERE flight_id IS NOT NULL AND Dep_Airport IS NOT NULL AND Arr_Airport IS NOT NULL
  AND Dep_Airport <> Arr_Airport
  AND regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(FlightDate AS DATE) IS NOT NULL
"""


def ingest_airport_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per airport and day, re-sent reports resolved by averaging."""
    out = work_dir(spark, "ingest_airport_weather")
    return ingest.ingest_airport_weather(spark, read_weather(spark, data_dir), os.path.join(out, "clean"),
                                         os.path.join(out, "quarantine"))


INGEST_AIRPORT_WEATHER_SQL = """
WITH g AS (SELECT DISTINCT * FROM airport_weather
           WHERE airport_id IS NOT NULL AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_cast(time AS DATE) IS NOT NULL)
SELECT airport_id, CAST(time AS DATE) AS day,
       avg(CASE WHEN isnan(tavg) THEN NULL ELSE tavg END) AS tavg,
       avg(CASE WHEN isnan(tmin) THEN NULL ELSE tmin END) AS tmin,
       avg(CASE WHEN isnan(tmax) THEN NULL ELSE tmax END) AS tmax,
       avg(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS prcp,
       avg(CASE WHEN isnan(snow) THEN NULL ELSE snow END) AS snow,
       avg(CASE WHEN isnan(wdir) THEN NULL ELSE wdir END) AS wdir,
       avg(CASE WHEN isnan(wspd) THEN NULL ELSE wspd END) AS wspd,
       avg(CASE WHEN isnan(pres) THEN NULL ELSE pres END) AS pres,
       count(*) AS reports
FROM g GROUP BY 1, 2
"""


def ingest_airport_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """One airport row per code, the most complete record kept."""
    out = work_dir(spark, "ingest_airport_geo")
    return ingest.ingest_airport_geo(spark, read_geo(spark, data_dir), os.path.join(out, "clean"),
                                     os.path.join(out, "quarantine"), os.path.join(out, "duplicates"))


INGEST_AIRPORT_GEO_SQL = """
WITH g AS (SELECT * REPLACE (upper(trim(IATA_CODE)) AS IATA_CODE) FROM airport_geo),
r AS (SELECT *, row_number() OVER (PARTITION BY IATA_CODE ORDER BY
        (CASE WHEN STATE IS NULL THEN 0 ELSE 1 END + CASE WHEN LATITUDE IS NULL THEN 0 ELSE 1 END
         + CASE WHEN LONGITUDE IS NULL THEN 0 ELSE 1 END) DESC, AIRPORT, CITY, STATE, LATITUDE, LONGITUDE) AS rn,
        count(*) OVER (PARTITION BY IATA_CODE) AS records
      FROM g WHERE IATA_CODE IS NOT NULL AND length(IATA_CODE) > 0)
SELECT IATA_CODE, AIRPORT, CITY, STATE, LATITUDE, LONGITUDE, records FROM r WHERE rn = 1
"""


def load_exports(spark: SparkSession, export_dir: str, out_dir: str) -> None:
    """Load the headed CSV exports ``<table>.csv`` of flights, weather and airports into typed Parquet
    tables in ``out_dir``, where every job can read them. Fails if an export lacks a column."""
    for name in SCHEMAS:
        read_table(spark, export_dir, name, "csv").write.mode("overwrite").parquet(table_path(out_dir, name))


def profile_rows(spark: SparkSession, flights: DataFrame, weather: DataFrame) -> DataFrame:
    rows = [("flight_legs", *r) for r in describe_numeric(flights, FLIGHT_NUMERIC_COLUMNS)]
    rows += [("airport_weather", *r) for r in describe_numeric(weather, WEATHER_NUMERIC_COLUMNS)]
    return spark.createDataFrame(rows, "table_name string, column_name string, statistic string, value double")


def write_profiles(profile: DataFrame, out_dir: str) -> None:
    """One headed CSV per table: statistic labels as rows, columns as columns."""
    for table in [r[0] for r in profile.select("table_name").distinct().collect()]:
        wide = (profile.where(F.col("table_name") == table).groupBy("statistic").pivot("column_name")
                .agg(F.first("value")))
        order = F.array_position(F.array(*[F.lit(s) for s in STATISTICS]), F.col("statistic"))
        write_csv(wide.orderBy(order).coalesce(1), os.path.join(out_dir, f"profile_{table}"))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric raw column."""
    profile = profile_rows(spark, read_flights(spark, data_dir), read_weather(spark, data_dir))
    write_profiles(profile, work_dir(spark, "profiles"))
    return profile


def _profile_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        stats = [("count", f"CAST(count({v}) AS DOUBLE)"), ("mean", f"avg({v})"),
                 ("std", f"CASE WHEN count({v}) > 1 THEN stddev_samp({v}) END"), ("min", f"min({v})"),
                 ("25%", f"quantile_cont({v}, 0.25)"), ("50%", f"quantile_cont({v}, 0.5)"),
                 ("75%", f"quantile_cont({v}, 0.75)"), ("max", f"max({v})")]
        for name, e in stats:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{name}' AS statistic, "
                         f"{e} AS value FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_TABLES_SQL = (_profile_sql("flight_legs", FLIGHT_NUMERIC_COLUMNS) + "\nUNION ALL\n"
                          + _profile_sql("airport_weather", WEATHER_NUMERIC_COLUMNS))


def roundtrip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder and read it back with inferred types,
    cast to the written types where inference chose a different one."""
    write_csv(df, path)
    back = read_csv_inferred(df.sparkSession, path)
    types = {f.name: f.dataType for f in df.schema.fields}
    return back.select(*[F.col(c).cast(types[c]).alias(c) if back.schema[c].dataType != types[c]
                         else F.col(c) for c in df.columns])


def prepared_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared feature table after a write to CSV and a read back."""
    prepared = build_feature_table(*read_raw(spark, data_dir))
    back = roundtrip_csv(prepared, os.path.join(work_dir(spark, "prepared_csv"), "prepared"))
    return back.select("flight_id", "FlightDate", "Arr_Delay", "Flight_Order", "PreviousFlights_Delay",
                       "Daily_Departure_Count", "TempDiff")
