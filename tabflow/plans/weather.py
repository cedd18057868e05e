"""Missing weather readings taken from the nearest airport that has them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.plans.ingestion import INGEST_AIRPORT_GEO_SQL, INGEST_AIRPORT_WEATHER_SQL
from tabflow.sources.ingest import ingest_airport_geo, ingest_airport_weather
from tabflow.sources.tables import WEATHER_NUMERIC_COLUMNS, read_geo, read_weather

EARTH_RADIUS_KM = 6371.0
BLOCK = 1000  # airports compared with all others at a time


def distance_km(lat1, lon1, lat2, lon2):
    """Great-circle distance between points given in radians."""
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def fill_from_nearest(days: DataFrame, airports: DataFrame, readings: list[str]) -> DataFrame:
    """One row per airport, day and reading: the airport's own value, else that of the nearest
    airport with one on that day (of equally near ones the smallest code), else NULL.

    ``days`` holds one row per airport_id and day, ``airports`` one per IATA_CODE with its position.
    Codes have three letters, so at most 17,576 positions go to the tasks; a task compares the
    airports of one day."""
    places = airports.select("IATA_CODE", "LATITUDE", "LONGITUDE").toPandas().sort_values("IATA_CODE", ignore_index=True)
    codes = places["IATA_CODE"].to_numpy()
    lat, lon = np.radians(places["LATITUDE"].to_numpy(float)), np.radians(places["LONGITUDE"].to_numpy(float))

    def fill(day: pd.DataFrame) -> pd.DataFrame:
        own = day.set_index("airport_id").reindex(codes)
        tables = []
        for reading in readings:
            values = own[reading].to_numpy(float)
            have, source, km = np.flatnonzero(~np.isnan(values)), np.arange(len(codes)), np.zeros(len(codes))
            gaps = np.flatnonzero(np.isnan(values)) if len(have) else []
            for start in range(0, len(gaps), BLOCK):
                some = gaps[start:start + BLOCK]
                apart = distance_km(lat[some, None], lon[some, None], lat[have], lon[have])
                nearest = apart.argmin(axis=1)
                source[some], km[some] = have[nearest], apart[np.arange(len(some)), nearest]
            known = len(have) > 0
            tables.append(pd.DataFrame({"airport_id": codes, "day": day["day"].iloc[0], "reading": reading, "value": values[source],
                                        "source_airport": codes[source] if known else None, "distance_km": km if known else None}))
        return pd.concat(tables).astype({"distance_km": float})

    filled = days.select("airport_id", "day", *readings).groupBy("day").applyInPandas(
        fill, "airport_id string, day date, reading string, value double, source_airport string, distance_km double")
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return filled.select("airport_id", "day", "reading", number("value"), "source_airport", number("distance_km"))


def nearest_airport_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather of every airport with a known position on every day, gaps filled from the nearest airport."""
    airports = ingest_airport_geo(spark, read_geo(spark, data_dir)).where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL")
    return fill_from_nearest(ingest_airport_weather(spark, read_weather(spark, data_dir)), airports, WEATHER_NUMERIC_COLUMNS)


NEAREST_AIRPORT_WEATHER_SQL = f"""
WITH airports AS (SELECT IATA_CODE AS code, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon
                  FROM ({INGEST_AIRPORT_GEO_SQL}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
days AS MATERIALIZED ({INGEST_AIRPORT_WEATHER_SQL}),
known AS (UNPIVOT (SELECT * EXCLUDE (reports) FROM days) ON {", ".join(WEATHER_NUMERIC_COLUMNS)} INTO NAME reading VALUE value),
sources AS (SELECT k.*, lat, lon FROM known k JOIN airports ON airport_id = code),
wanted AS (SELECT code, lat, lon, day, reading FROM airports, (SELECT DISTINCT day FROM days),
           (SELECT unnest({WEATHER_NUMERIC_COLUMNS}) AS reading)),
gaps AS (SELECT * FROM wanted w ANTI JOIN sources s ON s.airport_id = w.code AND s.day = w.day AND s.reading = w.reading),
near AS (SELECT g.code, g.day, g.reading, min({{'km': 2 * 6371 * asin(sqrt(least(1, sin((s.lat - g.lat) / 2) ^ 2
                + cos(g.lat) * cos(s.lat) * sin((s.lon - g.lon) / 2) ^ 2))), 'code': s.airport_id, 'value': s.value}}) AS n
         FROM gaps g LEFT JOIN sources s ON s.day = g.day AND s.reading = g.reading GROUP BY ALL)
SELECT airport_id, day, reading, value, airport_id AS source_airport, CAST(0 AS DOUBLE) AS distance_km FROM sources
UNION ALL SELECT code, day, reading, n.value, n.code, n.km FROM near
"""
