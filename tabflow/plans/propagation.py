"""Delays that an aircraft carries from flight to flight, traced back to where they began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import floor_at_zero, time_label_order
from tabflow.plans.features import DISTINCT_LEGS_SQL, legs


def trace_sources(flights: DataFrame) -> DataFrame:
    """The legs of ``flights`` (one row per flight_id) that start with a delay of their aircraft's last leg, with
    ``minutes``, the ``source`` airport and the ``steps`` back to it.

    The source is the departure airport of the nearest earlier leg of that day without such a
    delay. It is null if there is none, if the aircraft is unknown, or if the aircraft did not
    leave every airport on the way where it had landed."""
    f = flights.select("Tail_Number", "FlightDate", "flight_id", "Dep_Airport", "Arr_Airport", time_label_order(F.col("DepTime_label")).alias("time"),
                       F.coalesce(floor_at_zero(F.col("Delay_LastAircraft")), F.lit(0.0)).alias("minutes"))
    day = Window.partitionBy("Tail_Number", "FlightDate").orderBy(F.col("time").asc_nulls_last(), "flight_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = f.where("Tail_Number IS NOT NULL").withColumns({
        "place": F.row_number().over(day),
        "gap": (~F.col("Dep_Airport").eqNullSafe(F.lag("Arr_Airport").over(day))).cast("int")})
    known = known.withColumn("gaps", F.sum("gap").over(so_far))
    calm = F.when(F.col("minutes") == 0, F.struct("Dep_Airport", "place", "gaps"))
    hit = known.withColumn("calm", F.last(calm, ignorenulls=True).over(so_far)).where("minutes > 0")
    unbroken = F.col("gaps") == F.col("calm.gaps")
    traced = hit.select("Dep_Airport", "minutes", F.when(unbroken, F.col("calm.Dep_Airport")).alias("source"),
                        F.when(unbroken, F.col("place") - F.col("calm.place")).alias("steps"))
    unknown = f.where("Tail_Number IS NULL AND minutes > 0")
    return traced.unionByName(unknown.select("Dep_Airport", "minutes", F.lit(None).cast("string").alias("source"), F.lit(None).cast("int").alias("steps")))


def knock_on_delay_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each airport where carried delays began and each airport that they hit: the legs, the minutes
    and how many flights lie between on average."""
    flights = legs(spark, data_dir, "Tail_Number", "FlightDate", "DepTime_label", "Dep_Airport", "Arr_Airport", "Delay_LastAircraft")
    return trace_sources(flights).groupBy(F.col("source").alias("source_airport"), F.col("Dep_Airport").alias("hit_airport")).agg(
        F.count("*").alias("legs"), F.sum("minutes").alias("minutes"), F.avg("steps").alias("mean_steps"))


# Joins each hit leg with all earlier legs of the aircraft's day.
KNOCK_ON_DELAY_SOURCES_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
f AS (
  SELECT flight_id, Tail_Number, FlightDate, Dep_Airport, Arr_Airport, greatest(coalesce(Delay_LastAircraft, 0), 0) AS d,
         row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY
           CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END NULLS LAST, flight_id) AS n
  FROM legs),
s AS (
  SELECT h.flight_id, max(e.n) AS n FROM f h JOIN f e ON h.Tail_Number = e.Tail_Number AND h.FlightDate = e.FlightDate AND e.n < h.n
  WHERE h.d > 0 AND e.d = 0 GROUP BY 1),
broken AS (
  SELECT DISTINCT h.flight_id FROM f h JOIN s USING (flight_id)
  JOIN f a ON h.Tail_Number = a.Tail_Number AND h.FlightDate = a.FlightDate AND a.n >= s.n AND a.n < h.n
  JOIN f b ON h.Tail_Number = b.Tail_Number AND h.FlightDate = b.FlightDate AND b.n = a.n + 1
  WHERE a.Arr_Airport IS DISTINCT FROM b.Dep_Airport),
t AS (
  SELECT h.Dep_Airport AS hit_airport, h.d, o.Dep_Airport AS source_airport, CASE WHEN o.n IS NOT NULL THEN h.n - o.n END AS steps
  FROM f h LEFT JOIN s ON h.flight_id = s.flight_id AND h.flight_id NOT IN (SELECT flight_id FROM broken)
  LEFT JOIN f o ON o.Tail_Number = h.Tail_Number AND o.FlightDate = h.FlightDate AND o.n = s.n
  WHERE h.d > 0)
SELECT source_airport, hit_airport, count(*) AS legs, sum(d) AS minutes, avg(steps) AS mean_steps FROM t GROUP BY 1, 2
"""
