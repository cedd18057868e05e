"""Each flight's aircraft history and airport traffic, kept current while the feed streams in.

A leg's features depend on its own day alone: the aircraft's earlier legs and the airport's
departures. Each batch is merged by id into a table of legs, and the days that it touches are
computed anew from that table and replaced in the output. A late leg thus corrects its whole
day, and a leg sent again, or a batch repeated after a stop, changes nothing. No state is held
between batches but the two tables, so the work follows the days that change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.scalars import floor_at_zero, nan_to_null, parse_iso_date, time_label_order
from tabflow.operators.cleaning import clip_columns
from tabflow.operators.sequence import add_group_count, add_sequence_features
from tabflow.session import work_dir
from tabflow.sources.ingest import upsert_by_key
from tabflow.sources.tables import table_path
from tabflow.streaming.feeds import feed_stream

LEGS = "flight_id bigint, FlightDate date, Tail_Number string, Dep_Airport string, DepTime_label string, Delay_LastAircraft double"
ITINERARIES = ("flight_id bigint, Tail_Number string, FlightDate date, Dep_Airport string, Flight_Order int, "
               "PreviousFlights_Delay double, Daily_Departure_Count bigint")


def itinerary_features(legs: DataFrame) -> DataFrame:
    """Place in the aircraft's day, delay of its earlier legs and departures of the airport's day, for
    one row per flight."""
    f = legs.withColumn("Delay_LastAircraft", floor_at_zero(nan_to_null(F.col("Delay_LastAircraft"))))
    f = clip_columns(f, ["Delay_LastAircraft"], 0, 120).withColumn("DepTime_order", time_label_order(F.col("DepTime_label")))
    return add_group_count(add_sequence_features(f)).select(
        "flight_id", "Tail_Number", "FlightDate", "Dep_Airport", "Flight_Order", "PreviousFlights_Delay", "Daily_Departure_Count")


def run_itineraries(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the table ``target`` up to date with all input available now, and stop. ``checkpoint`` keeps the
    legs and the progress: the next run goes on from there."""
    kept = os.path.join(checkpoint, "legs")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.withColumn("FlightDate", parse_iso_date(F.col("FlightDate"))).select("flight_id", "FlightDate", "Tail_Number", "Dep_Airport", "DepTime_label", "Delay_LastAircraft")
        if new.isEmpty():
            return
        upsert_by_key(session, new, kept, "flight_id", "FlightDate", os.path.join(checkpoint, "_staging"))
        days = [r[0] for r in new.select("FlightDate").distinct().collect()]
        touched = session.read.schema(LEGS).parquet(kept).where(F.col("FlightDate").isin(days))
        (itinerary_features(touched).repartitionByRange("FlightDate", "flight_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("FlightDate").parquet(target))

    query = (feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(update)
             .option("checkpointLocation", os.path.join(checkpoint, "state")).trigger(availableNow=True).start())
    query.awaitTermination()


def read_itineraries(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.schema(ITINERARIES).parquet(target)
    return rows.select("flight_id", "Tail_Number", "FlightDate", "Dep_Airport", "Flight_Order", "PreviousFlights_Delay", "Daily_Departure_Count")


def stream_itinerary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its aircraft's history and its airport's traffic of the day, from the feed read as a stream."""
    out = work_dir(spark, "stream-itineraries")
    run_itineraries(spark, table_path(data_dir, "flight_legs"), os.path.join(out, "itineraries"), os.path.join(out, "checkpoint"))
    return read_itineraries(spark, os.path.join(out, "itineraries"))


STREAM_ITINERARY_FEATURES_SQL = """
WITH f AS (
  SELECT DISTINCT flight_id, Tail_Number, CAST(FlightDate AS DATE) AS FlightDate, Dep_Airport,
         CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END AS o,
         CASE WHEN NOT isnan(Delay_LastAircraft) THEN least(greatest(Delay_LastAircraft, 0), 120) END AS d
  FROM flight_legs)
SELECT flight_id, Tail_Number, FlightDate, Dep_Airport, CAST(CASE WHEN Tail_Number IS NOT NULL THEN row_number() OVER w END AS INTEGER) AS Flight_Order,
       CASE WHEN Tail_Number IS NULL OR d IS NULL THEN 0.0
            ELSE coalesce(sum(d) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS PreviousFlights_Delay,
       count(Tail_Number) OVER (PARTITION BY FlightDate, Dep_Airport) AS Daily_Departure_Count
FROM f WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY o NULLS LAST, flight_id)
"""
