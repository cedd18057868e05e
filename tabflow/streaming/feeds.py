"""The flight feed read as a stream.

``run_daily_departures``: per (departure airport, day) counts of distinct legs
and of delayed legs. Re-sent copies are removed by streaming de-duplication on
flight_id; no watermark is set, because late legs (arriving after later dates)
must still count in their own day, so the de-duplication state keeps every id —
the RocksDB state store keeps it on local disk of the executors and in the
checkpoint, not in memory. The output is small (airports x days), so every
micro-batch rewrites it whole from the aggregation state (complete mode), which
makes a replayed batch harmless.

``run_upsert``: each micro-batch is merged into a target table by flight_id
(new ids inserted, known ids replaced), rewriting only touched date partitions.

Both keep progress in a checkpoint folder: after a stop, a restart resumes from
the last committed batch; a batch that is replayed writes the same rows again,
so the outputs never hold duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.scalars import parse_iso_date
from tabflow.session import work_dir
from tabflow.sources.ingest import upsert_by_key
from tabflow.sources.tables import FLIGHT_LEGS_SCHEMA, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

UPSERT_COLUMNS = FLIGHT_LEGS_SCHEMA.fieldNames()
DEPARTURES_SCHEMA = T.StructType([
    T.StructField("Dep_Airport", T.StringType()), T.StructField("FlightDate", T.DateType()),
    T.StructField("departures", T.LongType()), T.StructField("delayed", T.LongType())])


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBackedStateStoreProvider" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of new Parquet files. ``source`` is a folder that files
    are added to, or a single file (its folder is watched for that name)."""
    reader = spark.readStream.schema(FLIGHT_LEGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not any(ch in source for ch in "*?[") and not _is_dir(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def daily_departures(feed: DataFrame) -> DataFrame:
    legs = (feed.select("flight_id", "Dep_Airport", parse_iso_date(F.col("FlightDate")).alias("FlightDate"),
                        "Dep_Delay_Tag")
            .dropDuplicates(["flight_id"]))
    return legs.groupBy("Dep_Airport", "FlightDate").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(F.col("Dep_Delay_Tag") == 1, 1)).alias("delayed"))


def run_daily_departures(spark: SparkSession, source: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process all input available now into ``target`` and stop."""
    _use_rocksdb(spark)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.select(*DEPARTURES_SCHEMA.fieldNames()).write.mode("overwrite").parquet(target)

    q = (daily_departures(feed_stream(spark, source, max_files_per_trigger)).writeStream
         .outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", os.path.join(checkpoint, "state"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Merge all input available now into ``target`` by flight_id and stop."""
    staging = os.path.join(checkpoint, "_staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*UPSERT_COLUMNS)
        upsert_by_key(batch.sparkSession, rows, target, "flight_id", "FlightDate", staging)

    q = (feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge)
         .option("checkpointLocation", os.path.join(checkpoint, "state"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def upsert_schema() -> T.StructType:
    return FLIGHT_LEGS_SCHEMA


def stream_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and delayed departures per airport-day, maintained from the feed
    read as a stream."""
    out = work_dir(spark, "stream_daily_departures")
    target = os.path.join(out, "departures")
    run_daily_departures(spark, table_path(data_dir, "flight_legs"), target, os.path.join(out, "checkpoint"))
    return spark.read.schema(DEPARTURES_SCHEMA).parquet(target).select(*DEPARTURES_SCHEMA.fieldNames())


STREAM_DAILY_DEPARTURES_SQL = """
SELECT Dep_Airport, CAST(FlightDate AS DATE) AS FlightDate, count(DISTINCT flight_id) AS departures,
       count(DISTINCT CASE WHEN Dep_Delay_Tag = 1 THEN flight_id END) AS delayed
FROM flight_legs GROUP BY 1, 2
"""


def stream_upsert_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per flight id, merged from the feed read as a stream."""
    out = work_dir(spark, "stream_upsert_flight_legs")
    target = os.path.join(out, "legs")
    run_upsert(spark, table_path(data_dir, "flight_legs"), target, os.path.join(out, "checkpoint"))
    return spark.read.schema(upsert_schema()).parquet(target).select(*UPSERT_COLUMNS)


STREAM_UPSERT_FLIGHT_LEGS_SQL = "SELECT DISTINCT * FROM flight_legs"
