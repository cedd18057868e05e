"""Large CSV files with line breaks in quoted fields, read by many tasks.

Whether a line break ends a record depends on the quotes before it: outside a quoted field
their number is even. A first pass counts the quotes of every byte range, and the counts of
the ranges before it tell each range whether it begins inside a field. A second pass then
joins the lines of each record, and Spark parses the records. Two ranges share a record at
most at their border; its pieces are put together by a small aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

RANGE = ["file", "block"]
# A quote inside text, with neither a comma, another quote nor the line's end beside it: it belongs to a field without quotes.
STRAY_QUOTE = r'[^,"]"[^,"\r]'


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines in file order within each byte range, named by ``file`` and ``block``."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def quote_survey(lines: DataFrame) -> DataFrame:
    """For each byte range: whether it begins ``inside`` a quoted field and ``ends`` in one, whether any of its lines is
    ``broken`` (part of a longer record, or not to be split by Spark's own line reader), and whether a quote is ``stray``."""
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"')))
    broken = (quotes % 2 == 1) | F.col("value").contains("\r") | ((F.trim("value") == "") & (F.col("value") != ""))
    ranges = lines.groupBy(*RANGE).agg(F.sum(quotes).alias("quotes"), F.max(broken).alias("broken"),
                                       F.max(F.col("value").rlike(STRAY_QUOTE)).alias("stray"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    return ranges.select(*RANGE, ((so_far - F.col("quotes")) % 2 == 1).alias("inside"), (so_far % 2 == 1).alias("ends"), "broken", "stray")


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records (``place`` null), and the pieces of those that cross a range's border: 0 goes on with a record
    of an earlier range, 1 begins one. ``header`` marks the first record of a file."""
    here, inside, place, first = None, False, None, False
    parts, out = [], []

    def put(whole: bool) -> None:
        out.append(("\n".join(parts), *here, None if whole and place == 1 else place, first))
        parts.clear()

    for batch in batches:
        for text, file, block, begins_inside in zip(*(c.to_pylist() for c in batch.columns)):
            if here != (file, block):
                if parts:
                    put(False)
                if begins_inside is None:
                    raise RuntimeError(f"{file} was divided anew while it was read; read it again")
                here, inside, place, first = (file, block), begins_inside, 0 if begins_inside else 1, block == 0
            parts.append(text)
            inside ^= text.count('"') % 2 == 1
            if not inside:
                put(True)
                place, first = 1, False
        yield _record_batch(out)
        out.clear()
    if parts:
        put(False)
        yield _record_batch(out)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"record": pa.string(), "file": pa.string(), "block": pa.int64(), "place": pa.int32(), "header": pa.bool_()}
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def csv_records(lines: DataFrame, survey: DataFrame) -> DataFrame:
    """The records of all files as text, without headers and empty lines."""
    marked = lines.join(F.broadcast(survey.select(*RANGE, "inside")), RANGE, "left").select("value", *RANGE, "inside")
    joined = marked.mapInArrow(join_lines, "record string, file string, block long, place int, header boolean")
    records = joined.where("place IS NULL AND NOT header").select("record")
    if not survey.where("inside").isEmpty():
        order = Window.partitionBy("file").orderBy("block", "place")
        pieces = joined.where("place IS NOT NULL").withColumn("n", F.sum("place").over(order))
        whole = pieces.groupBy("file", "n").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("p"), F.max("header").alias("header"))
        records = records.unionByName(whole.where("NOT header").select(F.array_join("p.record", "\n").alias("record")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_large_csv(spark: SparkSession, path: str, whole_files: DataFrame, options: dict[str, str]) -> DataFrame:
    """The rows of ``whole_files``, which reads each file of ``path`` in one task, read by a task for each byte range.

    Lines end with a line feed, or a carriage return before it. Files of one range, and those
    with quotes inside fields that have none around them, are left to ``whole_files``."""
    lines = file_lines(spark, path)
    survey = materialize(quote_survey(lines), "csv-ranges")
    last = F.max_by("ends", "block")
    files = survey.groupBy("file").agg(F.count("*").alias("ranges"), last.alias("ends"), F.max("broken").alias("broken"), F.max("stray").alias("stray"))
    found = files.agg(F.max("ranges").alias("ranges"), F.max("broken").alias("broken"), F.max(F.col("stray") | F.col("ends")).alias("unclear")).first()
    if (found["ranges"] or 0) < 2 or found["unclear"]:
        return whole_files
    if not found["broken"]:
        return spark.read.schema(whole_files.schema).options(**{**options, "multiLine": "false", "lineSep": "\n"}).csv(path)
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in whole_files.columns)
    return csv_records(lines, survey).select(F.from_csv("record", fields, {**options, "header": "false"}).alias("r")).select("r.*")
