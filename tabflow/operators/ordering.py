"""Global ordering with positions, without a single-partition window.

The rows are range-partitioned and sorted by ``order`` (Spark samples the keys to
pick balanced ranges); each row's partition id and id inside the partition are
written out with it, so they stay fixed.
Each partition's row count (one number per partition) gives its offset, and a
row's position is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize

_PID = "__pid"
_MID = "__mid"


def add_global_position(df: DataFrame, order: list[Column], out_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (bigint)."""
    return _positions(df.orderBy(*order), df.columns, out_col)


def add_row_index(df: DataFrame, out_col: str = "row_index") -> DataFrame:
    """Add a 1-based index in the rows' current partition order, without a sort or
    a shuffle: numbers any number of rows whose order does not matter (copies of
    one record) without gathering them into one task."""
    return _positions(df, df.columns, out_col)


def _positions(ordered: DataFrame, columns: list[str], out_col: str) -> DataFrame:
    spark = ordered.sparkSession
    marked = materialize(ordered.withColumn(_PID, F.spark_partition_id())
                         .withColumn(_MID, F.monotonically_increasing_id()), "positions")
    counts = marked.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"), F.min(_MID).alias("first")).collect()
    shifts, run = [], 0
    for r in sorted(counts, key=lambda r: r[_PID]):
        shifts.append((r[_PID], run - r["first"] + 1))
        run += r["n"]
    shift_df = spark.createDataFrame(shifts, f"{_PID} int, __shift bigint")
    joined = marked.join(F.broadcast(shift_df), _PID)
    return joined.select(*columns, (F.col("__shift") + F.col(_MID)).cast("bigint").alias(out_col))
