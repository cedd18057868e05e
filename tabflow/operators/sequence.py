"""Per-aircraft-day sequence features and per-airport-day counts.

Sequence numbers and prior-delay sums need an order inside each (aircraft, day),
so they are window functions over small groups (an aircraft flies a handful of
legs a day). Rows without an aircraft form no group: they are kept out of the
window (one day's unknown-aircraft rows would otherwise become one oversized
partition) and get NULL order and a zero sum.

A group can still be huge: a re-sent record copied a million times, or a
placeholder aircraft code. One pre-aggregated count finds groups above
``HOT_GROUP_ROWS``; only their rows take a second path, where copies collapse to
one row with a multiplicity, rows are range-partitioned by (group, order) and
written out, running counts and sums inside each slice get the slice's offset,
and copies are expanded again in chunks spread over tasks.

Per-airport-day counts are a pre-aggregated group-by joined back, not a window,
so a hub holding a large share of the legs never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null, time_label_order
from tabflow.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast
from tabflow.session import materialize

# Groups larger than this take the sliced path.
HOT_GROUP_ROWS = 100_000
# Copies of one row expanded per task at a time on the sliced path.
COPY_CHUNK = 100_000


def add_time_order(df: DataFrame, label_col: str = "DepTime_label", out_col: str = "DepTime_order") -> DataFrame:
    return df.withColumn(out_col, time_label_order(F.col(label_col)))


def add_sequence_features(df: DataFrame, group_cols=("Tail_Number", "FlightDate"),
                          order_cols=("DepTime_order",), key: str = "flight_id",
                          value_col: str = "Delay_LastAircraft", tie_cols=(),
                          order_out: str = "Flight_Order",
                          prior_sum_out: str = "PreviousFlights_Delay",
                          hot_group_rows: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group and the sum of
    ``value_col`` over the group's earlier rows.

    Order: ``order_cols`` ascending with NULLs last, then ``key``, then
    ``tie_cols`` (identical rows take consecutive places). The prior sum skips
    NULL and NaN values, is 0 for the first row, and is also 0 when the row's own
    value is missing. A row with a NULL group column gets NULL position, sum 0.
    Groups with more than ``hot_group_rows`` rows (default ``HOT_GROUP_ROWS``)
    are numbered without gathering them into one task.
    """
    group_cols = list(group_cols)
    limit = HOT_GROUP_ROWS if hot_group_rows is None else hot_group_rows
    has_key = F.lit(True)
    for g in group_cols:
        has_key = has_key & F.col(g).isNotNull()
    ordering = [F.col(c).asc_nulls_last() for c in [*order_cols, key, *tie_cols]]
    grouped_rows = df.where(has_key)
    ungrouped = df.where(~has_key).select(
        *df.columns, F.lit(None).cast("int").alias(order_out), F.lit(0.0).alias(prior_sum_out))
    hot = (grouped_rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__rows"))
           .where(F.col("__rows") > limit).select(*group_cols, F.lit(True).alias("__hot")))
    if hot.count() == 0:
        return _window_sequence(grouped_rows, group_cols, ordering, value_col, order_out,
                                prior_sum_out).unionByName(ungrouped)
    marked = grouped_rows.join(checked_broadcast(hot), group_cols, "left")
    normal = _window_sequence(marked.where(F.col("__hot").isNull()).select(*df.columns), group_cols, ordering,
                              value_col, order_out, prior_sum_out)
    heavy = _sliced_sequence(marked.where(F.col("__hot")).select(*df.columns), group_cols, ordering, value_col,
                             order_out, prior_sum_out)
    return normal.unionByName(heavy).unionByName(ungrouped)


def _window_sequence(rows: DataFrame, group_cols, ordering, value_col, order_out, prior_sum_out) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*ordering)
    v = nan_to_null(F.col(value_col))
    prior = F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return rows.select(
        *rows.columns,
        F.row_number().over(w).cast("int").alias(order_out),
        F.when(v.isNull(), F.lit(0.0)).otherwise(F.coalesce(prior, F.lit(0.0))).cast("double").alias(prior_sum_out))


def _sliced_sequence(rows: DataFrame, group_cols, ordering, value_col, order_out, prior_sum_out) -> DataFrame:
    """Positions and prior sums for very large groups (see the module notes)."""
    cols = rows.columns
    v = nan_to_null(F.col(value_col)).cast("double")
    # Copies collapse to one row with a multiplicity (combined map-side).
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    # Remaining columns break ties so the order of distinct rows is total.
    rest = [F.col(c).asc_nulls_last() for c in cols]
    sliced = materialize(distinct.repartitionByRange(*[F.col(g) for g in group_cols], *ordering, *rest)
                         .withColumn("__pid", F.spark_partition_id()), "sequence_slices")
    vm = F.coalesce(v * F.col("__m"), F.lit(0.0))
    in_slice = Window.partitionBy(*group_cols, "__pid").orderBy(*ordering, *rest).rowsBetween(
        Window.unboundedPreceding, -1)
    local = sliced.select(*cols, "__pid", "__m",
                          F.coalesce(F.sum("__m").over(in_slice), F.lit(0)).alias("__cm"),
                          F.coalesce(F.sum(vm).over(in_slice), F.lit(0.0)).alias("__cv"))
    by_pid = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*group_cols, "__pid").agg(F.sum("__m").alias("__tm"), F.sum(vm).alias("__tv"))
               .select(*group_cols, "__pid", F.coalesce(F.sum("__tm").over(by_pid), F.lit(0)).alias("__om"),
                       F.coalesce(F.sum("__tv").over(by_pid), F.lit(0.0)).alias("__ov")))
    placed = local.join(checked_broadcast(offsets), [*group_cols, "__pid"])
    # Expand each distinct row to its copies: first into chunks of COPY_CHUNK
    # (spread round-robin over tasks), then the copies inside each chunk.
    chunks = placed.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__m") - 1) / COPY_CHUNK)
                                                     .cast("int"))).alias("__chunk"))
    n_parts = rows.sparkSession.sparkContext.defaultParallelism
    chunks = chunks.repartition(n_parts)
    lo = F.col("__chunk") * COPY_CHUNK + 1
    hi = F.least(F.col("__m"), (F.col("__chunk") + 1) * COPY_CHUNK)
    copies = chunks.select("*", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("__j"))
    position = F.col("__om") + F.col("__cm") + F.col("__j")
    prior = F.col("__ov") + F.col("__cv") + (F.col("__j") - 1) * v
    return copies.select(*cols, position.cast("int").alias(order_out),
                         F.when(v.isNull(), F.lit(0.0)).otherwise(prior).cast("double").alias(prior_sum_out))


def add_group_count(df: DataFrame, group_cols=("FlightDate", "Dep_Airport"), count_col: str = "Tail_Number",
                    out_col: str = "Daily_Departure_Count",
                    broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Put on every row the number of rows of its group where ``count_col`` is not
    NULL (repeated rows counted each time). Groups compare null-safely."""
    group_cols = list(group_cols)
    counts = (df.groupBy(*group_cols).agg(F.count(F.col(count_col)).alias(out_col))
              .select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)], out_col))
    n = counts.count() if broadcast_max_rows else None
    right = F.broadcast(counts) if n is not None and n <= broadcast_max_rows else counts
    cond = None
    for i, g in enumerate(group_cols):
        c = F.col(g).eqNullSafe(F.col(f"__g{i}"))
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").select(*df.columns, F.col(out_col).cast("bigint").alias(out_col))
