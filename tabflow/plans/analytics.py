"""Delay analytics over the flight feed: per-airline and per-route summaries,
weather effects, approximate quantiles and distinct aircraft, per-aircraft-day
carry-over, and the ordering of the saved feature file.

All summaries run on legs with re-sent copies collapsed and are single
pre-aggregated group-bys; approximate statistics use bounded sketches
(``percentile_approx``, HyperLogLog++), so a hub airport or a large airline never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null, parse_iso_date, time_label_order
from tabflow.operators.joins import attach
from tabflow.operators.ordering import add_global_position
from tabflow.operators.quantiles import exact_quantiles, grouped_quantiles
from tabflow.plans.features import DISTINCT_LEGS_SQL, legs
from tabflow.session import materialize
from tabflow.sources.tables import FLIGHT_NUMERIC_COLUMNS, read_flights, read_table, read_weather


def airline_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, cancellations, mean arrival delay and on-time share per airline
    (names grouped ignoring case and surrounding spaces)."""
    f = legs(spark, data_dir, "Airline", "Arr_Delay")
    y = F.col("Arr_Delay")
    return (f.groupBy(F.lower(F.trim(F.col("Airline"))).alias("airline"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.count(F.when(y.isNull(), 1)).alias("cancelled"),
                 F.avg(y).alias("mean_arr_delay"),
                 F.avg(F.when(y.isNotNull(), (y < 15).cast("double"))).alias("on_time_share")))


AIRLINE_DELAY_SUMMARY_SQL = f"""
WITH {DISTINCT_LEGS_SQL}
SELECT lower(trim(Airline)) AS airline, count(*) AS legs, count(*) FILTER (WHERE Arr_Delay IS NULL) AS cancelled,
       avg(Arr_Delay) AS mean_arr_delay,
       avg(CASE WHEN Arr_Delay IS NULL THEN NULL WHEN Arr_Delay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_share
FROM legs GROUP BY 1
"""


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, mean and maximum arrival delay and late share per route."""
    f = legs(spark, data_dir, "Dep_Airport", "Arr_Airport", "Arr_Delay")
    y = F.col("Arr_Delay")
    return (f.groupBy("Dep_Airport", "Arr_Airport")
            .agg(F.count(F.lit(1)).alias("legs"), F.avg(y).alias("mean_arr_delay"),
                 F.avg(F.when(y.isNotNull(), (y >= 15).cast("double"))).alias("late_share"),
                 F.max(y).alias("max_arr_delay")))


ROUTE_DELAY_STATS_SQL = f"""
WITH {DISTINCT_LEGS_SQL}
SELECT Dep_Airport, Arr_Airport, count(*) AS legs, avg(Arr_Delay) AS mean_arr_delay,
       avg(CASE WHEN Arr_Delay IS NULL THEN NULL WHEN Arr_Delay >= 15 THEN 1.0 ELSE 0.0 END) AS late_share,
       max(Arr_Delay) AS max_arr_delay
FROM legs GROUP BY 1, 2
"""


def wet_day_delay_by_airport(spark: SparkSession, data_dir: str, wet_mm: float = 5.0) -> DataFrame:
    """Mean departure delay on wet, dry and unknown-weather days per departure airport."""
    f = legs(spark, data_dir, "FlightDate", "Dep_Airport", "Dep_Delay").withColumn("__d", parse_iso_date(F.col("FlightDate")))
    w = read_weather(spark, data_dir)
    # One precipitation per airport-day, so repeated reports never multiply legs.
    day_prcp = (w.groupBy(F.col("airport_id").alias("Dep_Airport"), parse_iso_date(F.col("time")).alias("__d"))
                .agg(F.avg(F.when(~F.isnan("prcp"), F.col("prcp"))).alias("__prcp")))
    j = attach(f, day_prcp, ["Dep_Airport", "__d"])
    kind = (F.when(F.col("__prcp") > wet_mm, F.lit("wet")).when(F.col("__prcp").isNotNull(), F.lit("dry"))
            .otherwise(F.lit("unknown")))
    return (j.groupBy("Dep_Airport", kind.alias("day_kind"))
            .agg(F.count(F.lit(1)).alias("legs"), F.avg("Dep_Delay").alias("mean_dep_delay")))


WET_DAY_DELAY_BY_AIRPORT_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
w AS (SELECT airport_id, try_cast(time AS DATE) AS d,
             avg(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS prcp
      FROM airport_weather GROUP BY 1, 2)
SELECT l.Dep_Airport,
       CASE WHEN w.prcp > 5 THEN 'wet' WHEN w.prcp IS NOT NULL THEN 'dry' ELSE 'unknown' END AS day_kind,
       count(*) AS legs, avg(l.Dep_Delay) AS mean_dep_delay
FROM legs l LEFT JOIN w ON l.Dep_Airport IS NOT DISTINCT FROM w.airport_id
                      AND try_cast(l.FlightDate AS DATE) IS NOT DISTINCT FROM w.d
GROUP BY 1, 2
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per departure
    airport; each value is an observed delay whose rank is within n / accuracy of
    the exact rank."""
    f = legs(spark, data_dir, "Dep_Airport", "Arr_Delay").where(F.col("Arr_Delay").isNotNull())
    q = F.percentile_approx("Arr_Delay", [0.5, 0.9, 0.99], accuracy)
    return (f.groupBy("Dep_Airport").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("Dep_Airport", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct tail numbers per airline and month (HyperLogLog++)."""
    f = read_flights(spark, data_dir)
    return (f.groupBy("Airline", F.month(parse_iso_date(F.col("FlightDate"))).cast("int").alias("month"))
            .agg(F.approx_count_distinct("Tail_Number", rsd).alias("aircraft")))


APPROX_DISTINCT_AIRCRAFT_SQL = """
SELECT Airline, CAST(month(try_cast(FlightDate AS DATE)) AS INTEGER) AS month,
       count(DISTINCT Tail_Number) AS aircraft
FROM flight_legs GROUP BY 1, 2
"""


def aircraft_day_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft-day: legs, first leg's departure delay, last leg's arrival delay
    and the previous-aircraft delay carried by all legs but the first.

    One aggregation per group: the first and last legs are picked with min_by /
    max_by on the leg order (time bucket with unknown last, then id), so no
    window or per-group sort is needed."""
    f = legs(spark, data_dir, "Tail_Number", "FlightDate", "DepTime_label", "Dep_Delay", "Arr_Delay", "Delay_LastAircraft")
    f = f.where(F.col("Tail_Number").isNotNull())
    order = F.struct(F.coalesce(time_label_order(F.col("DepTime_label")), F.lit(4)).alias("o"),
                     F.col("flight_id").alias("id"))
    g = f.groupBy("Tail_Number", "FlightDate").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by(F.struct(F.col("Dep_Delay").alias("v")), order).alias("__first"),
        F.max_by(F.struct(F.col("Arr_Delay").alias("v")), order).alias("__last"),
        F.min_by(F.struct(F.col("Delay_LastAircraft").alias("v")), order).alias("__first_la"),
        F.sum("Delay_LastAircraft").alias("__all_la"))
    carried = F.coalesce(F.col("__all_la"), F.lit(0.0)) - F.coalesce(F.col("__first_la.v"), F.lit(0.0))
    return g.select("Tail_Number", "FlightDate", "legs", F.col("__first.v").alias("first_dep_delay"),
                    F.col("__last.v").alias("last_arr_delay"), carried.alias("carried"))


AIRCRAFT_DAY_DELAY_CARRYOVER_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY
        CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
             WHEN 'Evening' THEN 3 END ASC NULLS LAST, flight_id) AS rn,
        count(*) OVER (PARTITION BY Tail_Number, FlightDate) AS n
      FROM legs WHERE Tail_Number IS NOT NULL)
SELECT Tail_Number, FlightDate, count(*) AS legs,
       max(CASE WHEN rn = 1 THEN Dep_Delay END) AS first_dep_delay,
       max(CASE WHEN rn = n THEN Arr_Delay END) AS last_arr_delay,
       coalesce(sum(CASE WHEN rn > 1 THEN Delay_LastAircraft END), 0.0) AS carried
FROM o GROUP BY 1, 2
"""


def sort_prepared_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs with their 1-based position in aircraft, date, time-bucket order, written in that order: each
    file goes on where the one before it ends."""
    f = read_flights(spark, data_dir).select(
        "flight_id", "Tail_Number", parse_iso_date(F.col("FlightDate")).alias("FlightDate"), "DepTime_label")
    order = [F.col("Tail_Number").asc_nulls_last(), F.col("FlightDate").asc_nulls_last(),
             time_label_order(F.col("DepTime_label")).asc_nulls_last(), F.col("flight_id").asc_nulls_last()]
    return materialize(add_global_position(f, order, "position"), "sorted-legs")


SORT_PREPARED_ORDER_SQL = """
SELECT flight_id, Tail_Number, CAST(FlightDate AS DATE) AS FlightDate, DepTime_label,
       row_number() OVER (ORDER BY Tail_Number COLLATE C ASC NULLS LAST, CAST(FlightDate AS DATE) ASC NULLS LAST,
         CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
              WHEN 'Evening' THEN 3 END ASC NULLS LAST, flight_id) AS position
FROM flight_legs
"""


# Numeric flight inputs watched for drift (the id is not an input).
DRIFT_COLUMNS = [c for c in FLIGHT_NUMERIC_COLUMNS if c != "flight_id"]


def feature_table_drift(spark: SparkSession, data_dir: str, median_tolerance: float = 0.5,
                        null_tolerance: float = 0.05) -> DataFrame:
    """Month-by-month input drift of the numeric flight columns.

    For every column and month of the flight date (NULL when the date is not
    valid): legs, share of missing values and exact interpolated median, next to
    the same column's share and median over all months and its interquartile
    range. A month is flagged when its median moves from the overall median by
    more than ``median_tolerance`` interquartile ranges (any move when the range
    is 0), or its missing share differs by more than ``null_tolerance``.

    The distinct legs are written once, as every step reads them. The columns are
    unpivoted and counted by (column, month, value); monthly counts, shares and medians
    come from these counts (a busy month of a many-valued column is spread over several
    tasks), the overall quartiles from ``exact_quantiles``; only one small row per column
    reaches the driver.
    """
    month = F.month(parse_iso_date(F.col("FlightDate"))).cast("int").alias("month")
    f = materialize(legs(spark, data_dir, "FlightDate", *DRIFT_COLUMNS).select(month, *DRIFT_COLUMNS), "drift-legs")
    cells = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).cast("double").alias("value"))
             for c in DRIFT_COLUMNS]
    long = f.select("month", F.explode(F.array(*cells)).alias("x")).select("x.column_name", "month", "x.value")
    counts = materialize(long.groupBy("column_name", "month", "value").agg(F.count(F.lit(1)).alias("n")), "drift-counts")
    rows, missing = F.sum("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    per = counts.groupBy("column_name", "month").agg(rows.alias("rows"), (missing / rows).alias("null_share"))
    medians = grouped_quantiles(counts, ["column_name", "month"], "value", {"median": 0.5}, count="n")
    per = attach(per, medians, ["column_name", "month"])
    q = exact_quantiles(f, DRIFT_COLUMNS, [0.25, 0.5, 0.75])
    shares = f.agg(*[F.avg(nan_to_null(F.col(c)).isNull().cast("double")).alias(c) for c in DRIFT_COLUMNS]).collect()[0]
    overall = spark.createDataFrame(
        [(c, float(shares[c]), q[c]["quantiles"][1],
          None if q[c]["quantiles"][0] is None else float(q[c]["quantiles"][2] - q[c]["quantiles"][0]))
         for c in DRIFT_COLUMNS],
        "column_name string, overall_null_share double, overall_median double, overall_iqr double")
    out = per.join(F.broadcast(overall), "column_name")
    moved = F.coalesce(F.abs(F.col("median") - F.col("overall_median"))
                       > F.lit(median_tolerance) * F.col("overall_iqr"), F.lit(False))
    shifted = F.abs(F.col("null_share") - F.col("overall_null_share")) > F.lit(null_tolerance)
    return out.select("column_name", "month", "rows", "null_share", "median", "overall_null_share",
                      "overall_median", "overall_iqr", (moved | shifted).alias("flagged"))


_DRIFT_LONG_SQL = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, month, CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE)"
    f" AS value FROM m" for c in DRIFT_COLUMNS)

FEATURE_TABLE_DRIFT_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
m AS (SELECT *, CAST(month(CASE WHEN regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                THEN try_cast(FlightDate AS DATE) END) AS INTEGER) AS month FROM legs),
long AS ({_DRIFT_LONG_SQL}),
per AS (SELECT column_name, month, count(*) AS rows, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share,
               quantile_cont(value, 0.5) AS median
        FROM long GROUP BY 1, 2),
tot AS (SELECT column_name, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS overall_null_share,
               quantile_cont(value, 0.5) AS overall_median,
               quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS overall_iqr
        FROM long GROUP BY 1)
SELECT per.column_name, month, rows, null_share, median, overall_null_share, overall_median, overall_iqr,
       coalesce(abs(median - overall_median) > 0.5 * overall_iqr, false)
         OR abs(null_share - overall_null_share) > 0.05 AS flagged
FROM per JOIN tot USING (column_name)
"""


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per airport, time bucket and day against arrival delay: does a
    crowded bucket delay its legs?

    Per departure airport and time bucket: days with departures, legs, mean and
    largest departures per day in that bucket, mean arrival delay, and the Pearson
    correlation, over the bucket's legs with an arrival delay, between the number
    of departures in the leg's own (airport, bucket, day) cell and the leg's
    arrival delay (NULL when either side is constant or fewer than two legs have a
    delay).

    The legs are reduced to one row per (airport, bucket, day) cell holding its
    count and delay sums; every statistic, the correlation included, is then a
    sum over cells, so a hub's busiest bucket never gathers its legs in one task.
    """
    y = F.col("Arr_Delay")
    cells = (legs(spark, data_dir, "Dep_Airport", "DepTime_label", "FlightDate", "Arr_Delay").groupBy("Dep_Airport", "DepTime_label", "FlightDate")
             .agg(F.count(F.lit(1)).cast("double").alias("n"), F.count(y).cast("double").alias("m"),
                  F.sum(y).alias("sy"), F.sum(y * y).alias("syy")))
    n, m, sy = F.col("n"), F.col("m"), F.col("sy")
    per = cells.groupBy("Dep_Airport", "DepTime_label").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").cast("bigint").alias("legs"),
        F.max("n").cast("bigint").alias("max_departures"),
        F.sum("m").alias("N"), F.sum(m * n).alias("Sx"), F.sum(m * n * n).alias("Sxx"),
        F.sum(sy).alias("Sy"), F.sum("syy").alias("Syy"), F.sum(n * sy).alias("Sxy"))
    N, Sx, Sy = F.col("N"), F.col("Sx"), F.col("Sy")
    cov = N * F.col("Sxy") - Sx * Sy
    vx = N * F.col("Sxx") - Sx * Sx
    vy = N * F.col("Syy") - Sy * Sy
    corr = F.when((N >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    return per.select("Dep_Airport", "DepTime_label", "days", "legs",
                      (F.col("legs") / F.col("days")).alias("mean_departures"), "max_departures",
                      F.when(N > 0, Sy / N).alias("mean_arr_delay"), corr.alias("congestion_delay_corr"))


DEPARTURE_CONGESTION_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
cells AS (SELECT Dep_Airport, DepTime_label, FlightDate, count(*) AS n
          FROM legs GROUP BY ALL),
per AS (SELECT Dep_Airport, DepTime_label, count(*) AS days, sum(n) AS legs, max(n) AS max_departures
        FROM cells GROUP BY ALL),
leg_level AS (SELECT l.Dep_Airport, l.DepTime_label, avg(l.Arr_Delay) AS mean_arr_delay,
                     CASE WHEN count(l.Arr_Delay) >= 2 AND var_pop(c.n) FILTER (WHERE l.Arr_Delay IS NOT NULL) > 0
                               AND var_pop(l.Arr_Delay) > 0
                          THEN corr(c.n, l.Arr_Delay) END AS congestion_delay_corr
              FROM legs l JOIN cells c
                ON l.Dep_Airport = c.Dep_Airport AND l.DepTime_label IS NOT DISTINCT FROM c.DepTime_label
               AND l.FlightDate = c.FlightDate
              GROUP BY ALL)
SELECT p.Dep_Airport, p.DepTime_label, p.days, p.legs, p.legs / p.days AS mean_departures, p.max_departures,
       q.mean_arr_delay, q.congestion_delay_corr
FROM per p JOIN leg_level q
  ON p.Dep_Airport = q.Dep_Airport AND p.DepTime_label IS NOT DISTINCT FROM q.DepTime_label
"""


DELAY_CAUSES = {"carrier": "Delay_Carrier", "weather": "Delay_Weather", "nas": "Delay_NAS", "security": "Delay_Security",
                "last_aircraft": "Delay_LastAircraft"}


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes, delayed legs and share of all minutes per airline, month and reported cause.
    Missing and negative minutes count as 0. Causes are summed side by side and become
    rows only after the aggregation."""
    f = legs(spark, data_dir, "Airline", "FlightDate", *DELAY_CAUSES.values())
    minutes = {k: F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for k, c in DELAY_CAUSES.items()}
    sums = f.groupBy(F.lower(F.trim("Airline")).alias("airline"), F.substring("FlightDate", 1, 7).alias("month")).agg(
        *[F.struct(F.lit(k).alias("cause"), F.sum(m).alias("minutes"), F.count(F.when(m > 0, 1)).alias("legs")).alias(k) for k, m in minutes.items()])
    total = sum((F.col(f"{k}.minutes") for k in DELAY_CAUSES), F.lit(0.0))
    return (sums.select("airline", "month", total.alias("total"), F.explode(F.array(*DELAY_CAUSES)).alias("c"))
            .select("airline", "month", "c.cause", "c.minutes", "c.legs", F.when(F.col("total") > 0, F.col("c.minutes") / F.col("total")).alias("share")))


DELAY_CAUSE_SHARES_SQL = f"""
WITH {DISTINCT_LEGS_SQL}, causes AS (
  SELECT lower(trim(Airline)) AS airline, substr(FlightDate, 1, 7) AS month, unnest([
    {{'cause': 'carrier', 'm': CAST(Delay_Carrier AS DOUBLE)}}, {{'cause': 'weather', 'm': CAST(Delay_Weather AS DOUBLE)}},
    {{'cause': 'nas', 'm': CAST(Delay_NAS AS DOUBLE)}}, {{'cause': 'security', 'm': CAST(Delay_Security AS DOUBLE)}},
    {{'cause': 'last_aircraft', 'm': Delay_LastAircraft}}]) AS c FROM legs),
sums AS (SELECT airline, month, c.cause AS cause, sum(greatest(coalesce(c.m, 0), 0)) AS minutes,
                count(*) FILTER (WHERE c.m > 0) AS legs FROM causes GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY airline, month), 0) AS share FROM sums
"""


def reference_match_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure airport, the legs without a match in the airport or weather tables.
    Legs are counted per route and day first, so the joins see one row for each."""
    day = parse_iso_date(F.col("FlightDate")).alias("day")
    cells = legs(spark, data_dir, "Dep_Airport", "Arr_Airport", "FlightDate").groupBy("Dep_Airport", "Arr_Airport", day).agg(F.count("*").alias("n"))
    weather = read_weather(spark, data_dir).select("airport_id", parse_iso_date(F.col("time")).alias("day")).distinct()
    geo = read_table(spark, data_dir, "airport_geo").select(F.col("IATA_CODE").alias("Dep_Airport"), F.lit(True).alias("geo")).distinct()
    for side in ("Dep_Airport", "Arr_Airport"):
        cells = cells.join(weather.select(F.col("airport_id").alias(side), "day", F.lit(True).alias(f"{side}_day")), [side, "day"], "left")
    cells = cells.join(geo, "Dep_Airport", "left")
    gone = [F.col(c).isNull() for c in ("geo", "Dep_Airport_day", "Arr_Airport_day")]
    count = lambda c, name: F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name)
    return (cells.groupBy("Dep_Airport").agg(
        F.sum("n").alias("legs"), count(gone[0], "no_geo"), count(gone[1], "no_departure_weather"), count(gone[2], "no_arrival_weather"),
        count(gone[0] | gone[1] | gone[2], "lost")).withColumn("lost_share", F.col("lost") / F.col("legs")))


REFERENCE_MATCH_LOSSES_SQL = f"""
WITH {DISTINCT_LEGS_SQL}, days AS (SELECT DISTINCT airport_id, try_cast(time AS DATE) AS d FROM airport_weather),
found AS (SELECT Dep_Airport, NOT EXISTS (SELECT 1 FROM airport_geo g WHERE g.IATA_CODE = Dep_Airport) AS g,
  NOT EXISTS (SELECT 1 FROM days w WHERE w.airport_id = Dep_Airport AND w.d = try_cast(FlightDate AS DATE)) AS a,
  NOT EXISTS (SELECT 1 FROM days w WHERE w.airport_id = Arr_Airport AND w.d = try_cast(FlightDate AS DATE)) AS b FROM legs)
SELECT Dep_Airport, count(*) AS legs, count(*) FILTER (WHERE g) AS no_geo, count(*) FILTER (WHERE a) AS no_departure_weather,
  count(*) FILTER (WHERE b) AS no_arrival_weather, count(*) FILTER (WHERE g OR a OR b) AS lost,
  count(*) FILTER (WHERE g OR a OR b) / count(*) AS lost_share FROM found GROUP BY 1
"""
