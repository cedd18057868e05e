"""Feature preparation for the arrival-delay model, and its steps as queries.

``build_feature_table`` turns raw flight legs, airport weather and airport data
into the table the delay model trains on:

  floor previous-aircraft delay at 0 -> exact seeded 40% sample -> parse dates ->
  clip delays to [0, 120] -> left-join arrival weather, departure weather
  (suffix _dep) and departure airport data -> drop unused columns -> impute
  numeric medians (over the joined sample) -> keep JFK departures -> time-bucket
  order, per-aircraft-day sequence and prior delay, per-airport-day departure
  count, day of week, month, arrival temperature range -> one-hot airline and
  time bucket.

The plan is one lazy DataFrame apart from a few small actions: the sample
threshold histograms, the dimension size checks, the medians and the one-hot
vocabulary. The sampled legs are written once, before the joins. Medians are taken from
counts of values, so only the legs of the chosen airports are joined; their filled rows
are written once for the steps after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.scalars import (column_diff, day_of_week, floor_at_zero, month_of_year,
                                       nan_to_null, parse_iso_date, time_label_order, valid_iso_date)
from tabflow.operators.cleaning import (clip_columns, drop_columns, drop_null_rows, filter_isin,
                                        impute_median, numeric_columns)
from tabflow.operators.joins import attach, checked_broadcast, lookup_join
from tabflow.operators.encoding import one_hot
from tabflow.operators.profiling import correlation_matrix as correlation_pairs
from tabflow.operators.quantiles import counted_quantiles, exact_median_map
from tabflow.operators.sampling import sample_exact
from tabflow.operators.sequence import add_group_count, add_sequence_features
from tabflow.session import materialize, work_dir
from tabflow.sources.csv import write_csv
from tabflow.sources.tables import FLIGHT_NUMERIC_COLUMNS, WEATHER_NUMERIC_COLUMNS, read_flights, read_geo, read_weather

# Flight and airport columns the delay model does not use.
UNUSED_COLUMNS = ["Dep_Delay_Tag", "Dep_Delay", "STATE", "Dep_CityName", "AIRPORT", "CITY", "Arr_CityName",
                  "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security", "LATITUDE", "LONGITUDE"]
# The flight-table subset of the above.
UNUSED_FLIGHT_COLUMNS = ["Dep_Delay_Tag", "Dep_Delay", "Dep_CityName", "Arr_CityName", "Delay_Carrier",
                         "Delay_Weather", "Delay_NAS", "Delay_Security"]
WEATHER_COLUMNS = ["time", "tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "pres", "airport_id"]
PREVIEW_ORDER = ["Tail_Number", "FlightDate", "DepTime_order"]


def strict_date(c: str):
    """Parse YYYY-MM-DD text; a bad value fails the job when the row is read."""
    return F.when(valid_iso_date(F.col(c)), F.to_date(F.col(c), "yyyy-MM-dd")).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {c}: "), F.coalesce(F.col(c), F.lit("NULL")))))


def parse_dates_checked(df: DataFrame, column: str = "FlightDate") -> DataFrame:
    """Parse a YYYY-MM-DD column, failing with the number of bad values if any."""
    bad = df.where(~F.coalesce(valid_iso_date(F.col(column)), F.lit(False))).count()
    if bad:
        raise ValueError(f"{bad} value(s) of {column} are not valid YYYY-MM-DD dates")
    return df.withColumn(column, F.to_date(F.col(column), "yyyy-MM-dd"))


def join_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join the weather of the flight date at the arrival airport, then at the
    departure airport (columns suffixed _dep). ``flights.FlightDate`` is a date;
    weather ``time`` is compared as a date and kept as text."""
    w = weather.select(*WEATHER_COLUMNS, parse_iso_date(F.col("time")).alias("__day"))
    w = checked_broadcast(w)   # one size check and one cached copy serve both joins
    arr = lookup_join(flights, w, ["Arr_Airport", "FlightDate"], ["airport_id", "__day"],
                      broadcast_max_rows=None).drop("__day")
    wd = w.select(*[F.col(c).alias(c + "_dep") for c in WEATHER_COLUMNS], F.col("__day").alias("__day_dep"))
    return lookup_join(arr, wd, ["Dep_Airport", "FlightDate"], ["airport_id_dep", "__day_dep"],
                       broadcast_max_rows=None).drop("__day_dep")


def join_geo(flights: DataFrame, geo: DataFrame) -> DataFrame:
    """Left-join departure-airport reference data on Dep_Airport = IATA_CODE."""
    return lookup_join(flights, geo, ["Dep_Airport"], ["IATA_CODE"])


def joined_medians(flights: DataFrame, weather: DataFrame, geo: DataFrame) -> dict[str, float]:
    """The medians of the numeric flight and weather columns over ``flights`` joined with the weather at
    both ends and the airport data, without that join.

    A flight stands for as many joined rows as its weather reports and airport records have
    combinations, and a report for those of its flights. Flights and reports are therefore counted with these
    weights, and only (column, value, count) rows are ordered."""
    reports = weather.select(*WEATHER_NUMERIC_COLUMNS, "airport_id", parse_iso_date(F.col("time")).alias("FlightDate"))
    at = {"Arr_Airport": "arrival", "Dep_Airport": "departure"}
    f = flights.select("Arr_Airport", "Dep_Airport", "FlightDate", *[c for c in numeric_columns(flights) if c != "flight_id"])
    for airport, name in at.items():
        number = reports.groupBy(F.col("airport_id").alias(airport), "FlightDate").agg(F.count("*").alias(name))
        f = attach(f, number, [airport, "FlightDate"])
    f = attach(f, geo.groupBy(F.col("IATA_CODE").alias("Dep_Airport")).agg(F.count("*").alias("records")), ["Dep_Airport"])
    times = {c: F.coalesce(c, F.lit(1)) for c in ("arrival", "departure", "records")}  # a flight without a match stays

    def cells(rows: DataFrame, columns: dict[str, str], weight) -> DataFrame:
        values = [F.struct(F.lit(name).alias("name"), nan_to_null(F.col(c)).cast("double").alias("__v")) for c, name in columns.items()]
        return rows.select(F.explode(F.array(*values)).alias("x"), weight.alias("n")).select("x.*", "n").where("__v IS NOT NULL")

    counts = cells(f, {c: c for c in f.columns[3:-3]}, times["arrival"] * times["departure"] * times["records"])
    for airport, suffix, other in (("Arr_Airport", "", "departure"), ("Dep_Airport", "_dep", "arrival")):
        flown = f.groupBy(F.col(airport).alias("airport_id"), "FlightDate").agg(F.sum(times[other] * times["records"]).alias("n"))
        met = attach(reports, flown, ["airport_id", "FlightDate"]).where("n IS NOT NULL")
        counts = counts.unionByName(cells(met, {c: c + suffix for c in WEATHER_NUMERIC_COLUMNS}, F.col("n")))
    counts = counts.groupBy("name", "__v").agg(F.sum("n").alias("__c"))
    return {r["name"]: r["median"] for r in counted_quantiles(counts, ["name"], {"median": 0.5}).collect()}


def add_calendar(df: DataFrame, date_col: str = "FlightDate") -> DataFrame:
    return df.withColumns({"DayOfWeek": day_of_week(F.col(date_col)), "Month": month_of_year(F.col(date_col))})


def build_feature_table(flights: DataFrame, weather: DataFrame, geo: DataFrame, seed: int = 42,
                        fraction: float = 0.4, airports=("JFK",)) -> DataFrame:
    """Raw flight legs, weather and airport tables to the model's feature table."""
    f = flights.withColumn("Delay_LastAircraft", floor_at_zero(F.col("Delay_LastAircraft")))
    f = sample_exact(f, fraction=fraction, seed=seed, key="flight_id")
    f = f.withColumn("FlightDate", strict_date("FlightDate"))
    f = clip_columns(f, ["Arr_Delay", "Delay_LastAircraft"], 0, 120)
    f = materialize(drop_columns(f, UNUSED_FLIGHT_COLUMNS), "sampled_legs")
    medians = joined_medians(f, weather, geo)
    jfk = join_geo(join_weather(filter_isin(f, "Dep_Airport", list(airports)), weather), geo)
    jfk = drop_columns(jfk, [c for c in UNUSED_COLUMNS if c not in UNUSED_FLIGHT_COLUMNS])
    jfk = materialize(impute_median(jfk, numeric_columns(jfk), medians), "filled_legs")
    jfk = jfk.withColumn("DepTime_order", time_label_order(F.col("DepTime_label")))
    # Legs repeated by repeated weather rows differ only in weather: order them by it.
    ties = [c for c in jfk.columns if c.endswith("_dep") or c in WEATHER_COLUMNS]
    seq = add_sequence_features(jfk, tie_cols=ties)
    seq = add_group_count(seq, ("FlightDate", "Dep_Airport"), "Flight_Order", "Daily_Departure_Count")
    seq = add_calendar(seq).withColumn("TempDiff", column_diff("tmax", "tmin"))
    return one_hot(seq, ["Airline", "DepTime_label"])


def read_raw(spark: SparkSession, data_dir: str):
    return read_flights(spark, data_dir), read_weather(spark, data_dir), read_geo(spark, data_dir)


def write_features(prepared: DataFrame, out_dir: str) -> DataFrame:
    """Write the feature table (Parquet) and a preview of its first rows (headed CSV) to ``out_dir``, in
    place of an earlier run's, and return the table as written."""
    prepared.write.mode("overwrite").parquet(f"{out_dir}/features")
    written = prepared.sparkSession.read.parquet(f"{out_dir}/features")
    write_csv(preview_rows(written).coalesce(1), f"{out_dir}/preview")
    return written


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The JFK departure feature table (seed 42, 40% sample), written with a preview to ``out_dir`` (a new
    folder in the shared work folder, if none is given)."""
    return write_features(build_feature_table(*read_raw(spark, data_dir)), out_dir or work_dir(spark, "prepared"))


_FILLED = ["Day_Of_Week", "Arr_Delay", "Flight_Duration", "Delay_LastAircraft", *WEATHER_NUMERIC_COLUMNS, *[f"{c}_dep" for c in WEATHER_NUMERIC_COLUMNS]]
_TIES = ", ".join(WEATHER_COLUMNS + [f"{c}_dep" for c in WEATHER_COLUMNS])
# The columns of ``prepare_features`` whose names do not depend on the data.
PREPARE_FEATURES_SQL = f"""
WITH sampled AS (
  SELECT * REPLACE (CASE WHEN isnan(Arr_Delay) THEN NULL ELSE least(greatest(Arr_Delay, 0), 120) END AS Arr_Delay,
                    CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE least(greatest(Delay_LastAircraft, 0), 120) END AS Delay_LastAircraft,
                    CAST(FlightDate AS DATE) AS FlightDate)
  FROM (SELECT *, row_number() OVER (ORDER BY md5('42:sample:' || CAST(flight_id AS VARCHAR)), flight_id) AS rn, count(*) OVER () AS n
        FROM flight_legs)
  WHERE rn <= round_even(0.4 * n, 0)),
joined AS (
  SELECT f.flight_id, f.FlightDate, f.Day_Of_Week, f.Tail_Number, f.Dep_Airport, f.Arr_Airport, f.DepTime_label, f.Arr_Delay,
         f.Flight_Duration, f.Delay_LastAircraft, {", ".join("a." + c for c in WEATHER_COLUMNS)},
         {", ".join(f"d.{c} AS {c}_dep" for c in WEATHER_COLUMNS)}, g.IATA_CODE
  FROM sampled f
  LEFT JOIN airport_weather a ON f.Arr_Airport = a.airport_id AND f.FlightDate = CAST(a.time AS DATE)
  LEFT JOIN airport_weather d ON f.Dep_Airport = d.airport_id AND f.FlightDate = CAST(d.time AS DATE)
  LEFT JOIN airport_geo g ON f.Dep_Airport = g.IATA_CODE),
medians AS (SELECT {", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in _FILLED)} FROM joined),
filled AS (
  SELECT j.* REPLACE (CAST(j.flight_id AS DOUBLE) AS flight_id, {", ".join(f"coalesce(CAST(j.{c} AS DOUBLE), m.{c}) AS {c}" for c in _FILLED)}),
         CAST(CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 END AS INTEGER) AS DepTime_order
  FROM joined j CROSS JOIN medians m WHERE j.Dep_Airport = 'JFK')
SELECT * EXCLUDE (DepTime_label),
       CAST(CASE WHEN Tail_Number IS NOT NULL THEN row_number() OVER w END AS INTEGER) AS Flight_Order,
       CASE WHEN Tail_Number IS NULL THEN 0.0
            ELSE coalesce(sum(Delay_LastAircraft) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) END AS PreviousFlights_Delay,
       count(Tail_Number) OVER (PARTITION BY FlightDate, Dep_Airport) AS Daily_Departure_Count,
       CAST(isodow(FlightDate) - 1 AS INTEGER) AS DayOfWeek, CAST(month(FlightDate) AS INTEGER) AS Month, tmax - tmin AS TempDiff
FROM filled WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY DepTime_order ASC NULLS LAST, flight_id, {_TIES})
"""


def preview_rows(df: DataFrame, n: int = 5, order=("Tail_Number", "FlightDate", "DepTime_order"),
                 key: str = "flight_id") -> DataFrame:
    """First ``n`` rows by ``order`` ascending with NULLs last, then ``key``."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*order, key]]).limit(n)


# ---- the preparation steps, each as a query over the raw flight table ---------

def clip_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arr_Delay and Delay_LastAircraft bounded to [0, 120] minutes."""
    f = read_flights(spark, data_dir)
    f = f.withColumn("Delay_LastAircraft", floor_at_zero(F.col("Delay_LastAircraft")))
    return clip_columns(f, ["Arr_Delay", "Delay_LastAircraft"], 0, 120).select(
        "flight_id", "Arr_Delay", "Delay_LastAircraft")


CLIP_DELAYS_SQL = """
SELECT flight_id,
       CASE WHEN Arr_Delay IS NULL OR isnan(Arr_Delay) THEN NULL
            ELSE least(greatest(Arr_Delay, 0), 120) END AS Arr_Delay,
       CASE WHEN Delay_LastAircraft IS NULL OR isnan(Delay_LastAircraft) THEN NULL
            ELSE least(greatest(Delay_LastAircraft, 0), 120) END AS Delay_LastAircraft
FROM flight_legs
"""


def floor_last_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative previous-aircraft delays set to 0, missing kept missing."""
    f = read_flights(spark, data_dir)
    return f.select("flight_id", floor_at_zero(F.col("Delay_LastAircraft")).alias("Delay_LastAircraft"))


FLOOR_LAST_AIRCRAFT_DELAY_SQL = """
SELECT flight_id,
       CASE WHEN isnan(Delay_LastAircraft) THEN NULL
            WHEN Delay_LastAircraft < 0 THEN 0.0 ELSE Delay_LastAircraft END AS Delay_LastAircraft
FROM flight_legs
"""


def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table without the columns the model does not use."""
    return drop_columns(read_flights(spark, data_dir), UNUSED_FLIGHT_COLUMNS)


DROP_UNUSED_COLUMNS_SQL = """
SELECT flight_id, FlightDate, Day_Of_Week, Airline, Tail_Number, Dep_Airport, DepTime_label,
       Arr_Airport, Arr_Delay, Flight_Duration, Delay_LastAircraft
FROM flight_legs
"""


def filter_departure_airport(spark: SparkSession, data_dir: str, airports=("JFK",)) -> DataFrame:
    """Legs departing from one of ``airports`` (exact match)."""
    f = filter_isin(read_flights(spark, data_dir), "Dep_Airport", list(airports))
    return f.select("flight_id", "Dep_Airport", "Arr_Airport", "FlightDate", "Arr_Delay")


FILTER_DEPARTURE_AIRPORT_SQL = """
SELECT flight_id, Dep_Airport, Arr_Airport, FlightDate, Arr_Delay
FROM flight_legs WHERE Dep_Airport IN ('JFK')
"""


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs with no missing value in any column."""
    return drop_null_rows(read_flights(spark, data_dir)).select(
        "flight_id", "Tail_Number", "DepTime_label", "Dep_Delay", "Arr_Delay", "Delay_LastAircraft")


DROP_INCOMPLETE_ROWS_SQL = """
SELECT flight_id, Tail_Number, DepTime_label, Dep_Delay, Arr_Delay, Delay_LastAircraft
FROM flight_legs
WHERE flight_id IS NOT NULL AND FlightDate IS NOT NULL AND Day_Of_Week IS NOT NULL AND Airline IS NOT NULL
  AND Tail_Number IS NOT NULL AND Dep_Airport IS NOT NULL AND Dep_CityName IS NOT NULL
  AND DepTime_label IS NOT NULL AND Dep_Delay IS NOT NULL AND Dep_Delay_Tag IS NOT NULL
  AND Arr_Airport IS NOT NULL AND Arr_CityName IS NOT NULL AND Arr_Delay IS NOT NULL AND NOT isnan(Arr_Delay)
  AND Flight_Duration IS NOT NULL AND Delay_Carrier IS NOT NULL AND Delay_Weather IS NOT NULL
  AND Delay_NAS IS NOT NULL AND Delay_Security IS NOT NULL
  AND Delay_LastAircraft IS NOT NULL AND NOT isnan(Delay_LastAircraft)
"""


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median of every numeric flight column."""
    f = read_flights(spark, data_dir)
    med = exact_median_map(f, FLIGHT_NUMERIC_COLUMNS)
    rows = [(c, None if med[c] is None else float(med[c])) for c in FLIGHT_NUMERIC_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, median double")


COLUMN_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont(CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL "
    f"ELSE {c} END AS DOUBLE), 0.5) AS median FROM flight_legs"
    for c in FLIGHT_NUMERIC_COLUMNS)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric flight columns with NULL and NaN filled by their median, as double."""
    f = read_flights(spark, data_dir)
    return impute_median(f, FLIGHT_NUMERIC_COLUMNS).select(
        "flight_id", "Dep_Delay", "Arr_Delay", "Delay_LastAircraft", "Tail_Number", "DepTime_label")


IMPUTE_MEDIANS_SQL = """
WITH m AS (
  SELECT quantile_cont(CAST(flight_id AS DOUBLE), 0.5) AS m_id,
         quantile_cont(CAST(Dep_Delay AS DOUBLE), 0.5) AS m_dep,
         quantile_cont(CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay END, 0.5) AS m_arr,
         quantile_cont(CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft END, 0.5) AS m_la
  FROM flight_legs)
SELECT coalesce(CAST(flight_id AS DOUBLE), m_id) AS flight_id,
       coalesce(CAST(Dep_Delay AS DOUBLE), m_dep) AS Dep_Delay,
       coalesce(CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay END, m_arr) AS Arr_Delay,
       coalesce(CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft END, m_la)
         AS Delay_LastAircraft,
       Tail_Number, DepTime_label
FROM flight_legs, m
"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """flight_id and one 0/1 column per distinct Airline and DepTime_label value."""
    f = read_flights(spark, data_dir)
    encoded = one_hot(f.select("flight_id", "Airline", "DepTime_label"), ["Airline", "DepTime_label"])
    return encoded


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight date parsed (failing on a bad value), day of week (Monday 0), month."""
    f = parse_dates_checked(read_flights(spark, data_dir).select("flight_id", "FlightDate"))
    return add_calendar(f)


CALENDAR_FEATURES_SQL = """
SELECT flight_id, CAST(FlightDate AS DATE) AS FlightDate,
       CAST(isodow(CAST(FlightDate AS DATE)) - 1 AS INTEGER) AS DayOfWeek,
       CAST(month(CAST(FlightDate AS DATE)) AS INTEGER) AS Month
FROM flight_legs
"""


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """flight_id and the flight date as a date; fails if any value is not a date."""
    return parse_dates_checked(read_flights(spark, data_dir).select("flight_id", "FlightDate"))


PARSE_FLIGHT_DATES_SQL = "SELECT flight_id, CAST(FlightDate AS DATE) AS FlightDate FROM flight_legs"


def temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """tmax - tmin of every weather report."""
    w = read_weather(spark, data_dir)
    return w.select("airport_id", "time", "tmin", "tmax", column_diff("tmax", "tmin").alias("TempDiff"))


TEMPERATURE_RANGE_SQL = "SELECT airport_id, time, tmin, tmax, tmax - tmin AS TempDiff FROM airport_weather"


def time_label_order_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position in the day of each leg's departure time bucket."""
    f = read_flights(spark, data_dir)
    return f.select("flight_id", "DepTime_label", time_label_order(F.col("DepTime_label")).alias("DepTime_order"))


TIME_LABEL_ORDER_SQL = """
SELECT flight_id, DepTime_label,
       CAST(CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
                 WHEN 'Evening' THEN 3 END AS INTEGER) AS DepTime_order
FROM flight_legs
"""


def join_flight_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure weather of the flight date attached to every leg."""
    f = read_flights(spark, data_dir).withColumn("__d", parse_iso_date(F.col("FlightDate")))
    w = read_weather(spark, data_dir)
    wd = w.select(*WEATHER_COLUMNS, parse_iso_date(F.col("time")).alias("__day"))
    arr = lookup_join(f, wd, ["Arr_Airport", "__d"], ["airport_id", "__day"]).drop("__day")
    wdd = wd.select(*[F.col(c).alias(c + "_dep") for c in WEATHER_COLUMNS], F.col("__day").alias("__day_dep"))
    both = lookup_join(arr, wdd, ["Dep_Airport", "__d"], ["airport_id_dep", "__day_dep"])
    return both.select("flight_id", "FlightDate", "Dep_Airport", "Arr_Airport", "time", "tmin", "tmax",
                       "airport_id", "time_dep", "tmin_dep", "tmax_dep", "airport_id_dep")


JOIN_FLIGHT_WEATHER_SQL = """
WITH w AS (SELECT *, try_cast(time AS DATE) AS d FROM airport_weather)
SELECT f.flight_id, f.FlightDate, f.Dep_Airport, f.Arr_Airport,
       a.time, a.tmin, a.tmax, a.airport_id,
       b.time AS time_dep, b.tmin AS tmin_dep, b.tmax AS tmax_dep, b.airport_id AS airport_id_dep
FROM flight_legs f
LEFT JOIN w a ON f.Arr_Airport IS NOT DISTINCT FROM a.airport_id
             AND try_cast(f.FlightDate AS DATE) IS NOT DISTINCT FROM a.d
LEFT JOIN w b ON f.Dep_Airport IS NOT DISTINCT FROM b.airport_id
             AND try_cast(f.FlightDate AS DATE) IS NOT DISTINCT FROM b.d
"""


def join_airport_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-airport reference data attached to every leg."""
    f = read_flights(spark, data_dir).select("flight_id", "Dep_Airport")
    return join_geo(f, read_geo(spark, data_dir))


JOIN_AIRPORT_GEO_SQL = """
SELECT f.flight_id, f.Dep_Airport, g.IATA_CODE, g.AIRPORT, g.CITY, g.STATE, g.LATITUDE, g.LONGITUDE
FROM flight_legs f LEFT JOIN airport_geo g ON f.Dep_Airport IS NOT DISTINCT FROM g.IATA_CODE
"""


def aircraft_day_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg number within the aircraft's day and delay passed on by its earlier legs."""
    f = read_flights(spark, data_dir).select("flight_id", "Tail_Number", "FlightDate", "DepTime_label",
                                              "Delay_LastAircraft")
    f = f.withColumn("DepTime_order", time_label_order(F.col("DepTime_label")))
    return add_sequence_features(f).select("flight_id", "Tail_Number", "FlightDate", "DepTime_order",
                                           "Flight_Order", "PreviousFlights_Delay")


AIRCRAFT_DAY_SEQUENCE_SQL = """
WITH f AS (
  SELECT flight_id, Tail_Number, FlightDate,
         CAST(CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
                   WHEN 'Evening' THEN 3 END AS INTEGER) AS DepTime_order,
         CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft END AS d
  FROM flight_legs),
s AS (
  SELECT *, row_number() OVER w AS rn,
         sum(d) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM f WHERE Tail_Number IS NOT NULL
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY DepTime_order ASC NULLS LAST, flight_id))
SELECT flight_id, Tail_Number, FlightDate, DepTime_order, CAST(rn AS INTEGER) AS Flight_Order,
       CASE WHEN d IS NULL THEN 0.0 ELSE coalesce(prior, 0.0) END AS PreviousFlights_Delay
FROM s
UNION ALL
SELECT flight_id, Tail_Number, FlightDate, DepTime_order, NULL, 0.0 FROM f WHERE Tail_Number IS NULL
"""


def airport_day_departure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures with a known aircraft per airport-day, on every leg."""
    f = read_flights(spark, data_dir).select("flight_id", "FlightDate", "Dep_Airport", "Tail_Number")
    return add_group_count(f).select("flight_id", "FlightDate", "Dep_Airport", "Daily_Departure_Count")


AIRPORT_DAY_DEPARTURE_COUNT_SQL = """
SELECT flight_id, FlightDate, Dep_Airport,
       count(Tail_Number) OVER (PARTITION BY FlightDate, Dep_Airport) AS Daily_Departure_Count
FROM flight_legs
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric flight columns."""
    return correlation_pairs(read_flights(spark, data_dir), FLIGHT_NUMERIC_COLUMNS)


def prepared_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns of the prepared table, indicators
    included: what moves with arrival delay."""
    prepared = materialize(prepare_features(spark, data_dir), "prepared-features")
    return correlation_pairs(prepared, [c for c, kind in prepared.dtypes if kind in ("int", "bigint", "double") and c != "flight_id"])


def _corr_sql(cols):
    parts = []
    for a in cols:
        for b in cols:
            xa = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) OR isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END"
            xb = f"CASE WHEN isnan(CAST({a} AS DOUBLE)) OR isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx({xb}, {xa}) > 0 AND regr_syy({xb}, {xa}) > 0 "
                f"THEN regr_sxy({xb}, {xa}) / sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa})) END AS r "
                f"FROM flight_legs")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql(FLIGHT_NUMERIC_COLUMNS)


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five legs by aircraft, date and time bucket."""
    f = read_flights(spark, data_dir).withColumn("DepTime_order", time_label_order(F.col("DepTime_label")))
    f = f.withColumn("__d", parse_iso_date(F.col("FlightDate")))
    return preview_rows(f, 5, ("Tail_Number", "__d", "DepTime_order")).select(
        "flight_id", "Tail_Number", "FlightDate", "DepTime_label", "Arr_Delay")


PREVIEW_FIRST_ROWS_SQL = """
SELECT flight_id, Tail_Number, FlightDate, DepTime_label, Arr_Delay FROM flight_legs
ORDER BY Tail_Number ASC NULLS LAST, try_cast(FlightDate AS DATE) ASC NULLS LAST,
         CASE DepTime_label WHEN 'Night' THEN 0 WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2
              WHEN 'Evening' THEN 3 END ASC NULLS LAST, flight_id
LIMIT 5
"""
