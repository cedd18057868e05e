import pytest
from pyspark.sql import functions as F

from tabflow.plans import preparation as P
from tests.conftest import duck_for
from tests.frames import assert_same_rows

SQL_BACKED = [
    (P.clip_delays, P.CLIP_DELAYS_SQL),
    (P.floor_last_aircraft_delay, P.FLOOR_LAST_AIRCRAFT_DELAY_SQL),
    (P.drop_unused_columns, P.DROP_UNUSED_COLUMNS_SQL),
    (P.filter_departure_airport, P.FILTER_DEPARTURE_AIRPORT_SQL),
    (P.drop_incomplete_rows, P.DROP_INCOMPLETE_ROWS_SQL),
    (P.column_medians, P.COLUMN_MEDIANS_SQL),
    (P.impute_medians, P.IMPUTE_MEDIANS_SQL),
    (P.calendar_features, P.CALENDAR_FEATURES_SQL),
    (P.parse_flight_dates, P.PARSE_FLIGHT_DATES_SQL),
    (P.temperature_range, P.TEMPERATURE_RANGE_SQL),
    (P.time_label_order_query, P.TIME_LABEL_ORDER_SQL),
    (P.join_flight_weather, P.JOIN_FLIGHT_WEATHER_SQL),
    (P.join_airport_geo, P.JOIN_AIRPORT_GEO_SQL),
    (P.aircraft_day_sequence, P.AIRCRAFT_DAY_SEQUENCE_SQL),
    (P.airport_day_departure_count, P.AIRPORT_DAY_DEPARTURE_COUNT_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.preview_first_rows, P.PREVIEW_FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_BACKED, ids=[q.__name__ for q, _ in SQL_BACKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_prepared_features_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    prepared = P.prepare_features(spark, data_dir)
    fixed = [c for c in prepared.columns if not c.startswith(("Airline_", "DepTime_label_"))]
    assert_same_rows(prepared.select(fixed), duck_for(data_dir), P.PREPARE_FEATURES_SQL)
    for prefix in ("Airline_", "DepTime_label_"):  # at most one indicator of each kind is set
        flags = [F.col(c) for c in prepared.columns if c.startswith(prefix)]
        assert prepared.where(sum(flags[1:], flags[0]) > 1).isEmpty()


def test_one_hot_names_and_values(spark):
    from tabflow.operators.encoding import indicator_names, one_hot
    assert indicator_names("Airline", ["A Inc.", "B"]) == ["Airline_A_Inc_", "Airline_B"]
    assert indicator_names("L", ["Morning", "morning"]) == ["L_Morning", "L_morning_2"]
    df = spark.createDataFrame([(1, "A Inc."), (2, "B"), (3, None)], "id long, Airline string")
    out = one_hot(df, ["Airline"]).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, 1, 0), (2, 0, 1), (3, 0, 0)]
    assert one_hot(df, ["Airline"]).columns == ["id", "Airline_A_Inc_", "Airline_B"]


def test_drop_missing_column_fails(spark, small_dir):
    from tabflow.operators.cleaning import drop_columns
    df = spark.createDataFrame([(1,)], "a long")
    with pytest.raises(ValueError, match="nope"):
        drop_columns(df, ["a", "nope"])


def test_clip_keeps_missing(spark):
    from pyspark.sql import functions as F
    from tabflow.functions.scalars import clip_range
    df = spark.createDataFrame([(-5.0,), (60.0,), (500.0,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(clip_range(F.col("x"), 0, 120)).collect()]
    assert got == [0.0, 60.0, 120.0, None, None]


def test_sequence_edge_cases(spark):
    from tabflow.operators.sequence import add_group_count, add_sequence_features
    from tabflow.functions.scalars import time_label_order
    from pyspark.sql import functions as F
    rows = [(1, "N1", "2023-01-01", "Evening", 5.0), (2, "N1", "2023-01-01", "Morning", 10.0),
            (3, "N1", "2023-01-01", "Morning", 20.0), (4, "N1", "2023-01-01", "Unknown", 1.0),
            (5, None, "2023-01-01", "Night", 7.0)]
    df = spark.createDataFrame(rows, "flight_id long, Tail_Number string, FlightDate string, "
                                     "DepTime_label string, Delay_LastAircraft double")
    df = df.withColumn("DepTime_order", time_label_order(F.col("DepTime_label"))).withColumn("Dep_Airport", F.lit("JFK"))
    out = {r.flight_id: (r.Flight_Order, r.PreviousFlights_Delay, r.Daily_Departure_Count)
           for r in add_group_count(add_sequence_features(df)).collect()}
    assert out == {1: (3, 30.0, 4), 2: (1, 0.0, 4), 3: (2, 10.0, 4), 4: (4, 35.0, 4), 5: (None, 0.0, 4)}


def test_median_interpolates(spark):
    from tabflow.operators import quantiles as Q
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x long")
    assert Q.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]["quantiles"] == [1.75, 2.5, 4.75]
    old = Q.EXACT_ROWS
    try:
        Q.EXACT_ROWS = 1
        assert Q.exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]["quantiles"] == [1.75, 2.5, 4.75]
    finally:
        Q.EXACT_ROWS = old


def test_quantiles_refine_on_raw_rows(spark):
    import numpy as np
    from tabflow.operators import quantiles as Q
    # A unique column, a skewed one with a hot value holding a third of the rows, a
    # wide-range one, and a column of NULL and NaN only.
    n = 3000
    rows = [(float(i * 7919 % n), 5.0 if i % 3 == 0 else float(i) ** 1.5, (-1e300 if i % 2 else 1e300) / (i + 1),
             float("nan") if i % 2 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "u double, hot double, wide double, empty double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    old = Q.EXACT_ROWS
    try:
        for limit in (old, 4):
            Q.EXACT_ROWS = limit
            got = Q.exact_quantiles(df, ["u", "hot", "wide", "empty"], probs)
            for j, c in enumerate(["u", "hot", "wide"]):
                want = np.quantile(np.array([r[j] for r in rows]), probs)
                assert got[c]["quantiles"] == pytest.approx(list(want), rel=1e-12)
                assert got[c]["count"] == n
            assert got["empty"] == {"count": 0, "min": None, "max": None, "quantiles": [None] * 5}
    finally:
        Q.EXACT_ROWS = old


def test_weekday_monday_zero(spark):
    from pyspark.sql import functions as F
    from tabflow.functions.scalars import day_of_week
    df = spark.createDataFrame([("2023-01-02",), ("2023-01-08",)], "d string")
    assert [r[0] for r in df.select(day_of_week(F.to_date("d"))).collect()] == [0, 6]


def test_bad_date_fails_with_count(spark):
    df = spark.createDataFrame([(1, "2023-02-30"), (2, "2023-01-01"), (3, " 2023-01-02")],
                               "flight_id long, FlightDate string")
    with pytest.raises(ValueError, match="2 value"):
        P.parse_dates_checked(df)


def test_sequence_hot_groups_match_window(spark, monkeypatch):
    from tabflow.operators import sequence as S
    # A record copied 25 times, distinct legs with NULL / NaN values, a second
    # aircraft-day, and legs without an aircraft (made-up rows for the test).
    rows = [(10, "N1", "2023-01-01", 1, 7.0)] * 25
    rows += [(11, "N1", "2023-01-01", 0, 3.0), (12, "N1", "2023-01-01", 2, None), (13, "N1", "2023-01-01", None, 5.0),
             (14, "N1", "2023-01-01", 2, float("nan")), (15, "N1", "2023-01-01", 3, 1.5), (15, "N1", "2023-01-01", 3, 1.5),
             (20, "N2", "2023-01-02", 1, 4.0), (21, "N2", "2023-01-02", 1, 2.0), (22, None, "2023-01-02", 1, 9.0)]
    df = spark.createDataFrame(rows, "flight_id long, Tail_Number string, FlightDate string, DepTime_order int, "
                                     "Delay_LastAircraft double").repartition(5)

    def result(**kw):
        out = S.add_sequence_features(df, **kw).collect()
        return sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in out),
                      key=lambda t: tuple((x is None, str(x)) for x in t))

    want = result(hot_group_rows=10 ** 9)
    monkeypatch.setattr(S, "COPY_CHUNK", 4)
    got = result(hot_group_rows=3)
    assert got == want
    assert len(got) == len(rows)
