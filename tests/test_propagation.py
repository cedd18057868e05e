"""Carried delays traced to their source, and itineraries kept from a stream."""

import tempfile

from tabflow.plans import propagation
from tabflow.sources.tables import read_flights
from tabflow.streaming import itineraries
from tests.frames import assert_same_rows


def test_sources_match_sql(spark, odd_dir, duck_odd):
    assert_same_rows(propagation.knock_on_delay_sources(spark, odd_dir), duck_odd, propagation.KNOCK_ON_DELAY_SOURCES_SQL)


def test_sources_of_one_aircraft(spark):
    # An aircraft flies A-B-C-D, is then found at X, and flies on; another one is unknown.
    route = [("N1", "A", "B", None), ("N1", "B", "C", 10.0), ("N1", "C", "D", 20.0), ("N1", "X", "Y", 5.0),
             ("N1", "Y", "Z", 0.0), ("N1", "Z", "A", 7.0), (None, "Q", "R", 9.0), (None, "R", "Q", -3.0)]
    rows = [(i, tail, "2023-01-01", "Morning", a, b, late) for i, (tail, a, b, late) in enumerate(route)]
    flights = spark.createDataFrame(rows, "flight_id long, Tail_Number string, FlightDate string, DepTime_label string, "
                                          "Dep_Airport string, Arr_Airport string, Delay_LastAircraft double")
    found = sorted((r.Dep_Airport, r.minutes, r.source, r.steps) for r in propagation.trace_sources(flights).collect())
    assert found == [("B", 10.0, "A", 1), ("C", 20.0, "A", 2), ("Q", 9.0, None, None), ("X", 5.0, None, None), ("Z", 7.0, "Y", 1)]


def test_late_legs_correct_their_day(spark, odd_dir, duck_odd):
    feed, out = tempfile.mkdtemp(prefix="tabflow-test-"), tempfile.mkdtemp(prefix="tabflow-test-")
    early, late = read_flights(spark, odd_dir).randomSplit([0.6, 0.4], seed=3)
    run = lambda: itineraries.run_itineraries(spark, f"{feed}/*", f"{out}/table", f"{out}/progress", 1)
    early.coalesce(1).write.parquet(f"{feed}/a")
    run()
    late.unionByName(early.limit(20)).repartition(2).write.parquet(f"{feed}/b")  # some legs are sent again
    run()
    run()
    assert_same_rows(itineraries.read_itineraries(spark, f"{out}/table"), duck_odd, itineraries.STREAM_ITINERARY_FEATURES_SQL)
