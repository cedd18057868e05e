"""Weather from the nearest airport, errors by group, and CSV exports."""

import tempfile

import pytest

from tabflow.plans import weather
from tabflow.plans.ingestion import load_exports
from tabflow.sources.csv import read_csv
from tabflow.sources.tables import SCHEMAS, read_table
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def test_gaps_are_filled_from_the_nearest_airport(spark):
    airports = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, -1.0), ("D", 0.0, 1.0), ("E", 50.0, 9.0)],
                                     "IATA_CODE string, LATITUDE double, LONGITUDE double")
    days = spark.createDataFrame([("B", 1, 5.0, None), ("C", 1, 7.0, None), ("E", 1, None, None), ("X", 2, 1.0, None)],
                                 "airport_id string, n int, tavg double, snow double")
    days = days.selectExpr("airport_id", "date_add(DATE'2023-01-01', n) AS day", "tavg", "snow")
    rows = {(r.airport_id, r.day.day, r.reading): (r.value, r.source_airport, r.distance_km)
            for r in weather.fill_from_nearest(days, airports, ["tavg", "snow"]).collect()}
    assert len(rows) == 5 * 2 * 2
    assert rows["A", 2, "tavg"] == (5.0, "B", pytest.approx(111.19, abs=0.01))  # as near as C
    assert rows["D", 2, "tavg"] == (5.0, "B", 0.0) and rows["C", 2, "tavg"] == (7.0, "C", 0.0)
    assert rows["A", 2, "snow"] == rows["A", 3, "tavg"] == (None, None, None)  # X has no known position


def test_nearest_weather_matches_sql(spark, odd_dir):
    folder, duck = tempfile.mkdtemp(prefix="tabflow-test-"), duck_for(odd_dir)
    for table in SCHEMAS:
        some = "WHERE time < '2023-01-04'" if table == "airport_weather" else ""
        duck.sql(f"COPY (SELECT * FROM {table} {some}) TO '{folder}/{table}.parquet'")
    assert_same_rows(weather.nearest_airport_weather(spark, folder), duck_for(folder), weather.NEAREST_AIRPORT_WEATHER_SQL)


def test_exports_load_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="tabflow-test-")
    # Made-up rows: columns in another order, one too many, whole numbers with decimals, missing values.
    exports = {
        "flight_legs": [list(reversed(SCHEMAS["flight_legs"].fieldNames())) + ["extra"],
                        ["3.5" if c == "Delay_LastAircraft" else "12.0" if c == "Dep_Delay" else '" None, ""x"" "' if c == "Airline" else
                         "n/a" if c == "Tail_Number" else "7" for c in reversed(SCHEMAS["flight_legs"].fieldNames())] + ["e"]],
        "airport_weather": [SCHEMAS["airport_weather"].fieldNames(), ["NaN"] * 10],
        "airport_geo": [SCHEMAS["airport_geo"].fieldNames(), ["None", "", '""', "<NA>", "1", "-nan"]]}
    for name, lines in exports.items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.writelines(",".join(line) + "\n" for line in lines)
    load_exports(spark, folder, folder)
    leg = read_table(spark, folder, "flight_legs").first()
    assert (leg.flight_id, leg.Dep_Delay, leg.Delay_LastAircraft, leg.Airline, leg.Tail_Number) == (7, 12, 3.5, ' None, "x" ', None)
    assert tuple(read_table(spark, folder, "airport_geo").first()) == ("None", None, None, None, 1.0, None)
    with pytest.raises(ValueError, match="lacks column"):
        read_csv(spark, f"{folder}/airport_geo.csv", SCHEMAS["flight_legs"])
