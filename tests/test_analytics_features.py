import math

import pytest
from pyspark.sql import functions as F

from tabflow.plans import analytics as A
from tabflow.plans import features as FT
from tabflow.plans import splits as SP
from tests.frames import assert_same_rows, rows_of_duck

SQL_BACKED = [
    (A.airline_delay_summary, A.AIRLINE_DELAY_SUMMARY_SQL),
    (A.delay_cause_shares, A.DELAY_CAUSE_SHARES_SQL),
    (A.reference_match_losses, A.REFERENCE_MATCH_LOSSES_SQL),
    (A.feature_table_drift, A.FEATURE_TABLE_DRIFT_SQL),
    (A.departure_congestion, A.DEPARTURE_CONGESTION_SQL),
    (A.route_delay_stats, A.ROUTE_DELAY_STATS_SQL),
    (A.wet_day_delay_by_airport, A.WET_DAY_DELAY_BY_AIRPORT_SQL),
    (A.approx_distinct_aircraft, A.APPROX_DISTINCT_AIRCRAFT_SQL),
    (A.aircraft_day_delay_carryover, A.AIRCRAFT_DAY_DELAY_CARRYOVER_SQL),
    (A.sort_prepared_order, A.SORT_PREPARED_ORDER_SQL),
    (FT.screen_null_rate, FT.SCREEN_NULL_RATE_SQL),
    (FT.screen_constant, FT.SCREEN_CONSTANT_SQL),
    (FT.infer_roles, FT.INFER_ROLES_SQL),
    (FT.top_columns, FT.TOP_COLUMNS_SQL),
    (FT.encode_by_cardinality, FT.ENCODE_BY_CARDINALITY_SQL),
    (FT.target_encode_oof, FT.TARGET_ENCODE_OOF_SQL),
    (FT.quantile_bin, FT.QUANTILE_BIN_SQL),
    (FT.group_delta_median, FT.GROUP_DELTA_MEDIAN_SQL),
    (FT.group_delta_mean, FT.GROUP_DELTA_MEAN_SQL),
    (FT.group_min_max_std, FT.GROUP_MIN_MAX_STD_SQL),
    (FT.group_mode, FT.GROUP_MODE_SQL),
    (SP.sample_flights_exact, SP.SAMPLE_FLIGHTS_EXACT_SQL),
    (SP.train_test_split, SP.TRAIN_TEST_SPLIT_SQL),
    (SP.kfold_assign, SP.KFOLD_ASSIGN_SQL),
    (SP.cap_rows, SP.CAP_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_BACKED, ids=[q.__name__ for q, _ in SQL_BACKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    # approx_distinct_aircraft is exact at this size (HyperLogLog++ is exact for small groups only
    # approximately), so it gets a tolerance of its own below.
    if query is A.approx_distinct_aircraft:
        got = {(r[0], r[1]): r[2] for r in query(spark, odd_dir).collect()}
        want, _ = rows_of_duck(duck_odd, sql)
        assert len(got) == len(want)
        for a, m, n in want:
            assert abs(got[(a, m)] - n) <= max(1, 0.05 * n)
        return
    assert_same_rows(query(spark, odd_dir), duck_odd, sql)


def test_approx_quantiles_rank_bound(spark, odd_dir, duck_odd):
    got = A.approx_delay_quantiles(spark, odd_dir).collect()
    vals = {}
    for ap, v in duck_odd.sql(f"WITH {FT.DISTINCT_LEGS_SQL} SELECT Dep_Airport, Arr_Delay FROM legs "
                              "WHERE Arr_Delay IS NOT NULL").fetchall():
        vals.setdefault(ap, []).append(v)
    assert len(got) == len(vals)
    for r in got:
        xs = sorted(vals[r.Dep_Airport])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks, (r.Dep_Airport, v)
            target = q * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1


def test_quantile_transform_close_to_exact(spark, small_dir, duck_small):
    got = {r.flight_id: r.q for r in FT.quantile_transform(spark, small_dir).collect()}
    exact = dict(duck_small.sql(f"""WITH {FT.DISTINCT_LEGS_SQL}, v AS (SELECT flight_id, Arr_Delay y FROM legs)
        SELECT a.flight_id, CASE WHEN a.y IS NOT NULL THEN
          ((SELECT count(*) FROM v b WHERE b.y < a.y) + (SELECT count(*) FROM v b WHERE b.y = a.y) / 2.0)
          / (SELECT count(y) FROM v) END FROM v a""").fetchall())
    assert got.keys() == exact.keys()
    for k, u in exact.items():
        if u is None:
            assert got[k] is None
        else:
            assert abs(got[k] - u) <= 0.01
    normal = {r.flight_id: r.q for r in FT.quantile_transform(spark, small_dir, "normal").collect()}
    from statistics import NormalDist
    for k, u in exact.items():
        if u is not None and 0.02 < u < 0.98:
            assert abs(NormalDist().cdf(normal[k]) - got[k]) < 1e-6


def test_category_crosses_are_injective(spark):
    df = spark.createDataFrame([(1, "a", "b|c", None, "x"), (2, "a|b", "c", None, "x"), (3, None, "~", "", "x"),
                                (4, "~", None, "", "x"), (5, "a", "b|c", None, "x")],
                               "flight_id long, Airline string, DepTime_label string, Dep_Airport string, "
                               "Arr_Airport string")
    from tabflow.operators.encoding import category_crosses
    out = category_crosses(df, ["Airline", "DepTime_label", "Dep_Airport", "Arr_Airport"]).orderBy("flight_id")
    assert "Airline__DepTime_label" in out.columns and "Airline__Dep_Airport__Arr_Airport" in out.columns
    assert len(out.columns) == 1 + 6 + 4
    rows = out.collect()
    for c in out.columns[1:]:
        vals = [r[c] for r in rows]
        assert all(v is not None for v in vals)
        parts = c.split("__")
        src = df.orderBy("flight_id").collect()
        for i in range(5):
            for j in range(5):
                same = all(src[i][p] == src[j][p] for p in parts)
                assert (vals[i] == vals[j]) == same, (c, i, j)


def test_sample_is_exact_under_repartitioning(spark):
    from tabflow.operators.sampling import sample_exact, train_test_split
    from tabflow.operators import sampling as X
    rows = [(i % 7, f"v{i}") for i in range(10)]   # repeated keys stand for re-sent copies
    df = spark.createDataFrame(rows, "flight_id long, v string")
    for n, want in ((1, 0), (2, 1), (4, 2), (9, 4), (10, 4)):
        sub = df.limit(n)
        assert sample_exact(sub, 0.4).count() == want
    a = sorted(r.flight_id for r in sample_exact(df.repartition(5), 0.4).collect())
    b = sorted(r.flight_id for r in sample_exact(df.coalesce(1), 0.4).collect())
    assert a == b
    old = X.EXACT_BUCKET_ROWS
    try:
        X.EXACT_BUCKET_ROWS = 1
        c = sorted(r.flight_id for r in sample_exact(df, 0.4).collect())
        split = train_test_split(df, 0.3)
        assert split.where("split = 'test'").count() == 3
    finally:
        X.EXACT_BUCKET_ROWS = old
    assert a == c


def test_grouped_quantiles_hot_group_spans_partitions(spark):
    from tabflow.operators.quantiles import grouped_quantiles
    import numpy as np

    # One group holds most rows with many distinct values (it is split over several
    # range partitions); small groups, a NULL group, repeated values and NaN ride along.
    rows = [("hot", float(i % 997) + 0.25 * (i % 3)) for i in range(6000)]
    rows += [("a", 1.0), ("a", 1.0), ("a", 5.0), ("b", 7.0), ("b", float("nan")), (None, 2.0), (None, 4.0),
             ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["med"], r["p90"]) for r in grouped_quantiles(df, ["g"], "v", {"med": 0.5, "p90": 0.9}).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None and not math.isnan(v)]
        if vals:
            want[g] = (float(np.quantile(vals, 0.5)), float(np.quantile(vals, 0.9)))
    assert set(got) == set(want)
    for g, (m, p) in want.items():
        assert got[g][0] == pytest.approx(m, rel=1e-12) and got[g][1] == pytest.approx(p, rel=1e-12)


@pytest.mark.parametrize("bucket_rows", [10_000, 100])
def test_boundary_inside_hot_copies(spark, bucket_rows, monkeypatch):
    from tabflow.operators import sampling as X
    from tabflow.operators.sampling import sample_exact, train_test_split
    # With 100 rows per exact bucket the copies' bucket is too large to finish
    # directly, and refinement stops because all its rows share one hash.
    monkeypatch.setattr(X, "EXACT_BUCKET_ROWS", bucket_rows)
    # One record re-sent 3,000 times (spread over partitions) and 101 single records:
    # the k-th row lands inside the copies for most shares.
    rows = [(7, "copy")] * 3000 + [(1000 + i, f"v{i}") for i in range(101)]
    df = spark.createDataFrame(rows, "flight_id long, v string").repartition(6)
    n = len(rows)
    for share in (0.1, 0.4, 0.9):
        got = sample_exact(df, share)
        assert got.count() == round(share * n)
        copies = got.where("flight_id = 7").count()
        if share == 0.4:
            assert 0 < copies < 3000   # the boundary lies inside the copies
        one = sample_exact(df.coalesce(1), share)
        assert sorted(r[0] for r in got.select("flight_id").collect()) == sorted(
            r[0] for r in one.select("flight_id").collect())
        split = train_test_split(df, share)
        assert split.count() == n
        assert split.where("split = 'test'").count() == math.ceil(share * n)


def legs_meet_before_copies_are_dropped(query, spark, data_dir, capsys) -> bool:
    """Whether a task that reads the file passes its rows on, instead of holding all of them to find copies."""
    query(spark, data_dir).explain()
    reading = capsys.readouterr().out.rsplit("Exchange ", 1)[1]
    return reading.startswith("hashpartitioning(flight_id") and "HashAggregate" not in reading


def test_delay_causes_do_not_hold_a_file_in_memory(spark, small_dir, capsys):
    assert legs_meet_before_copies_are_dropped(A.delay_cause_shares, spark, small_dir, capsys)


def test_airline_summary_does_not_hold_a_file_in_memory(spark, small_dir, capsys):
    assert legs_meet_before_copies_are_dropped(A.airline_delay_summary, spark, small_dir, capsys)


def test_congestion_does_not_hold_a_file_in_memory(spark, small_dir, capsys):
    assert legs_meet_before_copies_are_dropped(A.departure_congestion, spark, small_dir, capsys)


def test_drift_computes_the_distinct_legs_once(spark, small_dir, monkeypatch):
    seen, legs = spark.sparkContext.accumulator(0), A.legs

    def noted(date):
        seen.add(1)
        return date

    monkeypatch.setattr(A, "legs", lambda *args: legs(*args).withColumn("FlightDate", F.udf(noted)("FlightDate")))
    A.feature_table_drift(spark, small_dir).collect()
    assert seen.value == legs(spark, small_dir).count()
