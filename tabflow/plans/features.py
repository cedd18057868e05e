"""Feature-engineering queries over the flight table: screening, roles,
cardinality, crosses, encodings, bins, quantile transforms and group statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.operators import encoding as E
from tabflow.operators import group_features as G
from tabflow.operators import screening as S
from tabflow.operators.association import normalized_ginis
from tabflow.operators.joins import attach
from tabflow.operators.sampling import kfold_assign
from tabflow.session import materialize
from tabflow.sources.tables import FLIGHT_LEGS_SCHEMA, read_flights

FLIGHT_COLUMNS = [f.name for f in FLIGHT_LEGS_SCHEMA.fields]
DOUBLE_COLUMNS = ["Arr_Delay", "Delay_LastAircraft"]
SCREENED_COLUMNS = [c for c in FLIGHT_COLUMNS if c != "flight_id"]
CROSS_COLUMNS = ["Airline", "DepTime_label", "Dep_Airport", "Arr_Airport"]
CARDINALITY_COLUMNS = ["Airline", "DepTime_label", "Dep_Airport", "Arr_Airport", "Tail_Number"]


def legs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Flight legs with flight_id and ``columns`` (all, if none are named), NaN delays as NULL.
    Re-sent copies collapse: equal ids are equal records, so distinct rows of the columns in use
    are distinct legs, found by a hash aggregation that reads no other column. Rows are brought together by
    id first: hardly any are copies, so combining them before the shuffle would hold all rows of a file in memory."""
    f = read_flights(spark, data_dir)
    f = (f.select("flight_id", *columns) if columns else f).repartition("flight_id").distinct()
    return f.withColumns({c: nan_to_null(F.col(c)) for c in DOUBLE_COLUMNS if c in f.columns})


DISTINCT_LEGS_SQL = """legs AS (
  SELECT * REPLACE (CASE WHEN isnan(Arr_Delay) THEN NULL ELSE Arr_Delay END AS Arr_Delay,
                    CASE WHEN isnan(Delay_LastAircraft) THEN NULL ELSE Delay_LastAircraft END AS Delay_LastAircraft)
  FROM (SELECT DISTINCT * FROM flight_legs))"""


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLE_COLUMNS else f"({c} IS NULL)"


# ---- screening ---------------------------------------------------------------

def screen_null_rate(spark: SparkSession, data_dir: str, limit: float = 0.05,
                     forced=("Arr_Delay",)) -> DataFrame:
    """Missing share of every flight column and whether it passes the limit."""
    return S.screen_null_rate(read_flights(spark, data_dir), SCREENED_COLUMNS, limit, forced)


SCREEN_NULL_RATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) AS null_rate, "
    f"avg(CASE WHEN {_missing_sql(c)} THEN 1.0 ELSE 0.0 END) <= 0.05 OR '{c}' = 'Arr_Delay' AS keep "
    f"FROM flight_legs" for c in SCREENED_COLUMNS)


def screen_constant(spark: SparkSession, data_dir: str, limit: float = 0.999,
                    forced=("Arr_Delay",)) -> DataFrame:
    """Share of each flight column's commonest value and whether it passes the limit."""
    return S.screen_constant(read_flights(spark, data_dir), SCREENED_COLUMNS, limit, forced)


SCREEN_CONSTANT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, max(n) / sum(n) AS top_share, "
    f"max(n) / sum(n) <= 0.999 OR '{c}' = 'Arr_Delay' AS keep "
    f"FROM (SELECT {c}, count(*) AS n FROM flight_legs GROUP BY {c})" for c in SCREENED_COLUMNS)


def infer_roles(spark: SparkSession, data_dir: str, target: str = "Arr_Delay") -> DataFrame:
    """Modelling role of each flight column."""
    return S.infer_roles(read_flights(spark, data_dir), target)


def _role_sql(c: str) -> str:
    t = dict((f.name, f.dataType.simpleString()) for f in FLIGHT_LEGS_SCHEMA.fields)[c]
    if c == "Arr_Delay":
        return f"SELECT '{c}' AS column_name, 'target' AS role"
    if c == "flight_id":
        return f"SELECT '{c}' AS column_name, 'drop' AS role"
    if t != "string":
        return f"SELECT '{c}' AS column_name, 'numeric' AS role"
    ok = (f"regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
          f"AND try_cast(trim({c}) AS DATE) IS NOT NULL")
    return (f"SELECT '{c}', CASE WHEN count({c}) > 0 AND count(CASE WHEN {ok} THEN 1 END) = count({c}) "
            f"THEN 'date' ELSE 'category' END FROM flight_legs")


INFER_ROLES_SQL = "\nUNION ALL\n".join(_role_sql(c) for c in FLIGHT_COLUMNS)


def top_columns(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k categorical and k numeric columns with the most distinct values."""
    return S.top_columns(read_flights(spark, data_dir), k)


def _top_columns_sql(k: int = 5) -> str:
    types = {f.name: f.dataType.simpleString() for f in FLIGHT_LEGS_SCHEMA.fields}
    parts = []
    for c in FLIGHT_COLUMNS:
        if types[c] == "string" and c != "FlightDate":
            kind = "category"
        elif types[c] != "string" and c not in ("flight_id", "Arr_Delay"):
            kind = "numeric"
        else:
            continue
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLE_COLUMNS else c
        parts.append(f"SELECT '{c}' AS column_name, '{kind}' AS kind, count(DISTINCT {v}) AS distinct_count "
                     f"FROM flight_legs")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT column_name, kind, distinct_count, CAST(rank AS INTEGER) AS rank FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY kind ORDER BY distinct_count DESC, column_name) AS rank "
            f"FROM ({body})) WHERE rank <= {k}")


TOP_COLUMNS_SQL = _top_columns_sql(5)


# ---- encodings -----------------------------------------------------------------

def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair and triple crosses of airline, time bucket, departure and arrival airport."""
    return E.category_crosses(read_flights(spark, data_dir), CROSS_COLUMNS, 3)


def encode_by_cardinality(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """One-hot plan for small vocabularies, target encoding for large ones."""
    return E.encode_by_cardinality(read_flights(spark, data_dir), CARDINALITY_COLUMNS, limit)


def _encode_by_cardinality_sql(limit: int = 10) -> str:
    long = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM flight_legs WHERE {c} IS NOT NULL"
                                for c in CARDINALITY_COLUMNS)
    return f"""
WITH f AS (SELECT column_name, value, count(*) AS freq FROM ({long}) GROUP BY 1, 2),
c AS (SELECT column_name, count(*) AS d FROM f GROUP BY 1)
SELECT f.column_name, f.value, 'one_hot' AS method,
       CAST(row_number() OVER (PARTITION BY f.column_name ORDER BY freq DESC, value) - 1 AS INTEGER) AS index
FROM f JOIN c USING (column_name) WHERE c.d <= {limit}
UNION ALL
SELECT column_name, NULL, 'target', NULL FROM c WHERE d > {limit}
"""


ENCODE_BY_CARDINALITY_SQL = _encode_by_cardinality_sql(10)


def target_encode_oof(spark: SparkSession, data_dir: str, smoothing: float = 10.0, k: int = 8) -> DataFrame:
    """Out-of-fold smoothed mean arrival delay of the departure airport (fold = id mod k)."""
    f = legs(spark, data_dir, "Dep_Airport", "Arr_Delay").where(F.col("Arr_Delay").isNotNull())
    f = f.withColumn("fold", F.pmod(F.col("flight_id"), F.lit(k)).cast("int"))
    out = E.target_encode_oof(f, "Dep_Airport", "Arr_Delay", "fold", smoothing)
    return out.select("flight_id", "fold", "te")


TARGET_ENCODE_OOF_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
r AS (SELECT flight_id, Dep_Airport AS c, Arr_Delay AS y, CAST(((flight_id % 8) + 8) % 8 AS INTEGER) AS fold
      FROM legs WHERE Arr_Delay IS NOT NULL),
p AS (SELECT avg(y) AS prior FROM r),
cf AS (SELECT c, fold, sum(y) AS s, count(*) AS m FROM r GROUP BY c, fold),
ct AS (SELECT c, sum(s) AS s, sum(m) AS m FROM cf GROUP BY c)
SELECT r.flight_id, r.fold,
       (ct.s - cf.s + 10 * p.prior) / (ct.m - cf.m + 10) AS te
FROM r JOIN cf ON r.c IS NOT DISTINCT FROM cf.c AND r.fold = cf.fold
       JOIN ct ON r.c IS NOT DISTINCT FROM ct.c, p
"""


def target_encode_classes(spark: SparkSession, data_dir: str, smoothing: float = 10.0, k: int = 8) -> DataFrame:
    """Out-of-fold shares of three classes of arrival delay for airline, aircraft and airports (fold = id mod k)."""
    categories = ["Airline", "Tail_Number", "Dep_Airport", "Arr_Airport"]
    f = legs(spark, data_dir, "Arr_Delay", *categories).where(F.col("Arr_Delay").isNotNull())
    late = F.when(F.col("Arr_Delay") < 15, "under_15").when(F.col("Arr_Delay") < 60, "15_to_60").otherwise("from_60")
    f = f.withColumns({"fold": F.pmod("flight_id", F.lit(k)).cast("int"), "delay_class": late})
    classes = ["under_15", "15_to_60", "from_60"]
    out = E.target_encode_classes(f, categories, "delay_class", classes, "fold", smoothing)
    return out.select("flight_id", "fold", *[f"{c}_{d}" for c in categories for d in classes])


def default_triplets(categories: list[str], numbers: list[str]) -> list[tuple[str, str, str]]:
    """Every category with every number and statistic, and with every other category and its mode."""
    return ([(g, f, t) for g in categories for f in numbers for t in G.STATISTICS]
            + [(g, f, t) for g in categories for f in categories if f != g for t in G.MODES])


def group_statistic_features(spark: SparkSession, data_dir: str, triplets: list[tuple[str, str, str]] | None = None,
                             k: int = 5) -> DataFrame:
    """One column for each (group, feature, statistic), over all legs. Without ``triplets`` the ``k``
    categories and numbers with the most distinct values are combined."""
    if triplets is None:
        top = S.top_columns(read_flights(spark, data_dir), k).orderBy("kind", "rank").collect()
        triplets = default_triplets(*[[r["column_name"] for r in top if r["kind"] == kind] for kind in ("category", "numeric")])
    columns = dict.fromkeys(c for t in triplets for c in t[:2])
    return G.group_statistics(legs(spark, data_dir, *columns), triplets, "flight_id")


def quantile_bin(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-frequency bin of the previous-aircraft delay of every leg."""
    f = legs(spark, data_dir, "Delay_LastAircraft")
    return E.quantile_bin(f, "Delay_LastAircraft", bins)


QUANTILE_BIN_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
q AS (SELECT list_distinct(quantile_cont(Delay_LastAircraft, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))
      AS edges FROM legs)
SELECT flight_id, Delay_LastAircraft,
       CASE WHEN Delay_LastAircraft IS NOT NULL
            THEN CAST(len(list_filter(edges, lambda e: e <= Delay_LastAircraft)) AS INTEGER) END AS bin
FROM legs, q
"""


def quantile_transform(spark: SparkSession, data_dir: str, output: str = "uniform") -> DataFrame:
    """Arrival delay mapped to its empirical rank share (or a normal score)."""
    f = legs(spark, data_dir, "Arr_Delay")
    return E.quantile_transform(f, "Arr_Delay", output).select("flight_id", "q")


# ---- group statistics ------------------------------------------------------------

def group_delta_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay minus the median arrival delay of the leg's airline."""
    f = legs(spark, data_dir, "Airline", "Arr_Delay")
    return G.group_delta_median(f, "Airline", "Arr_Delay").select("flight_id", "Airline", "group_median", "delta")


GROUP_DELTA_MEDIAN_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
g AS (SELECT Airline, quantile_cont(Arr_Delay, 0.5) AS group_median FROM legs GROUP BY Airline)
SELECT l.flight_id, l.Airline, g.group_median, l.Arr_Delay - g.group_median AS delta
FROM legs l LEFT JOIN g ON l.Airline IS NOT DISTINCT FROM g.Airline
"""


def group_delta_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay minus the mean arrival delay of the departure airport."""
    f = legs(spark, data_dir, "Dep_Airport", "Arr_Delay")
    return G.group_delta_mean(f, "Dep_Airport", "Arr_Delay").select("flight_id", "Dep_Airport", "group_mean", "delta")


GROUP_DELTA_MEAN_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
g AS (SELECT Dep_Airport, avg(Arr_Delay) AS group_mean FROM legs GROUP BY Dep_Airport)
SELECT l.flight_id, l.Dep_Airport, g.group_mean, l.Arr_Delay - g.group_mean AS delta
FROM legs l LEFT JOIN g ON l.Dep_Airport IS NOT DISTINCT FROM g.Dep_Airport
"""


def group_min_max_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and standard deviation of arrival delay per departure airport."""
    f = legs(spark, data_dir, "Dep_Airport", "Arr_Delay")
    return G.group_min_max_std(f, "Dep_Airport", "Arr_Delay").select(
        "flight_id", "Dep_Airport", "group_min", "group_max", "group_std")


GROUP_MIN_MAX_STD_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
g AS (SELECT Dep_Airport, min(Arr_Delay) AS group_min, max(Arr_Delay) AS group_max,
             CASE WHEN count(Arr_Delay) >= 2 THEN stddev_samp(Arr_Delay) END AS group_std
      FROM legs GROUP BY Dep_Airport)
SELECT l.flight_id, l.Dep_Airport, g.group_min, g.group_max, g.group_std
FROM legs l LEFT JOIN g ON l.Dep_Airport IS NOT DISTINCT FROM g.Dep_Airport
"""


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common departure time label per airline and whether each leg has it."""
    f = legs(spark, data_dir, "Airline", "DepTime_label")
    return G.group_mode(f, "Airline", "DepTime_label").select("flight_id", "Airline", "group_mode", "is_mode")


GROUP_MODE_SQL = f"""
WITH {DISTINCT_LEGS_SQL},
c AS (SELECT Airline, DepTime_label, count(*) AS n FROM legs WHERE DepTime_label IS NOT NULL GROUP BY 1, 2),
m AS (SELECT Airline, DepTime_label AS group_mode FROM (
        SELECT *, row_number() OVER (PARTITION BY Airline ORDER BY n DESC, DepTime_label COLLATE C) AS rn FROM c)
      WHERE rn = 1)
SELECT l.flight_id, l.Airline, m.group_mode,
       CAST(coalesce(l.DepTime_label = m.group_mode, false) AS INTEGER) AS is_mode
FROM legs l LEFT JOIN m ON l.Airline IS NOT DISTINCT FROM m.Airline
"""


# ---- encoding scores -------------------------------------------------------------

SCORED_NUMERIC = ["Day_Of_Week", "Dep_Delay", "Flight_Duration", "Delay_LastAircraft"]
SCORED_CATEGORIES = ["Airline", "DepTime_label", "Dep_Airport", "Arr_Airport", "Tail_Number"]


def score_encodings(spark: SparkSession, data_dir: str, drop_below: float = 0.02, k: int = 8,
                    seed: int = 42) -> DataFrame:
    """Score every candidate feature against arrival delay under each encoding —
    numbers raw and in ten equal-frequency bins (each bin replaced by its
    out-of-fold mean delay), categories by frequency and by out-of-fold target
    mean — and pick the best encoding per feature, dropping features whose best
    score is below ``drop_below``.

    The score is the size of the normalized Gini coefficient: how well the encoding
    orders the legs by arrival delay, in either direction. Target-based encodings are
    computed out of fold, so a category or bin never scores on its own labels.
    """
    f = kfold_assign(legs(spark, data_dir, "Arr_Delay", *SCORED_NUMERIC, *SCORED_CATEGORIES).where(F.col("Arr_Delay").isNotNull()), k, seed)
    # Every encoding's statistics come from this one materialised table and join
    # back as small per-group tables, so the plan grows linearly with the number
    # of encodings instead of nesting each step inside the next.
    base = materialize(f.select("flight_id", "fold", "Arr_Delay", *SCORED_NUMERIC, *SCORED_CATEGORIES), "scored-legs")
    enc = base
    names = []
    for c in SCORED_NUMERIC:
        edges = E.quantile_edges(base, c, 10)
        bins = E.quantile_bin(base, c, out_col="__bin", edges=edges)
        stats, prior = E.target_encoding_stats(bins, "__bin", "Arr_Delay", "fold", 10.0)
        enc = E.quantile_bin(enc.withColumn(f"{c}__raw", F.col(c).cast("double")), c, out_col="__bin",
                             edges=edges)
        enc = E.attach_target_encoding(enc, stats, prior, "__bin", "fold", f"{c}__binned").drop("__bin")
        names += [f"{c}__raw", f"{c}__binned"]
    for c in SCORED_CATEGORIES:
        freq = base.groupBy(c).agg(F.count(F.lit(1)).cast("double").alias(f"{c}__frequency"))
        enc = attach(enc, freq, [c])
        stats, prior = E.target_encoding_stats(base, c, "Arr_Delay", "fold", 10.0)
        enc = E.attach_target_encoding(enc, stats, prior, c, "fold", f"{c}__target")
        names += [f"{c}__frequency", f"{c}__target"]
    found = normalized_ginis(enc, "Arr_Delay", names)
    rows, best = [], {}
    for n in names:
        col, encoding = n.split("__")
        score = abs(found[n])
        rows.append((col, encoding, score))
        if col not in best or score > best[col][1]:
            best[col] = (encoding, score)
    out = [(c, e, s, best[c][0] == e and s >= drop_below,
            best[c][0] if best[c][1] >= drop_below else "drop") for c, e, s in rows]
    return spark.createDataFrame(out, "column_name string, encoding string, score double, chosen boolean, "
                                      "decision string")
