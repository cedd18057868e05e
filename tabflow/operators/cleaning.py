"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.scalars import clip_range, floor_at_zero, nan_to_null
from tabflow.operators.quantiles import exact_median_map

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)]


def nan_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN with NULL in the floating columns (or the given ones)."""
    cols = set(columns if columns is not None else floating_columns(df))
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def floor_columns_at_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Negative values become 0 in ``columns``; NULL and NaN become NULL."""
    return df.withColumns({c: floor_at_zero(F.col(c)).cast("double") for c in columns})


def clip_columns(df: DataFrame, columns: list[str], lower: float, upper: float) -> DataFrame:
    """Bound ``columns`` to [lower, upper]; removes no rows, NULL and NaN stay NULL."""
    return df.withColumns({c: clip_range(F.col(c), lower, upper).cast("double") for c in columns})


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop named columns, failing if any of them is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing column(s): {', '.join(missing)}")
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def filter_isin(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any floating column."""
    cond = F.lit(True)
    floats = set(floating_columns(df))
    for c in df.columns:
        cond = cond & F.col(c).isNotNull()
        if c in floats:
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def column_medians(df: DataFrame, columns: list[str] | None = None) -> dict:
    """Exact interpolated median of each numeric column (NULL and NaN skipped)."""
    cols = columns if columns is not None else numeric_columns(df)
    return exact_median_map(df, cols)


def impute_median(df: DataFrame, columns: list[str] | None = None, medians: dict | None = None) -> DataFrame:
    """Fill NULL and NaN in numeric columns with their median, as double.

    ``medians`` may come from other rows (for example the training rows only);
    by default they are computed over ``df``. A column without values stays NULL.
    """
    cols = columns if columns is not None else numeric_columns(df)
    med = medians if medians is not None else column_medians(df, cols)
    fills = {}
    for c in cols:
        v = nan_to_null(F.col(c)).cast("double")
        m = med.get(c)
        fills[c] = F.coalesce(v, F.lit(float(m))) if m is not None else v
    return df.withColumns(fills)
