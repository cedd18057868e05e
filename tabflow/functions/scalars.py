"""Scalar column expressions used across the operators.

Every function takes and returns ``Column`` objects, so the work stays JVM-side.
Missing values are SQL NULL; floating NaN is turned into NULL on entry
(``nan_to_null``) so that aggregates, clipping and imputation treat both alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col", "nan_to_null", "floor_at_zero", "clip_range", "TIME_LABEL_ORDER",
    "time_label_order", "valid_iso_date", "parse_iso_date", "day_of_week", "month_of_year",
    "column_diff", "fill_constant", "FLOAT32_MAX", "expm1_finite", "round_half_even",
    "md5_rank_key", "hash_bits",
]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values (and non-floating columns) are unchanged."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)


def floor_at_zero(c) -> Column:
    """Negative values become 0; NULL and NaN become NULL."""
    c = nan_to_null(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip_range(c, lower: float, upper: float) -> Column:
    """Bound a value to [lower, upper]; NULL and NaN stay NULL (never a bound)."""
    c = nan_to_null(c)
    return F.when(c < lower, F.lit(float(lower))).when(c > upper, F.lit(float(upper))).otherwise(c)


# Position of each departure time bucket in the day.
TIME_LABEL_ORDER = {"Night": 0, "Morning": 1, "Afternoon": 2, "Evening": 3}


def time_label_order(c) -> Column:
    """Exact-match lookup of the time bucket's position; anything else is NULL."""
    c = as_col(c)
    expr = None
    for label, pos in TIME_LABEL_ORDER.items():
        expr = (F.when(c == label, F.lit(pos)) if expr is None
                else expr.when(c == label, F.lit(pos)))
    return expr.cast("int")


def valid_iso_date(c) -> Column:
    """True when the text is a real calendar date written exactly as YYYY-MM-DD."""
    c = as_col(c)
    d = F.try_to_date(c, "yyyy-MM-dd")
    return (F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit(False))
            & d.isNotNull()
            & (F.date_format(d, "yyyy-MM-dd") == c))


def parse_iso_date(c) -> Column:
    """YYYY-MM-DD text to a date, NULL when the text is not a valid date."""
    c = as_col(c)
    return F.when(valid_iso_date(c), F.try_to_date(c, "yyyy-MM-dd"))


def day_of_week(d) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(as_col(d)).cast("int")


def month_of_year(d) -> Column:
    return F.month(as_col(d)).cast("int")


def column_diff(a, b) -> Column:
    """a - b; NULL when either side is NULL."""
    return as_col(a) - as_col(b)


def fill_constant(c, value) -> Column:
    return F.coalesce(as_col(c), F.lit(value))


# Largest finite 32-bit float: the cap applied to back-transformed predictions.
FLOAT32_MAX = 3.4028234663852886e38


def expm1_finite(c) -> Column:
    """exp(p) - 1, accurate near 0; NULL gives 0, overflow and values above the
    32-bit float maximum give that maximum."""
    c = nan_to_null(c)
    v = F.expm1(c)
    return (F.when(c.isNull(), F.lit(0.0))
            .when(F.isnan(v) | (v > F.lit(FLOAT32_MAX)), F.lit(FLOAT32_MAX))
            .otherwise(v))


def round_half_even(c, digits: int = 1) -> Column:
    """Scale by 10**digits, round half to even, unscale (the NumPy rounding rule)."""
    scale = float(10 ** digits)
    return F.rint(as_col(c) * scale) / scale


def md5_rank_key(seed, salt: str, key) -> Column:
    """Lower-case md5 hex of '<seed>:<salt>:<key>' with the key in decimal text.

    Ordering rows by this text gives a seeded pseudo-random order that does not
    depend on partitioning; different salts give independent orders.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), as_col(key).cast("string")))


def hash_bits(hex_col) -> Column:
    """The first 15 hex digits (60 bits) of an md5 hex as a non-negative BIGINT."""
    return F.conv(F.substring(as_col(hex_col), 1, 15), 16, 10).cast("bigint")
