"""Headed CSV files: reading with missing-value tokens and types, writing folders.

Spark's CSV reader takes a single null token, while tabular exports mark missing
values in many ways. Files are therefore read as text, every token below becomes
NULL, and the columns are then cast (``try_cast``: text that is not a number
becomes NULL rather than failing the job; callers that must reject such rows
compare before and after). Quoted fields may hold commas, and a doubled quote
inside quotes is a literal quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.sources.records import read_large_csv

# Text read as a missing value (the common defaults of tabular CSV tools).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null"]

# Quoted fields may hold line breaks; white space at either end of a field belongs to it.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, exactly as written (quotes removed). Many tasks share a large file."""
    whole_files = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    return read_large_csv(spark, path, whole_files, CSV_OPTIONS)


def null_tokens(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    return df.select(*[F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) for c in df.columns])


def typed(text: Column, kind: T.DataType) -> Column:
    """Text as a value of type ``kind``; whole numbers may be written with decimals, as in 12.0."""
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.IntegralType):
        number = text.try_cast("decimal(38, 10)")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast(kind)))
    return value


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             tokens=NA_TOKENS) -> DataFrame:
    """Read a headed CSV: missing-value tokens become NULL, then columns are cast to
    ``schema`` (columns the schema does not name stay text and pass through);
    without a schema every column stays text."""
    text = null_tokens(read_csv_text(spark, path), tokens)
    if schema is None:
        return text
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    return text.select(*[typed(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in text.columns])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder (one part per partition), replacing an earlier run."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by ``write_csv`` with inferred types."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)
