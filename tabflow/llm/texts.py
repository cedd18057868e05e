"""Shared steps of the text operators: whole texts in bounded Arrow slices inside
tasks, bounded samples of labelled rows, and the table readers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``limit`` bytes together;
    a longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(docs: DataFrame, start: Callable[[], Callable], result: str,
              keys: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One output row per row of ``docs``: the ``keys``, then the columns of the DDL ``result``.

    ``start`` runs once in each task and returns a function from a list of UTF-8
    texts (None for null) to one sequence of values per result column. Other
    columns of ``docs`` are neither read nor returned."""
    rows = docs.select(*keys, F.col(text).cast("string"))
    n = len(keys)
    schema = StructType(rows.schema.fields[:n] + StructType.fromDDL(result).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        function = start()
        for batch in batches:
            for part in slices(batch, n):
                values = function(part.column(n).cast(pa.binary()).to_pylist())
                new = [pa.array(v, t) for v, t in zip(values, arrow.types[n:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *new], schema=arrow)

    return rows.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, start: Callable[[], Callable], text: str = "text") -> DataFrame:
    """The rows of ``docs`` for whose text the function that ``start`` returns (as for
    ``map_texts``) gives true, with all columns as they are."""
    at = docs.columns.index(text)

    def run(batches):
        function = start()
        for batch in batches:
            for part in slices(batch, at):
                yield part.filter(pa.array(function(part.column(at).cast(pa.binary()).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def hash_fold(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``: a fold that never changes."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key`` (all, if there are fewer)."""
    total = rows.count()
    if total <= limit:
        return rows
    cut = int(limit / total * (1 << 30))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < cut)


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Documents with a 0/1 ``label`` outside the held-out fold, as doc_id, text, label.

    Rows with null labels take no part; of several labels of one document the
    largest counts."""
    known = (labels.where(F.col(label).isNotNull() & (hash_fold("doc_id", folds) != held_out))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    return docs.select("doc_id", "text").join(known, "doc_id")
