"""Text columns as features: each value becomes the smoothed mean label of the rows that hold it.

Sums and counts are kept for every value and fold, so the mean without any fold is a subtraction.
A model that leaves a fold out never sees its labels, and a training row's own fold does not count
towards its feature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.scalars import nan_to_null
from tabflow.operators.joins import checked_broadcast
from tabflow.session import materialize


@dataclass
class LabelMeans:
    tables: dict[str, DataFrame]            # by text column: each ``value``'s sums in ``total`` and by fold
    folds: dict[int, tuple[float, int]]     # label sum and count of each fold
    fold_col: str
    smoothing: float = 10.0

    @property
    def features(self) -> list[str]:
        return [f"{c}__mean" for c in self.tables]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each text's sums and counts as a column; values not seen in training get none."""
        for c, table in self.tables.items():
            own = table.select(F.col("value").alias("__value"), F.struct("total", "folds").alias(f"__sums_{c}"))
            df = df.join(checked_broadcast(own), F.col(c).cast("string").eqNullSafe(F.col("__value")), "left").drop("__value")
        return df

    def encode(self, df: DataFrame, left_out: int | None, training: bool) -> DataFrame:
        """Add ``features`` to rows with attached sums: the means without the fold ``left_out`` and,
        for ``training`` rows, without their own fold."""
        own = F.col(self.fold_col) if training else F.lit(None).cast("int")

        def rest(c: str, field: str) -> Column:
            sums, none = F.col(f"__sums_{c}"), F.lit(0)
            of = lambda fold: F.coalesce(sums.folds[fold][field], none)
            gone = of(F.lit(left_out)) if left_out is not None else none
            return F.coalesce(sums.total[field], none) - gone - F.when(own.isNull() | own.eqNullSafe(F.lit(left_out)), none).otherwise(of(own))

        priors = {g: self._prior({left_out, g}) for g in self.folds} if training else {}
        prior = F.lit(self._prior({left_out}))
        if priors:
            prior = F.coalesce(F.create_map(*[F.lit(x) for pair in priors.items() for x in pair])[own], prior)
        return df.withColumns({name: (rest(c, "s") + self.smoothing * prior) / (rest(c, "m") + self.smoothing)
                               for name, c in zip(self.features, self.tables)})

    def _prior(self, gone: set) -> float:
        kept = [sums for f, sums in self.folds.items() if f not in gone]
        return float(sum(s for s, _ in kept) / max(sum(m for _, m in kept), 1))

    def save(self, path: str) -> None:
        for c, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/{c}")


def fit_label_means(train: DataFrame, texts: list[str], label: str, fold_col: str, smoothing: float = 10.0) -> LabelMeans:
    """Sum the labels of ``train`` for every value of the ``texts`` and every fold; null is a value of its own."""
    y = nan_to_null(F.col(label)).cast("double")
    rows = train.where(y.isNotNull())
    sums = lambda *keys: rows.groupBy(*keys, F.col(fold_col).cast("int").alias("fold")).agg(F.sum(y).alias("s"), F.count("*").alias("m"))
    tables = {}
    for c in texts:
        folds = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("s", "m"))))  # one entry for each fold
        table = sums(F.col(c).cast("string").alias("value")).groupBy("value").agg(F.struct(F.sum("s").alias("s"), F.sum("m").alias("m")).alias("total"), folds.alias("folds"))
        tables[c] = materialize(table, "label-means")
    return LabelMeans(tables, {r["fold"]: (r["s"], r["m"]) for r in sums().collect()}, fold_col, smoothing)


def load_label_means(spark: SparkSession, path: str, texts: list[str], folds: dict, fold_col: str, smoothing: float) -> LabelMeans:
    """What ``LabelMeans.save`` has written, with the values that its caller has kept."""
    return LabelMeans({c: spark.read.parquet(f"{path}/{c}") for c in texts}, folds, fold_col, smoothing)
