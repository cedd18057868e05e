"""Ridge regressions from sums of products: any number of fits from one pass over the rows.

The products of all pairs of columns (with a constant and the label), summed per fold, are
all that a linear fit and its squared error need. Rows outside a fold are the total less the
fold's sums, and a fit on some of the features uses some rows and columns of the matrix. The
driver receives one matrix per fold, whatever the number of rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.models.workflows import FeatureSpec


@dataclass
class FoldProducts:
    """``sums[fold]`` holds the summed products of (1, features, label); with two fold columns,
    ``fold`` is a pair."""

    columns: list[str]
    sums: dict[tuple, np.ndarray]

    def total(self, keep=lambda *fold: True) -> np.ndarray:
        """The products over all folds that ``keep`` accepts."""
        width = len(self.columns) + 2
        return sum((s for fold, s in self.sums.items() if keep(*fold)), np.zeros((width, width)))


def places_of(keys: np.ndarray) -> list[tuple[tuple, np.ndarray]]:
    """Each distinct row of ``keys`` and where it stands."""
    order = np.lexsort(keys.T)
    cuts = np.flatnonzero((np.diff(keys[order], axis=0) != 0).any(axis=1)) + 1
    return [(tuple(map(int, keys[at[0]])), at) for at in np.split(order, cuts) if len(at)]


def fold_products(train: DataFrame, spec: FeatureSpec, label: str, folds: list[str]) -> FoldProducts:
    """Sum the products of the features of ``spec`` and ``label`` for each value of the fold columns."""
    width = len(spec.columns) + 2
    upper = np.triu_indices(width)

    def products(batches):
        sums = {}
        for b in batches:
            x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            rows = np.column_stack([np.ones(len(x)), x, b.column("y").to_numpy(zero_copy_only=False)])
            keys = np.column_stack([b.column(f).to_numpy(zero_copy_only=False) for f in folds])
            for key, at in places_of(keys):
                z = rows[at]
                sums[key] = sums.get(key, 0) + (z.T @ z)[upper]
        for key, s in sums.items():
            same = [pa.array(np.full(len(s), k, np.int32)) for k in key]
            yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(s), dtype=np.int32)), pa.array(s)], [*folds, "place", "total"])

    rows = spec.assemble(train).select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), *[F.col(f).cast("int") for f in folds])
    schema = "".join(f"`{f}` int, " for f in folds) + "place int, total double"
    cells = rows.mapInArrow(products, schema).groupBy(*folds, "place").agg(F.sum("total").alias("total")).toArrow()
    keys = np.column_stack([cells.column(f).to_numpy() for f in folds])
    places, totals = cells.column("place").to_numpy(), cells.column("total").to_numpy()
    sums = {}
    for key, of in places_of(keys):
        s = np.zeros((width, width))
        s[upper[0][places[of]], upper[1][places[of]]] = totals[of]
        sums[key] = s + np.triu(s, 1).T
    return FoldProducts(list(spec.columns), sums)


def ridge_line(products: np.ndarray, penalty: float, features: list[int] | None = None) -> np.ndarray:
    """Ridge regression on rows with these summed ``products``: the label less its prediction, as weights
    of 1, the features and the label. ``features`` are the positions of those in use (all, if
    None); the penalty applies to standardized columns, as in ``workflows.ridge``."""
    mean = products[0] / products[0, 0]
    spread = products / products[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    used = np.arange(1, len(mean) - 1) if features is None else np.array(features, int) + 1
    live = used[scale[used] > 1e-9 * np.maximum(np.abs(mean[used]), 1e-9)]
    line = np.zeros(len(mean))
    line[-1] = 1.0
    if len(live) and scale[-1] > 0:
        close = spread[np.ix_(live, live)] / np.outer(scale[live], scale[live])
        slope = np.linalg.solve(close + np.eye(len(live)) * penalty / scale[-1], spread[live, -1] / scale[live])
        line[live] = -slope / scale[live]
    line[0] = -(line[1:] @ mean[1:])
    return line


def squared_error(line: np.ndarray, products: np.ndarray) -> float:
    """Mean squared error of a fit on the rows with these summed ``products``."""
    return float(line @ products @ line / products[0, 0])


def penalty_errors(products: FoldProducts, penalties, folds, keep=lambda *fold: True) -> list[float]:
    """Mean over ``folds`` (values of the last fold column) of each penalty's error on the fold, fitted
    on the others; only folds that ``keep`` accepts take part."""
    errors, used = np.zeros(len(penalties)), 0
    for f in folds:
        held = products.total(lambda *fold: keep(*fold) and fold[-1] == f)
        rest = products.total(keep) - held
        if held[0, 0] > 0 and rest[0, 0] > 0:
            errors += [squared_error(ridge_line(rest, p), held) for p in penalties]
            used += 1
    return (errors / max(used, 1)).tolist()
