"""Merkle manifest of a table: one root digest for all rows, and for each row the
sibling digests that lead from it to the root.

Rows form one tree for each group (a language, say), in the order of a key; the roots
of the groups form the tree above them. ``fanout`` consecutive nodes become one parent,
whose digest is the SHA-256 of their digests; a last run may be shorter.

Levels are climbed inside blocks of ``fanout ** LEVELS`` consecutive nodes, so that a
window never holds more than a block, however large the group is. In it, lag and lead
columns at fixed offsets give each node its siblings, and the row of the first child
takes the digest of the parent. The nodes at the tops of the blocks are climbed in the
same way, and their paths are joined to those of the rows below."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.joins import attach
from tabflow.operators.ordering import add_global_position
from tabflow.session import materialize

PATH = "array<struct<left: string, right: string>>"
LEVELS = 10  # climbed in one window: blocks of 1,024 nodes in a binary tree


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts ``parts`` one after the other, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: `-` for a null, else the length of the value's text in bytes,
    a colon and the text, so that no two different rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def build_manifest(rows: DataFrame, leaf: Column, keep: Sequence[str | Column], key: str = "doc_id",
                   group: str = "lang", fanout: int = 2) -> DataFrame:
    """For every row the columns ``keep``, its digest ``leaf``, the ``subroot`` of its group, the
    ``root`` of all, and ``path``: per level the digests left and right of its own node.

    Groups are ordered by value, null first; rows in a group by ``key``, null first, and rows
    with equal keys by digest. An only row is its group's root, and the only group's root is the root
    of all. An empty table has no rows here and no root."""
    leaves = rows.select(*keep, F.col(group).alias("__group"), F.col(key).alias("__key"), leaf.alias("leaf"))
    names = leaves.columns[:-3]
    leaves = add_global_position(materialize(leaves, "leaves"), [F.asc_nulls_first("__group"), F.asc_nulls_first("__key"), F.col("leaf")], "__at")
    trees = leaves.groupBy("__group").agg(F.min("__at").alias("__first"), F.count("*").alias("__size"))
    trees = add_global_position(trees, [F.asc_nulls_first("__group")], "__tree")
    nodes = attach(leaves, trees, ["__group"]).select(
        *names, "leaf", "__tree", (F.col("__at") - F.col("__first")).alias("__place"), "__size", F.col("leaf").alias("__node"))
    return _climb(nodes, fanout, True).select(*names, "leaf", "subroot", "root", "path")


def _climb(nodes: DataFrame, fanout: int, groups: bool) -> DataFrame:
    """Adds ``path`` and ``root`` (with ``groups``, ``subroot`` too) to nodes that lie at
    ``__place`` among the ``__size`` nodes of ``__tree``."""
    block = fanout ** LEVELS
    nodes = nodes.withColumn("__block", F.floor(F.col("__place") / block))
    run = Window.partitionBy("__tree", "__block").orderBy("__place")
    steps = []
    for level in range(LEVELS):
        step = fanout ** level
        slot = F.floor(F.col("__place") / step) % fanout
        at = lambda offset: F.coalesce(F.lag("__node", -offset * step).over(run), F.lit(""))
        left = [F.when(slot >= i, at(-i)).otherwise("") for i in range(fanout - 1, 0, -1)]
        right = [F.when(slot < fanout - i, at(i)).otherwise("") for i in range(1, fanout)]
        # Only the first row under a node carries its digest; a tree with one node left is done.
        here = (F.col("__place") % step == 0) & (F.col("__size") > step)
        nodes = nodes.withColumn("__pair", F.when(here, F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))))
        parent = F.when(slot == 0, digest(F.col("__node"), F.col("__pair.right")))
        nodes = nodes.withColumn("__node", F.when(here, parent).otherwise(F.col("__node"))).withColumnRenamed("__pair", f"__pair{level}")
        steps.append(f"__pair{level}")
    under = run.rowsBetween(Window.unboundedPreceding, 0)
    path = F.array_compact(F.array(*[F.last(s, ignorenulls=True).over(under) for s in steps]))
    nodes = materialize(nodes.withColumn("path", path).drop(*steps), "tree-nodes")
    tops = nodes.where(F.col("__place") % block == 0).select(
        "__tree", F.col("__block").alias("__place"), F.ceil(F.col("__size") / block).alias("__size"), "__node")
    if tops.where("__size > 1").isEmpty():
        above = _root_paths(tops, fanout) if groups else tops.select("__tree", "__place", F.col("__node").alias("root"), F.lit(None).cast(PATH).alias("__above"))
    else:
        above = _climb(tops, fanout, groups).withColumnRenamed("path", "__above").drop("__node", "__size", "__block")
    above = above.withColumnRenamed("__place", "__block")
    joined = nodes.join(above, ["__tree", "__block"])
    return joined.withColumn("path", F.concat("path", F.coalesce("__above", F.array().cast(PATH)))).drop("__above")


def _root_paths(roots: DataFrame, fanout: int) -> DataFrame:
    """From the root of every group, the way to the root of all."""
    count = roots.count()
    nodes = roots.select(F.lit(0).alias("__tree"), (F.col("__tree") - 1).alias("__place"), F.lit(count).alias("__size"), "__node",
                         F.col("__node").alias("subroot"), F.col("__tree").alias("__group"))
    return _climb(nodes, fanout, False).select(F.col("__group").alias("__tree"), F.lit(0).cast("bigint").alias("__place"), "subroot", "root",
                                               F.col("path").alias("__above"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on ``path``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings on ``path``: it differs from the
    manifest's root if the row was changed."""
    return F.aggregate(path, leaf, lambda node, s: digest(s.left, node, s.right))
