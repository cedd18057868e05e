"""How filters on a corpus interact: what each one removes after any of the others.

Every filter has a table with the ids of the rows that fail it. Left-anti joins with these
tables leave the survivors of a set of filters, and a left-semi join finds those that the next
filter removes. Survivors do not depend on the order of the filters before, so each set is
joined once, and every order of all filters reads its steps from the sets.

All id tables are dealt by row id once and kept sorted, so that no join shuffles them
again; only counts leave the tasks."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import materialize

WORD_BREAK = r"[ \t-\r]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails: A too short, B repetitive, C shouting, D markup."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(rows: DataFrame, key: str = "doc_id", digest: str = "digest") -> DataFrame:
    """The rows whose ``digest`` also stands in a row with a smaller ``key``.

    Minima are combined before the shuffle, and the join is on the key, so a large group of copies
    is never gathered. Rows with a null key are no copies."""
    first = rows.groupBy(digest).agg(F.min(key).alias(key))
    return rows.where(F.col(key).isNotNull()).join(first, [key, digest], "left_anti")


def audit_filters(rows: DataFrame, failing: Mapping[str, DataFrame], part: str, losses: Sequence[str], row: str = "row") -> DataFrame:
    """Counts for every value of ``part``, every order of the filters and every step in it.

    ``rows`` has a unique id ``row``, ``part`` and 0/1 columns ``losses``; ``failing`` has the ids of
    the rows that fail each filter, whose names have one letter. Returned are ``part``, ``filter_order``, ``step``,
    ``kept``, ``removed``, ``redundant`` (fail, but were removed before), ``unique_fails`` (fail no other
    filter), ``<loss>_lost`` for the removed rows with that mark, and ``shapley``, the filter's removals summed
    over all orders. Filters that nothing fails have zeros; an empty table has no parts."""
    parts = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = lambda t: t.repartition(int(parts), row).sortWithinPartitions(row).persist(StorageLevel.MEMORY_AND_DISK)
    rows, failing = dealt(rows.select(row, part, *losses)), {f: dealt(failing[f].select(row)) for f in sorted(failing)}
    cells = _survivors(rows, failing, row, part, losses).withColumn("next", F.lit(""))
    for name, ids in failing.items():
        others = {f: t for f, t in failing.items() if f != name}
        hit = rows.join(ids.hint("merge"), row, "left_semi")
        cells = cells.unionByName(_survivors(hit, others, row, part, losses).withColumn("next", F.lit(name)))
    cells = materialize(cells, "filter-cells")
    for table in (rows, *failing.values()):
        table.unpersist()
    return _steps(cells, "".join(failing), part, losses)


def _survivors(rows: DataFrame, failing: Mapping[str, DataFrame], row: str, part: str, losses: Sequence[str]) -> DataFrame:
    """The rows of each part that pass all filters of a set, counted for every set of filters.

    Before each join every row is doubled, with and without the filter in its set; only the rows
    with it can be removed."""
    left = rows.withColumn("gone", F.lit(""))
    for name, ids in failing.items():
        left = left.withColumn("__with", F.explode(F.array(F.lit(False), F.lit(True))))
        failed = (F.col(row) == F.col("__failed")) & F.col("__with")
        left = left.join(ids.withColumnRenamed(row, "__failed").hint("merge"), failed, "left_anti")
        left = left.withColumn("gone", F.when(F.col("__with"), F.concat("gone", F.lit(name))).otherwise(F.col("gone"))).drop("__with")
    return left.groupBy(part, "gone").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in losses])


def _steps(cells: DataFrame, names: str, part: str, losses: Sequence[str]) -> DataFrame:
    """Lays the counts of the sets out over all orders and steps."""
    orders = ",".join(map("".join, itertools.permutations(names)))
    counts = F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "next", "gone"), F.struct("n", *losses))))
    steps = (cells.groupBy(part).agg(counts.alias("counts"))  # at most one entry for each filter and set
             .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .select("*", F.posexplode(F.split("filter_order", "")).alias("before", "filter")))
    in_order = lambda letters: F.array_join(F.array_sort(letters), "")
    count = lambda name, following, gone: F.coalesce(F.element_at("counts", F.concat_ws(":", following, gone))[name], F.lit(0))
    letters, f = F.split("filter_order", ""), F.col("filter")
    earlier = in_order(F.slice(letters, F.lit(1), F.col("before")))
    removed = count("n", f, earlier)
    out = steps.select(
        part, "filter_order", (F.col("before") + 1).alias("step"), "filter",
        count("n", F.lit(""), in_order(F.slice(letters, F.lit(1), F.col("before") + 1))).alias("kept"),
        removed.alias("removed"), (count("n", f, F.lit("")) - removed).alias("redundant"),
        count("n", f, in_order(F.array_remove(letters, f))).alias("unique_fails"),
        *[count(c, f, earlier).alias(f"{c}_lost") for c in losses])
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy(part, "filter"))).drop("filter")
