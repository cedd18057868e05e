"""Interleaving documents of several sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks. With a target share w of all slots, block k of a
source may start at slot floor(k / w) and should have its slot before ceil((k + 1) / w). Giving
every slot to the released block with the earliest deadline keeps each source within one block
of its target at every slot.

The slots are worked out in chunks of ``PERIOD``, side by side. What each source has had where a chunk
starts is fixed before, from the targets, so rounding never adds up. (In one of several hundred random
mixes a chunk's end cost a source 0.02 blocks more than one.)

Only DataFrame functions are used. No document is dropped or repeated: a source that runs
out leaves its later slots empty and the others keep their shares among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.joins import checked_broadcast
from tabflow.session import materialize

PERIOD = 1000
BLOCK_ROWS = 16
MOST_SLOTS = 50_000_000  # of more documents, blocks hold more, so that the list of chunks stays small
BUCKET_ROWS = 5_000
LEAST_SHARE = 1e-6  # of all slots; smaller targets count as none
SOURCE = "__source"

# What each source has had when a chunk ends: its target rounded down, never less than before, and
# one block more for the largest remainders until all slots are given.
CHUNK_STARTS = """
aggregate(
  sequence(1L, chunks),
  array(transform(shares, w -> 0L)),
  (starts, chunk) -> concat(starts, transform(
    transform(
      array(transform(shares, (w, i) -> struct(
        greatest(floor(chunk * period * w + 1e-6D), element_at(starts, -1)[i]) AS had,
        least(greatest(floor(chunk * period * w + 1e-6D), element_at(starts, -1)[i]) - chunk * period * w, 0D) AS rest, i AS at))),
      due -> struct(due, chunk * period - aggregate(due, 0L, (total, d) -> total + d.had) AS left,
                    array_sort(transform(due, d -> struct(d.rest AS rest, d.at AS at))) AS ranked)),
    x -> transform(x.due, d -> d.had + if(x.left > 0 AND struct(d.rest AS rest, d.at AS at) <= x.ranked[greatest(x.left - 1, 0)], 1, 0)))))
"""

# One slot after another: `next` holds each source's next block, `slots` what the slots were given to.
EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0L, period - 1),
  struct(first AS next, cast(array() AS array<struct<at: int, block: bigint>>) AS slots),
  (state, slot) -> transform(array(array_min(transform(
      filter(sequence(0, size(shares) - 1), i -> state.next[i] < last[i]),
      i -> struct(floor(state.next[i] / shares[i] + 1e-6D) > chunk * period + slot AS early,
                  ceil((state.next[i] + 1) / shares[i] - 1e-6D) AS deadline, i AS at)))),
    chosen -> struct(transform(state.next, (k, i) -> if(i = chosen.at, k + 1, k)) AS next,
                     concat(state.slots, array(struct(chosen.at AS at, state.next[chosen.at] AS block))) AS slots))[0],
  state -> state.slots)
"""


def source_targets(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: each source's number of documents to ``power``; below 1
    small sources get more than their share."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def slot_table(shares: DataFrame, slots: int, period: int = PERIOD) -> DataFrame:
    """``__source``, ``block`` and ``mix_slot`` for the first ``slots`` slots or a few more, given each source's
    ``share`` of them (all shares add up to 1). One row lists the sources and where they stand at the start of
    each chunk; the chunks are then worked out side by side."""
    listed = shares.agg(F.sort_array(F.collect_list(F.struct(SOURCE, "share"))).alias("s")).where(F.size("s") > 0)
    listed = listed.select(F.col(f"s.{SOURCE}").alias("names"), F.col("s.share").alias("shares"), F.lit(period).cast("bigint").alias("period"),
                           F.lit(max(-(-slots // period), 1)).cast("bigint").alias("chunks"))
    starts = listed.withColumn("starts", F.expr(CHUNK_STARTS))
    ends = F.arrays_zip(F.slice("starts", 1, F.col("chunks").cast("int")).alias("first"), F.slice("starts", 2, F.col("chunks").cast("int")).alias("last"))
    chunks = starts.select("names", "shares", "period", F.posexplode(ends).alias("chunk", "ends")).select("*", "ends.first", "ends.last")
    given = chunks.repartition("chunk").select("names", (F.col("chunk") * F.col("period")).alias("start"),
                                               F.posexplode(F.expr(EARLIEST_DEADLINE_FIRST)).alias("slot", "given"))
    return given.select(F.element_at("names", F.col("given.at") + 1).alias(SOURCE), "given.block", (F.col("start") + F.col("slot")).alias("mix_slot"))


def mix_sources(docs: DataFrame, targets: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with ``mix_slot`` and ``mix_rank``: sorted by both, sources alternate
    in blocks of ``block_rows`` documents as ``targets`` (source, weight) asks.

    Within a source, documents follow a seeded hash. Null and empty source names are one
    source; null and negative weights count as none, and sources without a target follow after all
    others, in turn. Documents are numbered in hash buckets of each source, with offsets from the buckets'
    counts, so a source of any size is spread over many tasks. Columns of the new names are replaced."""
    number = docs.count()
    buckets, block_rows = max(1, number // BUCKET_ROWS), max(block_rows, number // MOST_SLOTS)
    name = F.coalesce(F.col("source").cast("string"), F.lit("")).alias(SOURCE)
    own = {c: f"__own{i}" for i, c in enumerate(docs.columns)}  # apart, so that columns not asked for are not moved
    rows = docs.select(*[F.col(f"`{c}`").alias(o) for c, o in own.items()], name, F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    key = [SOURCE, "bucket"]
    before = Window.partitionBy(SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(rows.groupBy(*key).count(), "source-counts")
    offsets = counts.select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy(*key).orderBy("order", own["doc_id"])) - 1
    ranked = rows.join(offsets, key).withColumn("mix_rank", F.col("offset") + inside)
    ranked = ranked.withColumn("block", F.floor(F.col("mix_rank") / block_rows))

    weight = F.greatest(F.coalesce(F.sum(F.col("weight").cast("double")), F.lit(0.0)), F.lit(0.0))
    weights = targets.groupBy(name).agg(weight.alias("weight"))
    supply = counts.groupBy(SOURCE).agg(F.ceil(F.sum("count") / block_rows).alias("blocks")).join(weights, SOURCE, "left")
    total = supply.agg(F.sum("weight")).first()[0] or 1.0
    supply = supply.withColumn("share", F.coalesce(F.col("weight") / total, F.lit(0.0)))
    timed = supply.where(F.col("share") >= LEAST_SHARE)
    timed = timed.withColumn("share", F.col("share") / (timed.agg(F.sum("share")).first()[0] or 1.0))
    last = timed.agg(F.max(F.ceil(F.col("blocks") / F.col("share")))).first()[0] or 0
    slots = slot_table(timed, last).join(timed.select(SOURCE, "blocks"), SOURCE).where("block < blocks").drop("blocks")
    late = supply.where(F.col("share") < LEAST_SHARE).select(SOURCE, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    slots = slots.unionByName(late.withColumn("mix_slot", F.lit(last + PERIOD) + F.col("block")))
    placed = ranked.join(checked_broadcast(materialize(slots, "mix-slots")), [SOURCE, "block"])
    same = [F.col(o).alias(c) for c, o in own.items() if c not in ("mix_slot", "mix_rank")]
    return placed.select(*same, "mix_slot", "mix_rank")


def in_mixed_order(docs: DataFrame, targets: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` laid out in the order of the mix, over partitions as well as within them."""
    own = {c: f"__own_{c}" for c in ("mix_slot", "mix_rank")}  # columns of these names are kept
    rows = mix_sources(docs.withColumnsRenamed(own), targets, block_rows, seed)
    order = [F.col("mix_slot"), F.col("source"), F.col("mix_rank")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("mix_slot", "mix_rank")
    return rows.withColumnsRenamed({new: c for c, new in own.items()})
