"""Removal of repeated runs of lines with a suffix array built by prefix doubling.

Lines become ids, and every position of a document starts a suffix of its line sequence.
Level k ranks the suffixes by their first 2^k lines: pairs of neighbouring ranks of the
level below, sorted over the whole cluster. Only ranks that two suffixes share go on, since
a unique line is in no repeated run. Suffixes with equal ranks form an interval of the
suffix array whose common prefix has that length; any length between two levels is told
by two overlapping ranks.

A run counts as repeated if it holds at least ``min_words`` words. The shortest such
runs from every line on, and up to every line, together cover all maximal repeated runs, so
deleting all but the first copy of each deletes exactly the later copies of those.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.operators.ordering import add_global_position
from tabflow.session import materialize

MIN_WORDS = 50


def numbered_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (row, doc_id, text) that are not blank: ``seq`` counts them,
    ``line`` is their place among all lines, ``words`` their words, ``a`` and ``b`` two hashes."""
    every = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("content")))
    lines = docs.select("row", "doc_id", F.posexplode(F.filter(every, lambda x: x.content.rlike(r"\S"))).alias("seq", "x"))
    return lines.select("row", "doc_id", "seq", "x.line", F.regexp_count("x.content", F.lit(r"\S+")).alias("words"),
                        F.xxhash64("x.content").alias("a"), F.xxhash64(F.lit(1), "x.content").alias("b"))


def ranked(pairs: DataFrame) -> DataFrame:
    """``row``, ``seq`` and ``rank`` of the positions whose pair (a, b) occurs again, ranked by it."""
    shared = pairs.groupBy("a", "b").count().where("count > 1").select("a", "b")
    ranks = add_global_position(shared, [F.col("a"), F.col("b")], "rank")
    return materialize(pairs.join(ranks, ["a", "b"]).select("row", "seq", "rank"), "suffix-ranks")


def doubled(level: DataFrame, step: int) -> DataFrame:
    """The next level: prefixes of ``2 * step`` lines."""
    ahead = level.select("row", (F.col("seq") - step).alias("seq"), F.col("rank").alias("b"))
    return ranked(level.withColumnRenamed("rank", "a").join(ahead, ["row", "seq"]))


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``row``, ``start`` and ``length`` of the shortest runs of at least ``min_words`` words that
    begin or end at each of ``lines``; a missing line ends a run."""
    def length(frame: Column, sign: int) -> Column:
        grow = lambda s, x: F.when((s.words < min_words) & (x.seq == F.col("seq") + s.length * sign),
                                   F.struct((s.length + 1).alias("length"), (s.words + x.words).alias("words"))).otherwise(s)
        zero = F.struct(F.lit(0).alias("length"), F.lit(0).alias("words"))
        return F.aggregate(frame, zero, grow, lambda s: F.when(s.words >= min_words, s.length))

    document = Window.partitionBy("row").orderBy("seq")
    near = F.collect_list(F.struct("seq", "words"))
    found = lines.select("row", "seq", near.over(document.rangeBetween(0, min_words - 1)).alias("after"),
                         near.over(document.rangeBetween(1 - min_words, 0)).alias("until"))
    found = found.select("row", "seq", length(F.col("after"), 1).alias("on"), length(F.reverse("until"), -1).alias("back"))
    forward = found.select("row", F.col("seq").alias("start"), F.col("on").alias("length"))
    backward = found.select("row", (F.col("seq") - F.col("back") + 1).alias("start"), F.col("back").alias("length"))
    return forward.unionByName(backward).where("length IS NOT NULL").distinct()


def later_copies(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` and ``seq`` of the lines that belong to a later copy of a repeated run. Copies are
    in order of doc_id, then of rows; one that overlaps the first loses only what lies
    beyond it."""
    level = ranked(lines.select("row", "seq", "a", "b"))
    runs = materialize(shortest_runs(lines.join(level.select("row", "seq"), ["row", "seq"]), min_words), "line-runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    told, step = [], 1
    while step <= longest:
        part = runs.where(F.col("length").between(step, 2 * step - 1))
        first = level.select("row", F.col("seq").alias("start"), F.col("rank").alias("a"))
        last = level.select("row", F.col("seq").alias("end"), F.col("rank").alias("b"))
        told.append(part.join(first, ["row", "start"]).withColumn("end", F.col("start") + F.col("length") - step)
                    .join(last, ["row", "end"]).select("row", "start", "length", "a", "b"))
        step *= 2
        if step <= longest:
            level = doubled(level, step // 2)
    if not told:
        return lines.select("row", "seq").limit(0)
    copies = reduce(DataFrame.unionByName, told).join(lines.select("row", F.col("seq").alias("start"), "doc_id"), ["row", "start"])
    copies = materialize(copies, "run-copies")
    key = ["length", "a", "b"]
    first = copies.groupBy(*key).agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = copies.join(first, key).where("row != first.row OR start != first.start")
    begin = F.when(F.col("row") == F.col("first.row"), F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    end = F.col("start") + F.col("length") - 1
    return later.where(begin <= end).select("row", F.explode(F.sequence(begin, end)).alias("seq")).distinct()


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without later copies of repeated runs of lines, and ``removed_lines``
    for every row of ``docs``.

    Lines are compared as they are; blank lines neither break a run nor are deleted. A null
    text stays null. Repeated rows are copies like any other: the first one keeps its text."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text")), "line-texts")
    lines = materialize(numbered_lines(rows), "lines")
    gone = later_copies(lines, min_words).join(lines.select("row", "seq", "line"), ["row", "seq"])
    gone = gone.groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("gone"))
    # The text between two deleted lines is one slice of the lines.
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(gone)), i -> slice(lines,
        if(i = 0, 0, gone[greatest(i - 1, 0)] + 1) + 1,
        if(i = size(gone), size(lines), gone[least(i, size(gone) - 1)]) - if(i = 0, 0, gone[greatest(i - 1, 0)] + 1)))), '\n')""")
    both = rows.join(gone, "row", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
    return both.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("removed_lines"))
