"""Mixing sources to target weights by weighted fair queueing.

Every source has a target number of tokens.  Its documents, in shuffled order and
read again from the start where the target exceeds the source, get a virtual finish
time: tokens of the source up to and including the document, divided by the target.
Sorting all documents by finish time interleaves the sources in proportion to their
targets; the mix is the head of that order that fits the total budget.

Running totals over a source or over the whole mix never meet in one task: rows are
summed in a fixed number of slices first, and only the slices are totalled in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.llm.words import words_of
from playlog.session import stage

SLICES = 4096


def document_size(text: Column) -> Column:
    """Number of words in a text; zero for null."""
    return F.size(words_of(text)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: int) -> DataFrame:
    """``(source, source_size, target, budget)``: how many tokens the mix should take of every source, and of all.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times all tokens by weight.  No target exceeds ``most_epochs`` times its
    source; the excess is shared by weight among the others until none is above.
    The water level is found on one row per source: sources are filled in order of
    the level at which they reach their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") % len(weights))
    limited = ranked.withColumn("weight", weight).withColumn("limit", F.lit(float(most_epochs)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("turn"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        limited
        .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
    )
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target")).withColumn("budget", F.sum("target").over(everything))


def mix_sources(sizes: DataFrame, weights: list[float], share: float = 1.0,
                most_epochs: int = 2, seed: int = 7) -> DataFrame:
    """``(id, size, source, source_size, target, takes)`` for every row of ``sizes`` (``id, source, size``).

    ``takes`` is how often the mix reads the document, from 0 to ``most_epochs``.
    The shuffle is a hash of the id, so reruns agree; ties go to the smaller id.
    Null sources form one source; documents of size zero are never taken; repeated
    rows count each on their own; an empty table gives an empty result.
    """
    sizes = stage(sizes.select("id", "source", "size"), "sizes")
    targets = stage(source_targets(sizes, weights, share, most_epochs), "targets")
    shuffled = sizes.withColumn("place", F.xxhash64(F.lit(seed), F.col("id")))
    shuffled = shuffled.withColumn("slice", F.shiftrightunsigned("place", 52))
    slices = shuffled.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    within = Window.partitionBy("source", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    matched = F.col("s.source").eqNullSafe(F.col("d.source"))
    placed = (
        shuffled.withColumn("upto", F.sum("size").over(within)).alias("d")
        .join(slices.alias("s"), matched & (F.col("s.slice") == F.col("d.slice")))
        .select("d.id", "d.source", "d.size", (F.col("upto") + F.col("before")).alias("upto"))
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1)))
    queued = (
        placed.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select("p.*", "t.source_size", "t.target", "t.budget", epochs.alias("epoch"))
        .withColumn("finish", F.when(F.col("size") > 0, (F.col("epoch") * F.col("source_size") + F.col("upto")) / F.col("target")))
    )
    queued = stage(queued, "queue")
    chosen = _head_within_budget(queued.where("finish is not null"))
    takes = chosen.groupBy("id", "source", "upto").agg(F.count("*").alias("takes"))
    first = queued.where("epoch = 0").alias("q")
    same = (F.col("q.id") == F.col("k.id")) & F.col("q.source").eqNullSafe(F.col("k.source")) & (F.col("q.upto") == F.col("k.upto"))
    return first.join(takes.alias("k"), same & (F.col("q.size") > 0), "left").select(
        "q.id", "q.size", "q.source", "q.source_size", "q.target", F.coalesce("k.takes", F.lit(0)).alias("takes"))


def _head_within_budget(queued: DataFrame) -> DataFrame:
    """The rows that fit the total budget in order of finish time.

    Finish times are summed in slices, at most ``2 * SLICES + 1`` of them; only the slice
    in which the budget runs out is totalled row by row.
    """
    sliced = queued.withColumn("time_slice", F.floor(F.least(F.col("finish"), F.lit(2.0)) * SLICES))
    totals = sliced.groupBy("time_slice").agg(F.sum("size").alias("slice_size"))
    running = Window.orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    reached = sliced.join(F.broadcast(totals), "time_slice").where("before < budget")
    whole = reached.where("before + slice_size <= budget")
    order = Window.orderBy("finish", "id", "epoch").rowsBetween(Window.unboundedPreceding, 0)
    last = reached.where("before + slice_size > budget").withColumn("through", F.col("before") + F.sum("size").over(order))
    return whole.unionByName(last.where("through <= budget").drop("through"))
