"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are put in a seeded random order.  A document's
virtual finish time is the number of its source's tokens up to its own end,
divided by the source's weight.  Served in that order, the sources advance in
proportion to their weights, and one that has run out leaves its share to the
others.  The mix ends where the total budget is used up.

A source is queued again from its start until ``max_repeats`` passes are over.
The running totals of a large source are taken over many random buckets, each
in its own task, on top of the totals of the buckets before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BUCKET_ROWS = 50_000
WORD_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_SPACE), "")).cast("long")


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))


def source_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the source's part of ``budget_share`` of all tokens, by ``weight``.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  No
    target passes ``max_repeats`` times the source's size; what is cut off goes
    to the other sources by weight.
    """
    limit = F.col("source_size") * float(max_repeats)
    # The virtual time at which a source runs out, and the tokens served by then.
    order = Window.orderBy("__out_at", F.col("source").asc_nulls_last())
    served = (F.sum("__limit").over(order.rowsBetween(Window.unboundedPreceding, 0))
              + F.col("__out_at") * F.coalesce(
                  F.sum("weight").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
    every = Window.partitionBy()
    left = F.col("__budget") - F.coalesce(F.sum(F.when(F.col("__runs_out"), F.col("__limit"))).over(every),
                                          F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("__runs_out"), F.col("weight"))).over(every)
    return (sources.withColumn("__limit", limit).withColumn("__out_at", limit / F.col("weight"))
            .withColumn("__budget", F.sum("source_size").over(every) * budget_share)
            .withColumn("__runs_out", served <= F.col("__budget"))
            .withColumn("target", F.when(F.col("__runs_out"), F.col("__limit"))
                        .otherwise(F.col("weight") * left / open_weight))
            .drop("__limit", "__out_at", "__budget", "__runs_out"))


def schedule_mix(docs: DataFrame, weights: tuple[float, ...], budget_share: float = 1.5,
                 max_repeats: int = 2, seed: int = 0, doc_id: str = "doc_id",
                 source: str = "source", size: str = "size") -> DataFrame:
    """Add ``source_size``, ``target``, ``virtual_finish``, ``copies`` and ``taken`` to every row.

    ``copies`` says how often the mix takes the document, always whole; the one
    that straddles the end is taken if at least half of it lies before.
    ``virtual_finish`` is that of its first copy.  The order depends on seed,
    id and size only, so reruns agree; equal rows are queued one after the
    other.  A null source is a source of its own, and a null size counts as 0.
    """
    rows = docs.withColumn("__source", F.col(source)).withColumn("__size", F.coalesce(F.col(size), F.lit(0)))
    sources = (rows.groupBy(F.col("__source").alias("source"))
               .agg(F.sum("__size").alias("source_size"), F.count(F.lit(1)).alias("__rows")))
    targets = stored(source_targets(cyclic_weights(sources, "source", weights), budget_share, max_repeats)
                     .withColumn("__buckets", F.ceil(F.col("__rows") / BUCKET_ROWS)).drop("__rows")
                     .withColumnRenamed("source", "__of"), "targets")
    clashing = [c for c in ("source_size", "weight", "target") if c in docs.columns]
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col("__size"))
    queued = (rows.drop(*clashing).join(targets, F.col("__source").eqNullSafe(F.col("__of"))).drop("__of")
              .withColumn("__place", place)
              .withColumn("__bucket", F.pmod(F.xxhash64("__place"), F.col("__buckets"))))
    by_bucket = queued.groupBy("__source", "__bucket").agg(F.sum("__size").alias("__in_bucket"))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(by_bucket.select(
        F.col("__source").alias("__s"), F.col("__bucket").alias("__b"),
        F.coalesce(F.sum("__in_bucket").over(before), F.lit(0)).alias("__start")), "starts")
    inside = (Window.partitionBy("__source", "__bucket").orderBy("__place", doc_id, "__size")
              .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("__start") + F.sum("__size").over(inside)
    middle = F.col("__end") - F.col("__size") / 2
    copies = sum(((middle + k * F.col("source_size")) <= F.col("target")).cast("int")
                 for k in range(max_repeats))
    return (queued.join(starts, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b")))
            .withColumn("__end", end)
            .withColumn("virtual_finish", F.col("__end") / F.col("weight"))
            .withColumn("copies", copies)
            .withColumn("taken", F.col("copies") * F.col("__size"))
            .select(*[c for c in docs.columns if c not in clashing], "source_size", "weight", "target",
                    "virtual_finish", "copies", "taken"))


def mixed_stream(schedule: DataFrame) -> DataFrame:
    """The mix itself: one row per copy taken, sorted over all sources by virtual finish time."""
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return (schedule.filter("copies > 0").select("*", copy)
            .withColumn("virtual_finish", F.col("virtual_finish")
                        + (F.col("copy") - 1) * F.col("source_size") / F.col("weight"))
            .orderBy("virtual_finish"))
