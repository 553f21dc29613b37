"""Progress of each input feed: last arrival, watermark, idleness, and the combined watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import utc_hour


def source_progress(df: DataFrame, source: str, event_ms: str, arrival_ts: str,
                    idle_after_s: int = 10, every: str = "1 hour") -> DataFrame:
    """Per check time and feed: last arrival, feed watermark, idleness, min active watermark.

    Check times are the whole ``every`` steps from the first one after the
    first arrival up to the first at or after the last arrival.  At a check
    time ``H`` a feed that had rows arriving before ``H`` reports its latest
    arrival, its largest event time minus 1 ms (its watermark), and whether it
    has been silent for more than ``idle_after_s``.  The combined watermark is
    the minimum over feeds that are not idle.

    Rows are reduced once per ``(feed, hour)`` map-side; running values,
    the check-time grid and the active minimum are windows over that small
    table, so the input is scanned once.
    """
    if every != "1 hour":
        raise ValueError("only hourly check times are supported")
    step = F.expr("INTERVAL 1 HOUR")
    # The first check time at which a row counts: the next whole hour after it arrived.
    first_check = utc_hour(arrival_ts) + step
    per_step = (df.groupBy(F.col(source).alias("feed"), first_check.alias("as_of"))
                .agg(F.max(arrival_ts).alias("__arr"), F.max(event_ms).alias("__evt")))
    by_feed = Window.partitionBy("feed").orderBy("as_of")
    so_far = by_feed.rowsBetween(Window.unboundedPreceding, 0)
    newest = F.max("__arr").over(Window.partitionBy())
    last_check = F.when(newest == utc_hour(newest), newest) \
        .otherwise(utc_hour(newest) + step)
    spans = per_step.select(
        "feed", "as_of",
        F.max("__arr").over(so_far).alias("last_arrival"),
        (F.max("__evt").over(so_far) - 1).alias("feed_watermark_ms"),
        F.coalesce(F.lead("as_of").over(by_feed) - step, last_check).alias("__until"))
    # A row that arrives with the last check counts at none.
    hourly = spans.filter(F.col("as_of") <= F.col("__until")).select(
        "feed", F.explode(F.sequence("as_of", "__until", step)).alias("as_of"),
        "last_arrival", "feed_watermark_ms")
    flagged = hourly.withColumn(
        "idle", (F.unix_micros("as_of") - F.unix_micros("last_arrival")) > idle_after_s * 1_000_000)
    active_min = F.min(F.when(~F.col("idle"), F.col("feed_watermark_ms"))) \
        .over(Window.partitionBy("as_of"))
    return flagged.select("as_of", "feed", "last_arrival", "feed_watermark_ms", "idle",
                          active_min.alias("min_active_watermark_ms"))


def arrival_spans(df: DataFrame, source: str, arrival_ts: str, counts: Column, silent_s: int) -> DataFrame:
    """Each feed's arrivals reduced to spans of ``silent_s`` seconds or less: ``feed, first, last, newest``.

    ``first`` and ``last`` are the bounds of the arrivals that count, ``newest``
    is the last one of all.  No silence longer than ``silent_s`` fits into a span.
    """
    span = F.floor(F.unix_micros(arrival_ts) / (silent_s * 1_000_000))
    at = F.when(counts, F.col(arrival_ts))
    return (df.groupBy(F.col(source).alias("feed"), span.alias("__span"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.max(arrival_ts).alias("newest"))
            .drop("__span"))


def silent_spells(spans: DataFrame, silent_s: int) -> DataFrame:
    """The spells of more than ``silent_s`` seconds without an arrival: ``feed, last_arrival, resumed_at``.

    ``resumed_at`` is null for a feed that is still silent at the newest arrival of any feed.
    """
    by_feed = Window.partitionBy("feed").orderBy("first", "last")
    known = (spans.withColumn("newest", F.max("newest").over(Window.partitionBy())).where("first is not null")
             .withColumn("last_arrival", F.max("last").over(by_feed.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("resumed_at", F.lead("first").over(by_feed)))
    until = F.coalesce("resumed_at", "newest")
    silent = F.unix_micros(until) - F.unix_micros("last_arrival") > silent_s * 1_000_000
    return known.where(silent).select("feed", "last_arrival", "resumed_at")
