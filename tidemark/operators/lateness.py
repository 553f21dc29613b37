"""Watermarks and late data, computed exactly from the arrival order.

The watermark seen by a row is ``(largest event time of earlier rows) -
delay - 1 ms``, over all keys, "earlier" meaning a smaller ``seq``.  For a
row whose window ends at ``end`` and an allowed lateness ``L`` (all in ms):

* ``on_time`` when the watermark is null or below ``end - 1``;
* ``late_accepted`` when it is in ``[end - 1, end - 1 + L)``: the window is
  emitted again with this row;
* ``too_late`` otherwise: the row goes to a side output.

The running maximum is computed per seq bucket (see ``sequence``), so no
step orders the whole input on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import window_start_ms
from tidemark.operators.sequence import SeqBuckets, prior_max

ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def watermark_before(df: DataFrame, event_ms: str, seq: str, delay_ms: int,
                     out: str = "watermark_ms", initial_max_ms: int | None = None,
                     buckets: SeqBuckets | None = None) -> DataFrame:
    """Add ``out``: the bounded-disorder watermark in force when each row arrived."""
    with_max = prior_max(df, event_ms, seq, "__max_before", initial=initial_max_ms,
                         buckets=buckets)
    return (with_max.withColumn(out, F.col("__max_before") - F.lit(delay_ms + 1))
            .drop("__max_before"))


def lateness_class(event_ms: str | Column, watermark_ms: str | Column, size_ms: int,
                   lateness_ms: int) -> Column:
    ms = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    wm = F.col(watermark_ms) if isinstance(watermark_ms, str) else watermark_ms
    end = window_start_ms(ms, size_ms) + F.lit(size_ms)
    return (F.when(wm.isNull() | (wm < end - 1), F.lit(ON_TIME))
            .when(wm < end - 1 + F.lit(lateness_ms), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify_lateness(df: DataFrame, event_ms: str, seq: str, size_ms: int, delay_ms: int,
                      lateness_ms: int, initial_max_ms: int | None = None,
                      buckets: SeqBuckets | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``watermark_ms`` and ``class`` to every row."""
    marked = watermark_before(df, event_ms, seq, delay_ms, initial_max_ms=initial_max_ms,
                              buckets=buckets)
    return (marked
            .withColumn("window_start_ms", window_start_ms(event_ms, size_ms))
            .withColumn("class", lateness_class(event_ms, "watermark_ms", size_ms, lateness_ms)))


def split_late_rows(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(main, side)``: rows that still count, and the too-late rows."""
    return (classified.where(F.col("class") != TOO_LATE),
            classified.where(F.col("class") == TOO_LATE))


def drop_closed_window_rows(df: DataFrame, event_ms: str, seq: str, size_ms: int,
                            delay_ms: int = 0, buckets: SeqBuckets | None = None) -> DataFrame:
    """Keep rows whose window was still open: no earlier row reached ``end + delay``.

    This is what a native event-time window with a bounded-disorder watermark
    and no allowed lateness keeps.
    """
    with_max = prior_max(df, event_ms, seq, "__max_before", buckets=buckets)
    end = window_start_ms(event_ms, size_ms) + F.lit(size_ms)
    keep = F.col("__max_before").isNull() | (F.col("__max_before") < end + F.lit(delay_ms))
    return with_max.where(keep).drop("__max_before")


def window_revisions(classified: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    """One row per ``(keys, window, revision)`` with the window's cumulative ``row_count``.

    Revision 0 counts the window's on-time rows and exists only when it has
    one; the k-th accepted late row of the window gives revision k, counting
    the on-time rows plus k late ones.  Both classes are counted map-side, and
    the revisions follow from the two counts.
    """
    counts = (classified.where(F.col("class") != TOO_LATE).groupBy(*keys, "window_start_ms")
              .agg(F.count_if(F.col("class") == ON_TIME).alias("__on"),
                   F.count_if(F.col("class") == LATE_ACCEPTED).alias("__late")))
    first = F.when(F.col("__on") > 0, F.lit(0)).otherwise(F.lit(1)).cast("bigint")
    return (counts.select("*", F.explode(F.sequence(first, "__late")).alias("__k"))
            .select(*keys,
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end"),
                    F.col("__k").cast("int").alias("revision"),
                    (F.col("__on") + F.col("__k")).cast("bigint").alias("row_count")))


def audit_disorder(df: DataFrame, event_ms: str, seq: str, delay_ms: int,
                   buckets: SeqBuckets | None = None) -> DataFrame:
    """Each row's running watermark and how far behind the newest earlier event it arrived.

    Adds ``watermark_ms``, ``behind_ms`` (0 when not behind, null for the
    first row) and ``is_late`` (at or below the watermark).
    """
    with_max = prior_max(df, event_ms, seq, "__max_before", buckets=buckets)
    mb, ms = F.col("__max_before"), F.col(event_ms)
    return (with_max
            .withColumn("watermark_ms", mb - F.lit(delay_ms + 1))
            .withColumn("behind_ms", F.when(mb.isNotNull(), F.greatest(mb - ms, F.lit(0))))
            .withColumn("is_late", F.coalesce(ms <= F.col("watermark_ms"), F.lit(False)))
            .drop("__max_before"))


def marker_progress(df: DataFrame, event_ms: str, seq: str, is_marker: Column,
                    buckets: SeqBuckets | None = None) -> DataFrame:
    """Completeness advanced only by marker rows, to the marker's time minus 1 ms.

    Adds ``progress_ms`` (largest ``event - 1`` over earlier markers, null if
    none) and ``is_behind`` (the row's time is at or below it).
    """
    marked = prior_max(df, F.when(is_marker, F.col(event_ms) - 1), seq, "progress_ms",
                       buckets=buckets)
    return marked.withColumn(
        "is_behind", F.coalesce(F.col(event_ms) <= F.col("progress_ms"), F.lit(False)))


def recommend_delay(df: DataFrame, event_s: str, seq: str,
                    shares: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                    buckets: SeqBuckets | None = None) -> DataFrame:
    """Smallest whole-second delays that keep each share of rows from being behind.

    ``behind_s`` is how far a row's time is behind the newest earlier row (0 if
    not behind).  For each share q, ``delay_s`` is the least d with at least
    q of the rows at ``behind_s <= d``.  The distribution is summarised as a
    histogram of distinct ``behind_s`` values, so only that small table is
    ordered.
    """
    with_max = prior_max(df, event_s, seq, "__max_before", buckets=buckets)
    behind = F.coalesce(F.greatest(F.col("__max_before") - F.col(event_s), F.lit(0)), F.lit(0))
    hist = with_max.groupBy(behind.alias("behind_s")).agg(F.count(F.lit(1)).alias("n"))
    cum = hist.select(
        "behind_s",
        F.sum("n").over(Window.orderBy("behind_s")
                        .rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("n").over(Window.partitionBy()).alias("rows"))
    # Shares are compared in parts per million so that no float rounding decides a bound.
    targets = [F.struct(F.lit(q).alias("share"), F.lit(round(q * 1_000_000)).alias("ppm"))
               for q in shares]
    picked = (cum.select("*", F.explode(F.array(*targets)).alias("t"))
              .where(F.col("cum") * 1_000_000 >= F.col("t.ppm") * F.col("rows"))
              .groupBy("t.share").agg(F.min("behind_s").alias("delay_s"),
                                      F.first("rows").alias("rows")))
    return picked.select(F.col("share").cast("double"), F.col("delay_s").cast("bigint"),
                         F.col("rows").cast("bigint"))
