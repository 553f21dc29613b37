"""Sessions: runs of a key's events with no long gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import SeqBuckets, plan_seq_buckets, position_in_key, previous_row

# A user with more rows is busy: one task is not to hold them all.  In small tables so is one that would fill a bucket.
BUSY_ROWS = 1 << 16


def sessions(clicks: DataFrame, user: str, event_ms: str, seq: str, url: str, idle_ms: int) -> DataFrame:
    """One row per session with its bounds, number of events, and first and last ``url``.

    Events are ordered by time, then ``seq``.  Each event that starts a session
    knows its position and the event before it, which ended the session before.
    So only the starts are ordered per user, and a busy user's events are
    spread over many tasks.
    """
    rows = clicks.select(F.col(user).alias("user"), F.col(event_ms).alias("ms"), F.col(seq).alias("seq"),
                         F.col(url).alias("url"))
    buckets = plan_seq_buckets(rows, "ms")
    order = ["ms", "seq"]
    known = previous_row(position_in_key(rows, ["user"], order, buckets=buckets), ["user"], order,
                         ["ms", "url"], buckets=buckets)
    starts = known.filter(F.col("prev").isNull() | (F.col("ms") - F.col("prev.ms") >= idle_ms))
    totals = rows.groupBy(F.col("user").alias("of")).agg(
        F.count(F.lit(1)).alias("total"), F.max_by(F.struct("ms", "url"), F.struct(*order)).alias("last"))
    by_user = Window.partitionBy("user").orderBy("pos")
    ended = (starts.withColumn("next_pos", F.lead("pos").over(by_user))
             .withColumn("end", F.lead("prev").over(by_user))
             .join(totals, F.col("user") == F.col("of")))
    end = F.coalesce("end", "last")
    return ended.select(
        "user", F.timestamp_millis("ms").alias("session_start"), F.timestamp_millis(end["ms"]).alias("session_end"),
        (F.coalesce("next_pos", "total") - F.col("pos")).alias("clicks"),
        F.col("url").alias("entry_url"), end["url"].alias("exit_url"))


def page_moves(clicks: DataFrame, user: str, event_ms: str, seq: str, url: str, idle_ms: int) -> DataFrame:
    """How often each page directly follows another within a session, and for how many users.

    A page is the ``url`` up to its first ``?``.  Rows equal in user, time and
    ``url`` are one event sent again, of which the first counts.  Sessions are
    those of ``sessions``.  Moves are counted per user first, so that a page
    pair that everyone takes is no hot group.

    Rows are dealt out by user once, and each user's moves are counted there.
    Only the rows of busy users, and those without a user, are spread over
    ranges of time.
    """
    rows = clicks.select(F.col(user).alias("user"), F.col(event_ms).alias("ms"), F.col(seq).alias("seq"),
                         F.col(url).alias("url"))
    buckets = plan_seq_buckets(rows, "ms")
    # At most one for every BUSY_ROWS rows, or a few for every core, so they can be sent to all tasks.
    most = min(BUSY_ROWS, buckets.target_rows)
    busy = F.broadcast(rows.groupBy(F.col("user").alias("of")).count()
                       .filter(F.col("of").isNull() | (F.col("count") > most)).select("of"))
    is_busy = F.col("user").eqNullSafe(F.col("of"))
    by_user = (_moves_by_user(rows.join(busy, is_busy, "left_anti").repartition("user"), idle_ms, SeqBuckets(()))
               .unionByName(_moves_by_user(rows.join(busy, is_busy, "left_semi"), idle_ms, buckets)))
    return by_user.groupBy("from_page", "to_page").agg(F.sum("count").alias("moves"), F.count("user").alias("users"))


def _moves_by_user(rows: DataFrame, idle_ms: int, buckets: SeqBuckets) -> DataFrame:
    """How often each user went from one page to the next."""
    # Sorting takes less memory here than a table of all distinct events.
    copies = Window.partitionBy("user", "ms", "url").orderBy(F.col("seq").asc_nulls_last())
    once = (rows.withColumn("copy", F.row_number().over(copies)).filter("copy = 1")
            .select("user", "ms", "seq", F.substring_index("url", "?", 1).alias("page")))
    moves = (previous_row(once, ["user"], ["ms", "seq"], ["ms", "page"], buckets=buckets)
             .filter(F.col("ms") - F.col("prev.ms") < idle_ms))
    return moves.groupBy(F.col("prev.page").alias("from_page"), F.col("page").alias("to_page"), "user").count()
