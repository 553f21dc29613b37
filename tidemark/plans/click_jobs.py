"""Jobs over page clicks (``click_log``): top URLs, watermark audits, markers, buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import epoch_to_event_time as with_event_time
from tidemark.functions.times import to_event_time
from tidemark.operators import lateness
from tidemark.operators.buckets import bucket_by_hash as hash_buckets
from tidemark.operators.ranking import window_top_n
from tidemark.operators.sessions import page_moves, sessions
from tidemark.operators.sequence import SeqBuckets, plan_seq_buckets
from tidemark.sources.tables import arrival_order, load_table

# The user name of progress-marker clicks.
MARKER_USER = "probe"
# A visit ends after this much idle time.
IDLE_MS = 30 * 60 * 1000


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "click_log")


def _buckets(spark: SparkSession, base: str) -> SeqBuckets:
    return plan_seq_buckets(arrival_order(spark, base, "click_log"), "seq")


def click_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits: clicks less than 30 idle minutes apart, with entry and exit page."""
    return sessions(_clicks(spark, base), "user", "timestamps", "seq", "url", IDLE_MS)


def page_flow_job(spark: SparkSession, base: str) -> DataFrame:
    """How users move through the site: the page that follows each page within a visit."""
    return page_moves(_clicks(spark, base), "user", "timestamps", "seq", "url", IDLE_MS)


def click_top_n_job(spark: SparkSession, base: str) -> DataFrame:
    """Per 10 s event-time window, the two most-clicked URLs; clicks of closed windows dropped."""
    c = _clicks(spark, base).select("seq", "url", "timestamps")
    kept = lateness.drop_closed_window_rows(c, "timestamps", "seq", 10_000, 0,
                                            buckets=_buckets(spark, base))
    return window_top_n(kept, to_event_time("timestamps", "ms"), "url", "10 seconds", 2)


def hourly_top_urls(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of click time, the two most-clicked URLs over all clicks, late ones included."""
    c = _clicks(spark, base).select("url", "timestamps")
    return window_top_n(c, to_event_time("timestamps", "ms"), "url", "1 hour", 2)


def watermark_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Each click's running 5 s watermark and how far behind the newest earlier click it came."""
    c = _clicks(spark, base).select("seq", F.col("timestamps").alias("event_ms"))
    return (lateness.audit_disorder(c, "event_ms", "seq", 5_000, buckets=_buckets(spark, base))
            .select("seq", "event_ms", "watermark_ms", "behind_ms", "is_late"))


def punctuated_watermark_job(spark: SparkSession, base: str) -> DataFrame:
    """Completeness advanced only by marker clicks; flags clicks arriving behind it."""
    c = _clicks(spark, base).select("seq", "user", F.col("timestamps").alias("event_ms"))
    return (lateness.marker_progress(c, "event_ms", "seq", F.col("user") == MARKER_USER,
                                     buckets=_buckets(spark, base))
            .select("seq", "user", "event_ms", "progress_ms", "is_behind"))


def epoch_to_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Click times in epoch milliseconds as event-time timestamps."""
    c = _clicks(spark, base).select("seq", "timestamps")
    return with_event_time(c, "timestamps", "ms")


def bucket_by_hash(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Each click's bucket from the 32-bit string hash of its user."""
    return hash_buckets(_clicks(spark, base).select("seq", "user"), "user", n)
