"""Jobs over raw sensor lines (``sensor_feed``): parsing, windows, watermarks and late data.

Every job parses ``line`` as ``id,ts,vc`` (``ts`` in epoch seconds, ``vc`` a
water level); malformed lines are set aside and take no further part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import has_event_time, parse_readings, valid_readings
from tidemark.functions.times import to_event_time
from tidemark.operators import lateness, windows
from tidemark.operators.alerts import key_deadlines
from tidemark.operators.progress import arrival_spans, silent_spells
from tidemark.operators.progress import source_progress as feed_progress
from tidemark.operators.sequence import SeqBuckets, plan_seq_buckets
from tidemark.session import scratch_folder
from tidemark.sources.tables import arrival_order, load_table, replay_table
from tidemark.streaming.jobs import WatermarkedCountJob

RECORD = ["seq", "ts", "vc"]
SIZE_MS = 10_000
DELAY_MS = 3_000
LATENESS_MS = 2_000
# A feed without a valid line for longer than this is out.
SILENT_S = 10
# Spark drops what was late two batches ago, so short batches let fewer late rows through.
REPLAY_BATCHES = 32


def _readings(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return valid_readings(load_table(spark, base, "sensor_feed"), extra=extra)


def _buckets(spark: SparkSession, base: str) -> SeqBuckets:
    return plan_seq_buckets(arrival_order(spark, base, "sensor_feed"), "seq")


def _with_event_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ms", F.col("ts") * 1000)


def parse_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line typed as ``sensor_id, ts, vc`` with ``is_valid``; see ``quarantine_sensor_lines``."""
    return parse_readings(load_table(spark, base, "sensor_feed"))


def quarantine_sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines that are malformed or too far in time, with their ``seq``, for a quarantine sink."""
    feed = load_table(spark, base, "sensor_feed")
    return (parse_readings(feed, keep=("seq", "line")).where(~(F.col("is_valid") & has_event_time("ts")))
            .select("seq", "line"))


def feed_outages_job(spark: SparkSession, base: str) -> DataFrame:
    """The spells in which a feed sent no valid line for more than 10 seconds; the last may still be open."""
    lines = parse_readings(load_table(spark, base, "sensor_feed"), keep=("feed", "arrival_ts"))
    return silent_spells(arrival_spans(lines, "feed", "arrival_ts", F.col("is_valid"), SILENT_S), SILENT_S)


def event_window_contents(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s event-time window: every reading, in arrival order."""
    r = _readings(spark, base)
    return windows.window_contents(r, ["sensor_id"], to_event_time("ts", "s"), "10 seconds",
                                   RECORD)


def event_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count-only form of ``event_window_contents``; buffers no rows."""
    r = _readings(spark, base)
    return windows.window_counts(r, ["sensor_id"], to_event_time("ts", "s"), "10 seconds")


def arrival_window_contents_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival (processing) time: the readings that arrived, in order."""
    r = _readings(spark, base, extra=("arrival_ts",))
    return windows.window_contents(r, ["sensor_id"], "arrival_ts", "10 seconds", RECORD)


def _reduce(spark: SparkSession, base: str, size: str) -> DataFrame:
    r = _readings(spark, base, extra=("arrival_ts",))
    return windows.window_reduce(r, ["sensor_id"], "arrival_ts", size, "vc", "ts")


def window_reduce_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival time: sum of water levels and ``ts`` of the last arrival."""
    return _reduce(spark, base, "10 seconds")


def window_reduce_5s_job(spark: SparkSession, base: str) -> DataFrame:
    """As ``window_reduce_job`` over 5 s windows."""
    return _reduce(spark, base, "5 seconds")


def window_sum_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival time: the 64-bit sum of water levels, incrementally."""
    r = _readings(spark, base, extra=("arrival_ts",))
    return windows.window_sum(r, ["sensor_id"], "arrival_ts", "10 seconds", "vc") \
        .drop("window_end")


def window_sum_report_job(spark: SparkSession, base: str) -> DataFrame:
    """``window_sum_job`` with the window bounds and the true row count."""
    r = _readings(spark, base, extra=("arrival_ts",))
    return windows.window_sum(r, ["sensor_id"], "arrival_ts", "10 seconds", "vc",
                              with_count=True)


def _kept_contents(spark: SparkSession, base: str, keys: list[str], size_ms: int,
                   delay_ms: int) -> DataFrame:
    r = _with_event_ms(_readings(spark, base))
    kept = lateness.drop_closed_window_rows(r, "event_ms", "seq", size_ms, delay_ms,
                                            buckets=_buckets(spark, base))
    return windows.window_contents(kept, keys, to_event_time("ts", "s"),
                                   f"{size_ms // 1000} seconds", RECORD)


def ordered_watermark_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 10 s event-time windows under a zero-delay watermark; rows of closed windows dropped."""
    return _kept_contents(spark, base, ["sensor_id"], SIZE_MS, 0)


def bounded_watermark_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, 10 s event-time windows under a watermark that waits 3 s."""
    return _kept_contents(spark, base, ["sensor_id"], SIZE_MS, DELAY_MS)


def global_window_job(spark: SparkSession, base: str) -> DataFrame:
    """All sensors together, 5 s event-time windows under a zero-delay watermark."""
    return _kept_contents(spark, base, [], 5_000, 0)


def _classified(spark: SparkSession, base: str) -> DataFrame:
    r = _with_event_ms(_readings(spark, base))
    return lateness.classify_lateness(r, "event_ms", "seq", SIZE_MS, DELAY_MS, LATENESS_MS,
                                      buckets=_buckets(spark, base))


def classify_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every valid reading tagged ``on_time``, ``late_accepted`` or ``too_late``.

    ``lateness.split_late_rows`` separates the too-late rows for a side sink.
    """
    c = _classified(spark, base)
    return c.select("seq", "sensor_id", "event_ms",
                    F.timestamp_millis("window_start_ms").alias("window_start"),
                    "watermark_ms", "class")


def late_share_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: how many readings were on time, late but accepted, or too late."""
    c = _classified(spark, base)
    counts = c.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("class") == lateness.ON_TIME).alias("on_time"),
        F.count_if(F.col("class") == lateness.LATE_ACCEPTED).alias("late_accepted"),
        F.count_if(F.col("class") == lateness.TOO_LATE).alias("too_late"))
    return counts.withColumn("too_late_share", F.col("too_late") / F.col("rows"))


def sensor_late_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window: the first count and one revision per accepted late row."""
    c = _classified(spark, base)
    return lateness.window_revisions(c, ["sensor_id"], SIZE_MS)


def too_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Side output of ``sensor_late_window_job``: too-late rows with seq, sensor and event time."""
    c = _classified(spark, base)
    return (c.where(F.col("class") == lateness.TOO_LATE)
            .select("seq", "sensor_id", "event_ms"))


def late_window_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Corrected counts of the windows that too-late readings belong to.

    Upserting them by sensor and window into the published counts gives the
    same table however often it is done.
    """
    c = _classified(spark, base)
    late = F.count_if(F.col("class") == lateness.TOO_LATE)
    return (c.groupBy("sensor_id", "window_start_ms")
            .agg((F.count(F.lit(1)) - late).alias("published_count"), late.alias("late_count"),
                 F.count(F.lit(1)).alias("row_count"))
            .where("late_count > 0")
            .select("sensor_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                    F.timestamp_millis(F.col("window_start_ms") + SIZE_MS).alias("window_end"),
                    "published_count", "late_count", "row_count"))


def native_late_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s window, the readings that Spark's own watermark lets through.

    Shows what a live stream without exact late-data handling would count: the
    feed is replayed in order of arrival, and the watermark moves after each of
    many micro-batches.  It may count more late readings than
    ``sensor_late_window_job``, never fewer.  Over a stored table it is the slower of the two.
    """
    root = scratch_folder(spark, "watermarked-counts")
    job = WatermarkedCountJob(f"{root}/counts", f"{DELAY_MS + LATENESS_MS} milliseconds")
    feed = replay_table(spark, base, "sensor_feed", root, REPLAY_BATCHES)
    query = job.start(feed, f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return job.counts.read(spark, query.lastProgress["batchId"] if query.lastProgress else -1)


def recommend_watermark_delay(spark: SparkSession, base: str) -> DataFrame:
    """Smallest whole-second delays keeping 50%, 90%, 99% and 99.9% of readings on time."""
    return lateness.recommend_delay(_readings(spark, base), "ts", "seq",
                                    buckets=_buckets(spark, base))


def source_progress(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-feed progress: last arrival, watermark, idleness and the active minimum."""
    r = _with_event_ms(_readings(spark, base, extra=("arrival_ts", "feed")))
    return feed_progress(r, "feed", "event_ms", "arrival_ts", idle_after_s=10)


def sensor_deadline_timer_job(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, the absolute 5000 ms deadline timer that fires once the watermark reaches it."""
    r = _with_event_ms(_readings(spark, base))
    return key_deadlines(r, "sensor_id", "event_ms", "seq", deadline_ms=5000, delay_ms=2000)
