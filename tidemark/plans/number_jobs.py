"""Jobs over integer lines, keyed numbers and case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.levels import grade_levels as with_levels
from tidemark.functions.parsing import parse_integers
from tidemark.functions.times import to_event_time
from tidemark.operators import buckets, windows
from tidemark.operators.sequence import plan_seq_buckets
from tidemark.sources.tables import arrival_order, load_table


def parse_integer_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every integer line as a 32-bit ``value`` with ``is_valid``."""
    return parse_integers(load_table(spark, base, "number_feed"), keep=("seq", "feed"))


def quarantine_integer_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected integer lines with their ``seq``, for a quarantine sink."""
    feed = load_table(spark, base, "number_feed")
    return (parse_integers(feed, keep=("seq", "line")).where(~F.col("is_valid"))
            .select("seq", "line"))


def _valid_integers(spark: SparkSession, base: str) -> DataFrame:
    return parse_integers(load_table(spark, base, "number_feed"),
                          keep=("seq", "feed", "arrival_ts"), on_error="drop")


def parity_window_contents(spark: SparkSession, base: str) -> DataFrame:
    """Integers keyed by odd or even (sign kept), listed per 10 s window of their own time."""
    ints = _valid_integers(spark, base).withColumn("parity", (F.col("value") % 2).cast("int"))
    grouped = ints.groupBy("parity", F.window(to_event_time("value", "s"), "10 seconds")
                           .alias("window")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct("seq", "value"))).alias("__rows"))
    return grouped.select("parity", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "row_count",
                          F.col("__rows.value").alias("values"))


def count_window_average(spark: SparkSession, base: str) -> DataFrame:
    """Per key, the truncated average of each two consecutive values in arrival order."""
    kv = load_table(spark, base, "keyed_values")
    buckets = plan_seq_buckets(arrival_order(spark, base, "keyed_values"), "seq")
    return windows.count_window_average(kv, "key", "seq", "value", n=2, buckets=buckets)


def bucket_by_modulo(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Each keyed value's bucket: key modulo ``n``, never negative."""
    return buckets.bucket_by_modulo(load_table(spark, base, "keyed_values"), "key", n)


def bucket_by_range(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed value's bucket by the fixed ranges up to 9, 10 to 99, above."""
    return buckets.bucket_by_range(load_table(spark, base, "keyed_values"), "value")


def grade_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each case count graded into risk level 0, 1 or 2."""
    cases = load_table(spark, base, "case_reports").select("seq", "city_code", "cases")
    return with_levels(cases, "cases")


def city_risk_levels(spark: SparkSession, base: str) -> DataFrame:
    """Per city and 10 s window sliding by 5 s: total cases, risk level, last arrival's time."""
    cases = load_table(spark, base, "case_reports").where(F.col("cases").isNotNull())
    return windows.sliding_risk_level(cases, "city_code", to_event_time("ts", "s"), "cases",
                                      "10 seconds", "5 seconds")


def integer_parity_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Odd and even integers as two input channels with 5 s idleness, listed per 10 s window.

    Each channel (``value`` modulo 2) has its own watermark, the largest event
    time it has delivered minus 1 ms.  The job's watermark is the minimum
    over channels that delivered a row in the last 5 s of arrival time, and
    it never falls back.  Rows whose window that watermark had already closed
    are dropped; the rest are listed per parity and window like
    ``parity_window_contents``.
    """
    ints = (_valid_integers(spark, base)
            .withColumn("channel", F.pmod("value", F.lit(2)))
            .withColumn("event_ms", F.col("value").cast("bigint") * 1000)
            .withColumn("arrival_us", F.unix_micros("arrival_ts")))
    buckets = plan_seq_buckets(arrival_order(spark, base, "number_feed"), "seq")
    return windows.idle_aware_contents(ints, "channel", (0, 1), "seq", "event_ms", "arrival_us",
                                       idle_us=5_000_000, size_ms=10_000, buckets=buckets)
