"""Jobs over card transactions (``card_txns``): fraud alerts, ids, hour floors, formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.functions.times import utc_hour
from tidemark.operators.alerts import alert_every_row, small_outcomes, small_then_large
from tidemark.operators.case_files import account_history
from tidemark.operators.ids import assign_time_ids
from tidemark.operators.sequence import plan_seq_buckets
from tidemark.sources.tables import arrival_order, load_table
from tidemark.sources.topics import to_keyed_messages


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "card_txns")


def _alerts(spark: SparkSession, base: str, name_rows: bool = False) -> DataFrame:
    """Small-then-large alerts, arrival order cut into buckets planned from ``seq`` alone."""
    buckets = plan_seq_buckets(arrival_order(spark, base, "card_txns"), "seq")
    return small_then_large(_txns(spark, base), buckets=buckets, name_rows=name_rows)


def fraud_alert_job(spark: SparkSession, base: str) -> DataFrame:
    """One alert per transaction, keyed by account, as the simple detector runs."""
    return alert_every_row(_txns(spark, base))


def fraud_small_large_job(spark: SparkSession, base: str) -> DataFrame:
    """Alerts: a transaction under 1.00 directly followed within a minute by one over 500.00."""
    return _alerts(spark, base)


def fraud_case_files_job(spark: SparkSession, base: str) -> DataFrame:
    """For each small-then-large alert, what the account did in the 24 hours before."""
    return account_history(_alerts(spark, base, name_rows=True), _txns(spark, base))


def small_txn_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether each small transaction of the feed led to an alert, was cleared, expired or still waits."""
    buckets = plan_seq_buckets(arrival_order(spark, base, "card_feed"), "seq")
    return small_outcomes(load_table(spark, base, "card_feed"), buckets=buckets)


def hourly_fraud_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of the alerting transaction: alert count and distinct accounts alerted."""
    alerts = _alerts(spark, base)
    return (alerts.groupBy(utc_hour("large_ts").alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("account_id").alias("accounts")))


def publish_fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts as keyed messages: key = account id, value = JSON alert with ``id`` and ``large_seq``."""
    alerts = _alerts(spark, base).withColumn("id", F.col("account_id"))
    return to_keyed_messages(alerts, "account_id",
                             ["id", "small_seq", "small_ts", "large_seq", "large_ts",
                              "large_amount"])


def time_ordered_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's unique, time-ordered 64-bit id (datacenter 1, worker 2)."""
    t = _txns(spark, base).select("txn_id", "seq", "ts")
    return assign_time_ids(t, "ts", ["seq", "txn_id"], datacenter=1, worker=2) \
        .select("txn_id", "seq", "row_id")


def floor_to_hour(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction time truncated to the start of its hour."""
    return times.floor_to_hour(_txns(spark, base).select("txn_id", "ts"), "ts")


def timestamp_format_job(spark: SparkSession, base: str) -> DataFrame:
    """Transaction times as 24-hour, 12-hour, date-only and millisecond text, plus the run stamp."""
    t = times.format_times(_txns(spark, base).select("txn_id", "ts"), "ts")
    return times.stamp_now(t).drop("ts")
