"""Jobs over message-topic records: CSV transactions, hourly spend, payment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import hourly_spend as spend_per_hour
from tidemark.sources import topics
from tidemark.sources.sinks import merge_by_key
from tidemark.sources.tables import load_table


def parse_txn_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction record decoded (``is_valid`` false for undecodable ones)."""
    return topics.decode_transactions(load_table(spark, base, "txn_topic"))


def hourly_spend(spark: SparkSession, base: str) -> DataFrame:
    """Total spend per account and hour of transaction time; touches no sink."""
    rows = topics.valid_transactions(load_table(spark, base, "txn_topic"))
    return spend_per_hour(rows)


def spend_report_job(spark: SparkSession, base: str) -> DataFrame:
    """``spend_report`` after upserting the hourly sums: new keys replace, others stay."""
    sums = hourly_spend(spark, base)
    return merge_by_key(load_table(spark, base, "spend_report"), sums,
                        ["account_id", "log_ts"])


def spend_report_audit(spark: SparkSession, base: str) -> DataFrame:
    """``spend_report`` beside the sums that the messages give: match, stale, missing or unbacked."""
    reported = load_table(spark, base, "spend_report").withColumnRenamed("amount", "reported")
    actual = hourly_spend(spark, base).withColumnRenamed("amount", "actual")
    status = (F.when(F.col("reported").isNull(), "missing").when(F.col("actual").isNull(), "unbacked")
              .when(F.col("reported") == F.col("actual"), "match").otherwise("stale"))
    return (reported.join(actual, ["account_id", "log_ts"], "full")
            .select("account_id", "log_ts", "reported", "actual", status.alias("status")))


def publish_payments_job(spark: SparkSession, base: str) -> DataFrame:
    """Each valid payment once as a clean JSON message keyed by its user."""
    return topics.payment_envelopes(load_table(spark, base, "pay_topic"))


def parse_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid payment messages as typed rows, re-deliveries included."""
    return topics.valid_payments(load_table(spark, base, "pay_topic")).drop("timestamp")


def payment_message_status(spark: SparkSession, base: str) -> DataFrame:
    """Counts of valid, skipped (other message names) and rejected records."""
    tagged = topics.classify_payments(load_table(spark, base, "pay_topic"))
    return tagged.groupBy("status").count()


def dedupe_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    """One row per payment ``msg_id`` with its first delivery and the number of deliveries."""
    return topics.dedupe_payments(topics.valid_payments(load_table(spark, base, "pay_topic")))


def payer_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    """One profile per paying user: number of payments, newest address, and newest valid phone and email."""
    payments = topics.first_deliveries(topics.payment_contacts(load_table(spark, base, "pay_topic")))
    return (topics.merge_profiles(topics.payments_as_profiles(payments))
            .select("uid", "payments", "last_itime", "address", "phone", "email"))
