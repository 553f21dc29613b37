"""Start a streaming job by name over a folder where a table's files land.

Each job reads new parquet files of its input table as they arrive, writes
its outputs under ``out_root`` and keeps its progress under ``checkpoint``,
so stopping and starting it again resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def start_job(spark: SparkSession, name: str, source: str, out_root: str, checkpoint: str,
              available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start streaming job ``name`` reading the landing folder ``source``."""
    def read(table: str):
        return stream_table(spark, source, table, max_files_per_trigger)

    if name == "sensor_late_window_job":
        return jobs.LateWindowJob(out_root, _path(checkpoint, "progress")).start(
            read("sensor_feed"), _path(checkpoint, "query"), available_now)
    if name == "sensor_deadline_timer_job":
        return jobs.DeadlineTimerJob(out_root, _path(checkpoint, "progress")).start(
            read("sensor_feed"), _path(checkpoint, "query"), available_now)
    if name == "fraud_alert_job":
        return jobs.start_fraud_alerts(read("card_txns"), out_root, checkpoint,
                                       available_now=available_now)
    if name == "fraud_small_large_job":
        return jobs.start_small_then_large(read("card_txns"), out_root, checkpoint, available_now)
    if name == "small_txn_outcomes_job":
        return jobs.start_small_outcomes(read("card_feed"), out_root, checkpoint, available_now)
    if name == "count_window_average":
        return jobs.start_count_window_average(read("keyed_values"), out_root, checkpoint,
                                               available_now=available_now)
    if name == "spend_report_job":
        return jobs.SpendReportJob(out_root).start(read("txn_topic"), checkpoint, available_now)
    if name == "dedupe_payment_messages":
        return jobs.PaymentDedupeJob(out_root).start(read("pay_topic"), checkpoint, available_now)
    if name == "payer_profiles_job":
        return jobs.PayerProfileJob(out_root).start(read("pay_topic"), checkpoint, available_now)
    if name == "feed_outages_job":
        return jobs.FeedOutageJob(out_root, _path(checkpoint, "progress")).start(
            read("sensor_feed"), _path(checkpoint, "query"), available_now)
    if name == "stream_window_word_count_job":
        return jobs.start_window_word_count(read("text_feed"), out_root, checkpoint,
                                            available_now=available_now)
    if name == "click_top_n_job":
        return jobs.start_window_top_n(read("click_log"), out_root, checkpoint,
                                       available_now=available_now)
    raise KeyError(f"no streaming form for {name}")
