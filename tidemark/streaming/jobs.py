"""Streaming jobs: windowed counts, alerts, stateful averages, exact late data, upserts.

Each ``start_*`` function takes a streaming DataFrame (from Kafka, a socket,
or files landing in a folder), starts the query and returns its handle.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.parsing import has_event_time, parse_readings, valid_readings
from tidemark.functions.text import space_tokens
from tidemark.functions.times import to_event_time
from tidemark.operators import lateness
from tidemark.operators.alerts import alert_every_row
from tidemark.operators.custom import keyed_process
from tidemark.operators.processors import (CountAverageProcessor, SmallOutcomeProcessor, SmallThenLargeProcessor,
                                           SmallTransactionProcessor, SurgeFollowUpProcessor)
from tidemark.operators.progress import arrival_spans, silent_spells
from tidemark.operators.ranking import top_n_by_window_stream
from tidemark.operators.windows import hourly_spend, window_counts
from tidemark.sources import sinks
from tidemark.sources.topics import (PROFILE, dedupe_payments, merge_profiles, payment_contacts, payment_envelopes,
                                     payments_as_profiles, rejected_transactions, to_keyed_messages, valid_payments,
                                     valid_transactions, write_keyed_messages)
from tidemark.streaming.upserts import KeyedTable


def _folder(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _trigger(writer, available_now: bool, interval: str | None = None):
    """``availableNow`` runs what has landed and stops (for scheduled runs and replays)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


# --- watermarks -------------------------------------------------------------------

def ordered_watermark(df: DataFrame, ts: str) -> DataFrame:
    """Event time that never goes back: a window closes as soon as a row reaches its end."""
    return df.withWatermark(ts, "0 seconds")


def bounded_watermark(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Event time that may be ``delay`` out of order before windows close."""
    return df.withWatermark(ts, delay)


def start_append(result: DataFrame, sink_path: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Write a windowed streaming result to parquet, each window once it has closed.

    The window operators in ``tidemark.operators.windows`` take streams as
    they take tables; give their input a watermark first.
    """
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- top-N per event-time window -----------------------------------------------------

def start_window_top_n(clicks: DataFrame, sink_path: str, checkpoint: str, size: str = "10 seconds",
                       delay: str = "0 seconds", n: int = 2,
                       available_now: bool = False) -> StreamingQuery:
    """The ``n`` most-clicked URLs per window of click time, written once each window closes.

    Two chained aggregations in append mode: counts per ``(window, url)``,
    then the first ``n`` of ``(-count, url)`` per window.
    """
    timed = bounded_watermark(clicks.withColumn("event_ts", F.timestamp_millis("timestamps")),
                              "event_ts", delay)
    top = top_n_by_window_stream(timed, "event_ts", "url", size, n)
    writer = (top.writeStream.outputMode("append").format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- processing-time word counts -------------------------------------------------

def start_window_word_count(lines: DataFrame, sink_path: str, checkpoint: str,
                            size: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Token counts per window of ``arrival_ts``, each window written once it has closed."""
    counts = (lines.withWatermark("arrival_ts", "0 seconds")
              .select(F.window("arrival_ts", size).alias("window"),
                      F.explode(space_tokens("line")).alias("word"))
              .groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "word", "count"))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- alert on every transaction, to two sinks ------------------------------------

def start_fraud_alerts(txns: DataFrame, table_path: str, checkpoint: str,
                       interval: str = "5 seconds", log_rows: int = 20,
                       available_now: bool = False) -> StreamingQuery:
    """One alert per transaction, written to a console log and a durable table.

    A checkpoint is taken every ``interval``; the table sink overwrites the
    folder of each batch id, so a replayed batch neither loses nor repeats
    alerts.
    """
    alerts = alert_every_row(txns)
    durable = sinks.batch_folder_sink(table_path)
    log = sinks.log_sink("fraud alerts", log_rows)
    writer = (alerts.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: sinks.fan_out(batch, batch_id, [log, durable])))
    return _trigger(writer, available_now, interval).start()


# --- small-then-large alerts with per-account state ------------------------------

def _followed(txns: DataFrame, processor: SmallTransactionProcessor, at: str, taken_at: Column,
              tie: tuple[str, ...] = (), within_s: int = 60) -> DataFrame:
    """Run a small-transaction processor whose waiting rows expire ``within_s`` after ``taken_at``.

    The watermark trails ``taken_at`` by that time, so a row's timer is set to
    its own ``taken_at``, and rows taken out of order by less are not dropped.
    """
    rows = (txns.select("account_id", "seq", *tie, "amount", F.unix_micros(at).alias("at_us"),
                        taken_at.alias("taken_at"))
            .withWatermark("taken_at", f"{within_s} seconds")
            .withColumn("timer_ms", F.unix_millis("taken_at")))
    return keyed_process(rows, ["account_id"], ["seq", *tie], lambda: processor, processor.OUTPUT, "EventTime")


def small_then_large_stream(txns: DataFrame, small: float = 1.0, large: float = 500.0,
                            within_s: int = 60) -> DataFrame:
    """Streaming form of ``small_then_large``: per account, only a waiting small row is kept.

    Requires ``seq`` to rise per account from one micro-batch to the next.  A
    waiting row leaves the state a minute after it was read, when the next
    batch comes.  Exact duplicate rows of a large transaction alert once (the
    copy follows a large row).
    """
    alerts = _followed(txns, SmallThenLargeProcessor(small, large, within_s), "ts", F.current_timestamp(),
                       ("txn_id",), within_s)
    return alerts.select("account_id", "small_seq", F.timestamp_micros("small_us").alias("small_ts"),
                         "large_seq", F.timestamp_micros("large_us").alias("large_ts"), "large_amount")


def start_small_outcomes(txns: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """How each small transaction ends, in arrival time: alerted, cleared or expired after a minute.

    An expired one is reported as soon as later arrivals of any account show
    that its minute is over.  Those still waiting are in the state only.
    """
    ended = _followed(txns, SmallOutcomeProcessor(), "arrival_ts", F.col("arrival_ts"))
    out = ended.select("seq", "account_id", "outcome", "next_seq", F.timestamp_micros("ended_us").alias("ended_at"))
    writer = (out.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(sinks.batch_folder_sink(table_path)))
    return _trigger(writer, available_now).start()


def start_small_then_large(txns: DataFrame, table_path: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Small-then-large alerts written to a durable table, one folder per batch id."""
    writer = (small_then_large_stream(txns).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sinks.batch_folder_sink(table_path)))
    return _trigger(writer, available_now).start()


def start_publish_fraud_alerts(txns: DataFrame, message_sink, table_path: str, checkpoint: str,
                               available_now: bool = False) -> StreamingQuery:
    """Small-then-large alerts published as keyed messages and kept in a durable table.

    Both sinks are written from the same micro-batch, computed once.
    ``message_sink(batch, batch_id)`` publishes the ``key, value`` messages
    (for Kafka, ``kafka_sink(options)``); the table overwrites its batch-id
    folder, so a retried batch adds nothing there.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.withColumn("id", F.col("account_id"))
        messages = to_keyed_messages(alerts, "account_id",
                                     ["id", "small_seq", "small_ts", "large_seq", "large_ts",
                                      "large_amount"])
        sinks.fan_out(batch, batch_id, [
            lambda b, i: message_sink(messages, i),
            sinks.batch_folder_sink(table_path)])

    writer = (small_then_large_stream(txns).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _trigger(writer, available_now).start()


def kafka_sink(options: dict[str, str]):
    """A micro-batch sink publishing ``key, value`` messages to Kafka with ``acks=all``.

    Kafka writes cannot be taken back: a retried batch publishes its messages
    again, so each should carry an id by which consumers drop repeats.
    """
    def write(messages: DataFrame, batch_id: int) -> None:
        write_keyed_messages(messages, options)
    return write


# --- count-window averages with per-key state ------------------------------------

def start_count_window_average(values: DataFrame, sink_path: str, checkpoint: str,
                               n: int = 2, available_now: bool = False) -> StreamingQuery:
    """Per key, the truncated average of each ``n`` consecutive values, kept in key state."""
    out = keyed_process(values.select("key", "seq", "value"), ["key"], ["seq", "value"],
                        lambda: CountAverageProcessor(n), "key long, group_index long, last_seq long, avg long")
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# --- what follows a surge, with one timer per surge ---------------------------------

# Times between these fit pandas, which gets the column that carries the watermark.
PANDAS_TIMES = datetime(1678, 1, 1, tzinfo=UTC), datetime(2262, 1, 1, tzinfo=UTC)


def surge_follow_ups(lines: DataFrame, surge: int = 90, within_s: int = 60, delay: str = "5 seconds",
                     newest: str | None = None) -> DataFrame:
    """For each sensor reading at ``surge`` or above, the readings and the peak of the time after it.

    ``newest`` names a column with the newest event time that the feed had
    reached with each line.  With it no line is dropped, and results do not
    depend on the micro-batches.  Without it Spark drops readings that are
    later than ``delay`` when their micro-batch begins.
    """
    event_ts = to_event_time("ts", "s")
    rows = (valid_readings(lines, extra=(newest,) if newest else ())
            .select("sensor_id", "seq", F.col("vc").cast("long").alias("level"), F.unix_micros(event_ts).alias("at_us"),
                    (F.col(newest) if newest else event_ts).alias("newest_ts"))
            .withColumn("watermark_us", F.unix_micros(F.col("newest_ts") - F.expr(f"interval {delay}")))
            .withColumn("newest_ts", F.greatest(F.least("newest_ts", F.lit(PANDAS_TIMES[1])), F.lit(PANDAS_TIMES[0]))))
    found = keyed_process(bounded_watermark(rows, "newest_ts", delay), ["sensor_id"], "seq",
                          lambda: SurgeFollowUpProcessor(surge, within_s), SurgeFollowUpProcessor.OUTPUT, "EventTime")
    return found.withColumn("at_us", F.timestamp_micros("at_us")).withColumnRenamed("at_us", "event_ts")


# --- exact late data: first results, revisions and a side output -----------------

class LateWindowJob:
    """Exact late-data handling on a stream of sensor lines, through ``foreachBatch``.

    Spark's own watermark drops late rows before any operator sees them, so
    this job keeps its progress in small tables of its own, one version per
    batch id under ``state_root`` (by default ``_state`` in ``out_root``): the newest event time seen, and the open
    windows' on-time and late counts.  Each batch is classified against the
    newest event time of earlier batches (and of earlier rows of the batch),
    exactly as the table operator does.  Outputs per batch id: ``windows``
    (revisions), ``too_late`` (side output) and ``rejected`` (malformed lines).
    """

    def __init__(self, out_root: str, state_root: str | None = None, size_ms: int = 10_000,
                 delay_ms: int = 3_000, lateness_ms: int = 2_000):
        self.out_root, self.state_root = out_root, state_root or _folder(out_root, "_state")
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms

    def _read_state(self, spark: SparkSession, batch_id: int) -> tuple[int | None, DataFrame | None]:
        if batch_id == 0:
            return None, None
        prev = _folder(self.state_root, f"batch_id={batch_id - 1}")
        progress = spark.read.parquet(_folder(prev, "progress")).first()
        windows = spark.read.parquet(_folder(prev, "windows"))
        return progress["max_event_ms"], windows

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        max_before, open_windows = self._read_state(spark, batch_id)
        parsed = parse_readings(lines, keep=("seq", "line"))
        out = _folder(self.out_root, "{}", f"batch_id={batch_id}")
        usable = F.col("is_valid") & has_event_time("ts")
        (parsed.where(~usable).select("seq", "line")
         .write.mode("overwrite").parquet(out.format("rejected")))
        valid = (parsed.where(usable).select("seq", "sensor_id", "ts")
                 .withColumn("event_ms", F.col("ts") * 1000))
        classified = lateness.classify_lateness(valid, "event_ms", "seq", self.size_ms,
                                                self.delay_ms, self.lateness_ms,
                                                initial_max_ms=max_before).persist()
        try:
            self._emit(classified, open_windows, max_before, out, batch_id)
        finally:
            classified.unpersist()

    def _emit(self, classified: DataFrame, open_windows: DataFrame | None, max_before: int | None,
              out: str, batch_id: int) -> None:
        spark = classified.sparkSession
        (classified.where(F.col("class") == lateness.TOO_LATE)
         .select("seq", "sensor_id", "event_ms").write.mode("overwrite").parquet(out.format("too_late")))
        batch_max = classified.agg(F.max("event_ms")).first()[0]
        newest = max([v for v in (max_before, batch_max) if v is not None], default=None)
        wm = None if newest is None else newest - self.delay_ms - 1
        win = ["sensor_id", "window_start_ms"]
        counts = (classified.where(F.col("class") != lateness.TOO_LATE).groupBy(*win)
                  .agg(F.count_if(F.col("class") == lateness.ON_TIME).alias("on_time"),
                       F.count_if(F.col("class") == lateness.LATE_ACCEPTED).alias("late")))
        empty = spark.createDataFrame([], "sensor_id string, window_start_ms long, on_time long, "
                                          "late long, emitted boolean")
        before = open_windows if open_windows is not None else empty
        merged = (before.unionByName(counts.withColumn("emitted", F.lit(False)))
                  .groupBy(*win).agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"),
                                     F.max("emitted").alias("emitted")))
        end = F.col("window_start_ms") + F.lit(self.size_ms)
        closing = F.lit(wm is not None) & (end - 1 <= F.lit(wm if wm is not None else 0))
        firsts = (merged.where(closing & ~F.col("emitted") & (F.col("on_time") > 0))
                  .select("sensor_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                          F.timestamp_millis(end).alias("window_end"),
                          F.lit(0).alias("revision"), F.col("on_time").alias("row_count")))
        earlier = before.select(*win, F.col("late").alias("late_before"), F.col("on_time").alias("on_before"))
        revision = F.coalesce(F.col("late_before"), F.lit(0)) + F.col("k")
        agains = (counts.where(F.col("late") > 0).join(earlier, win, "left")
                  .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("late"))))
                  .select("sensor_id", F.timestamp_millis("window_start_ms").alias("window_start"),
                          F.timestamp_millis(end).alias("window_end"), revision.alias("revision"),
                          (F.coalesce(F.col("on_before"), F.lit(0)) + F.col("on_time") + revision).alias("row_count")))
        (firsts.unionByName(agains)
         .select("sensor_id", "window_start", "window_end", F.col("revision").cast("int"),
                 F.col("row_count").cast("bigint"))
         .write.mode("overwrite").parquet(out.format("windows")))
        still_open = F.lit(wm is None) | (end - 1 + F.lit(self.lateness_ms) > F.lit(wm if wm is not None else 0))
        state = _folder(self.state_root, f"batch_id={batch_id}")
        (merged.where(still_open).withColumn("emitted", F.col("emitted") | closing)
         .write.mode("overwrite").parquet(_folder(state, "windows")))
        spark.createDataFrame([(newest,)], "max_event_ms long").write.mode("overwrite") \
            .parquet(_folder(state, "progress"))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now).start()


class WatermarkedCountJob:
    """Readings per sensor and 10 s window, with late ones left to Spark's own watermark.

    The watermark waits ``delay`` and moves between micro-batches only.  So this
    keeps every row that ``LateWindowJob`` counts with the same total delay, and
    also later ones that arrive in the same batch as the row that outran them.
    """

    def __init__(self, table_root: str, delay: str = "5 seconds"):
        self.delay = delay
        self.counts = KeyedTable(table_root, ["sensor_id", "window_start"],
                                 "sensor_id string, window_start timestamp, window_end timestamp, row_count long")

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        timed = valid_readings(lines).withColumn("event_ts", to_event_time("ts", "s"))
        counts = window_counts(bounded_watermark(timed, "event_ts", self.delay), ["sensor_id"], "event_ts", "10 seconds")
        writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(self.counts.upsert))
        return _trigger(writer, available_now).start()


# --- hourly spend upserted into a keyed table ------------------------------------

class SpendReportJob:
    """Hourly spend per account from CSV transaction records, upserted into a keyed table.

    A streaming aggregation keeps the running sum per ``(account_id,
    log_ts)``; update mode hands each batch the keys whose sums changed, and
    those replace the old rows of the report.  Late records still
    count: the 5 s watermark on ``transaction_time`` is declared, but the
    grouping key is the hour, so no record is dropped for being late.
    """

    def __init__(self, table_root: str, seed: DataFrame | None = None):
        self.report = KeyedTable(table_root, ["account_id", "log_ts"],
                                 "account_id long, log_ts timestamp, amount long", seed)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        sums = hourly_spend(valid_transactions(records, watermark="5 seconds"))
        writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(self.report.upsert))
        return _trigger(writer, available_now).start()


def start_transaction_quarantine(records: DataFrame, quarantine_path: str, counts_path: str,
                                 checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Set aside undecodable transaction records, with a per-batch count of them.

    Runs beside ``SpendReportJob`` on the same source: each micro-batch writes
    its rejects (partition, offset, raw value) and one count row, both in the
    folder of its batch id, so a retried batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rejected = rejected_transactions(batch).persist()
        try:
            rejected.write.mode("overwrite").parquet(_folder(quarantine_path, f"batch_id={batch_id}"))
            rejected.agg(F.count(F.lit(1)).alias("rejected")) \
                .write.mode("overwrite").parquet(_folder(counts_path, f"batch_id={batch_id}"))
        finally:
            rejected.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


class PaymentDedupeJob:
    """One row per payment ``msg_id`` (first delivery and delivery count), kept as a keyed table.

    The seen ids live in the streaming aggregation's state, so a restart
    resumes with them; update mode upserts the ids a batch touched.
    """

    def __init__(self, table_root: str):
        self.payments = KeyedTable(table_root, ["msg_id"],
                                   "msg_id long, partition int, offset long, uid string, deliveries long")

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = (dedupe_payments(valid_payments(records)).writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint).foreachBatch(self.payments.upsert))
        return _trigger(writer, available_now).start()


class PayerProfileJob:
    """One profile per paying user, kept as a keyed table while payment messages arrive.

    The ids of all payments so far are in the stream's state, so a message that
    is delivered again, or read again after a stop, changes nothing.  Its
    deliveries hold the same text, and the first one read counts.
    """

    def __init__(self, table_root: str):
        self.profiles = KeyedTable(table_root, ["uid"], PROFILE)

    def process(self, payments: DataFrame, batch_id: int) -> None:
        payments.persist()
        try:
            known = self.profiles.read(payments.sparkSession, batch_id - 1).join(
                payments.select("uid").distinct(), "uid", "left_semi")
            self.profiles.upsert(merge_profiles(known.unionByName(payments_as_profiles(payments))), batch_id)
        finally:
            payments.unpersist()

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        once = payment_contacts(records).dropDuplicates(["msg_id"])
        writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now).start()


class PaymentPublishJob:
    """Each payment published once, as ``payment_envelopes`` writes it, when its first delivery is read.

    The messages sent so far are a keyed table under ``table_root``; a retried
    batch sends its own messages again, with the same ``msg_id`` and text.  A
    folder sink replaces them.  A topic keeps both copies, and its consumers
    drop the second by ``msg_id``.
    """

    def __init__(self, table_root: str, message_sink):
        self.sent = KeyedTable(table_root, ["msg_id"], "msg_id long, key string, value string")
        self.message_sink = message_sink

    def process(self, records: DataFrame, batch_id: int) -> None:
        self.message_sink(self.sent.insert_new(payment_envelopes(records), batch_id), batch_id)

    def start(self, records: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now).start()


class FeedOutageJob:
    """Spells without a valid line, per feed, kept as a keyed table while lines arrive.

    An outage is reported with the first batch that shows its ``silent_s``
    seconds to be over, by a line of any feed, and gets its end when the feed
    is back.  Between batches only each feed's last arrival is kept, in one
    small table per batch id under ``state_root``; a retried batch writes the
    same rows again.
    """

    def __init__(self, table_root: str, state_root: str, silent_s: int = 10):
        self.state_root, self.silent_s = state_root, silent_s
        self.outages = KeyedTable(table_root, ["feed", "last_arrival"],
                                  "feed string, last_arrival timestamp, resumed_at timestamp")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        state = _folder(self.state_root, "batch_id={}")
        parsed = parse_readings(lines, keep=("feed", "arrival_ts"))
        spans = arrival_spans(parsed, "feed", "arrival_ts", F.col("is_valid"), self.silent_s).persist()
        try:
            before = lines.sparkSession.read.schema(spans.schema).parquet(state.format(batch_id - 1)) if batch_id \
                else spans.limit(0)
            known = before.unionByName(spans)
            reported = silent_spells(before, self.silent_s)
            self.outages.upsert(silent_spells(known, self.silent_s).subtract(reported), batch_id)
            (known.groupBy("feed").agg(F.max("last").alias("last"), F.max("newest").alias("newest"))
             .select("feed", F.col("last").alias("first"), "last", "newest").coalesce(1)
             .write.mode("overwrite").parquet(state.format(batch_id)))
        finally:
            spans.unpersist()

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now).start()


class DeadlineTimerJob:
    """Per-key absolute deadline timers on a stream of sensor lines, each fired once.

    A key registers its timer with its first reading.  All timers fire when the
    watermark (newest event time minus ``delay_ms`` minus 1 ms) first reaches
    the deadline, and those of keys that appear later fire at once.  Each batch
    writes only its new keys and the newest event time, under ``state_root`` (by
    default ``_state`` in ``out_root``).  A retried batch does the same again,
    so no deadline fires twice across restarts.
    """

    def __init__(self, out_root: str, state_root: str | None = None, deadline_ms: int = 5000,
                 delay_ms: int = 2000):
        self.out_root, self.state_root = out_root, state_root or _folder(out_root, "_state")
        self.deadline_ms, self.delay_ms = deadline_ms, delay_ms
        self.timers = KeyedTable(_folder(self.state_root, "timers"), ["sensor_id"], "sensor_id string, first_seq long")

    def _due(self, newest: int | None) -> bool:
        return newest is not None and self.deadline_ms <= newest - self.delay_ms - 1

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        progress = _folder(self.state_root, "progress", "batch_id={}")
        readings = valid_readings(lines).select("seq", "sensor_id", (F.col("ts") * 1000).alias("event_ms"))
        before = spark.read.parquet(progress.format(batch_id - 1)).first()["max_event_ms"] if batch_id else None
        batch_max = readings.agg(F.max("event_ms")).first()[0]
        newest = max([v for v in (before, batch_max) if v is not None], default=None)
        fired = self.timers.insert_new(readings.groupBy("sensor_id").agg(F.min("seq").alias("first_seq")), batch_id)
        if not self._due(before):
            fired = self.timers.read(spark, batch_id).where(F.lit(self._due(newest)))
        (fired.select("sensor_id", F.lit(self.deadline_ms).cast("bigint").alias("deadline_ms"), "first_seq")
         .write.mode("overwrite").parquet(_folder(self.out_root, f"batch_id={batch_id}")))
        spark.createDataFrame([(newest,)], "max_event_ms long").write.mode("overwrite") \
            .parquet(progress.format(batch_id))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _trigger(writer, available_now).start()
