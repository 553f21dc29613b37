"""Streaming jobs give the table operators' results when a table is replayed in slices,
including across a stop and a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.streams import land, seq_slices
from tidemark.plans import card_jobs, number_jobs, sensor_jobs, topic_jobs
from tidemark.operators import windows
from tidemark.sources import sinks
from tidemark.sources.tables import SCHEMAS, load_table
from tidemark.streaming import jobs
from tidemark.streaming.upserts import KeyedTable


def _stream(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(folder)


def _replay(spark, table, name, start, parts, scratch):
    """Land ``parts`` slices one after another; each run processes what landed and stops,
    so every slice after the first resumes from the checkpoint."""
    src = os.path.join(scratch, "src")
    ckpt = os.path.join(scratch, "ckpt")
    for part in seq_slices(table, parts):
        land(part, src)
        query = start(_stream(spark, src, name), ckpt)
        query.awaitTermination(600)
        assert query.exception() is None


def test_late_windows_stream_matches_table(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    feed = load_table(spark, base, "sensor_feed")
    out = os.path.join(scratch, "out")
    job = jobs.LateWindowJob(out, os.path.join(scratch, "state"))
    _replay(spark, feed, "sensor_feed", lambda s, c: job.start(s, c, available_now=True), 4, scratch)
    streamed = spark.read.parquet(os.path.join(out, "windows"))
    table = sensor_jobs.sensor_late_window_job(spark, base)
    final_wm = (sensor_jobs._readings(spark, base).agg(F.max("ts")).first()[0]) * 1000 - 3001
    still_open = (F.col("revision") == 0) & (F.unix_millis("window_end") - 1 > final_wm)
    assert spark_rows(streamed.drop("batch_id")) == spark_rows(table.where(~still_open))
    too_late = spark.read.parquet(os.path.join(out, "too_late")).drop("batch_id")
    assert spark_rows(too_late) == spark_rows(sensor_jobs.too_late_readings(spark, base))


def test_small_then_large_stream_matches_table(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    txns = load_table(spark, base, "card_txns")
    table_path = os.path.join(scratch, "alerts")
    _replay(spark, txns, "card_txns", lambda s, c: jobs.start_small_then_large(s, table_path, c, available_now=True),
            3, scratch)
    streamed = spark.read.parquet(table_path).drop("batch_id")
    assert spark_rows(streamed) == spark_rows(card_jobs.fraud_small_large_job(spark, base))


def test_count_window_average_stream_matches_table(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    kv = load_table(spark, base, "keyed_values")
    sink = os.path.join(scratch, "avg")
    _replay(spark, kv, "keyed_values",
            lambda s, c: jobs.start_count_window_average(s, sink, c, available_now=True), 3,
            scratch)
    streamed = spark.read.parquet(sink)
    assert spark_rows(streamed) == spark_rows(number_jobs.count_window_average(spark, base))


def test_one_keys_shuffled_rows_are_averaged_in_order(spark, scratch):
    rows = spark.range(60_000).select(F.lit(7).cast("long").alias("key"), (F.col("id") * F.col("id") % 1009).alias("value"),
                                      F.col("id").alias("seq"))
    src, sink = os.path.join(scratch, "src"), os.path.join(scratch, "avg")
    for part in (rows.where("seq < 40001"), rows.where("seq >= 40001")):
        part.orderBy(F.xxhash64("seq")).repartition(4).write.mode("append").parquet(src)
        stream = spark.readStream.schema(SCHEMAS["keyed_values"]).parquet(src)
        query = jobs.start_count_window_average(stream, sink, os.path.join(scratch, "ckpt"), available_now=True)
        query.awaitTermination(600)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(windows.count_window_average(rows, "key", "seq", "value"))


def test_small_transactions_expire_without_another_one(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    out = os.path.join(scratch, "outcomes")
    _replay(spark, load_table(spark, base, "card_feed"), "card_feed",
            lambda s, c: jobs.start_small_outcomes(s, out, c, available_now=True), 3, scratch)
    got = spark.read.parquet(out).drop("batch_id")
    ended = card_jobs.small_txn_outcomes_job(spark, base).where("outcome != 'pending'")
    assert spark_rows(got) == spark_rows(ended)
    assert got.where("outcome = 'expired'").count() > 0


def test_payments_are_published_once(spark, data_root, scratch):
    records = load_table(spark, f"{data_root}/sf0.01", "pay_topic")
    ordered = records.withColumn("seq", F.unix_micros("timestamp") * 16 + F.col("partition"))
    out, src = os.path.join(scratch, "messages"), os.path.join(scratch, "src")
    job = jobs.PaymentPublishJob(os.path.join(scratch, "sent"), sinks.batch_folder_sink(out))
    for part in seq_slices(ordered, 3):
        land(part.drop("seq"), src)
        job.start(_stream(spark, src, "pay_topic"), os.path.join(scratch, "ckpt"), available_now=True).awaitTermination(600)
    want = spark_rows(topic_jobs.publish_payments_job(spark, f"{data_root}/sf0.01"))
    assert spark_rows(spark.read.parquet(out).drop("batch_id")) == want
    job.process(part.drop("seq"), 2)
    assert spark_rows(spark.read.parquet(out).drop("batch_id")) == want


def test_watermarked_counts_lie_between_the_exact_ones_and_all_rows(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    job = jobs.WatermarkedCountJob(os.path.join(scratch, "counts"))
    ids = []

    def start(stream, ckpt):
        query = job.start(stream, ckpt, available_now=True)
        query.awaitTermination(600)
        ids.append(query.lastProgress["batchId"])
        return query

    _replay(spark, load_table(spark, base, "sensor_feed"), "sensor_feed", start, 4, scratch)

    def by_window(df):
        return {(r.sensor_id, r.window_start): r.row_count for r in df.collect()}

    got, every = by_window(job.counts.read(spark, ids[-1])), by_window(sensor_jobs.event_window_counts(spark, base))
    exact = by_window(sensor_jobs.sensor_late_window_job(spark, base).groupBy("sensor_id", "window_start")
                      .agg(F.max("row_count").alias("row_count")))
    assert all(exact[w] <= got[w] for w in exact) and all(got[w] <= every[w] for w in got)
    assert sum(exact.values()) < sum(got.values()) < sum(every.values())
    assert by_window(sensor_jobs.native_late_window_counts(spark, base)).keys() >= exact.keys()


def test_watermark_drops_late_rows_of_a_table_in_one_file(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = (sensor_jobs.sensor_late_window_job(spark, base).groupBy("sensor_id", "window_start")
             .agg(F.max("row_count").alias("exact")))
    got = sensor_jobs.native_late_window_counts(spark, base)
    every = sensor_jobs.event_window_counts(spark, base).agg(F.sum("row_count")).first()[0]
    assert got.agg(F.sum("row_count")).first()[0] < every
    assert exact.join(got, ["sensor_id", "window_start"], "left").filter(
        "row_count is null or row_count < exact").count() == 0


def test_keyed_table_folds_its_changes(spark, scratch):
    table = KeyedTable(os.path.join(scratch, "t"), ["k"], "k long, v long",
                       spark.createDataFrame([(0, -1), (9, -1)], "k long, v long"), fold_every=3)
    for batch in [0, 1, 2, 2, 3, 4]:
        table.upsert(spark.createDataFrame([(batch % 3, batch)], "k long, v long"), batch)
    assert sorted(map(tuple, table.read(spark, 4).collect())) == [(0, 3), (1, 4), (2, 2), (9, -1)]
    assert sorted(map(tuple, table.read(spark, 2).collect())) == [(0, 0), (1, 1), (2, 2), (9, -1)]


def test_spend_report_stream_upserts_like_the_table_job(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    records = load_table(spark, base, "txn_topic")
    seeded = load_table(spark, base, "spend_report").dropDuplicates(["account_id", "log_ts"])
    job = jobs.SpendReportJob(os.path.join(scratch, "report"), seed=seeded)
    ordered = records.withColumn("seq", F.col("offset") * 16 + F.col("partition"))
    src = os.path.join(scratch, "src")
    ckpt = os.path.join(scratch, "ckpt")
    last = None
    for part in seq_slices(ordered, 3):
        land(part.drop("seq"), src)
        query = job.start(_stream(spark, src, "txn_topic"), ckpt, available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
        last = query.lastProgress["batchId"] if query.lastProgress else last
    final = job.report.read(spark, last)
    assert spark_rows(final) == spark_rows(topic_jobs.spend_report_job(spark, base))


def test_fraud_alerts_reach_both_sinks_once(spark, data_root, scratch):
    base = f"{data_root}/odd"
    txns = load_table(spark, base, "card_txns")
    table_path = os.path.join(scratch, "alerts")
    _replay(spark, txns, "card_txns",
            lambda s, c: jobs.start_fraud_alerts(s, table_path, c, log_rows=1, available_now=True),
            3, scratch)
    alerts = spark.read.parquet(table_path).drop("batch_id")
    assert spark_rows(alerts) == spark_rows(card_jobs.fraud_alert_job(spark, base))


def test_deadline_timers_fire_once_across_restarts(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    feed = load_table(spark, base, "sensor_feed")
    out = os.path.join(scratch, "fired")
    job = jobs.DeadlineTimerJob(out, os.path.join(scratch, "state"))
    _replay(spark, feed, "sensor_feed", lambda s, c: job.start(s, c, available_now=True), 3, scratch)
    fired = spark.read.parquet(out).drop("batch_id")
    assert spark_rows(fired) == spark_rows(sensor_jobs.sensor_deadline_timer_job(spark, base))


def test_payment_dedupe_stream_matches_table(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    records = load_table(spark, base, "pay_topic").withColumn(
        "seq", F.unix_micros("timestamp") * 16 + F.col("partition"))
    job = jobs.PaymentDedupeJob(os.path.join(scratch, "dedupe"))
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    last = None
    for part in seq_slices(records, 3):
        land(part.drop("seq"), src)
        query = job.start(_stream(spark, src, "pay_topic"), ckpt, available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
        last = query.lastProgress["batchId"] if query.lastProgress else last
    final = job.payments.read(spark, last)
    assert spark_rows(final) == spark_rows(topic_jobs.dedupe_payment_messages(spark, base))


def test_quarantine_split_write(spark, data_root, scratch):
    from tidemark.functions.parsing import parse_readings
    from tidemark.sources.sinks import write_with_quarantine

    base = f"{data_root}/odd"
    feed = load_table(spark, base, "sensor_feed")
    parsed = parse_readings(feed, keep=("seq", "line"))
    write_with_quarantine(parsed, os.path.join(scratch, "ok"), os.path.join(scratch, "bad"),
                          ["seq", "line"])
    ok = spark.read.parquet(os.path.join(scratch, "ok")).count()
    bad = spark.read.parquet(os.path.join(scratch, "bad"))
    assert ok + bad.count() == feed.count()
    assert spark_rows(bad) == spark_rows(sensor_jobs.quarantine_sensor_lines(spark, base))


def test_window_top_n_stream_matches_table_when_delay_covers_disorder(spark, data_root, scratch):
    from tidemark.plans import click_jobs

    base = f"{data_root}/sf0.01"
    clicks = load_table(spark, base, "click_log")
    sink = os.path.join(scratch, "top")
    _replay(spark, clicks, "click_log",
            lambda s, c: jobs.start_window_top_n(s, sink, c, size="1 hour", delay="7 hours",
                                                 available_now=True), 3, scratch)
    streamed = spark.read.parquet(sink)
    newest = clicks.agg(F.max("timestamps")).first()[0]
    closed = F.unix_millis("window_end") <= newest - 7 * 3600 * 1000
    table = click_jobs.hourly_top_urls(spark, base).where(closed)
    assert streamed.count() > 0
    assert spark_rows(streamed) == spark_rows(table)


def test_window_operators_run_on_streams(spark, data_root, scratch):
    from tidemark.functions.parsing import valid_readings
    from tidemark.operators import windows

    base = f"{data_root}/sf0.01"
    feed = load_table(spark, base, "sensor_feed")
    sink = os.path.join(scratch, "sums")

    def start(stream, ckpt):
        readings = jobs.ordered_watermark(valid_readings(stream, extra=("arrival_ts",)),
                                          "arrival_ts")
        result = windows.window_sum(readings, ["sensor_id"], "arrival_ts", "10 seconds", "vc",
                                    with_count=True)
        return jobs.start_append(result, sink, ckpt, available_now=True)

    _replay(spark, feed, "sensor_feed", start, 3, scratch)
    newest = feed.agg(F.max("arrival_ts")).first()[0]
    table = sensor_jobs.window_sum_report_job(spark, base).where(F.col("window_end") <= newest)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(table)


def test_jobs_start_by_name(spark, data_root, scratch):
    from tidemark.streaming.run import start_job

    base = f"{data_root}/odd"
    src = os.path.join(scratch, "src")
    land(load_table(spark, base, "keyed_values"), src)
    out = os.path.join(scratch, "avg")
    query = start_job(spark, "count_window_average", src, out, os.path.join(scratch, "ck"),
                      available_now=True)
    query.awaitTermination(600)
    assert spark_rows(spark.read.parquet(out)) == spark_rows(
        number_jobs.count_window_average(spark, base))


def test_published_alert_messages_and_table_agree(spark, data_root, scratch):
    import json

    from tidemark.sources import sinks

    base = f"{data_root}/sf0.01"
    txns = load_table(spark, base, "card_txns")
    messages, table = os.path.join(scratch, "messages"), os.path.join(scratch, "table")
    _replay(spark, txns, "card_txns",
            lambda s, c: jobs.start_publish_fraud_alerts(
                s, sinks.batch_folder_sink(messages), table, c, available_now=True), 3, scratch)
    sent = spark.read.parquet(messages).collect()
    pairs = {(json.loads(m.value)["id"], json.loads(m.value)["large_seq"]) for m in sent}
    kept = {(r.account_id, r.large_seq) for r in spark.read.parquet(table).collect()}
    assert pairs == kept and len(sent) == len(kept)
    assert kept == {(r.account_id, r.large_seq)
                    for r in card_jobs.fraud_small_large_job(spark, base).collect()}


def test_lines_from_a_text_file_and_console_preview(spark, data_root, scratch, capsys):
    from tidemark.sources.sinks import preview
    from tidemark.streaming.sources import read_lines
    from tidemark.plans.text_jobs import word_count
    from tidemark.functions.text import space_tokens

    base = f"{data_root}/odd"
    lines = load_table(spark, base, "text_feed").where(~F.col("line").contains("\n"))
    path = os.path.join(scratch, "lines")
    lines.select("line").write.text(path)
    from_file = word_count(read_lines(spark, path), space_tokens("line"))
    assert spark_rows(from_file) == spark_rows(word_count(lines, space_tokens("line")))
    preview(from_file, "word counts", 5)
    assert "word counts" in capsys.readouterr().out


def test_quarantines_of_topic_records(spark, data_root):
    from tidemark.sources.topics import (classify_payments, decode_transactions,
                                         rejected_payments, rejected_transactions)

    base = f"{data_root}/odd"
    txn = load_table(spark, base, "txn_topic")
    assert rejected_transactions(txn).count() == decode_transactions(txn).where("not is_valid").count()
    pay = load_table(spark, base, "pay_topic")
    assert rejected_payments(pay).count() == classify_payments(pay).where("status = 'rejected'").count()


def test_transaction_quarantine_stream_counts_rejects(spark, data_root, scratch):
    from tidemark.sources.topics import rejected_transactions

    base = f"{data_root}/odd"
    records = load_table(spark, base, "txn_topic")
    ordered = records.withColumn("seq", F.col("offset") * 16 + F.col("partition"))
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    bad, counts = os.path.join(scratch, "bad"), os.path.join(scratch, "counts")
    for part in seq_slices(ordered, 2):
        land(part.drop("seq"), src)
        query = jobs.start_transaction_quarantine(_stream(spark, src, "txn_topic"), bad, counts,
                                                  ckpt, available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
    want = rejected_transactions(records)
    assert spark_rows(spark.read.parquet(bad).drop("batch_id")) == spark_rows(want)
    assert spark.read.parquet(counts).agg(F.sum("rejected")).first()[0] == want.count()


def test_window_contents_run_on_streams(spark, data_root, scratch):
    from tidemark.functions.parsing import valid_readings
    from tidemark.functions.times import to_event_time
    from tidemark.operators import windows

    base = f"{data_root}/sf0.01"
    feed = load_table(spark, base, "sensor_feed")
    sink = os.path.join(scratch, "contents")

    def start(stream, ckpt):
        readings = valid_readings(stream).withColumn("event_ts", to_event_time("ts", "s"))
        timed = jobs.bounded_watermark(readings, "event_ts", "7 hours")
        result = windows.window_contents(timed, ["sensor_id"], "event_ts", "10 seconds",
                                         ["seq", "ts", "vc"])
        return jobs.start_append(result, sink, ckpt, available_now=True)

    _replay(spark, feed, "sensor_feed", start, 3, scratch)
    newest = valid_readings(feed).agg(F.max("ts")).first()[0] * 1000
    closed = F.unix_millis("window_end") <= newest - 7 * 3600 * 1000
    table = sensor_jobs.event_window_contents(spark, base).where(closed)
    streamed = spark.read.parquet(sink)
    assert streamed.count() > 0
    assert spark_rows(streamed) == spark_rows(table)
