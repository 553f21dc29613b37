"""Outages, payer profiles and word counts while their input arrives, across stops."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.streams import land, seq_slices
from tidemark.functions.text import space_tokens
from tidemark.operators import case_files
from tidemark.operators.progress import arrival_spans, silent_spells
from tidemark.plans import sensor_jobs, topic_jobs
from tidemark.sources.tables import SCHEMAS, load_table
from tidemark.streaming import jobs
from tidemark.streaming.sources import read_line_stream

START = dt.datetime(2025, 3, 1)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _spells(df) -> set[tuple]:
    return {(r.feed, (r.last_arrival - START).total_seconds(), r.resumed_at and (r.resumed_at - START).total_seconds())
            for r in df.collect()}


def test_only_silences_of_more_than_ten_seconds_count(spark):
    """Made-up arrivals: a gap of just ten seconds, one a little longer, and lines that don't count."""
    rows = [("a", 3, True), ("a", 13, True), ("a", 23.000001, True), ("a", 27, False), ("a", 50, True),
            ("b", 1, False), ("c", 41, True), ("d", 40, True), ("d", 51, False)]
    df = spark.createDataFrame([(f, _at(s), ok) for f, s, ok in rows], "feed string, at timestamp, ok boolean")
    spells = silent_spells(arrival_spans(df, "feed", "at", F.col("ok"), 10), 10)
    assert _spells(spells) == {("a", 13.0, 23.000001), ("a", 23.000001, 50.0), ("d", 40.0, None)}
    assert silent_spells(arrival_spans(df.limit(0), "feed", "at", F.col("ok"), 10), 10).count() == 0


def test_an_outage_is_reported_before_the_feed_is_back(spark, scratch):
    """Made-up lines: feed ``a`` falls silent while ``b`` goes on."""
    job = jobs.FeedOutageJob(f"{scratch}/outages", f"{scratch}/state")
    batches = [[("a", 1), ("b", 5)], [("b", 11)], [("b", 12)], [("b", 20)], [("a", 30), ("b", 30)]]
    seen = []
    for i, batch in enumerate(batches):
        lines = spark.createDataFrame([(s, _at(s), feed, "x,1,1") for feed, s in batch], SCHEMAS["sensor_feed"])
        for _ in range(2):  # a batch that is tried again changes nothing
            job.process(lines, i)
        seen.append(_spells(job.outages.changes(spark, i)))
    assert seen == [set(), set(), {("a", 1.0, None)}, set(), {("a", 1.0, 30.0)}]
    assert _spells(job.outages.read(spark, 4)) == {("a", 1.0, 30.0)}


def _replay(spark, slices, name: str, start, scratch: str) -> int:
    """Run the job once for each slice, so that it resumes after a stop; returns the last batch's id."""
    for part in slices:
        land(part.select(*SCHEMAS[name].names), f"{scratch}/src")
        query = start(spark.readStream.schema(SCHEMAS[name]).parquet(f"{scratch}/src"), f"{scratch}/checkpoint")
        query.awaitTermination(600)
        assert query.exception() is None
    return query.lastProgress["batchId"]


def test_outage_stream_matches_the_table(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    job = jobs.FeedOutageJob(f"{scratch}/outages", f"{scratch}/state")
    last = _replay(spark, seq_slices(load_table(spark, base, "sensor_feed"), 4), "sensor_feed",
                   lambda s, c: job.start(s, c, available_now=True), scratch)
    assert spark_rows(job.outages.read(spark, last)) == spark_rows(sensor_jobs.feed_outages_job(spark, base))


def test_profile_stream_matches_the_table_when_messages_come_again(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    records = load_table(spark, base, "pay_topic")
    slices = seq_slices(records.withColumn("seq", F.col("offset") * 16 + F.col("partition")), 3)
    job = jobs.PayerProfileJob(f"{scratch}/profiles")
    last = _replay(spark, [slices[2], slices[0], slices[2], slices[1]], "pay_topic",
                   lambda s, c: job.start(s, c, available_now=True), scratch)
    want = topic_jobs.payer_profiles_job(spark, base)
    assert spark_rows(job.profiles.read(spark, last).select(*want.columns)) == spark_rows(want)


def test_words_of_files_in_a_watched_folder_are_counted(spark, scratch):
    os.mkdir(f"{scratch}/lines")
    seen = []
    for i, text in enumerate(["to be or\nnot to be\n", "to do\n"]):
        with open(f"{scratch}/lines/{i}.txt", "w") as file:
            file.write(text)
        words = (read_line_stream(spark, path=f"{scratch}/lines").select(F.explode(space_tokens("line")).alias("word"))
                 .groupBy("word").count())
        query = (words.writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/checkpoint")
                 .foreachBatch(lambda batch, _: seen.append({r.word: r["count"] for r in batch.collect()}))
                 .trigger(availableNow=True).start())
        query.awaitTermination(600)
    assert [counts for counts in seen if counts] == [{"to": 2, "be": 2, "or": 1, "not": 1}, {"to": 3, "do": 1}]


def test_history_before_an_alert_counts_each_transaction_once(spark):
    """Made-up transactions every 7 minutes and some, against a plain loop."""
    day = 86_400
    txns = [(i, 1, float(i % 97), _at(i * 433.7)) for i in range(600)]
    txns += [(1000, 1, 0.5, _at(2 * day - 30)), (1001, 1, 900.0, _at(2 * day)), (1002, 1, 7.0, _at(day)),
             (1003, 1, 8.0, _at(day - 0.000001)), (1004, 1, float("nan"), _at(2 * day - 5)), (1005, 2, 5.0, _at(2 * day - 9))]
    df = spark.createDataFrame(txns + txns[-6:], "txn_id long, account_id long, amount double, ts timestamp")
    alerts = spark.createDataFrame([(1, 5, 900.0, _at(2 * day), 1000, 1001), (3, 6, 900.0, _at(day), 8, 9)],
                                   "account_id long, large_seq long, large_amount double, large_ts timestamp,"
                                   " small_txn_id long, large_txn_id long")
    want = [a for i, account, a, ts in txns if account == 1 and _at(day) <= ts < _at(2 * day) and i not in (1000, 1004)]
    got = {r.large_seq: tuple(r)[3:] for r in case_files.account_history(alerts, df).collect()}
    assert got == {5: (len(want), sum(want), max(want)), 6: (0, 0.0, None)}
