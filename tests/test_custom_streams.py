"""A caller's own logic on streams gives the table's results, also across a stop and a restart."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.streams import land
from tidemark.operators import custom
from tidemark.plans import custom_jobs
from tidemark.sources import tables
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.jobs import surge_follow_ups

READINGS = "sensor_id string, seq long, ts timestamp, level int"
SUMMARY = "sensor_id string, window_start timestamp, window_end timestamp, row_count long, levels string, first_seq long"


def readings(spark, count: int):
    """Readings out of order by up to 2 s, one every second, of which one in ten has no level."""
    start = datetime.datetime(2025, 3, 1)
    return spark.createDataFrame(
        [(f"s{i % 3}", i, start + datetime.timedelta(seconds=i - (i * 7 % 3)), None if i % 10 == 9 else i % 50)
         for i in range(count)], READINGS)


def replay(spark, parts, run, scratch):
    """Land the parts one after another; each run goes on from the checkpoint of the one before."""
    source, sink = os.path.join(scratch, "source"), os.path.join(scratch, "sink")
    for part in parts:
        land(part, source)
        stream = spark.readStream.schema(part.schema).parquet(source)
        query = (run(stream).writeStream.option("checkpointLocation", os.path.join(scratch, "checkpoint"))
                 .trigger(availableNow=True).format("parquet").start(sink))
        query.awaitTermination(300)
        assert query.exception() is None
    return spark.read.parquet(sink)


def summary(key, rows):
    levels = ",".join("-" if x is None or x != x else str(int(x)) for x in rows["level"])
    return [(*key, len(rows["seq"]), levels, int(rows["seq"][0]))]


def test_function_gets_each_closed_window_once(spark, scratch):
    rows = readings(spark, 200)
    parts = [rows.where("seq < 57"), rows.where("seq between 57 and 123"), rows.where("seq > 123")]
    streamed = replay(spark, parts, lambda s: custom.window_apply(
        s.withWatermark("ts", "3 seconds"), ["sensor_id"], "ts", "10 seconds", summary, SUMMARY, order="seq"), scratch)
    table = custom.window_apply(rows, ["sensor_id"], "ts", "10 seconds", summary, SUMMARY, order="seq")
    newest = rows.agg(F.max("ts") - F.expr("interval 3 seconds")).first()[0]
    closed = table.where(F.col("window_end") <= F.lit(newest))
    assert closed.count() == 3 * 19
    assert spark_rows(streamed) == spark_rows(closed)


def level_bands(rows):
    """How many levels lie in each band of ten, a null in none."""
    bands = [0] * 5
    for level in rows["level"]:
        if level == level:
            bands[int(level) // 10] += 1
    return len(rows["level"]), bands


def test_merged_parts_equal_a_fold_of_whole_windows(spark):
    rows = readings(spark, 3000).withColumn("sensor_id", F.when(F.col("seq") % 3 > 0, F.col("sensor_id")))
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "100")
    try:
        merged = custom.window_merge(
            rows.repartition(7), ["sensor_id"], "ts", "5 minutes", level_bands,
            lambda a, b: (a[0] + b[0], [x + y for x, y in zip(a[1], b[1])]), "row_count long, bands array<long>")
        got = spark_rows(merged)
    finally:
        spark.conf.set(conf, before)
    band = [F.count_if(F.floor(F.col("level") / 10) == i) for i in range(5)]
    want = (rows.groupBy("sensor_id", F.window("ts", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.array(*band).alias("bands"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "row_count", "bands"))
    assert got == spark_rows(want)
    assert "collect_list" not in merged._jdf.queryExecution().toString()
    assert merged.where("false").count() == custom.window_merge(
        rows.limit(0), [], "ts", "1 minute", level_bands, max, "row_count long, bands array<long>").count() == 0


def test_each_surge_is_reported_once_across_restarts(spark, scratch):
    start = 1_740_787_200
    rows = [(i, f"s{i % 2}", start + i - (i * 7 % 3), i * i % 101) for i in range(400)]
    lines = spark.createDataFrame(
        [(i, None, "feed", f"{sensor},{ts},{level}") for i, sensor, ts, level in rows], SCHEMAS["sensor_feed"])
    parts = [lines.where("seq < 150"), lines.where("seq between 150 and 180"), lines.where("seq > 180")]
    got = replay(spark, parts, lambda s: surge_follow_ups(s, 90, 30, "3 seconds"), scratch).collect()
    newest, want = max(r[2] for r in rows), []
    for i, sensor, ts, level in rows:
        later = [r[3] for r in rows if r[0] > i and r[1] == sensor and ts < r[2] <= ts + 30]
        if level >= 90 and ts + 30 <= newest - 3:
            want.append((sensor, i, level, len(later), max(later, default=None)))
    assert sorted((r.sensor_id, r.seq, r.level, r.readings, r.peak) for r in got) == sorted(want)
    assert len(want) > 20


def test_surges_are_followed_in_a_session_with_sparks_own_state_store(spark, data_root):
    conf = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(conf)
    spark.conf.unset(conf)
    own = spark.conf.get(conf)
    try:
        assert "RocksDB" not in own
        assert custom_jobs.keyed_process(spark, f"{data_root}/sf0.001").count() > 0
        assert spark.conf.get(conf) == own
    finally:
        spark.conf.set(conf, before)


def test_late_readings_count_until_the_watermark_ends_a_surge_wherever_batches_begin(spark, scratch, monkeypatch):
    # Made-up readings: one of a far-off year, and a late one before and after the surge's minute is over.
    start, now = 1_740_787_200, datetime.datetime(2025, 3, 1)
    levels = [(0, 95), (40, 10), (64, 10), (30, 50), (65, 10), (30, 80), (9_000_000_000_000 - start, 10), (31, 20)]
    spark.createDataFrame([(i, now, "feed", f"a,{start + after},{level}") for i, (after, level) in enumerate(levels)],
                          SCHEMAS["sensor_feed"]).write.parquet(f"{scratch}/sensor_feed.parquet")
    for files in (1, 4):
        monkeypatch.setattr(tables, "REPLAY_FILES", files)
        got = custom_jobs.keyed_process(spark, scratch).collect()
        assert [(r.seq, r.level, r.readings, r.peak) for r in got] == [(0, 95, 2, 50)]
