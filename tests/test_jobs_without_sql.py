"""Jobs whose results no SQL states, checked against brute-force Python or by their laws."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.streams import land, seq_slices
from tidemark.plans import card_jobs, custom_jobs, number_jobs, sensor_jobs, text_jobs
from tidemark.sources.tables import SCHEMAS, load_table
from tidemark.streaming import jobs

UTC = dt.timezone.utc


def _us(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return int(ts.timestamp() * 1_000_000)


def test_normalized_word_count_matches_python(spark, data_root):
    base = f"{data_root}/odd"
    rows = load_table(spark, base, "text_feed").collect()
    want: Counter = Counter()
    for r in rows:
        start = _us(r.arrival_ts) // 5_000_000 * 5_000_000
        for word in re.split(r"[^A-Za-z0-9_]+", r.line.lower()):
            if word:
                want[(start, word)] += 1
    got = {(_us(r.window_start), r.word): r["count"]
           for r in text_jobs.normalized_window_word_count(spark, base).collect()}
    assert got == dict(want)


def test_published_alerts_match_the_alert_table(spark, data_root):
    base = f"{data_root}/sf0.01"
    messages = card_jobs.publish_fraud_alerts(spark, base).collect()
    alerts = card_jobs.fraud_small_large_job(spark, base).collect()
    pairs = set()
    for m in messages:
        value = json.loads(m.value)
        assert str(value["id"]) == m.key
        pairs.add((value["id"], value["large_seq"]))
    assert pairs == {(a.account_id, a.large_seq) for a in alerts}
    assert len(messages) == len(alerts)


def test_timestamp_formats_match_python(spark, data_root):
    base = f"{data_root}/odd"
    out = card_jobs.timestamp_format_job(spark, base)
    assert out.select("run_date", "run_ts").distinct().count() == 1
    source = {r.txn_id: r.ts for r in load_table(spark, base, "card_txns").collect()}
    for r in out.collect():
        ts = source[r.txn_id]
        assert r.ts24 == ts.strftime("%Y-%m-%d %H:%M:%S")
        assert r.ts12 == ts.strftime("%Y-%m-%d %I:%M:%S")
        assert r.day == ts.strftime("%Y-%m-%d")
        assert r.ts_ms == ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{ts.microsecond // 1000:03d}"


def test_idle_aware_parity_windows_match_python(spark, data_root):
    base = f"{data_root}/odd"
    feed = sorted(load_table(spark, base, "number_feed").collect(), key=lambda r: r.seq)
    newest_event: dict = {}
    last_arrival: dict = {}
    effective = None
    kept: dict = {}
    for r in feed:
        if not re.fullmatch(r"[+-]?[0-9]+", r.line) or not -2**31 <= int(r.line) < 2**31:
            continue
        value = int(r.line)
        channel, ms, arr = value % 2, value * 1000, _us(r.arrival_ts)
        end = (ms - ms % 10_000) + 10_000
        if effective is None or effective < end - 1:
            parity = int(math.fmod(value, 2))
            kept.setdefault((parity, ms - ms % 10_000), []).append(value)
        newest_event[channel] = max(newest_event.get(channel, ms), ms)
        last_arrival[channel] = arr
        active = [newest_event[c] - 1 for c in newest_event
                  if c == channel or arr - last_arrival[c] <= 5_000_000]
        combined = min(active)
        effective = combined if effective is None else max(effective, combined)
    got = {(r.parity, _us(r.window_start) // 1000): list(r["values"])
           for r in number_jobs.integer_parity_window_job(spark, base).collect()}
    assert got == kept


def test_window_reports_cover_every_window(spark, data_root):
    base = f"{data_root}/odd"
    report = custom_jobs.render_window_report(spark, base)
    sensors = report.where("kind = 'sensor'")
    assert sensors.count() == sensor_jobs.event_window_contents(spark, base).count()
    line = sensors.first().report
    assert re.match(r"key=.* window=\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}, .*\) count=\d+ rows=\[",
                    line)
    clicks = report.where("kind = 'clicks'").first().report
    assert re.match(r"window=\[.*\) 1:.*\(\d+\)", clicks)


def test_stream_word_count_matches_table_for_closed_windows(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    lines = load_table(spark, base, "text_feed")
    src, ckpt, sink = (os.path.join(scratch, p) for p in ("src", "ckpt", "sink"))
    for part in seq_slices(lines, 3):
        land(part, src)
        stream = spark.readStream.schema(SCHEMAS["text_feed"]).parquet(src)
        query = jobs.start_window_word_count(stream, sink, ckpt, available_now=True)
        query.awaitTermination(600)
        assert query.exception() is None
    newest = lines.agg(F.max("arrival_ts")).first()[0]
    table = text_jobs.stream_window_word_count_job(spark, base).where(F.col("window_end") <= newest)
    streamed = spark.read.parquet(sink)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, table.collect()))
