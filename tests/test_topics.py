"""Payment messages: only whole JSON values count, and envelopes parse back to the same fields."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators.progress import source_progress
from tidemark.sources import topics
from tidemark.sources.tables import TOPIC_RECORDS, load_table

# A made-up payment.
DATA = {"msg_id": "77", "address": "Ü 1 \\ \"a\"\n/b", "sdk_type": "x", "itime": "2025-03-01 10:00:00",
        "phone": "13812345678", "email": "2112345@a.b", "app_key": "k", "uid": "5", "remote_ip": "1.1.1.1",
        "rtime": "2020-02-31"}


def _records(spark, values: list[str | None]):
    now = dt.datetime(2025, 3, 1, 12)
    return spark.createDataFrame([("k", v, "pay-events", 0, i, now, 0) for i, v in enumerate(values)], TOPIC_RECORDS)


def test_text_behind_the_object_is_rejected(spark):
    good = json.dumps({"msg_name": "pay_log", "data": DATA}, indent=2)
    values = [good, f" {good}\n", f"{good} garbage", f"{good}{good}", f"{good},{good}", f"{good}]", f"{good}, 7] x",
              good[:-1], "", None, "[1]"]
    got = [r.status for r in topics.classify_payments(_records(spark, values)).orderBy("offset").collect()]
    assert got == ["valid", "valid"] + ["rejected"] * 9


def test_envelopes_hold_the_delivered_text_once(spark):
    good = json.dumps({"more": 1, "msg_name": "pay_log", "data": DATA | {"extra": 1}})
    row, = topics.payment_envelopes(_records(spark, [good, good])).collect()
    assert (row.msg_id, row.key) == (77, "5")
    assert row.value == json.dumps({"msg_name": "pay_log", "data": DATA}, ensure_ascii=False, separators=(",", ":"))


def test_envelopes_parse_back_to_the_same_payments(spark, data_root):
    records = load_table(spark, f"{data_root}/sf0.01", "pay_topic")
    sent = topics.payment_envelopes(records)
    again = topics.classify_payments(sent.select("key", "value", F.lit(0).alias("partition"), F.lit(0).alias("offset"),
                                                 F.current_timestamp().alias("timestamp")))
    fields = ["msg_id", "uid", "address", "itime", "rtime", "phone_ok", "email_ok"]
    want = topics.valid_payments(records).select(*fields).distinct()
    assert again.filter("status != 'valid'").count() == 0
    assert again.select(*fields).exceptAll(want).count() == 0 and again.count() == want.count()


def test_last_arrival_on_the_hour(spark):
    at = dt.datetime(2025, 3, 1)
    rows = [("a", 1000, at + dt.timedelta(minutes=5)), ("b", 2000, at + dt.timedelta(hours=1, minutes=59)),
            ("a", 9000, at + dt.timedelta(hours=2))]
    got = source_progress(spark.createDataFrame(rows, "f string, ms long, arr timestamp"), "f", "ms", "arr").collect()
    assert sorted((r.as_of.hour, r.feed, r.feed_watermark_ms) for r in got) == [
        (1, "a", 999), (2, "a", 999), (2, "b", 1999)]
