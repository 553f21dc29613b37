"""Small hand-worked cases for each operator, and brute-force checks of the order-dependent ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.functions.hashing import string_hash31
from tidemark.functions.levels import grade_levels
from tidemark.functions.parsing import parse_integers, parse_readings
from tidemark.functions.text import space_tokens, word_tokens
from tidemark.operators import buckets, lateness, ranking, sessions, windows
from tidemark.operators.alerts import key_deadlines, small_then_large
from tidemark.operators.ids import assign_time_ids
from tidemark.operators.sequence import (SeqBuckets, plan_seq_buckets, position_in_key,
                                         previous_row, prior_max, with_seq_bucket)
from tidemark.sources.sinks import merge_by_key

UTC = dt.timezone.utc


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def test_sensor_lines_parse_strictly(spark):
    lines = ["s1,1,2", "s1,1,2,x", "s1,1", "s1,x,2", "s1, 1,2", "", "s1,1,2 ", ",1,2",
             "s1,-5,-7", "s1,1,99999999999", "WS-1,3,4", "s1,1,2\n"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.sensor_id, r.ts, r.vc, r.is_valid) for r in parse_readings(df).collect()}
    assert got[0] == ("s1", 1, 2, True)
    assert got[1] == ("s1", 1, 2, True)
    for bad in (2, 3, 4, 5, 6, 7, 9, 11):
        assert got[bad] == (None, None, None, False), lines[bad]
    assert got[8] == ("s1", -5, -7, True)
    assert got[10] == ("WS-1", 3, 4, True)


def test_strict_parse_can_fail_the_job(spark):
    df = spark.createDataFrame([(1, "s1,1,2"), (2, "s1,x,2")], "seq long, line string")
    with pytest.raises(Exception):
        parse_readings(df, on_error="fail").collect()


def test_integer_lines(spark):
    lines = ["1", "-3", "+4", " 1", "1 ", "n/a", "", "1.5", "2147483648", "-2147483648"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: r.value for r in parse_integers(df).collect()}
    assert [got[i] for i in range(len(lines))] == [1, -3, 4, None, None, None, None, None, None,
                                                   -2147483648]


def test_space_and_word_tokens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty, z",)], "line string")
    got = [r.t for r in df.select(space_tokens("line").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty,", "z"]]
    words = spark.createDataFrame([("Café! Hello_World 42x",)], "line string") \
        .select(word_tokens("line").alias("w")).first().w
    assert words == ["caf", "hello_world", "42x"]


def _late_rows(spark):
    # Seconds of event time in arrival order: the worked late-data case.
    ts = [1, 9, 12, 13, 5, 15, 3, 4, 25]
    return spark.createDataFrame([(i, "k", t * 1000) for i, t in enumerate(ts)],
                                 "seq long, sensor_id string, event_ms long")


def test_late_rows_are_classified(spark):
    classified = lateness.classify_lateness(_late_rows(spark), "event_ms", "seq", 10_000, 3_000,
                                            2_000)
    got = {r.seq: (r.watermark_ms, r["class"]) for r in classified.collect()}
    assert got == {0: (None, "on_time"), 1: (-2001, "on_time"), 2: (5999, "on_time"),
                   3: (8999, "on_time"), 4: (9999, "late_accepted"), 5: (9999, "on_time"),
                   6: (11999, "too_late"), 7: (11999, "too_late"), 8: (11999, "on_time")}
    main, side = lateness.split_late_rows(classified)
    assert main.count() + side.count() == classified.count()


def test_window_revisions(spark):
    classified = lateness.classify_lateness(_late_rows(spark), "event_ms", "seq", 10_000, 3_000,
                                            2_000)
    got = sorted((r.window_start, r.revision, r.row_count)
                 for r in lateness.window_revisions(classified, ["sensor_id"], 10_000).collect())
    assert got == [(_ts(0), 0, 2), (_ts(0), 1, 3), (_ts(10), 0, 3), (_ts(20), 0, 1)]


def test_small_then_large_cases(spark):
    rows = []
    seq = 0
    cases = {1: [(0, 0.5), (30, 600)], 2: [(0, 0.5), (10, 20), (20, 600)],
             3: [(0, 0.5), (60, 600)], 4: [(0, 1.0), (1, 600)], 5: [(0, 0.5), (1, 500)],
             6: [(0, 0.5), (50, 0.2), (100, 501)], 7: [(0, -3.0), (5, 700), (5, 700)]}
    for account, events in cases.items():
        for sec, amount in events:
            rows.append((seq, account, float(amount), _ts(1_000_000 + sec), seq))
            seq += 1
    # the repeated large row of account 7 is an exact copy (same txn and seq)
    rows[-1] = rows[-2]
    df = spark.createDataFrame(rows, "txn_id long, account_id long, amount double, ts timestamp, "
                                     "seq long")
    got = sorted(r.account_id for r in small_then_large(df).collect())
    assert got == [1, 6, 7]


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_order_operators_match_brute_force(spark, parts):
    rng = random.Random(parts)
    n = 400
    seqs = rng.sample(range(10_000), n)
    # key 7 is hot: about a third of the rows
    data = [(s, 7 if rng.random() < 0.35 else rng.randint(0, 20), rng.randint(-50, 50))
            for s in seqs]
    data.append((seqs[0], data[0][1], data[0][2]))  # an exact copy
    df = spark.createDataFrame(data, "seq long, key long, value long")
    cuts = tuple(float(x) for x in sorted(rng.sample(range(10_000), parts - 1)))
    plan = SeqBuckets(cuts)
    ordered = sorted(data)

    got_max = {(r.seq, r.key, r.value): r.m for r in
               prior_max(df, "value", "seq", "m", buckets=plan).collect()}
    for s, k, v in ordered:
        earlier = [x[2] for x in ordered if x[0] < s]
        assert got_max[(s, k, v)] == (max(earlier) if earlier else None)

    prev = previous_row(df, ["key"], ["seq", "value"], ["value", "seq"], out="p", buckets=plan)
    got_prev = sorted((r.seq, r.key, r.value, None if r.p is None else (r.p.value, r.p.seq))
                      for r in prev.collect())
    want_prev = []
    last: dict = {}
    for s, k, v in sorted(data, key=lambda x: (x[0], x[2])):
        want_prev.append((s, k, v, last.get(k)))
        last[k] = (v, s)
    assert got_prev == sorted(want_prev, key=lambda x: (x[0], x[1], x[2], x[3] or (0, 0)))

    pos = position_in_key(df, ["key"], ["seq"], out="pos", buckets=plan)
    got_pos = sorted((r.key, r.pos) for r in pos.collect())
    counts: dict = {}
    for _, k, _ in data:
        counts[k] = counts.get(k, 0) + 1
    assert got_pos == sorted((k, i) for k, c in counts.items() for i in range(c))


def test_page_moves_match_brute_force(spark):
    rng = random.Random(3)
    # One user has half of all clicks, the others a few each.
    users = ["busy"] * 50 + ["a", "A", ""] + [f"user{i}" for i in range(47)]
    # Made-up clicks, some of them sent again; some have no page, no time or no number.
    clicks = [(seq, rng.choice(users), rng.choice(["/", "/x", "/x?q=1", "/y?", None]), rng.randrange(0, 9_000, 10))
              for seq in range(400)]
    clicks += [(400 + i, *click[1:]) for i, click in enumerate(rng.choices(clicks, k=80))]
    clicks += [(None, *clicks[0][1:]), (500, "a", "/x", None), (501, "a", "/y", None)]
    # All at one time, which no range of time divides: clicks without a user count as moves, not as users.
    clicks += [(600 + i, None, url, 5_000) for i, url in enumerate(["/m", "/n", "/o"])]

    first: dict = {}
    for seq, user, url, ms in clicks:
        if ms is not None and seq is not None:
            first[user, url, ms] = min(seq, first.get((user, url, ms), seq))
    moves: dict = {}
    last: dict = {}
    for (user, url, ms), _ in sorted(first.items(), key=lambda x: (x[0][2], x[1])):
        page = url and url.split("?")[0]
        if user in last and ms - last[user][0] < 1_000:
            moves.setdefault((last[user][1], page), []).append(user)
        last[user] = ms, page
    want = {pair: (len(by), len({*by} - {None})) for pair, by in moves.items()}

    df = spark.createDataFrame(clicks, "seq long, user string, url string, ms long")
    got = sessions.page_moves(df, "user", "ms", "seq", "url", 1_000).collect()
    assert {(r.from_page, r.to_page): (r.moves, r.users) for r in got} == want
    assert len(got) == len(want)
    assert sessions.page_moves(df.limit(0), "user", "ms", "seq", "url", 50).count() == 0


def test_page_moves_deal_clicks_out_once(spark):
    df = spark.createDataFrame([(1, "a", "/", 1), (2, "a", "/x", 2)], "seq long, user string, url string, ms long")
    plan = sessions.page_moves(df, "user", "ms", "seq", "url", 50)._jdf.queryExecution().executedPlan().toString()
    # From where busy users' clicks are left out to where all users' moves come together.
    _, _, most_users = plan.partition("LeftAnti")[0].partition("Union")
    assert most_users.count("Exchange") == 1


def test_bucket_plan_is_balanced(spark):
    df = spark.range(0, 100_000).select((F.col("id") * F.col("id")).alias("seq"))
    plan = plan_seq_buckets(df, "seq", target_rows=10_000)
    assert len(plan.bounds) >= 9


def test_bucket_plan_splits_clumps_beside_a_far_outlier(spark):
    clumps = (spark.range(0, 60_000).select((F.col("id") % 30_000).alias("seq"))
              .unionAll(spark.range(0, 40_000).select((F.col("id") + 10**12).alias("seq")))
              .unionAll(spark.createDataFrame([(9 * 10**17,), (None,)], "seq long")))
    plan = plan_seq_buckets(clumps, "seq", target_rows=5_000)
    sizes = [r["count"] for r in with_seq_bucket(clumps.dropna(), plan, "seq", "b")
             .groupBy("b").count().collect()]
    assert sum(sizes) == 100_001 and max(sizes) <= 10_000 and len(sizes) <= 45


def test_bucket_plan_keeps_one_value_together(spark):
    same = spark.range(50_000).select(F.lit(7).cast("long").alias("seq"))
    assert plan_seq_buckets(same, "seq", target_rows=100).bounds == ()
    assert plan_seq_buckets(same.limit(0), "seq").bounds == ()


def test_window_reduce_keeps_last_arrival(spark):
    df = spark.createDataFrame([(0, "s1", 1, 1, _ts(100)), (1, "s1", 9, 2, _ts(101)),
                                (2, "s1", 4, 3, _ts(102))],
                               "seq long, sensor_id string, ts long, vc int, arrival_ts timestamp")
    r = windows.window_reduce(df, ["sensor_id"], "arrival_ts", "10 seconds", "vc", "ts").first()
    assert (r.vc_sum, r.last_ts) == (6, 4)


def test_sliding_risk_level(spark):
    df = spark.createDataFrame([("c", 11, 7, 0)], "city_code string, cases int, ts long, seq long")
    got = sorted((r.window_start, r.level) for r in windows.sliding_risk_level(
        df, "city_code", times.to_event_time("ts", "s"), "cases", "10 seconds", "5 seconds")
        .collect())
    assert got == [(_ts(0), 1), (_ts(5), 1)]


def test_grade_levels(spark):
    df = spark.createDataFrame([(10,), (11,), (50,), (51,), (-4,), (None,)], "cases int")
    assert [r.level for r in grade_levels(df, "cases").collect()] == [0, 1, 1, 2, 0, None]


def test_count_window_average(spark):
    df = spark.createDataFrame([(1, 1, 3), (1, 2, 5), (1, 3, 7), (1, 4, 4), (1, 5, 2),
                                (2, 6, -3), (2, 7, -4)], "key long, seq long, value long")
    got = sorted((r.key, r.avg) for r in windows.count_window_average(
        df, "key", "seq", "value", 2).collect())
    assert got == [(1, 4), (1, 5), (2, -3)]


def test_window_top_n_breaks_ties_by_item(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 4), ("c", 11), ("z", 20)],
                               "url string, s long")
    got = sorted((r.window_start, r.rank, r.url, r.clicks) for r in ranking.window_top_n(
        df, times.to_event_time("s", "s"), "url", "10 seconds", 2).collect())
    assert got == [(_ts(0), 1, "a", 2), (_ts(0), 2, "b", 1), (_ts(10), 1, "c", 1),
                   (_ts(20), 1, "z", 1)]


def test_deadline_fires_once_watermark_reaches_it(spark):
    df = spark.createDataFrame([(0, "k", 1000), (1, "k", 7000), (2, "k", 8000)],
                               "seq long, key string, event_ms long")
    fired = key_deadlines(df, "key", "event_ms", "seq", 5000, 2000).collect()
    assert [(r.key, r.deadline_ms, r.first_seq) for r in fired] == [("k", 5000, 0)]
    early = key_deadlines(df.where("seq < 2"), "key", "event_ms", "seq", 5000, 2000)
    assert early.count() == 0


def test_buckets(spark):
    df = spark.createDataFrame([(4,), (7,), (-3,)], "key long")
    assert [r.bucket for r in buckets.bucket_by_modulo(df, "key", 2).collect()] == [0, 1, 1]
    df = spark.createDataFrame([(-1,), (9,), (10,), (99,), (100,)], "value long")
    assert [r.bucket for r in buckets.bucket_by_range(df, "value").collect()] == [0, 0, 1, 1, 2]


def _java_hash(text: str) -> int:
    h = 0
    units = text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h & 0x7FFFFFFF


def test_string_hash_known_values(spark):
    words = ["hello", "\U0001F600", "polygenelubricants", "", "tavio_88 ", "Ünïcødé", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.h for r in df.select(string_hash31("w").bitwiseAND(0x7FFFFFFF).alias("h")).collect()]
    assert got[:4] == [99162322, 1772899, 0, 0]
    assert got[:-1] == [_java_hash(w) for w in words[:-1]]
    assert got[-1] is None


def test_bucketed_write_puts_each_bucket_in_its_partition(spark, scratch):
    df = buckets.bucket_by_modulo(spark.range(100).withColumnRenamed("id", "key"), "key", 4)
    placed = buckets.place_by_bucket(df, 4)
    got = placed.select("bucket", F.spark_partition_id().alias("p")).distinct().collect()
    assert all(r.bucket == r.p for r in got)
    buckets.write_buckets(df, f"{scratch}/b", 4)
    assert spark.read.parquet(f"{scratch}/b").where("bucket = 3").count() == 25


def test_time_ids(spark):
    base = _ts(1704067200)
    rows = [(i, base, i) for i in range(4)]
    df = spark.createDataFrame(rows, "txn_id long, ts timestamp, seq long")
    got = sorted(r.row_id for r in assign_time_ids(df, "ts", ["seq", "txn_id"]).collect())
    assert got[-1] == 727541623029899267
    assert len(set(got)) == 4


def test_time_ids_fail_before_epoch(spark):
    df = spark.createDataFrame([(1, _ts(0), 1)], "txn_id long, ts timestamp, seq long")
    with pytest.raises(Exception):
        assign_time_ids(df, "ts", ["seq"]).collect()


def test_scores_rank_and_join(spark):
    names = "abcdefghij"
    classes = [1, 1, 1, 2, 2, 3, 3, 3, 3, 3]
    scores = [80, 78, 95, 74, 92, 99, 99, 45, 55, 78]
    df = spark.createDataFrame(list(zip(names, classes, scores)),
                               "name string, class int, score int")
    ranks = {r.name: r.rank for r in ranking.rank_in_group(df, "class", "score").collect()}
    assert [ranks[n] for n in names] == [2, 3, 1, 2, 1, 1, 1, 5, 4, 3]
    top = sorted(r.name for r in ranking.top_in_group(df, "class", "score").collect())
    assert top == ["c", "e", "f", "g"]
    extra = df.unionByName(spark.createDataFrame([("k", 1, 92)], df.schema))
    own = sorted(r.name for r in ranking.join_group_max(extra, "class", "score").collect())
    anyc = sorted(r.name for r in ranking.join_group_max(extra, "class", "score",
                                                         match_group=False).collect())
    assert own == ["c", "e", "f", "g"]
    assert anyc == ["c", "e", "f", "g", "k"]


def test_format_times(spark):
    df = spark.createDataFrame([(_ts(0) + dt.timedelta(days=9000, minutes=12, seconds=13,
                                                       microseconds=456789),)], "ts timestamp")
    r = times.format_times(df, "ts").first()
    assert r.ts24.endswith("00:12:13") and r.ts12.endswith("12:12:13")
    assert r.ts_ms.endswith("00:12:13.456") and len(r.day) == 10


def test_upsert_keeps_other_rows_repeats_and_null_keys(spark):
    current = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (2, 20), (None, 30)], "k int, v int")
    updates = spark.createDataFrame([(11, 1), (None, 3), (31, None)], "v int, k int")
    got = merge_by_key(current, updates, ["k"]).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        ["(1, 11)", "(2, 20)", "(2, 20)", "(3, None)", "(None, 30)", "(None, 31)"])
