"""Time and count windows over tables and streams.

Time windows are epoch-aligned and half-open ``[start, end)``; a window with
no rows emits nothing.  Aggregating operators (sums, counts, last arrival)
are incremental: Spark combines them map-side and, on a stream, keeps one
small state row per window.  Only the ``*_contents`` operators buffer a
window's rows, because their result is that list; each has a count-only
alternative (``window_counts``) that buffers nothing.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.levels import risk_level
from tidemark.functions.times import utc_hour, window_start_ms
from tidemark.operators.sequence import (SeqBuckets, plan_seq_buckets, position_in_key, prior_max,
                                         prior_maxima)


def _window(ts: str | Column, size: str, slide: str | None = None) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, size, slide) if slide else F.window(t, size)


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def window_contents(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                    record: list[str], order: str = "seq", out: str = "rows") -> DataFrame:
    """Per key and window: bounds, ``row_count`` and the records ordered by ``order``.

    ``record`` names the struct fields; ``order`` must be the first of them so
    that sorting the array sorts by arrival.
    """
    if record[0] != order:
        raise ValueError("the arrival-order column must lead the record")
    grouped = df.groupBy(*keys, _window(ts, size).alias("window")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sort_array(F.collect_list(F.struct(*record))).alias(out))
    return grouped.select(*keys, *_bounds(), "row_count", out)


def window_counts(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                  slide: str | None = None) -> DataFrame:
    """Per key and window: bounds and ``row_count``; buffers no rows."""
    return (df.groupBy(*keys, _window(ts, size, slide).alias("window"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(*keys, *_bounds(), "row_count"))


def window_reduce(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                  value: str, carry: str, seq: str = "seq") -> DataFrame:
    """Per key and window: ``vc_sum`` (64-bit) and ``last_<carry>`` of the last-arrived row."""
    return (df.groupBy(*keys, _window(ts, size).alias("window"))
            .agg(F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
                 F.max_by(F.col(carry), F.col(seq)).alias(f"last_{carry}"))
            .select(*keys, *_bounds(), "vc_sum", f"last_{carry}"))


def window_sum(df: DataFrame, keys: list[str], ts: str | Column, size: str, value: str,
               with_count: bool = False) -> DataFrame:
    """Per key and window: the 64-bit sum of ``value`` (and the true row count)."""
    aggs = [F.sum(F.col(value).cast("bigint")).alias("vc_sum")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("row_count"))
    outputs = ["vc_sum", "row_count"] if with_count else ["vc_sum"]
    return (df.groupBy(*keys, _window(ts, size).alias("window")).agg(*aggs)
            .select(*keys, *_bounds(), *outputs))


def sliding_risk_level(df: DataFrame, key: str, ts: str | Column, value: str, size: str,
                       slide: str, seq: str = "seq", carry: str = "ts") -> DataFrame:
    """Per key and sliding window: ``cases_sum``, its risk ``level`` and ``last_ts`` by arrival.

    Rows are summed once per pane, the longest span that never straddles a
    window's edge; only the panes' sums are then given to each of their windows.
    """
    pane = math.gcd(pd.Timedelta(size).value, pd.Timedelta(slide).value) // 1000
    panes = (df.groupBy(key, _window(ts, f"{pane} microseconds").alias("pane"))
             .agg(F.sum(F.col(value).cast("bigint")).alias("cases_sum"),
                  F.max_by(F.col(carry), F.col(seq)).alias("last_ts"), F.max(seq).alias("last_seq")))
    return (panes.groupBy(key, F.window("pane", size, slide).alias("window"))
            .agg(F.sum("cases_sum").alias("cases_sum"), F.max_by("last_ts", "last_seq").alias("last_ts"))
            .select(key, *_bounds(), "cases_sum", risk_level("cases_sum").alias("level"),
                    "last_ts"))


def count_window_average(df: DataFrame, key: str, seq: str, value: str, n: int = 2,
                         buckets: SeqBuckets | None = None) -> DataFrame:
    """Per key, the average of each ``n`` consecutive values in arrival order.

    Groups are rows ``1..n``, ``n+1..2n`` and so on of each key; the average
    is the sum divided by ``n``, truncated toward zero, and an incomplete last
    group emits nothing.  Positions are computed per ``(key, seq bucket)`` so
    that a hot key is spread over many tasks.
    """
    numbered = position_in_key(df.select(key, seq, value), [key], [seq], out="__pos",
                               buckets=buckets)
    grouped = (numbered.withColumn("group_index", F.expr(f"__pos div {n}"))
               .groupBy(key, "group_index")
               .agg(F.count(F.lit(1)).alias("__n"), F.max(seq).alias("last_seq"),
                    F.sum(F.col(value).cast("bigint")).alias("__sum")))
    return (grouped.where(F.col("__n") == n)
            .select(key, "group_index", "last_seq",
                    F.expr(f"__sum div {n}").alias("avg")))


def hourly_spend(df: DataFrame, account: str = "account_id", ts: str = "transaction_time",
                 amount: str = "amount") -> DataFrame:
    """Per account and hour of ``ts``: ``log_ts`` (the hour) and the 64-bit sum of ``amount``."""
    return (df.groupBy(account, utc_hour(ts).alias("log_ts"))
            .agg(F.sum(F.col(amount).cast("bigint")).alias("amount")))


def idle_aware_contents(df: DataFrame, channel: str, channels: tuple, seq: str, event_ms: str,
                        arrival_us: str, idle_us: int, size_ms: int,
                        buckets: SeqBuckets | None = None) -> DataFrame:
    """Per parity and window, the values kept under a watermark combined over input channels.

    Each channel's watermark is the largest event time it delivered minus
    1 ms.  At each row the combined watermark is the minimum over channels
    that delivered within ``idle_us`` of arrival time (the row's own channel
    always counts); the effective watermark is the running maximum of that,
    so it never falls back.  A row is dropped when the effective watermark
    before it had reached its window's end minus 1 ms.
    """
    b = buckets or plan_seq_buckets(df, seq)
    mine = {c: F.col(channel) == c for c in channels}
    values = {}
    for c in channels:
        values[f"__evt{c}"] = F.when(mine[c], F.col(event_ms))
        values[f"__arr{c}"] = F.when(mine[c], F.col(arrival_us))
    seen = prior_maxima(df, values, seq, buckets=b)
    terms = []
    for c in channels:
        latest = F.greatest(F.col(f"__evt{c}"), F.when(mine[c], F.col(event_ms)))
        active = mine[c] | ((F.col(arrival_us) - F.col(f"__arr{c}")) <= idle_us)
        terms.append(F.when(active, latest - 1))
    combined = seen.withColumn("__comb", F.least(*terms) if len(terms) > 1 else terms[0])
    marked = prior_max(combined, "__comb", seq, "__wm", buckets=b)
    end = window_start_ms(event_ms, size_ms) + F.lit(size_ms)
    kept = marked.where(F.col("__wm").isNull() | (F.col("__wm") < end - 1))
    grouped = (kept.withColumn("parity", (F.col("value") % 2).cast("int"))
               .groupBy("parity", F.window(F.timestamp_millis(event_ms),
                                           f"{size_ms // 1000} seconds").alias("window"))
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.sort_array(F.collect_list(F.struct(seq, "value"))).alias("__rows")))
    return grouped.select("parity", *_bounds(), "row_count",
                          F.col("__rows.value").alias("values"))
