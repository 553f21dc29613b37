"""Jobs that run a caller's own logic through the custom-logic operators.

Each one runs over a whole event table and has a built-in equivalent that
its tests compare against.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import valid_readings
from tidemark.functions.report import render_contents, render_top_items
from tidemark.functions.times import to_event_time
from tidemark.operators import custom, windows
from tidemark.operators.ranking import window_top_n
from tidemark.operators.sequence import plan_seq_buckets, prior_max
from tidemark.session import keyed_state, scratch_folder
from tidemark.sources.tables import arrival_order, load_table, replay
from tidemark.streaming.jobs import surge_follow_ups


def _hour_floor(seconds: pd.Series) -> pd.Series:
    return (seconds // 3600) * 3600


def map_column(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reading's event time floored to the hour by a vectorized Python function."""
    r = valid_readings(load_table(spark, base, "sensor_feed"))
    return custom.map_column(r, "ts", _hour_floor, "bigint", out="hour_s")


def _tokens(batch: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for seq, line in zip(batch["seq"], batch["line"]):
        if line != "" and line.rstrip(" ") == "":
            continue
        for word in line.rstrip(" ").split(" "):
            rows.append((seq, word))
    return pd.DataFrame(rows, columns=["seq", "word"])


def flat_map_rows(spark: SparkSession, base: str) -> DataFrame:
    """Text lines turned into one row per space-separated token by a Python function."""
    lines = load_table(spark, base, "text_feed").select("seq", "line")
    return custom.flat_map_rows(lines, _tokens, "seq long, word string")


def window_fold(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s of arrival time, a fold giving the level sum and last arrival's ts."""
    r = valid_readings(load_table(spark, base, "sensor_feed"), extra=("arrival_ts",))
    zero = F.struct(F.lit(0).cast("bigint").alias("vc_sum"), F.lit(None).cast("bigint").alias("last_ts"))
    folded = custom.window_fold(
        r, ["sensor_id"], "arrival_ts", "10 seconds", "seq", ["ts", "vc"], zero,
        lambda acc, row: F.struct((acc["vc_sum"] + row["vc"]).alias("vc_sum"),
                                  row["ts"].alias("last_ts")))
    return folded.select("sensor_id", "window_start", "window_end", "result.vc_sum",
                         "result.last_ts")


def _window_summary(key: tuple, rows: dict[str, np.ndarray]) -> list[tuple]:
    return [(key[0], key[1], key[2], len(rows["seq"]), int(rows["vc"].max()),
             int(rows["seq"][0]))]


def window_apply(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and 10 s event-time window, a Python summary given all the window's rows."""
    r = valid_readings(load_table(spark, base, "sensor_feed"))
    return custom.window_apply(
        r, ["sensor_id"], to_event_time("ts", "s"), "10 seconds", _window_summary,
        "sensor_id string, window_start timestamp, window_end timestamp, row_count long, "
        "max_vc int, first_seq long", order="seq")


def keyed_process(spark: SparkSession, base: str) -> DataFrame:
    """How high the water went within a minute of each surge, by a processor with state and timers on a stream.

    The feed is replayed in order of arrival, and each line carries the newest
    event time so far.  So late readings count exactly as long as a surge's
    minute is not over, wherever the micro-batches begin.  Surges whose minute
    isn't over when the feed ends are still in the state, and have no row.
    """
    root = scratch_folder(spark, "surges")
    lines = valid_readings(load_table(spark, base, "sensor_feed"), extra=("line",))
    timed = prior_max(lines, "ts", "seq", "before", buckets=plan_seq_buckets(arrival_order(spark, base, "sensor_feed"), "seq"))
    newest = timed.select("seq", "line", to_event_time(F.greatest("ts", "before"), "s").alias("newest_ts"))
    found = surge_follow_ups(replay(newest, f"{root}/lines", batches=4), newest="newest_ts")
    with keyed_state(spark):
        query = (found.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
                 .format("parquet").start(f"{root}/found"))
    query.awaitTermination()
    return spark.read.schema(found.schema).parquet(f"{root}/found")


def _level_bands(rows: dict[str, np.ndarray]) -> tuple[list[int], int]:
    """How many levels lie in each band of ten below 100 and above, and the number of all."""
    return np.bincount(np.clip(rows["vc"] // 10, 0, 10), minlength=11).tolist(), len(rows["vc"])


def window_merge(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and hour of event time, how the levels are spread, from partial counts that are merged."""
    r = valid_readings(load_table(spark, base, "sensor_feed"))
    return custom.window_merge(r, ["sensor_id"], to_event_time("ts", "s"), "1 hour", _level_bands,
                               lambda a, b: (np.add(a[0], b[0]).tolist(), a[1] + b[1]),
                               "levels_by_ten array<long>, row_count long")


def render_window_report(spark: SparkSession, base: str) -> DataFrame:
    """Text lines for sensor windows (with their readings) and click windows (with top URLs)."""
    r = valid_readings(load_table(spark, base, "sensor_feed"))
    contents = windows.window_contents(r, ["sensor_id"], to_event_time("ts", "s"), "10 seconds",
                                       ["seq", "ts", "vc"])
    sensor_lines = contents.select(F.lit("sensor").alias("kind"), "window_start",
                                   render_contents(contents, "sensor_id").alias("report"))
    clicks = load_table(spark, base, "click_log").select("url", "timestamps")
    top = window_top_n(clicks, to_event_time("timestamps", "ms"), "url", "10 seconds", 2)
    click_lines = render_top_items(top, "url", "clicks").select(
        F.lit("clicks").alias("kind"), "window_start", "report")
    return sensor_lines.unionByName(click_lines)
