"""One text line per window, for logs and consoles; results stay typed until this step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import format_utc

_TS = "yyyy-MM-dd HH:mm:ss.SSS"


def render_contents(contents: DataFrame, key: str, rows: str = "rows") -> Column:
    """``key=K window=[start, end) count=N rows=[(seq,ts,vc), ...]`` for a contents row."""
    items = F.array_join(F.transform(F.col(rows), lambda r: F.format_string(
        "(%d,%d,%d)", r["seq"], r["ts"], r["vc"])), ",")
    return F.format_string("key=%s window=[%s, %s) count=%d rows=[%s]", F.col(key),
                           format_utc("window_start", _TS), format_utc("window_end", _TS),
                           F.col("row_count"), items)


def render_top_items(top: DataFrame, item: str, count: str) -> DataFrame:
    """One line per window of a top-N result: ``window=[start, end) 1:item(count) 2:...``."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", item, count)))
    lines = top.groupBy("window_start", "window_end").agg(ranked.alias("__items"))
    text = F.array_join(F.transform(F.col("__items"), lambda r: F.format_string(
        "%d:%s(%d)", r["rank"], r[item], r[count])), " ")
    return lines.select("window_start", F.format_string(
        "window=[%s, %s) %s", format_utc("window_start", _TS),
        format_utc("window_end", _TS), text).alias("report"))
