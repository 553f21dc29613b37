"""Time columns: epoch conversion, hour floors, formatting and tumbling-window bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_event_time(epoch: str | Column, unit: str = "ms") -> Column:
    """A timestamp from an epoch number in seconds (``"s"``) or milliseconds (``"ms"``)."""
    if unit in ("s", "seconds"):
        return F.timestamp_seconds(_col(epoch))
    if unit in ("ms", "milliseconds"):
        return F.timestamp_millis(_col(epoch))
    raise ValueError(f"unknown epoch unit: {unit}")


def epoch_to_event_time(df: DataFrame, col: str, unit: str = "ms", out: str = "event_ts") -> DataFrame:
    """Add ``out``, the event-time timestamp of epoch column ``col``."""
    return df.withColumn(out, to_event_time(col, unit))


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour that holds the timestamp, whatever the session's time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def format_utc(ts: str | Column, pattern: str) -> Column:
    """The timestamp's UTC wall clock as text, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), pattern)


def try_parse_utc(text: str | Column, pattern: str) -> Column:
    """The instant that the text names on the UTC wall clock; null if it doesn't fit the pattern."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(f"{pattern}X"))


def floor_to_hour(df: DataFrame, col: str, out: str = "hour_ts") -> DataFrame:
    """Add ``out``: ``col`` with minutes, seconds and fractions set to zero (UTC)."""
    return df.withColumn(out, utc_hour(col))


# Output patterns of ``format_times``: 24-hour, 12-hour without an AM/PM
# marker, date only, and 24-hour with milliseconds.
TIME_PATTERNS = {
    "ts24": "yyyy-MM-dd HH:mm:ss",
    "ts12": "yyyy-MM-dd hh:mm:ss",
    "day": "yyyy-MM-dd",
    "ts_ms": "yyyy-MM-dd HH:mm:ss.SSS",
}


def format_times(df: DataFrame, col: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """One text column per pattern, formatting timestamp (or timestamp text) ``col``."""
    ts = F.col(col).cast("timestamp")
    return df.select("*", *[format_utc(ts, p).alias(name)
                            for name, p in (patterns or TIME_PATTERNS).items()])


def stamp_now(df: DataFrame, date_col: str = "run_date", ts_col: str = "run_ts") -> DataFrame:
    """Add the run's date and time; Spark fixes both once per query."""
    return df.withColumn(date_col, F.to_date(format_utc(F.current_timestamp(), "yyyy-MM-dd"))).withColumn(ts_col, F.current_timestamp())


def window_start_ms(event_ms: str | Column, size_ms: int, slide_ms: int | None = None) -> Column:
    """Start, in epoch ms, of the epoch-aligned window of ``size_ms`` holding ``event_ms``.

    With ``slide_ms`` this is the latest window start at or before the event.
    """
    step = slide_ms or size_ms
    ms = _col(event_ms)
    return ms - F.pmod(ms, F.lit(step))


def millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, finer precision dropped."""
    return F.unix_millis(_col(ts))
