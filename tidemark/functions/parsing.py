"""Strict parsers for text records: sensor lines, integer lines and CSV messages.

Spark's casts trim whitespace and accept a leading ``+``; the formats here do
not, so every numeric field is first matched against an anchored pattern
(``\\A`` and ``\\z``, because ``$`` would also match before a final newline)
and only then cast with ``try_cast``, which yields null on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anchored patterns for the text forms the parsers accept.
SIGNED_DIGITS = r"\A-?[0-9]+\z"            # sensor ts and vc
SIGNED_INT_TEXT = r"\A[+-]?[0-9]+\z"       # integer lines and CSV numbers
UNSIGNED_DIGITS = r"\A[0-9]+\z"            # message ids
DATETIME_MS_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_number(text: Column, type_name: str, pattern: str = SIGNED_DIGITS) -> Column:
    """``text`` as ``type_name`` when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast(type_name))


# A sensor line: a non-empty id up to the first comma, then an integer ts and an
# integer vc, then either the end or a comma before ignored extra fields.
SENSOR_LINE = r"\A([^,]+),(-?[0-9]+),(-?[0-9]+)(?:,|\z)"


def parse_readings(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",),
                   on_error: str = "tag") -> DataFrame:
    """Typed readings ``sensor_id, ts, vc, is_valid`` next to the ``keep`` columns.

    ``on_error`` is ``"tag"`` (rejects keep null fields and ``is_valid=false``),
    ``"drop"`` (only valid rows) or ``"fail"`` (the job raises on the first bad
    line, as a strict parser would).  The fields are extracted in one
    projection and typed in the next, so each is computed once per line.
    """
    text = F.col(line)
    fields = lines.select(*keep, *[F.regexp_extract(text, SENSOR_LINE, i).alias(f"__f{i}")
                                   for i in (1, 2, 3)])
    typed = fields.select(*keep, F.col("__f1").alias("sensor_id"),
                          F.col("__f2").try_cast("bigint").alias("ts"),
                          F.col("__f3").try_cast("int").alias("vc"))
    ok = F.coalesce((F.col("sensor_id") != "") & F.col("ts").isNotNull()
                    & F.col("vc").isNotNull(), F.lit(False))
    if on_error == "drop":
        return typed.where(ok).withColumn("is_valid", F.lit(True))
    if on_error == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.lit("malformed sensor line")).cast("boolean"))
    elif on_error != "tag":
        raise ValueError(f"unknown on_error mode: {on_error}")
    flagged = typed.withColumn("is_valid", ok)
    return flagged.select(*keep, *[F.when(F.col("is_valid"), F.col(c)).alias(c)
                                   for c in ("sensor_id", "ts", "vc")], "is_valid")


# Seconds from 1970 up to which an event time and its window fit a timestamp.
MAX_EVENT_S = 9_223_372_036_000


def has_event_time(ts: str) -> Column:
    """Whether epoch seconds are near enough to be a timestamp."""
    return F.col(ts).between(-MAX_EVENT_S, MAX_EVENT_S)


def valid_readings(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The well-formed readings with an event time, with ``seq`` and any ``extra`` columns kept."""
    return (parse_readings(lines, keep=("seq", *extra), on_error="drop")
            .where(has_event_time("ts")).drop("is_valid"))


def parse_integers(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",),
                   on_error: str = "tag") -> DataFrame:
    """Integer lines as ``value int, is_valid``: an optional sign and ASCII digits, 32 bits."""
    value = strict_number(_col(line), "int", SIGNED_INT_TEXT)
    out = lines.select(*keep, value.alias("value"),
                       F.coalesce(value.isNotNull(), F.lit(False)).alias("is_valid"))
    if on_error == "drop":
        return out.where("is_valid")
    if on_error == "fail":
        return out.withColumn(
            "is_valid",
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.lit("malformed integer line")).cast("boolean")))
    return out
