"""The strict parsers agree with a plain reading of the formats on generated messy text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.parsing import parse_integers, parse_readings
from tidemark.sources.topics import decode_transactions

PIECES = st.sampled_from(["", "-", "+", " ", ",", "0", "7", "42", "-3", "2147483648",
                          "99999999999999999999", "x", "ws-01", "\t", "\n", "1.5", "é"])
LINES = st.lists(st.lists(PIECES, max_size=7).map("".join), min_size=1, max_size=40)


def _int_in(text: str, bits: int, signs: str) -> int | None:
    if not re.fullmatch(f"[{signs}]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _reading(line: str):
    fields = line.split(",")
    if len(fields) < 3 or fields[0] == "":
        return None
    ts, vc = _int_in(fields[1], 64, "-"), _int_in(fields[2], 32, "-")
    return None if ts is None or vc is None else (fields[0], ts, vc)


SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(LINES)
def test_sensor_parser_matches_plain_reading(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: None if not r.is_valid else (r.sensor_id, r.ts, r.vc)
           for r in parse_readings(df).collect()}
    assert got == {i: _reading(line) for i, line in enumerate(lines)}


@SETTINGS
@given(LINES)
def test_integer_parser_matches_plain_reading(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: r.value for r in parse_integers(df).collect()}
    assert got == {i: _int_in(line, 32, "+-") for i, line in enumerate(lines)}


TIMES = st.sampled_from(["2025-03-01 00:00:30.681", "2025-02-30 00:00:00.000", "2025/03/01 00:00:00.000",
                         "2025-03-01 00:00:30", "", "2025-03-01 23:59:59.999"])


def _txn(value: str | None):
    if value is None:
        return None
    fields = value.split(",")
    if len(fields) < 3:
        return None
    account, amount = _int_in(fields[0], 64, "+-"), _int_in(fields[1], 64, "+-")
    try:
        when = dt.datetime.strptime(fields[2], "%Y-%m-%d %H:%M:%S.%f") \
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", fields[2]) else None
    except ValueError:
        when = None
    return None if account is None or amount is None or when is None else (account, amount, when)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.tuples(PIECES, PIECES, TIMES, st.booleans()).map(
    lambda t: f"{t[0]},{t[1]},{t[2]}" + (",extra" if t[3] else ""))), min_size=1, max_size=30))
def test_transaction_decoder_matches_plain_reading(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset long, value string")
    got = {r.offset: None if not r.is_valid else (r.account_id, r.amount, r.transaction_time)
           for r in decode_transactions(df).collect()}
    assert got == {i: _txn(v) for i, v in enumerate(values)}


def _java_style_hash(text: str) -> int:
    h = 0
    units = text.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=12),
                min_size=1, max_size=40))
def test_string_hash_matches_utf16_reading(spark, words):
    from tidemark.functions.hashing import string_hash31

    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.h for r in df.select(string_hash31("w").alias("h")).collect()]
    assert got == [_java_style_hash(w) for w in words]
