"""Keyed alert rules and deadline timers over transaction and reading tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import SeqBuckets, previous_row


def alert_every_row(df: DataFrame, account: str = "account_id",
                    carry: tuple[str, ...] = ("txn_id", "seq")) -> DataFrame:
    """One alert per transaction with no test: ``id`` is the account."""
    return df.select(F.col(account).alias("id"), *carry)


def small_then_large(df: DataFrame, key: str = "account_id", ts: str = "ts", seq: str = "seq",
                     amount: str = "amount", small: float = 1.0, large: float = 500.0,
                     within_s: int = 60, tie: tuple[str, ...] = ("txn_id",),
                     buckets: SeqBuckets | None = None, name_rows: bool = False) -> DataFrame:
    """Alert when a row below ``small`` is directly followed, on the same key, by one above ``large``.

    "Directly" is in arrival order (``seq``, then ``tie``); the gap between
    their ``ts`` must be under ``within_s`` seconds (a negative gap counts).
    Any row clears the pending small row, so a repeated large row alerts once
    (its copy follows a large row) and ``(key, large_seq)`` is unique.
    Output: ``key, small_seq, small_ts, large_seq, large_ts, large_amount``, and
    with ``name_rows`` the ``tie`` columns of both rows as ``small_...`` and ``large_...``.
    """
    prev = previous_row(df.select(key, ts, seq, amount, *tie), [key], [seq, *tie],
                        [amount, ts, seq, *(tie if name_rows else ())], out="__prev", buckets=buckets)
    gap_us = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"__prev.{ts}"))
    # Spark holds NaN to be above every number.
    hit = ((F.col(amount) > large) & ~F.isnan(amount) & (F.col(f"__prev.{amount}") < small)
           & (gap_us < F.lit(within_s * 1_000_000)))
    named = [F.col(f"{row}{c}").alias(f"{name}_{c}") for c in tie
             for name, row in (("small", "__prev."), ("large", ""))] if name_rows else []
    return (prev.where(hit)
            .select(F.col(key), F.col(f"__prev.{seq}").alias("small_seq"),
                    F.col(f"__prev.{ts}").alias("small_ts"), F.col(seq).alias("large_seq"),
                    F.col(ts).alias("large_ts"), F.col(amount).alias("large_amount"), *named))


def small_outcomes(df: DataFrame, key: str = "account_id", arrival: str = "arrival_ts", seq: str = "seq",
                   amount: str = "amount", small: float = 1.0, large: float = 500.0, wait_s: int = 60,
                   buckets: SeqBuckets | None = None) -> DataFrame:
    """How each row below ``small`` ends, by when the key's next row arrives.

    Within ``wait_s`` it is ``alerted`` by a row above ``large`` and ``cleared``
    by any other.  Otherwise it is ``expired`` once the table's newest arrival
    is that much later, and ``pending`` before.  NaN is neither small nor large.
    Output: ``seq, key, outcome, next_seq, ended_at``.
    """
    rows = df.select(key, seq, amount, arrival)
    mine = F.struct(F.col(seq).alias("seq"), F.col(amount).alias("amount"), F.col(arrival).alias("at"))
    follow = previous_row(rows.withColumn("__row", mine), [key], [seq], ["__row"], out="__prev", buckets=buckets)
    last = rows.groupBy(key).agg(F.max_by(mine, seq).alias("row"))
    pairs = (follow.select(key, F.col("__prev.__row").alias("row"), F.col("__row").alias("next"))
             .unionByName(last, allowMissingColumns=True).where(F.col("row.amount") < small))
    wait = F.expr(f"INTERVAL {wait_s} SECONDS")
    soon = F.col("next.at") < F.col("row.at") + wait
    newest = df.select(F.max(arrival)).scalar()
    outcome = (F.when(soon & (F.col("next.amount") > large) & ~F.isnan("next.amount"), "alerted")
               .when(soon, "cleared").when(newest >= F.col("row.at") + wait, "expired").otherwise("pending"))
    return (pairs.withColumn("outcome", outcome)
            .select("row.seq", key, "outcome", F.when(soon, F.col("next.seq")).alias("next_seq"),
                    F.when(soon, F.col("next.at")).when(F.col("outcome") == "expired", F.col("row.at") + wait)
                    .alias("ended_at")))


def key_deadlines(df: DataFrame, key: str, event_ms: str, seq: str, deadline_ms: int,
                  delay_ms: int) -> DataFrame:
    """Per key, a timer at the absolute time ``deadline_ms`` that fires once.

    A key fires when the final watermark (largest event time minus
    ``delay_ms`` minus 1 ms) reaches the deadline; repeated registrations of
    the same deadline fire once.  The watermark is a scalar subquery, so no
    table is broadcast or joined to every row.
    """
    final_wm = df.select(F.max(event_ms) - F.lit(delay_ms + 1)).scalar()
    return (df.groupBy(key).agg(F.min(seq).alias("first_seq"))
            .where(F.lit(deadline_ms) <= final_wm)
            .select(key, F.lit(deadline_ms).cast("bigint").alias("deadline_ms"), "first_seq"))
