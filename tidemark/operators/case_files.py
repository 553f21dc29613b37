"""What an account did in the time before an alert, without comparing each alert with each transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR = 60  # in minutes


def _between(low: Column, high: Column, most: int) -> Column:
    """The whole numbers from ``low`` up to ``high``, ``high`` not included; at most ``most`` of them."""
    return F.filter(F.sequence(low, low + most - 1), lambda n: n < high)


def account_history(alerts: DataFrame, txns: DataFrame, hours: int = 24) -> DataFrame:
    """Number, sum and largest amount of the account's transactions in the ``hours`` before each alert.

    ``alerts`` come from ``small_then_large`` with ``name_rows``.  The two
    transactions of the alert don't count, rows equal in ``txn_id`` count once,
    and amounts that are no number are left out.

    Transactions are summed per minute and per hour first.  An alert takes whole
    hours where it can, whole minutes beside them, and single transactions only
    in its first minute and its last two, which also hold its own small one.  So
    its work has a bound, however busy the account is.  ``hours`` is at least 2.
    """
    if hours < 2:
        raise ValueError(f"hours must be 2 or more, not {hours}")
    once = (txns.where(~F.isnan("amount")).groupBy("txn_id")
            .agg(F.min(F.struct("account_id", F.unix_micros("ts").alias("at"), "amount")).alias("t"))
            .select("txn_id", "t.*").withColumn("minute", F.floor(F.col("at") / MINUTE_US)))
    figures = [F.count("amount").alias("n"), F.sum("amount").alias("total"), F.max("amount").alias("largest")]
    minutes = once.groupBy("account_id", "minute").agg(*figures)
    merged = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("largest").alias("largest")]
    whole_hours = minutes.groupBy("account_id", F.floor(F.col("minute") / HOUR).alias("start")).agg(*merged)
    spans = (minutes.select("account_id", F.lit(1).alias("length"), F.col("minute").alias("start"), "n", "total", "largest")
             .unionByName(whole_hours.withColumn("length", F.lit(HOUR))))

    until = F.unix_micros("large_ts")
    asked = (alerts.select("account_id", "large_seq", "small_txn_id", "large_txn_id", until.alias("until"))
             .withColumn("since", F.col("until") - hours * HOUR * MINUTE_US)
             .withColumn("first", F.floor(F.col("since") / MINUTE_US))
             .withColumn("last", F.floor(F.col("until") / MINUTE_US))
             .withColumn("first_hour", F.ceil((F.col("first") + 1) / HOUR))
             .withColumn("last_hour", F.floor((F.col("last") - 1) / HOUR)))
    key = ["account_id", "large_seq"]

    def pieces(length: int, starts: Column) -> DataFrame:
        return asked.select(*key, F.lit(length).alias("length"), F.explode(starts).alias("start"))

    lone = F.concat(_between(F.col("first") + 1, F.col("first_hour") * HOUR, HOUR),
                    _between(F.col("last_hour") * HOUR, F.col("last") - 1, HOUR))
    inner = (pieces(HOUR, _between(F.col("first_hour"), F.col("last_hour"), hours)).unionByName(pieces(1, lone))
             .join(spans, ["account_id", "length", "start"]).select(*key, "n", "total", "largest"))
    edges = (asked.withColumn("minute", F.explode(F.array("first", F.col("last") - 1, "last")))
             .join(once, ["account_id", "minute"])
             .where("at >= since and at < until and txn_id not in (small_txn_id, large_txn_id)")
             .select(*key, F.lit(1).cast("long").alias("n"), F.col("amount").alias("total"), F.col("amount").alias("largest")))
    history = inner.unionByName(edges).groupBy(*key).agg(*merged)
    return (alerts.join(history, key, "left")
            .select(*key, "large_amount", F.coalesce("n", F.lit(0)).alias("prior_txns"),
                    F.coalesce("total", F.lit(0.0)).alias("prior_spend"), F.col("largest").alias("prior_max")))
