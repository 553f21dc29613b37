"""Unique, time-ordered 64-bit row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Layout of an id: 41 bits of milliseconds since ID_EPOCH_MS, 5 bits of
# datacenter, 5 bits of worker, 12 bits of per-millisecond counter.
ID_EPOCH_MS = 1530607760000
DATACENTER_BITS = 5
WORKER_BITS = 5
COUNTER_BITS = 12


def assign_time_ids(df: DataFrame, ts: str, order: list[str], datacenter: int = 1,
                    worker: int = 2, out: str = "row_id") -> DataFrame:
    """Add ``out``: ``(ms - epoch) << 22 | datacenter << 17 | worker << 12 | counter``.

    ``counter`` numbers the rows of one millisecond in ``order``.  Rows are
    partitioned by millisecond, so the work spreads over the time axis; the
    job fails when a millisecond has more than 4096 rows or precedes the epoch.
    """
    if not (0 <= datacenter < (1 << DATACENTER_BITS) and 0 <= worker < (1 << WORKER_BITS)):
        raise ValueError("datacenter and worker must each fit in 5 bits")
    ms = F.unix_millis(F.col(ts))
    counter = F.row_number().over(Window.partitionBy("__ms").orderBy(*order)) - 1
    checked = (F.when(F.col("__ms") < ID_EPOCH_MS,
                      F.raise_error(F.lit("timestamp before the id epoch")).cast("bigint"))
               .when(F.col("__counter") >= (1 << COUNTER_BITS),
                     F.raise_error(F.lit("more than 4096 ids in one millisecond")).cast("bigint"))
               .otherwise(F.shiftleft(F.col("__ms") - F.lit(ID_EPOCH_MS), 22)
                          .bitwiseOR(F.lit(datacenter << 17))
                          .bitwiseOR(F.lit(worker << 12))
                          .bitwiseOR(F.col("__counter"))))
    return (df.withColumn("__ms", ms).withColumn("__counter", counter.cast("bigint"))
            .withColumn(out, checked).drop("__ms", "__counter"))
