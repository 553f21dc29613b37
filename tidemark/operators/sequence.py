"""Order-dependent computations over an arrival order ``seq``, without a global sort.

Watermarks, "previous row of the same key" and per-key positions all depend on
the order in which rows arrived.  A plain ``Window.orderBy(seq)`` would move
the whole input into one task, and ``Window.partitionBy(key)`` would move a
hot key's rows (a third of the input, say) into one task.  Instead the
``seq`` axis is cut into contiguous ranges ("seq buckets"):

1. a tiny per-bucket summary (a max, a count, a last row) is aggregated
   map-side and shuffled;
2. the summaries are combined across buckets over that small table only;
3. each bucket (or ``(key, bucket)``) is then processed in its own task and
   seeded with the combined value of the buckets before it.

Bucket bounds come from counts of rows per range of ``seq``.  Crowded ranges
are cut finer until none holds much more than the target, so a burst of
arrivals or a lone far-off ``seq`` does not fill one bucket.  Buckets are
assigned with Spark's JVM-side binary search (``Bucketizer``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows aimed at per seq bucket, and buckets per core at least.
TARGET_BUCKET_ROWS = 1 << 20
MIN_BUCKETS_PER_CORE = 4

_B = "__seq_bucket"


@dataclass(frozen=True)
class SeqBuckets:
    """Contiguous ranges of ``seq`` cut at ``bounds`` (ascending); bucket i is below bounds[i].

    ``target_rows`` is how many rows a bucket was meant to hold.
    """

    bounds: tuple[float, ...]
    target_rows: int = TARGET_BUCKET_ROWS


def plan_seq_buckets(df: DataFrame, seq: str, target_rows: int = TARGET_BUCKET_ROWS) -> SeqBuckets:
    """Choose bucket bounds so that each bucket holds about ``target_rows`` rows.

    Each pass counts the rows of every range (combined map-side, one row per
    range and task) and cuts those that are too full evenly between their own
    smallest and largest ``seq``.  Evenly spread input takes two passes over
    one column.  At the end, small neighbours are merged.  Rows that share a
    ``seq`` always stay together.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    position = F.col(seq).cast("double")
    bounds: tuple[float, ...] = ()
    while True:
        ranges = sorted(with_seq_bucket(df.select(seq), SeqBuckets(bounds), seq).groupBy(_B)
                        .agg(F.count(seq).alias("rows"), F.min(position).alias("low"),
                             F.max(position).alias("high"))
                        .filter("rows > 0").select("low", "high", "rows").collect())
        total = sum(r["rows"] for r in ranges)
        aim = max(1, min(target_rows, math.ceil(total / (cores * MIN_BUCKETS_PER_CORE))))
        finer = set(bounds).union(*(_even_cuts(r["low"], r["high"], math.ceil(2 * r["rows"] / aim))
                                    for r in ranges if r["rows"] > 2 * aim))
        if len(finer) == len(bounds):
            return SeqBuckets(_merged_bounds(ranges, aim), aim)
        bounds = tuple(sorted(finer))


def _even_cuts(low: float, high: float, pieces: int) -> set[float]:
    """The bounds that cut ``[low, high]`` into equal pieces, none of them empty of numbers."""
    step = (high - low) / pieces
    return {cut for i in range(1, pieces) if low < (cut := low + i * step) <= high}


def _merged_bounds(ranges: list, aim: int) -> tuple[float, ...]:
    """Start a new bucket where the next range would take the current one above ``aim``."""
    bounds, held = [], 0
    for r in ranges:
        if held and held + r["rows"] > aim:
            bounds.append(r["low"])
            held = 0
        held += r["rows"]
    return tuple(bounds)


def with_seq_bucket(df: DataFrame, b: SeqBuckets, seq: str, out: str = _B) -> DataFrame:
    """Add ``out``: the number of the bucket that holds the row's ``seq``, in order from 0."""
    if not b.bounds:
        return df.withColumn(out, F.lit(0).cast("int"))
    from pyspark.ml.feature import Bucketizer

    splits = [-float("inf"), *b.bounds, float("inf")]
    tagged = df.withColumn("__seq_d", F.col(seq).cast("double"))
    return (Bucketizer(splits=splits, inputCol="__seq_d", outputCol="__seq_b",
                       handleInvalid="keep").transform(tagged)
            .withColumn(out, F.col("__seq_b").cast("int")).drop("__seq_d", "__seq_b"))


def prior_max(df: DataFrame, value: str | Column, seq: str, out: str,
              initial: int | None = None, buckets: SeqBuckets | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows with a strictly smaller ``seq``.

    Null when no earlier row has a non-null value, or ``initial`` when given
    (the carry from earlier input, as in a micro-batch).  Rows that share a
    ``seq`` do not see each other.
    """
    return prior_maxima(df, {out: value}, seq, initial=initial, buckets=buckets)


def prior_maxima(df: DataFrame, values: dict[str, str | Column], seq: str,
                 initial: int | None = None, buckets: SeqBuckets | None = None) -> DataFrame:
    """Several running maxima over strictly earlier rows, computed in one pass.

    ``values`` maps each output column to the value it maximises.
    """
    b = buckets or plan_seq_buckets(df, seq)
    tagged = with_seq_bucket(df, b, seq)
    names = list(values)
    for i, name in enumerate(names):
        v = values[name]
        tagged = tagged.withColumn(f"__v{i}", F.col(v) if isinstance(v, str) else v)
    summary = tagged.groupBy(_B).agg(*[F.max(f"__v{i}").alias(f"__m{i}")
                                       for i in range(len(names))])
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(_B, *[F.max(f"__m{i}").over(before).alias(f"__c{i}")
                                 for i in range(len(names))])
    inside = Window.partitionBy(_B).orderBy(F.col(seq)).rangeBetween(Window.unboundedPreceding, -1)
    out = tagged.join(carry, _B, "left")
    for i, name in enumerate(names):
        running = F.greatest(F.max(f"__v{i}").over(inside), F.col(f"__c{i}"))
        if initial is not None:
            running = F.greatest(running, F.lit(initial))
        out = out.withColumn(name, running)
    return out.drop(_B, *[f"__v{i}" for i in range(len(names))],
                    *[f"__c{i}" for i in range(len(names))])


def previous_row(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                 out: str = "prev", buckets: SeqBuckets | None = None) -> DataFrame:
    """Add struct ``out`` holding ``cols`` of the row just before, per key, in ``order``.

    ``order[0]`` is the arrival order ``seq``; later entries break ties.  The
    first row of a key gets null.  A hot key is spread over its seq buckets;
    each bucket's first row is seeded with the last row of the key's previous
    non-empty bucket.  A single bucket has nothing to seed, and rows that are
    already dealt out by key are not moved again.
    """
    seq = order[0]
    b = buckets or plan_seq_buckets(df, seq)
    rec = F.struct(*[F.col(c) for c in cols])
    if not b.bounds:
        return df.withColumn(out, F.lag(rec).over(Window.partitionBy(*keys).orderBy(*order)))
    tagged = with_seq_bucket(df, b, seq)
    ordering = F.struct(*[F.col(c) for c in order])
    last = tagged.groupBy(*keys, _B).agg(F.max_by(rec, ordering).alias("__last"))
    carry = last.select(*keys, _B, F.lag("__last").over(
        Window.partitionBy(*keys).orderBy(_B)).alias("__carry"))
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    return (tagged.join(carry, [*keys, _B], "left")
            .withColumn(out, F.coalesce(F.lag(rec).over(inside), F.col("__carry")))
            .drop(_B, "__carry"))


def position_in_key(df: DataFrame, keys: list[str], order: list[str], out: str = "pos",
                    buckets: SeqBuckets | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row among its key's rows in ``order``."""
    seq = order[0]
    b = buckets or plan_seq_buckets(df, seq)
    tagged = with_seq_bucket(df, b, seq)
    offsets = (tagged.groupBy(*keys, _B).count()
               .select(*keys, _B, F.coalesce(F.sum("count").over(
                   Window.partitionBy(*keys).orderBy(_B)
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset")))
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    return (tagged.join(offsets, [*keys, _B], "left")
            .withColumn(out, (F.row_number().over(inside) - 1 + F.col("__offset")).cast("bigint"))
            .drop(_B, "__offset"))
