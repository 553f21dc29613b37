"""Ranking, top-k per group and the group-maximum join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which a window's items are cut to rank them on a stream.
ITEM_SLICES = 4096


def rank_in_group(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """Descending rank of ``value`` within ``group``; ties share a rank and leave a gap.

    Nulls rank after every non-null value of the group.  The rank is 1 plus
    the number of rows of the group with a strictly higher value, so it is
    computed from per-``(group, value)`` counts (a map-side combined
    aggregate) and joined back, instead of sorting each group in one task: a
    group holding a third of all rows costs no more than any other.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(F.col(group).alias("__g"), F.col(value).alias("__v"),
                          (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1)
                          .cast("int").alias(out))
    joined = df.join(ranks, (df[group] == ranks["__g"]) & df[value].eqNullSafe(ranks["__v"]),
                     "inner")
    return joined.drop("__g", "__v")


def top_in_group(df: DataFrame, group: str, value: str, k: int = 1) -> DataFrame:
    """Rows ranked ``<= k`` in their group, ties kept.

    Catalyst turns the rank filter into a group limit applied before the
    shuffle, so at most ``k`` rows (plus ties) per group leave each task.
    """
    return rank_in_group(df, group, value, "__rank").where(F.col("__rank") <= k).drop("__rank")


def group_max(df: DataFrame, group: str, value: str, out: str = "max") -> DataFrame:
    """Largest non-null ``value`` of each group (null if the group has none)."""
    return df.groupBy(group).agg(F.max(value).alias(out))


def join_group_max(df: DataFrame, group: str, value: str, match_group: bool = True,
                   out: str = "max") -> DataFrame:
    """Rows joined to group maxima they equal: ``group`` column, ``value`` of the row, ``out``.

    With ``match_group`` a row meets only its own group's maximum.  Without it
    a row meets every group whose maximum equals its value, whatever its own
    group.  The maxima table is one row per group; Spark broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    maxima = df.groupBy(group).agg(F.max(value).alias(out)).where(F.col(out).isNotNull())
    rows = df.where(F.col(value).isNotNull())
    if match_group:
        return rows.join(maxima, [group], "inner").where(F.col(value) == F.col(out))
    m = maxima.select(F.col(out))
    return rows.join(m, rows[value] == m[out], "inner")


def window_top_n(df: DataFrame, ts: str | Column, item: str, size: str, n: int = 2,
                 count_col: str = "clicks") -> DataFrame:
    """Per tumbling window: the ``n`` most frequent items with counts, ties broken by item.

    Counting is a map-side combined aggregate on ``(window, item)``; ranking
    runs over those counts only, with the rank limit pushed below the shuffle.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    counts = (df.groupBy(F.window(t, size).alias("window"), F.col(item).alias(item))
              .agg(F.count(F.lit(1)).alias(count_col)))
    w = Window.partitionBy("window").orderBy(F.col(count_col).desc(), F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    F.col("rank").cast("int"), item, count_col))


def top_n_by_window_stream(df: DataFrame, ts: str, item: str, size: str, n: int = 2,
                           count_col: str = "clicks") -> DataFrame:
    """Streaming form of ``window_top_n``: chained aggregations, no analytic window.

    The first counts per ``(window, item)``; the next keep the first ``n`` of
    ``(-count, item)``, first per window and slice of the items, then per
    window, so no array holds all of a window's items.  Needs a watermark on ``ts``.
    """
    def first_n(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, n)

    entry = F.struct((-F.col(count_col)).alias("neg"), F.col(item).alias("item"))
    counts = (df.groupBy(F.window(ts, size).alias("window"), F.col(item))
              .agg(F.count(F.lit(1)).alias(count_col)))
    best = (counts.groupBy("window", F.pmod(F.xxhash64(item), F.lit(ITEM_SLICES)).alias("slice"))
            .agg(first_n(F.collect_list(entry)).alias("best"))
            .groupBy("window").agg(first_n(F.flatten(F.collect_list("best"))).alias("best")))
    return (best.select("window", F.posexplode("best").alias("pos", "b"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("b.item").alias(item), (-F.col("b.neg")).alias(count_col)))
