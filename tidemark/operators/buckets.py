"""Bucket assignment for partitioned writes and id-aligned repartitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import string_hash31

# Value ranges of ``bucket_by_range``: up to 9, 10 to 99, above.
RANGE_BOUNDS = (9, 99)


def bucket_by_modulo(df: DataFrame, key: str, n: int, out: str = "bucket") -> DataFrame:
    """``key`` modulo ``n``, always in ``0..n-1`` (negative keys included)."""
    return df.withColumn(out, F.pmod(F.col(key), F.lit(n)).cast("int"))


def bucket_by_range(df: DataFrame, col: str, bounds: tuple[int, int] = RANGE_BOUNDS,
                    out: str = "bucket") -> DataFrame:
    """0 up to ``bounds[0]``, 1 up to ``bounds[1]``, else 2; the bounds are fixed, not sampled."""
    v = F.col(col)
    return df.withColumn(out, F.when(v <= bounds[0], 0).when(v <= bounds[1], 1)
                         .otherwise(2).cast("int"))


def bucket_by_hash(df: DataFrame, col: str, n: int, out: str = "bucket") -> DataFrame:
    """32-bit string hash of ``col`` with the sign bit cleared, modulo ``n``."""
    h = string_hash31(col).bitwiseAND(F.lit(0x7FFFFFFF))
    return df.withColumn(out, (h % F.lit(n)).cast("int"))


def place_by_bucket(df: DataFrame, n: int, bucket: str = "bucket") -> DataFrame:
    """Repartition so that bucket ``i`` lands in partition ``i`` (no re-hashing)."""
    return df.repartitionById(n, F.col(bucket))


def write_buckets(df: DataFrame, path: str, n: int, bucket: str = "bucket",
                  mode: str = "overwrite") -> None:
    """Write ``df`` as parquet, one folder per bucket, each bucket produced by one task."""
    place_by_bucket(df, n, bucket).write.mode(mode).partitionBy(bucket).parquet(path)
