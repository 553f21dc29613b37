"""Helpers that replay a table into a streaming job one slice of arrival order at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seq_slices(df: DataFrame, parts: int, seq: str = "seq") -> list[DataFrame]:
    """Cut ``df`` into ``parts`` consecutive ranges of ``seq``."""
    cuts = df.approxQuantile(seq, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(seq) > lo)
        if hi is not None:
            cond = cond & (F.col(seq) <= hi)
        out.append(df.where(cond))
    return out


def land(slice_df: DataFrame, folder: str) -> None:
    """Append one slice to the watched folder; its files appear when the write commits."""
    slice_df.coalesce(1).write.mode("append").parquet(folder)
