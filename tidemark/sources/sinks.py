"""Sinks: console preview, quarantine and bucketed writes, keyed upserts, fan-out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def preview(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Print the first ``n`` rows; never collects the whole result."""
    if label:
        print(f"== {label}")
    df.show(n, truncate=False)


def merge_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """The table after an upsert: rows of ``updates`` replace rows of ``current`` with the same key.

    Rows of ``current`` whose key is not updated stay as they are, and so do
    those with a null in their key.  Both tables are read once.
    """
    both = (current.withColumn("__new", F.lit(False))
            .unionByName(updates.select(*current.columns).withColumn("__new", F.lit(True))))
    replaced = F.max("__new").over(Window.partitionBy(*keys)) & ~F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    return both.withColumn("__replaced", replaced).where("__new or not __replaced").select(*current.columns)



def write_with_quarantine(parsed: DataFrame, main_path: str, quarantine_path: str,
                          quarantine_cols: list[str], valid: str = "is_valid",
                          mode: str = "overwrite") -> None:
    """Write valid rows to ``main_path`` and the rejects (``quarantine_cols``) to ``quarantine_path``.

    The parsed rows are persisted while both outputs are written, so the
    input is read and parsed once.
    """
    parsed.persist()
    try:
        parsed.where(F.col(valid)).drop(valid).write.mode(mode).parquet(main_path)
        parsed.where(~F.col(valid)).select(*quarantine_cols).write.mode(mode).parquet(quarantine_path)
    finally:
        parsed.unpersist()


def fan_out(batch: DataFrame, batch_id: int, sinks: list[Callable[[DataFrame, int], None]]) -> None:
    """Write one micro-batch to several sinks, computing it once.

    Each sink gets the batch id so that it can make its write idempotent
    (e.g. by overwriting the folder of that batch id).
    """
    batch.persist()
    try:
        for sink in sinks:
            sink(batch, batch_id)
    finally:
        batch.unpersist()


def batch_folder_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A sink writing each micro-batch to ``root/batch_id=N``; a retry overwrites the same folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    return write


def log_sink(label: str, n: int = 20) -> Callable[[DataFrame, int], None]:
    """A sink printing the first rows of each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        preview(batch.limit(n), f"{label} batch {batch_id}", n)
    return write
