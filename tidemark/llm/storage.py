"""Intermediate tables and binary files in the cluster's shared scratch folder.

The folder is the one that ``spark.checkpoint.dir`` names.  Only a local
session without that setting falls back to a temporary folder.  Everything
written here is marked for deletion when the Spark application ends.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from tidemark.session import scratch_folder


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once and return it as a table read from there.

    What follows neither recomputes ``df`` nor depends on the executors that made it.
    """
    path = f"{scratch_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path within it; works inside tasks."""
    return fs.FileSystem.from_uri(uri)
