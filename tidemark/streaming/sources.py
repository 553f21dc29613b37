"""Unbounded inputs: text lines from files or a socket, and landed table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (or folder of files) as a table with one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_line_stream(spark: SparkSession, fmt: str = "text", options: dict[str, str] | None = None,
                     path: str | None = None) -> DataFrame:
    """An unbounded stream of text ``line`` rows stamped with their ``arrival_ts``.

    ``fmt="text"`` watches a folder (the scalable way to land lines);
    ``fmt="socket"`` passes ``host``/``port`` options through to Spark's
    socket source, which is meant for demos only.
    """
    reader = spark.readStream.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    frame = reader.load(path) if path else reader.load()
    return frame.select(F.col("value").alias("line"),
                        F.current_timestamp().alias("arrival_ts"))
