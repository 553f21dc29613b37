"""Declared schemas of the event tables and a loader that enforces them.

Schemas are fixed, never inferred: a job reads exactly the columns it
declares, and Catalyst prunes the scan further to the columns a query uses.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A micro-batch of a replayed table has so many files and at most about so many rows.
REPLAY_FILES = 4
REPLAY_ROWS = 1_000_000

SENSOR_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("line", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("timestamps", T.LongType()),
])

CARD_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

CARD_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SPEND_REPORT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("amount", T.LongType()),
])

CASE_REPORTS = T.StructType([
    T.StructField("city_code", T.StringType()),
    T.StructField("cases", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
])

KEYED_VALUES = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("seq", T.LongType()),
])

NUMBER_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TEXT_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CLASS_SCORES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "sensor_feed": SENSOR_FEED,
    "click_log": CLICK_LOG,
    "card_txns": CARD_TXNS,
    "card_feed": CARD_FEED,
    "txn_topic": TOPIC_RECORDS,
    "pay_topic": TOPIC_RECORDS,
    "spend_report": SPEND_REPORT,
    "case_reports": CASE_REPORTS,
    "keyed_values": KEYED_VALUES,
    "number_feed": NUMBER_FEED,
    "text_feed": TEXT_FEED,
    "class_scores": CLASS_SCORES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def arrival_order(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Just the ``seq`` column of a table: enough to plan arrival-order buckets cheaply."""
    return load_table(spark, base, name).select("seq")


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet files of table ``name`` as an unbounded stream.

    New files dropped into ``path`` become new micro-batches; this is how a
    replayed or continuously landed feed enters a streaming job.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_in_order(df: DataFrame, folder: str, order: str, files: int) -> None:
    """Write ``df`` to the new ``folder`` as files that a stream reads in ``order``.

    Streams take files by modification time, so the files' times are set to follow their ranges.
    Raises ``OSError`` in a store that doesn't keep the times it is given.
    """
    df.repartitionByRange(files, order).write.parquet(folder)
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = sorted((f for f in system.listStatus(path) if f.getPath().getName().startswith("part-")),
                   key=lambda f: f.getPath().getName())
    newest = max((f.getModificationTime() for f in parts), default=0)
    for i, part in enumerate(parts):
        wanted = newest - 1000 * (len(parts) - i)
        system.setTimes(part.getPath(), wanted, -1)
        # Some stores keep whole seconds only, which still are in order.
        if abs(system.getFileStatus(part.getPath()).getModificationTime() - wanted) >= 1000:
            raise OSError(f"{folder} does not keep the modification times that would order a stream")


def replay(rows: DataFrame, folder: str, batches: int) -> DataFrame:
    """Rows as a stream in order of ``seq``, in ``batches`` micro-batches or more.

    Its files are written to the new ``folder``.
    """
    batches = max(batches, math.ceil(rows.count() / REPLAY_ROWS))
    write_in_order(rows, folder, "seq", batches * REPLAY_FILES)
    return (rows.sparkSession.readStream.schema(rows.schema).option("maxFilesPerTrigger", str(REPLAY_FILES))
            .parquet(folder))


def replay_table(spark: SparkSession, base: str, name: str, root: str, batches: int) -> DataFrame:
    """A stored table as a stream, see ``replay``; its files are written to a new folder under ``root``."""
    return replay(load_table(spark, base, name), f"{root}/{name}", batches)
