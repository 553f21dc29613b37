"""Spark session set-up shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for event times, ANSI
# arithmetic so that overflow fails loudly, and adaptive execution so that
# shuffle partition counts and join strategies follow the real data sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keyed state lives in RocksDB so that large state spills to local disk
    # instead of the JVM heap; its changelog keeps checkpoints incremental.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "tidemark", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied.

    ``master`` is only set when given, so that ``spark-submit`` keeps control
    of the cluster manager in production.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """What runs within has these settings; the session's own are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which per-key processors need, in any session.

    The state has one part per core: every micro-batch starts a Python worker for each part.
    """
    conf = {key: value for key, value in DEFAULT_CONF.items() if key.startswith("spark.sql.streaming.stateStore.")}
    conf["spark.sql.shuffle.partitions"] = str(spark.sparkContext.defaultParallelism)
    with settings(spark, conf):
        yield


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    It comes from ``spark.checkpoint.dir`` as the cluster sets it.  Only when
    that is unset is ``fallback`` installed (tests pass a scratch folder).
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder in the shared scratch folder, marked for deletion when the application ends.

    Only a local session that names no ``spark.checkpoint.dir`` falls back to a
    temporary folder.
    """
    local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = checkpoint_root(spark, None if named or not local else tempfile.mkdtemp(prefix="tidemark-"))
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(hadoop_path)
    system.deleteOnExit(hadoop_path)
    return path
