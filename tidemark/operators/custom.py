"""Entry points for a caller's own logic: scalar maps, flat maps, window folds and applies,
and keyed processors with state.

Built-in operators never go through Python.  These exist for logic that
cannot be expressed with Spark's built-in functions; they move data to
Python in Arrow batches (never row by row) and keep the distribution of
work with Spark.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.processors import InArrivalOrder, WindowRows


def _python_partitions(df: DataFrame) -> int:
    """Partitions for a Python stage: the configured shuffle width, kept as is.

    Adaptive execution sizes partitions by bytes, which undercounts the CPU a
    Python function spends per row; an explicit count keeps every core busy.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
               return_type: str | T.DataType, out: str | None = None) -> DataFrame:
    """Apply a vectorized one-in, one-out function to ``col`` (replacing it, or as ``out``)."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str | T.StructType) -> DataFrame:
    """Turn each batch of rows into any number of output rows with ``fn``.

    ``fn`` receives a pandas DataFrame of input rows and returns the output
    rows; it runs per partition, so the work stays spread as the input is.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def register_map(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str | T.DataType) -> None:
    """Let SQL call ``fn``, a vectorized function of one or more columns, as ``name(column, ...)``.

    ``fn`` has type hints, which tell Spark that it takes and returns series.
    """
    spark.udf.register(name, F.pandas_udf(fn, returnType=return_type))


def register_flat_map(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]],
                      schema: str | T.StructType) -> None:
    """Let SQL turn each row into any number of rows, in ``FROM table, LATERAL name(column, ...)``.

    ``fn`` gets the row's values and returns tuples in ``schema`` order.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, F.udtf(Rows, returnType=schema, useArrow=True))


def window_fold(df: DataFrame, keys: list[str], ts: str | Column, size: str, seq: str,
                fields: list[str], zero: Column, add: Callable[[Column, Column], Column],
                finish: Callable[[Column], Column] | None = None,
                out: str = "result") -> DataFrame:
    """Fold each keyed window's rows, in ``seq`` order, with JVM-side ``zero``/``add``/``finish``.

    This buffers a window's rows (as the fold needs them ordered); prefer a
    built-in aggregate when the fold is a sum, count, min, max or last value.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    rows = F.sort_array(F.collect_list(F.struct(F.col(seq), *[F.col(f) for f in fields])))
    folded = (F.aggregate(rows, zero, add, finish) if finish is not None
              else F.aggregate(rows, zero, add))
    return (df.groupBy(*keys, F.window(t, size).alias("window")).agg(folded.alias(out))
            .select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), out))


def _groups(batch: pd.DataFrame, group: list[str]) -> np.ndarray:
    """Where each run of rows with equal ``group`` columns starts, and the end of the batch."""
    change = np.zeros(len(batch), dtype=bool)
    change[:1] = True
    for values in (batch[g].to_numpy() for g in group):
        same = values[1:] == values[:-1]
        change[1:] |= ~(same | (pd.isna(values[1:]) & pd.isna(values[:-1])))
    return np.append(np.flatnonzero(change), len(batch))


def window_merge(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                 fold: Callable[[dict[str, np.ndarray]], tuple], merge: Callable[[tuple, tuple], tuple],
                 accumulator: str | T.StructType) -> DataFrame:
    """Fold each keyed window's rows, in any order, by merging accumulators of its parts.

    ``fold`` turns some of a window's rows, given as numpy arrays by column
    name, into an accumulator, a tuple in the order of the schema
    ``accumulator``; ``merge`` joins two.  Rows are folded where they are read
    and only accumulators are shuffled, so a hot window is never gathered.
    Returns ``keys``, ``window_start``, ``window_end`` and the accumulator's columns.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    group = [*keys, "window_start", "window_end"]
    fields = accumulator if isinstance(accumulator, T.StructType) else T.StructType.fromDDL(accumulator)
    names = fields.fieldNames()
    framed = (df.withColumn("__w", F.window(t, size))
              .withColumns({"window_start": F.col("__w.start"), "window_end": F.col("__w.end")}).drop("__w"))
    schema = T.StructType([*framed.select(*group).schema, *fields])

    def joined(batch: pd.DataFrame, cuts: np.ndarray, results: list[tuple]) -> pd.DataFrame:
        own = batch[group].iloc[cuts[:-1]].reset_index(drop=True)
        return pd.concat([own, pd.DataFrame.from_records(results, columns=names)], axis=1)

    def fold_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(group, kind="stable", ignore_index=True)
            cuts = _groups(batch, group)
            columns = {c: batch[c].to_numpy() for c in batch.columns}
            if len(batch):
                yield joined(batch, cuts, [fold({c: v[a:b] for c, v in columns.items()})
                                           for a, b in zip(cuts[:-1], cuts[1:])])

    def merge_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            if waiting is not None:
                batch = pd.concat([waiting, batch], ignore_index=True)
            if not len(batch):
                continue
            cuts = _groups(batch, group)
            parts = list(batch[names].itertuples(index=False, name=None))
            merged = joined(batch, cuts, [functools.reduce(merge, parts[a:b]) for a, b in zip(cuts[:-1], cuts[1:])])
            # The next batch may go on with the last window.
            waiting = merged.iloc[-1:]
            yield merged.iloc[:-1]
        if waiting is not None:
            yield waiting

    parts = framed.mapInPandas(fold_parts, schema)
    return (parts.repartition(_python_partitions(df), *group).sortWithinPartitions(*group)
            .mapInPandas(merge_parts, schema))


def window_apply(df: DataFrame, keys: list[str], ts: str | Column, size: str,
                 fn: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]],
                 schema: str | T.StructType, order: str | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per keyed window with all its rows; it returns output rows.

    ``key`` is the tuple ``(*keys, window_start, window_end)``; ``rows`` maps
    each column name to a numpy array of the window's values (sorted by
    ``order`` when given).  ``fn`` returns an iterable of tuples in
    ``schema`` order.  Rows are hash-partitioned by window and sorted, then
    scanned in Arrow batches: many windows share one Python call, each
    window's columns are zero-copy slices, and a window must only fit in a
    task's memory.

    On a stream, ``ts`` is a column with a watermark.  A window's rows wait in
    the state and ``fn`` is called once, when the watermark passes the window's
    end; rows that come later are dropped.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    group = [*keys, "window_start", "window_end"]
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = struct.fieldNames()
    if df.isStreaming:
        return _stream_window_apply(df, keys, t, size, fn, struct, order)
    framed = (df.withColumn("__w", F.window(t, size))
              .withColumn("window_start", F.col("__w.start"))
              .withColumn("window_end", F.col("__w.end")).drop("__w"))
    arranged = (framed.repartition(_python_partitions(df), *[F.col(g) for g in group])
                .sortWithinPartitions(*group, *([order] if order else [])))

    def bounds(batch: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        arrays = [batch[g].to_numpy() for g in group]
        change = np.zeros(len(batch), dtype=bool)
        change[0] = True
        for a in arrays:
            change[1:] |= a[1:] != a[:-1]
        return arrays, np.append(np.flatnonzero(change), len(batch))

    def call(columns: dict[str, np.ndarray], arrays: list[np.ndarray], start: int, stop: int,
             out: list) -> None:
        key = tuple(a[start].astype("datetime64[us]").item()
                    if np.issubdtype(a.dtype, np.datetime64) else a[start] for a in arrays)
        out.extend(fn(key, {c: v[start:stop] for c, v in columns.items()}))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for batch in batches:
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            if not len(batch):
                continue
            arrays, cuts = bounds(batch)
            columns = {c: batch[c].to_numpy() for c in batch.columns}
            out: list = []
            for i in range(len(cuts) - 2):
                call(columns, arrays, cuts[i], cuts[i + 1], out)
            pending = batch.iloc[cuts[-2]:].reset_index(drop=True)
            if out:
                yield pd.DataFrame.from_records(out, columns=names)
        if pending is not None and len(pending):
            arrays, cuts = bounds(pending)
            out = []
            call({c: pending[c].to_numpy() for c in pending.columns}, arrays, 0, len(pending), out)
            yield pd.DataFrame.from_records(out, columns=names)

    return arranged.mapInPandas(run, struct)


def _stream_window_apply(df: DataFrame, keys: list[str], ts: Column, size: str, fn: Callable,
                         schema: T.StructType, order: str | None) -> DataFrame:
    df.sparkSession.streams  # starts the state store coordinator the operator needs
    columns = df.columns
    framed = df.withColumn("__window", F.window(ts, size))
    # Spark drops rows by the column that carries the watermark.  The window's own time does so until
    # the window closes, whereas the row's time would already do so once it lies behind the watermark.
    plain = [F.timestamp_micros(F.unix_micros(c)).alias(c) if t == "timestamp" else F.col(c)
             for c, t in df.dtypes]
    timed = framed.select(*plain, F.col("__window.start").alias("window_start"),
                          F.col("__window.end").alias("window_end"),
                          F.unix_millis("__window.end").alias("window_end_ms"),
                          F.window_time("__window").alias("__window_time"))
    kept = T.StructType([f for f in timed.schema if f.name in columns])
    return timed.groupBy(*keys, "window_start", "window_end").transformWithStateInPandas(
        statefulProcessor=WindowRows(fn, kept, schema.fieldNames(), order, "window_end_ms"), outputStructType=schema,
        outputMode="Append", timeMode="EventTime")


def keyed_process(df: DataFrame, keys: list[str], order: str | list[str], processor_factory: Callable,
                  output_schema: str | T.StructType, time_mode: str = "None") -> DataFrame:
    """Run a per-key processor with state and timers over each key's rows in arrival order.

    ``processor_factory`` returns a ``StatefulProcessor``.  On a table the
    rows are clustered by key and sorted by ``order`` first, so the processor
    sees them chunk by chunk, without a key's rows being gathered at once.  On
    a stream each micro-batch's rows of a key are sorted before the processor
    gets them, and its state carries over; ``order`` must rise per key from one
    batch to the next.  Event-time timers need ``time_mode="EventTime"`` and a
    watermark on ``df``.
    """
    df.sparkSession.streams  # starts the state store coordinator the operator needs
    order = [order] if isinstance(order, str) else order
    processor = processor_factory()
    if df.isStreaming:
        processor = InArrivalOrder(processor, order)
    else:
        df = (df.repartition(_python_partitions(df), *[F.col(k) for k in keys])
              .sortWithinPartitions(*keys, *order))
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema,
        outputMode="Append", timeMode=time_mode)
