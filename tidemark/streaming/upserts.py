"""A keyed table that a stream keeps up to date by writing only what changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """A log of changed rows, of which the newest row of each key counts.

    Each micro-batch writes its changed rows to the folder of its batch id, so
    a retried batch replaces its own rows and nothing else.  Every
    ``fold_every`` batches the table is also written out whole, and later reads
    start from there; older folders are then only needed to read older states.
    ``seed`` is the table before the first batch.
    """

    def __init__(self, root: str, keys: list[str], schema: str, seed: DataFrame | None = None,
                 fold_every: int = 100):
        self.root, self.keys, self.seed, self.fold_every = root.rstrip("/"), keys, seed, fold_every
        self.schema = T.StructType.fromDDL(schema)

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Let ``rows``, one per key, replace the rows of the same keys."""
        (rows.select(*self.schema.names, F.lit(batch_id).alias("__batch"))
         .write.mode("overwrite").parquet(self._path("changes", batch_id)))
        if (batch_id + 1) % self.fold_every == 0:
            self.read(rows.sparkSession, batch_id).write.mode("overwrite").parquet(self._path("whole", batch_id))

    def insert_new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add the rows whose keys no earlier batch has, and return them as stored."""
        known = self.read(rows.sparkSession, batch_id - 1).select(*self.keys)
        self.upsert(rows.join(known, self.keys, "left_anti"), batch_id)
        return self.changes(rows.sparkSession, batch_id)

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch changed."""
        return spark.read.schema(self.schema).parquet(self._path("changes", batch_id))

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as it stood after ``batch_id``."""
        whole = max(batch_id, 0) // self.fold_every * self.fold_every - 1
        if whole >= 0:
            start = spark.read.schema(self.schema).parquet(self._path("whole", whole))
        elif self.seed is not None:
            start = self.seed
        else:
            start = spark.createDataFrame([], self.schema)
        if whole >= batch_id:
            return start
        logged = spark.read.schema(T.StructType([*self.schema, T.StructField("__batch", T.IntegerType())])).parquet(
            *[self._path("changes", i) for i in range(whole + 1, batch_id + 1)])
        rest = [c for c in self.schema.names if c not in self.keys]
        newest = F.max_by(F.struct(*rest), "__batch").alias("__newest")
        return (start.select(*self.schema.names, F.lit(-1).alias("__batch")).unionByName(logged)
                .groupBy(*self.keys).agg(newest)
                .select(*[F.col(c) if c in self.keys else F.col(f"__newest.{c}") for c in self.schema.names]))
