"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import checkpoint_dir


class Scratch:
    """A new folder for the intermediate tables of one job.

    A stored table cuts the lineage of what reads it and outlives a lost executor,
    since the folder lies on storage that all executors share. Tables that nothing
    reads any more can be dropped; only folders written by this object are removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"
        self._written: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and return a reader of it."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(stored)] = stored, path
        return stored

    def drop_others(self, *kept: DataFrame) -> None:
        """Delete all tables but those that later steps still read."""
        for key in self._written.keys() - {id(table) for table in kept}:
            self._delete(self._written.pop(key)[1])

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``keep`` returned and that no later step reads."""
        for table in tables:
            self._delete(self._written.pop(id(table))[1])
