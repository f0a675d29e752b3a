"""Storage of the warehouse layers: staged writes, repointing with rollback, catalog registration.

Every load writes each table to a fresh folder ``<root>/<layer>/<table>/run=<id>``.
Nothing that readers see changes until all tables of the run are written;
then the catalog tables ``<layer>.<table>`` are pointed at the new folders and
one manifest file per run is appended to ``<root>/<layer>/_manifest``. A load
that fails part-way therefore leaves the previously published tables in
place, and a rerun on the same input produces the same tables.

Catalog tables are repointed one after the other. Readers that need tables of
one layer to agree bind to a :class:`Snapshot`: one manifest names all tables of
a run and appears as a whole, so they never meet tables of two runs, also while
a load publishes or after one was killed.

Older run folders are kept; removing them is left to the storage's retention
policy, since a reader may still be scanning them.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemart.session import warehouse_root

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("seconds", DoubleType(), False),
])


class WarehouseLoadError(RuntimeError):
    """A table of a load could not be written; the previously published tables are unchanged."""


@dataclass(frozen=True)
class TableWrite:
    layer: str
    table_name: str
    path: str
    rows: int
    seconds: float


@dataclass(frozen=True)
class Snapshot:
    """The tables of one layer as one manifest names them; later loads do not change what it reads."""
    spark: SparkSession
    paths: dict[str, str]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def register(self, prefix: str = "") -> None:
        """Make the tables queryable in this session as views named ``<prefix><table>``."""
        for name in self.paths:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")


class Warehouse:
    """Layers of tables under one root folder, published run by run."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    @staticmethod
    def new_run_id() -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    def _path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    def write(self, layer: str, table: str, df: DataFrame, run_id: str) -> TableWrite:
        """Write one table of a run to its own new folder; the row count is observed during the write."""
        path = self._path(layer, table, run_id)
        start = time.perf_counter()
        try:
            obs = Observation(f"{layer}_{table}_{run_id}".replace("-", "_"))
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
            rows = int(obs.get["rows"])
        except Exception as exc:
            raise WarehouseLoadError(f"loading table {layer}.{table} failed; "
                                     f"the published {layer}.{table} is unchanged: {exc}") from exc
        seconds = time.perf_counter() - start
        log.info("wrote %s.%s: %d rows in %.2fs", layer, table, rows, seconds)
        return TableWrite(layer, table, path, rows, seconds)

    def write_all(self, layer: str, tables: dict[str, DataFrame], run_id: str) -> list[TableWrite]:
        """Write independent tables of a run at the same time; if one fails, the others end first."""
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            return list(pool.map(lambda item: self.write(layer, *item, run_id), tables.items()))

    def read_written(self, write: TableWrite) -> DataFrame:
        return self.spark.read.parquet(write.path)

    def commit(self, layer: str, run_id: str, writes: Iterable[TableWrite]) -> None:
        """Publish the tables of a run together: repoint the catalog, then append the run's manifest.

        If anything fails on the way, the tables repointed so far get their earlier
        folders back, and without a manifest the run does not count as published.
        """
        writes = list(writes)
        rows = [(run_id, w.table_name, w.path, int(w.rows), float(w.seconds)) for w in writes]
        earlier = {w.table_name: self._location(layer, w.table_name) for w in writes}
        try:
            self._register(layer, {w.table_name: w.path for w in writes})
            (self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/{layer}/_manifest"))
        except Exception:
            self._register(layer, {table: path for table, path in earlier.items() if path})
            for table in (t for t, path in earlier.items() if not path):
                self.spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{table}`")
            raise

    def _location(self, layer: str, table: str) -> str | None:
        """The folder a catalog table reads now, or None when there is no such table."""
        if not self.spark.catalog.tableExists(f"{layer}.{table}"):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{layer}`.`{table}`")
        return described.where("col_name = 'Location'").first()["data_type"]

    def _register(self, layer: str, paths: dict[str, str]) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for table, path in paths.items():
            name = f"`{layer}`.`{table}`"
            if self.spark.catalog.tableExists(f"{layer}.{table}"):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {name}")
            else:
                self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def published(self, layer: str) -> dict[str, str]:
        """Current folder of each published table of a layer, from the manifest (latest run wins)."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}/_manifest")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return {}
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(path.toString())
        latest = (manifest.groupBy("table_name")
                  .agg(F.max_by("path", "run_id").alias("path")).collect())
        return {r["table_name"]: r["path"] for r in latest}

    def last_run(self, layer: str) -> tuple[str, dict[str, int]]:
        """Id of the run that published a layer last, with the rows of its tables; an empty id without one."""
        if not self.published(layer):
            return "", {}
        manifest = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/{layer}/_manifest")
        run_id = manifest.agg(F.max("run_id")).first()[0]
        return run_id, {r["table_name"]: r["rows"] for r in manifest.where(F.col("run_id") == run_id).collect()}

    def attach(self, layer: str) -> dict[str, str]:
        """Register the published tables of a layer in this session's catalog."""
        paths = self.published(layer)
        if paths:
            self._register(layer, paths)
        return paths

    def snapshot(self, layer: str) -> Snapshot:
        """The tables of a layer as last published together."""
        return Snapshot(self.spark, self.published(layer))

    def table(self, layer: str, table: str) -> DataFrame:
        """The table as last published under this root, whatever the catalog name points to."""
        return self.snapshot(layer).table(table)
