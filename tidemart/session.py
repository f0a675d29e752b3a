"""Session-level settings the library reads, and tables stored under them between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    Uses the folder the cluster configured (``spark.checkpoint.dir`` or one set on
    the context). Only when neither is set does it fall back to a folder under the
    session's table warehouse, which lives on the same shared storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a Parquet table in the session's checkpoint folder, and read from there.

    Readers take only the columns they need, and a lost executor costs no recomputation.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """Default root folder for the bronze, silver and gold layers: under the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tidemart"
