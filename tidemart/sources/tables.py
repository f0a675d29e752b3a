"""Typed readers for the bronze tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.schemas import BRONZE_SCHEMAS, LANDING_LINES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, casting where the stored type differs."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if stored.get(field.name) != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = LANDING_LINES if name == "landing_lines" else BRONZE_SCHEMAS[name]
    return conform(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), schema)


def read_bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All six bronze tables of a folder, keyed by table name."""
    return {name: read_parquet_table(spark, tables_dir, name) for name in BRONZE_SCHEMAS}
