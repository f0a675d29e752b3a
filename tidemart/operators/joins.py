"""Lookup joins: a dimension is broadcast behind a check of its size, and otherwise shuffled.

Past the bound the join is one ordinary sort-merge join, so the large side is read
once and adaptive execution splits the partitions of keys that hold many rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest dimension side, in bytes of values, that is broadcast to every task.
BROADCAST_BYTES = 64 << 20


def value_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``: the length of strings and eight bytes for anything else."""
    sizes = [F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, StringType) else F.lit(8)
             for f in df.schema.fields]
    return df.agg(F.sum(reduce(add, sizes).cast("bigint"))).first()[0] or 0


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "left", broadcast_bytes: int | None = None) -> DataFrame:
    """Equi-join ``left`` (large) to ``right`` (a dimension) on one column.

    ``how`` is ``left``, ``left_anti`` or ``left_semi``. ``broadcast_bytes`` defaults
    to the module setting at call time. The right key column is dropped from the
    result of a left join. Row multiplicity is preserved: a left row matching two
    right rows appears twice.
    """
    if how not in ("left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    bound = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    renamed = right.withColumnRenamed(right_key, "__rk")
    side = F.broadcast(renamed) if value_bytes(renamed) <= bound else renamed.hint("merge")
    return left.join(side, F.col(left_key) == F.col("__rk"), how).drop("__rk")


def semi_join_on_distinct(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                          how: str = "left_semi") -> DataFrame:
    """Semi or anti join against the distinct keys of a large ``right`` side.

    The distinct keys are computed with a partial (map-side) aggregation, so a
    hot key costs one row per task before the exchange.
    """
    keys = right.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return lookup_join(left, keys, left_key, "__k", how=how)
