"""Ordering operators: newest row per key, version ranks and gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import stored

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1
# Rows whose successors one task finds in one sorted pass.
BLOCK_ROWS = 1_000_000


def _positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``__pos``: every row's place in the order of (keys, order), so each key's rows adjoin."""
    return surrogate_keys(df, [*(F.col(k).asc_nulls_first() for k in keys), *order], "__pos")


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "version_rank") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``; NULL is a key like any other.

    A row's rank is its place among all rows minus the first place of its key, so no
    task gathers the rows of one key, however many there are.
    """
    placed = _positions(df, keys, order)
    firsts = placed.groupBy(*(F.col(k).alias(f"__of_{k}") for k in keys)).agg(F.min("__pos").alias("__first"))
    same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys))
    return placed.join(firsts, same_key).select(*df.columns, (F.col("__pos") - F.col("__first") + 1).cast("int").alias(name))


def next_in_key(df: DataFrame, key: str, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` in ``order`` (NULL for the last).

    Rows are cut into blocks of equal size by their place among all rows, so a key with many
    rows, NULL included, is divided. Each block finds its successors in one sorted pass; only
    its last row needs the first row of the next block, one row per block.
    """
    placed = _positions(df, [key], order).withColumn("__block", F.floor(F.col("__pos") / BLOCK_ROWS))
    within = Window.partitionBy("__block").orderBy("__pos")
    first = F.struct(F.col(key).alias("key"), F.col(value).alias("value"))
    heads = (placed.where(F.col("__pos") % BLOCK_ROWS == 0)
             .select((F.col("__block") - 1).alias("__block"), first.alias("__head")))
    following = F.coalesce(F.lead(first).over(within), F.col("__head"))
    return (placed.join(F.broadcast(heads), "__block", "left").withColumn("__next", following)
            .select(*df.columns, F.when(F.col(key).eqNullSafe(F.col("__next.key")), F.col("__next.value")).alias(name)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order``.

    Written as ``row_number() == 1`` so that Spark plans a group limit on both
    sides of the shuffle: each task keeps only its best row per key before
    rows are exchanged, so even a very large key sends one row per task.
    """
    rank = "__rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)


def surrogate_keys(df: DataFrame, order: Sequence[Column], name: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N without gaps, following the total ``order``.

    A global ``row_number`` would move every row into one task. Instead rows are
    range-partitioned on the order, sorted within partitions and written as a table,
    which fixes that layout: what reads the keys again, or after a lost executor, gets
    the same ones. A row's key is its place in its range plus the rows of all earlier
    ranges; those sums, one number per range, are part of the plan. Without
    ``num_partitions`` the session's shuffle partitioning applies, and adaptive execution
    may merge adjacent ranges of a small input, which keeps the order.
    """
    pos = "__pos"
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    laid_out = stored(ranged.sortWithinPartitions(*order).withColumn(pos, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(F.col(pos), _PARTITION_SHIFT).cast("int")
    sizes = dict(laid_out.groupBy(part).count().collect())
    earlier = accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    offsets = F.expr(f"array({', '.join(f'{rows}L' for rows in earlier)})")
    key = F.get(offsets, part) + F.col(pos).bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    return laid_out.select(key.cast("bigint").alias(name), *df.columns)
