"""A hash tree over a dataset's rows, which shows whether rows are still what they were.

Every row has a leaf digest. The leaves of each language, in the order of their ids, form a tree: every
eight consecutive nodes are digested into one until a single one remains, the language's subroot. The
subroots form the top tree in the same way. A row is proven by the nodes beside its path to the root.

Proofs are made for whole blocks of leaves at once (octopus multiproofs): a block first lists the nodes
that all its proofs need and that it cannot derive, fetches them in one join, derives the nodes that the
proofs share from its own leaves, and then expands the proof of each leaf. A block is a complete subtree,
so it only lacks nodes above its own root, however many leaves it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.scratch import Scratch

FANOUT = 8
#: Levels of a block of leaves, which then holds at most 4096.
HEIGHT = 4
#: Number of the tree over the subroots; languages have trees 0, 1, ...
TOP = -1

_NODE = "tree long, level long, place long, width long, digest string"
_PROVEN = "doc_id long, leaf string, subroot string, root string, proof binary, folded_root string"


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value with its length in bytes, ``-`` for NULL."""
    def written(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def grow(nodes: list[str], width: int, most: int) -> list[list[str]]:
    """At most ``most`` levels above consecutive ``nodes`` of a level with ``width`` nodes, that level first."""
    levels = [nodes]
    while width > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        width = -(-width // FANOUT)
    return levels


def missing(place: int, width: int) -> Iterator[tuple[int, list[int]]]:
    """For each level up to a tree's root: the nodes beside the path from ``place``."""
    level = 0
    while width > 1:
        first = place // FANOUT * FANOUT
        yield level, [i for i in range(first, min(first + FANOUT, width)) if i != place]
        level, place, width = level + 1, place // FANOUT, -(-width // FANOUT)


def _placed(entries: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Every leaf with its tree and place, and the width of every tree."""
    order = [F.col(name).asc_nulls_first() for name in ("lang", "doc_id", "leaf", "received")]
    ranged = scratch.keep(entries.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = ranged.groupBy("lang", part.alias("part")).agg(F.count("*").alias("leaves"), F.min("at").alias("first"))
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    trees = scratch.keep(parts.groupBy("lang").agg(F.sum("leaves").alias("width"))
                         .withColumn("tree", F.row_number().over(Window.orderBy(F.col("lang").asc_nulls_first())).cast("long") - 1))
    starts = (parts.withColumn("before", F.coalesce(F.sum("leaves").over(earlier), F.lit(0))).alias("p")
              .join(trees.alias("t"), F.col("p.lang").eqNullSafe(F.col("t.lang")))
              .select(F.col("p.lang").alias("of"), "part", "tree", "width", (F.col("before") - F.col("first")).alias("shift")))
    leaves = (ranged.join(starts, F.col("lang").eqNullSafe(F.col("of")) & (part == F.col("part")))
              .select("tree", "width", (F.col("at") + F.col("shift")).alias("place"), "doc_id", "leaf", "received"))
    return leaves, trees


def _grown(nodes: DataFrame, level: int, height: int, whole: bool) -> DataFrame:
    """Nodes above those of one level, a block at a time: all of them, or only the block's own root."""
    def above(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["place"].to_pylist(), table["digest"].to_pylist()))
        tree, width, out = table["tree"][0].as_py(), table["width"][0].as_py(), []
        levels = grow([node for _, node in rows], width, height)
        for i, nodes in enumerate(levels):
            if i == len(levels) - 1 or whole and i:
                out += [(tree, level + i, rows[0][0] // FANOUT ** i + j, width, node) for j, node in enumerate(nodes)]
            width = -(-width // FANOUT)
        columns = list(zip(*out))
        return pa.table({name: pa.array(column, pa.string() if name == "digest" else pa.int64())
                         for name, column in zip(("tree", "level", "place", "width", "digest"), columns)})

    return (nodes.select("tree", "place", "width", "digest", F.expr(f"place div {FANOUT ** height}").alias("block"))
            .groupBy("tree", "block").applyInArrow(above, _NODE))


def _tree_nodes(roots: DataFrame, widest: int, height: int, scratch: Scratch, level: int = 0) -> tuple[DataFrame, DataFrame]:
    """All nodes from ``roots`` upwards, and the last one of each tree."""
    nodes, done = roots, roots.where("width = 1")
    while widest > 1:
        higher = scratch.keep(_grown(roots.where("width > 1"), level, height, whole=True))
        level, widest = level + height, -(-widest // FANOUT ** height)
        nodes, done = nodes.unionByName(higher), done.unionByName(higher.where("width = 1"))
        roots = higher.where(F.col("level") == level)
    return nodes, done


def prove(entries: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Prove each row of ``entries (doc_id, lang, leaf, received)`` against the tree over all leaves.

    ``leaf`` is the row's digest when the tree was made, ``received`` the digest of the row to be checked. Returns
    ``doc_id``, ``leaf``, ``subroot`` and ``root``, the ``proof`` (the digests beside the leaf's path, 32 bytes each,
    from the leaf upwards) and ``folded_root``, the root that the proof gives for ``received``: it equals ``root``
    exactly if the row has not changed.

    Leaves are ordered by doc_id, NULL first, then by digest; repeated rows are leaves of their own. A NULL language
    has a tree like any other, the first one. Other columns are ignored. Languages are numbered in one task, so there
    may be some millions of them, but not one for each row of a large dataset.
    """
    scratch, full = Scratch(entries.sparkSession), FANOUT ** height
    entries = entries.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "leaf", "received")
    leaves, trees = _placed(entries, scratch)
    leaves = scratch.keep(leaves.withColumn("block", F.expr(f"place div {full}")))
    count, widest = trees.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()

    roots = scratch.keep(_grown(leaves.withColumnRenamed("leaf", "digest"), 0, height, whole=False))
    nodes, subroots = _tree_nodes(roots, -(-widest // full), height, scratch, height)
    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).cast("long").alias("level"),
                           F.col("tree").alias("place"), F.lit(count).cast("long").alias("width"), "digest")
    top_nodes, _ = _tree_nodes(scratch.keep(tops), count, height, scratch)
    nodes = nodes.unionByName(top_nodes)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tree, block, width in zip(*(column.to_pylist() for column in batch.columns)):
                if width > full:
                    out += [(tree, block, tree, height + level, i) for level, beside in missing(block, -(-width // full))
                            for i in beside]
                out += [(tree, block, TOP, level, i) for level, beside in missing(tree, count) for i in beside]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)],
                                                 ["of_tree", "of_block", "tree", "level", "place"])

    blocks = leaves.groupBy("tree", "block").agg(F.first("width").alias("width"))
    needs = blocks.mapInArrow(wanted, "of_tree long, of_block long, tree long, level long, place long")
    fetched = (needs.join(nodes, ["tree", "level", "place"])
               .select(F.col("of_tree").alias("tree"), F.col("of_block").alias("block"),
                       (F.col("tree") == TOP).alias("top"), "level", "place", "digest"))

    def expanded(own: pa.Table, others: pa.Table) -> pa.Table:
        rows = sorted(own.select(["place", "doc_id", "leaf", "received"]).to_pylist(), key=lambda row: row["place"])
        tree, block, width = (own[name][0].as_py() for name in ("tree", "block", "width"))
        levels = grow([row["leaf"] for row in rows], width, height)
        beside = {(row["top"], row["level"], row["place"]): row["digest"] for row in others.to_pylist()}

        def path(top: bool, place: int, width: int, level: int, node: str) -> tuple[list[tuple[list[str], list[str]]], str]:
            """The digests before and after each node on the way up from the block's root, and the last node."""
            steps = []
            for up, places in missing(place, width):
                near = [(i, beside[top, level + up, i]) for i in places]
                at = place // FANOUT ** up
                steps.append(([x for i, x in near if i < at], [x for i, x in near if i > at]))
                node = digest([*steps[-1][0], node, *steps[-1][1]])
            return steps, node

        above, subroot = path(False, block, -(-width // full), height, levels[-1][0])
        over, root = path(True, tree, count, 0, subroot)
        out = []
        for i, row in enumerate(rows):
            steps = []
            for nodes in levels[:-1]:
                first = i // FANOUT * FANOUT
                steps.append((nodes[first:i], nodes[i + 1:first + FANOUT]))
                i //= FANOUT
            proof, node = [], row["received"]
            for before, after in [*steps, *above, *over]:
                proof += before + after
                node = digest([*before, node, *after])
            out.append((row["doc_id"], row["leaf"], subroot, root, bytes.fromhex("".join(proof)), node))
        types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.string())
        names = ("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
        return pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, types, zip(*out))})

    return (leaves.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(expanded, _PROVEN))
