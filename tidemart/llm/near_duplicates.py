"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct shingle set is posted under each (coordinate, value) pair of its
signature. Two sets whose Jaccard similarity reaches the threshold agree in at least
``MATCHES`` of ``COORDINATES`` positions (a pair exactly at 0.75 is missed about twice
in a billion), so sets that share fewer posting lists are dropped.

Large groups of copies never form all pairs. Each set is first linked with the member of its
lists that it meets most often. Sets without enough shingles that other components hold as well are
done then; to the others, each list offers a few partners from other components. Sets that are still
apart after that are compared with each other, but only pairs that share one of their rarest
shingles, as similar sets must. Every link is confirmed on the full sets, and each step is linear
in the posting lists but for that last comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.components import components
from tidemart.llm.scratch import Scratch
from tidemart.llm.shingles import distinct_per_text, mix, pieces, shingles

COORDINATES = 64
MATCHES = 24
#: Partners from other components that a list offers each of its sets; the last comparison finds what they leave.
PARTNERS = 3
SIMILARITY_PERCENT = 75

_MULTIPLIERS = (mix(np.arange(7, 7 + COORDINATES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash signatures of the non-empty sets that begin at ``starts``: one row a set."""
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), COORDINATES), np.uint32)
    product = np.empty_like(high)
    for j, factor in enumerate(_MULTIPLIERS):
        np.multiply(high, factor, out=product)
        out[:, j] = np.minimum.reduceat(product, starts)
    return out.view(np.int32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size of its shingle set, two digests of the set, and its signature."""
    for batch in batches:
        for first, last, data, offsets in pieces(batch.column(1)):
            sets, bounds = distinct_per_text(*shingles(data, offsets))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            digests = np.zeros((2, last - first), np.uint64)
            signature = np.zeros((len(full), COORDINATES), np.int32)
            if len(full):
                starts = bounds[full]
                digests[0, full] = np.add.reduceat(sets, starts)
                digests[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5BD1E995)), starts)
                signature = signatures(sets, starts)
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, COORDINATES, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(sizes.astype(np.int64)),
                pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.ravel())),
            ], ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in pieces(batch.column(1)):
            sets, bounds = distinct_per_text(*shingles(data, offsets))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64))),
            ], ["node", "members"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("u"), F.col("members").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("members").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.join(left, "u").join(right, "v")
            .where(100 * both >= SIMILARITY_PERCENT * (F.size("a") + F.size("b") - both)).select("u", "v"))


def _in_mixed_lists(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose posting list spans components, with the list's smallest set size."""
    mixed = (members.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.min("n").alias("smallest"))
             .where("low < high").select("entry", "smallest"))
    return members.drop("smallest").join(mixed, "entry")


def _placed(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """``postings`` with the component of each set; a set without links is one of its own."""
    return (postings.drop("component").join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _supported(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Shingles of the sets that may be similar to one in another component.

    Such a set meets other components in enough lists, and has enough shingles that other components
    hold too: similar sets have at least 75/175 of their summed sizes in common. Returns ``node``,
    ``n``, ``component``, ``needed`` (the least number of shingles in common), ``shingle``, ``holders``
    and ``common`` (how many of its shingles other components hold).
    """
    enough, whole = SIMILARITY_PERCENT, 100 + SIMILARITY_PERCENT
    partner = F.greatest(F.min("smallest"), F.ceil(enough * F.col("n") / 100))
    able = (_in_mixed_lists(members).groupBy("node", "n", "component")
            .agg(F.count("*").alias("lists"), F.ceil(enough * (F.col("n") + partner) / whole).alias("needed"))
            .where(F.col("lists") >= MATCHES).drop("lists"))
    listed = sets.join(able, "node").select("node", "n", "component", "needed", F.explode("members").alias("shingle"))
    held = (listed.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("low < high"))
    shared = listed.join(held.select("shingle", "holders"), "shingle")
    return shared.withColumn("common", F.count("*").over(Window.partitionBy("node"))).where("common >= needed")


def _offered(members: DataFrame) -> DataFrame:
    """Partners from other components for each member of each list, as distinct pairs ``(u, v)``.

    All lists prefer the same sets, in ``PARTNERS`` different orders. The first member of a list is offered
    to the other components, and the first of those to the component of the first member.
    """
    turns = range(PARTNERS)
    orders = [F.xxhash64("node", F.lit(turn)) for turn in turns]
    first = members.groupBy("entry").agg(*(
        F.min_by(F.struct("component", "node"), orders[turn]).alias(f"first_{turn}") for turn in turns))
    led = members.join(first, "entry")
    abroad = [F.col("component") != F.col(f"first_{turn}.component") for turn in turns]
    second = led.groupBy("entry").agg(*(
        F.min_by("node", F.when(abroad[turn], orders[turn])).alias(f"second_{turn}") for turn in turns))
    partners = F.array(*(F.when(abroad[turn], F.col(f"first_{turn}.node")).otherwise(F.col(f"second_{turn}"))
                         for turn in turns))
    return (led.join(second, "entry").select("node", F.explode(F.array_distinct(partners)).alias("partner"))
            .select(F.least("node", "partner").alias("u"), F.greatest("node", "partner").alias("v")).distinct())


def _agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(u, v)`` of comparable size whose signatures agree in enough coordinates."""
    agree = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda same: same))
    left, right = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(y))
                   for x, y in (("u", "a"), ("v", "b")))
    alike = 100 * F.least("n_u", "n_v") >= SIMILARITY_PERCENT * F.greatest("n_u", "n_v")
    return pairs.join(left, "u").join(right, "v").where(alike & (agree >= MATCHES)).select("u", "v")


def _across_components(supported: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of sets in different components that may be similar, from the shingles of ``_supported``.

    With all shingles in one order, rarest first, two similar sets share a shingle among the first of
    each: as many as may be missing from the common part, and one more. From their first common shingle
    on, enough must be left in both sets. Copies of one text with many small changes all share the
    text's own shingles, but hardly any of the changes.
    """
    rarest = Window.partitionBy("node").orderBy("holders", "shingle")
    first = (supported.withColumn("rank", F.row_number().over(rarest))
             .where(F.col("rank") <= F.col("common") - F.col("needed") + 1)
             .select("node", "n", "component", F.col("shingle").alias("entry"),
                     (F.col("common") - F.col("rank") + 1).alias("rest")))
    members = scratch.keep(_in_mixed_lists(first))
    parts = members.groupBy("entry", "component").agg(F.count("*").alias("size"))
    few, many = (parts.select("entry", F.col("component").alias(part), F.struct("size", "component").alias(f"{part}_size"))
                 for part in ("few", "many"))
    meeting = few.join(many, "entry").where("few_size < many_size").select("entry", "few", "many")
    left, right = (members.select("entry", F.col("component").alias(part), F.col("node").alias(x),
                                  F.col("n").alias(f"n_{x}"), F.col("rest").alias(f"rest_{x}"))
                   for part, x in (("few", "u"), ("many", "v")))
    left_over = ((100 + SIMILARITY_PERCENT) * F.least("rest_u", "rest_v")
                 >= SIMILARITY_PERCENT * (F.col("n_u") + F.col("n_v")))
    alike = 100 * F.least("n_u", "n_v") >= SIMILARITY_PERCENT * F.greatest("n_u", "n_v")
    return meeting.join(left, ["entry", "few"]).join(right, ["entry", "many"]).where(left_over & alike).select("u", "v").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate components of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_shingles`` (size of the set of five-word shingles),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (true for that smallest document), one row per input row.

    NULL and wordless texts have an empty set and are linked with nothing. Rows that
    repeat a doc_id count as one document. A row without doc_id is linked with
    nothing: its component is NULL and it is kept. Other columns are ignored. A text
    is hashed whole, so its task needs about thirty times the text's size in memory.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = scratch.keep(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, digest_a long, digest_b long, signature array<int>"))
    real = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = scratch.keep(real.groupBy("digest_a", "digest_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")))

    postings = (nodes.select("node", "n", F.posexplode("signature").alias("place", "value"))
                .select("node", "n", F.shiftleft(F.col("place").cast("long"), 32)
                        .bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("entry")))
    lists = (postings.groupBy("entry").agg(F.count("*").alias("length"), F.min("node").alias("hub"))
             .where("length > 1"))
    shared = postings.join(lists, "entry")
    often = shared.groupBy("node").agg(F.count("*").alias("lists")).where(F.col("lists") >= MATCHES).select("node")
    members = scratch.keep(shared.join(often, "node").select("entry", "node", "n", "hub"))

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = scratch.keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, "node long, members array<long>"))
    nearest = (members.where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("agree"))
               .groupBy("node").agg(F.max_by("hub", F.struct("agree", -F.col("hub"))).alias("hub")))
    links = _confirmed(nearest.select(F.col("node").alias("u"), F.col("hub").alias("v")), sets)
    labels = components(links, scratch)

    supported = scratch.keep(_supported(_placed(members, labels), sets))
    able = supported.select("node").distinct()
    wider = members, sets
    members, sets = (scratch.keep(table.join(able, "node", "left_semi")) for table in wider)
    scratch.drop(*wider, supported)

    def with_links(pairs: DataFrame) -> DataFrame:
        known = labels.select(F.col("node").alias("u"), F.col("component").alias("v"))
        return components(known.unionByName(_confirmed(_agreeing(pairs, nodes), sets)), scratch)

    labels = with_links(_offered(_in_mixed_lists(_placed(members, labels))))
    labels = with_links(_across_components(scratch.keep(_supported(_placed(members, labels), sets)), scratch))

    classes = (nodes.select("digest_a", "digest_b", "node").join(labels, "node", "left")
               .select("digest_a", "digest_b", F.coalesce("component", "node").alias("component")))
    found = described.drop("signature").join(classes, ["digest_a", "digest_b"], "left")
    component = F.when(F.col("doc_id").isNull(), None).when(
        F.col("n_shingles") > 0, F.least("component", "doc_id")).otherwise(F.col("doc_id"))
    result = scratch.keep(found.select("doc_id", "n_shingles", component.alias("component_id"))
                          .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
    scratch.drop_others(result)
    return result
