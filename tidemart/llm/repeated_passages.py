"""Removal of byte strings that occurred earlier in the corpus.

Every byte covered by a ``LENGTH``-byte string that also starts earlier is removed. Equal strings
agree in their rarest part, the leftmost smallest hash among the ``PART``-byte pieces inside them.
Neighbouring strings mostly share that part, so a text falls into stretches of strings, and only
stretches whose part occurs again can hold repeats. A stretch whose surroundings equal those of an
earlier one is repeated as a whole. Where surroundings differ, the strings are put in order by
deep-shallow suffix sorting, which brings equal ones together; the first occurrence of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.scratch import Scratch
from tidemart.llm.shingles import POWERS, byte_codes, mix, pieces, prefix_sums
from tidemart.llm.suffix_order import order_strings

LENGTH, PART = 100, 20
WINDOW = LENGTH - PART + 1
#: A part with more different surroundings than this is sorted in several blocks.
BLOCK_ROWS = 20_000
#: Neighbouring strings that are compared between blocks together, by the bytes that all of them hold.
NEIGHBOURS = 10
_PLACE_BITS = 20
_CODES = byte_codes(fold_case=False), mix(byte_codes(fold_case=False) + np.uint64(77))


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    return mix((sums[ends] - sums[starts]) * POWERS.down[starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _divide(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Part, its distance from the first start, first start and number of strings of each stretch of a text.

    Long texts are read in blocks; a stretch that a block's end divides counts as two.
    """
    if len(data) < LENGTH:
        return
    sums = prefix_sums(data, _CODES[0])
    step = (1 << _PLACE_BITS) - WINDOW
    for begin in range(0, len(data) - LENGTH + 1, step):
        at = np.arange(begin, min(begin + step + WINDOW - 1, len(data) - PART + 1))
        parts = _hashes(sums, at, at + PART)
        places = np.uint64((1 << _PLACE_BITS) - 1)
        smallest = _sliding_minimum((parts & ~places) | (at - begin).astype(np.uint64), WINDOW)
        first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
        counts = np.diff(np.append(first, len(smallest)))
        chosen = (smallest[first] & places).astype(np.int64)
        yield parts[chosen], chosen - first, first + begin, counts


def stretches(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Part, digest of the surroundings, first start and number of strings of each stretch of a text."""
    sums = prefix_sums(data, _CODES[1])
    for parts, before, starts, counts in _divide(data):
        shape = (before * LENGTH + counts).astype(np.uint64)
        yield parts, mix(_hashes(sums, starts, starts + counts - 1 + LENGTH) + shape), starts, counts


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, last, data, offsets in pieces(column):
        for row in range(last - first):
            yield first + row, data[offsets[row]:offsets[row + 1]]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of every stretch."""
    for batch in batches:
        found = [stretch[0] for _, data in _texts(batch.column(0)) for stretch in _divide(data)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["part"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of the texts, with their place."""
    for batch in batches:
        found = [(row, *stretch) for row, data in _texts(batch.column(2)) for stretch in stretches(data)]
        if found:
            rows, parts, digests, starts, counts = zip(*found)
            owners = pa.array(np.repeat(rows, [len(part) for part in parts]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.concatenate(digests).view(np.int64)),
                 batch.column(1).take(owners), batch.column(0).take(owners),
                 pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(counts).astype(np.int32))],
                ["part", "digest", "doc_id", "row", "start", "n"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each listed stretch cover."""
    for batch in batches:
        for row, data in _texts(batch.column(2)):
            wanted, text = batch.column(3)[row].values, data.tobytes()
            starts, counts = (wanted.field(name).to_pylist() for name in ("start", "n"))
            own = pa.array(np.full(len(wanted), row))
            yield pa.RecordBatch.from_arrays(
                [wanted.field("part"), wanted.field("block"), wanted.field("divided"), batch.column(1).take(own),
                 batch.column(0).take(own), wanted.field("start"),
                 pa.array([text[a:a + n - 1 + LENGTH] for a, n in zip(starts, counts)], pa.binary())],
                ["part", "block", "divided", "doc_id", "row", "start", "bytes"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches of about ``BLOCK_ROWS`` that never divide a (part, block) group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            joined = pa.concat_batches(held)
            part, block = (joined.column(i).to_numpy() for i in range(2))
            last = int(np.flatnonzero((part != part[-1]) | (block != block[-1])).max(initial=-1)) + 1
            if last:
                yield joined.slice(0, last)
            held = [joined.slice(last)]
    if sum(map(len, held)):
        yield pa.concat_batches(held)


def _cores(data: np.ndarray, at: np.ndarray, last: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the core of each string at ``at`` starts, and the core's digest.

    A string's distance from its part is rounded down to a multiple of ``NEIGHBOURS``; the core starts
    that far before the part and lies in all strings with the same rounded distance. Equal strings thus
    have equal cores. ``last`` is the start of the last string with the same surroundings.
    """
    sums = prefix_sums(data, _CODES[0])
    ends, which = np.unique(last, return_index=True)
    inside = ends[:, None] + np.arange(WINDOW)
    place = ends + np.argmax(_hashes(sums, inside, inside + PART) == parts[which, None], axis=1)
    place = place[np.searchsorted(ends, last)]
    starts = place - (place - at) // NEIGHBOURS * NEIGHBOURS
    return starts, _hashes(sums, starts, starts + LENGTH - NEIGHBOURS + 1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that equal an earlier one of their group.

    Of a group that was divided into blocks, the strings that are first in their block also come
    back, to be compared between blocks: neighbours with one core share a row, which holds the core's
    digest and a 128-bit digest of each string.
    """
    for batch in _whole_groups(batches):
        divided = batch.column(2).to_numpy(zero_copy_only=False)
        unnamed = batch.column(3).is_null().to_numpy(zero_copy_only=False)
        doc_id = batch.column(3).fill_null(0).to_numpy()
        row, start = batch.column(4).to_numpy(), batch.column(5).to_numpy()
        texts = batch.column(6).to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(text) for text in texts])
        counts = sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        order, same = order_strings(data, at, LENGTH)

        rank = np.empty(len(texts), np.int64)
        rank[np.lexsort((start, row, doc_id, unnamed))] = np.arange(len(texts))
        place = (rank[owner] * LENGTH + inside)[order]
        heads = np.flatnonzero(~same)
        repeated = np.empty(len(order), bool)
        repeated[order] = place != np.repeat(np.minimum.reduceat(place, heads), np.diff(np.append(heads, len(order))))

        edge = np.concatenate(([True], (owner[1:] != owner[:-1]) | (repeated[1:] != repeated[:-1])))
        runs = np.flatnonzero(edge)
        lengths = np.diff(np.append(runs, len(owner)))
        runs, lengths = runs[repeated[runs]], lengths[repeated[runs]]
        open_ends = np.flatnonzero(~repeated & divided[owner])
        ends = np.cumsum(sizes)[owner[open_ends]] - LENGTH
        cores, core_digests = _cores(data, at[open_ends], ends, batch.column(0).to_numpy().view(np.uint64)[owner[open_ends]])
        edge = np.concatenate(([True], (np.diff(open_ends) > 1) | (np.diff(ends) != 0) | (np.diff(cores) != 0)))
        groups = np.flatnonzero(edge[:len(open_ends)])
        chosen = np.concatenate((runs, open_ends[groups]))
        bounds = np.concatenate((np.zeros(len(runs), int), groups, [len(open_ends)]))
        digests = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(_hashes(
            prefix_sums(data, codes), at[open_ends], at[open_ends] + LENGTH).view(np.int64))) for codes in _CODES]
        yield pa.RecordBatch.from_arrays(
            [batch.column(3).take(pa.array(owner[chosen])), pa.array(row[owner[chosen]]),
             pa.array((start[owner[chosen]] + inside[chosen]).astype(np.int32)),
             pa.array(np.concatenate((lengths, np.diff(bounds)[len(runs):])).astype(np.int32)),
             pa.array(np.arange(len(chosen)) < len(runs)),
             pa.array(np.concatenate((np.zeros(len(runs), np.uint64), core_digests[groups])).view(np.int64)), *digests],
            ["doc_id", "row", "start", "n", "repeated", "core", "a", "b"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data in _texts(batch.column(1)):
            edges = np.zeros(len(data) + 1, np.int64)
            runs = batch.column(2)[row]
            if runs.is_valid:
                starts, counts = (runs.values.field(name).to_numpy() for name in ("start", "n"))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts - 1 + LENGTH, -1)
            removed = np.cumsum(edges)[:-1] > 0
            spans = int((removed & ~np.concatenate(([False], removed[:-1]))).sum()) if len(data) else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, 1), pa.array([len(data)]), pa.array([int(removed.sum())]), pa.array([spans]),
                 pa.array([data[~removed].tobytes()], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _later(found: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``found`` that are not the first with their keys."""
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "start")
    first = found.groupBy(*keys).agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return (found.join(first, keys).where("row <> first.row OR start <> first.start").select("row", "start", "n"))


def remove_repeats(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cut repeated strings out of ``docs (doc_id, text)``, one row per input row.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``
    (the other bytes, which need not be whole characters). Texts are compared as UTF-8 in the order of
    doc_id, NULL last, and of their place; rows with one doc_id follow each other in stored order.
    Strings are judged on the input. NULL and short texts stay as they are. A part with more than
    ``block_rows`` different surroundings is sorted in blocks, whose results are then compared.
    """
    scratch = Scratch(docs.sparkSession)
    rows = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    described = rows.mapInArrow(_describe, "part long, digest long, doc_id long, row long, start int, n int")
    again = rows.select("text").mapInArrow(_parts, "part long").groupBy("part").agg(F.count("*").alias("times")).where("times > 1").select("part")
    found = scratch.keep(described.join(again, "part"))

    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "start", "n")
    different = scratch.keep(found.groupBy("part", "digest").agg(F.min(place).alias("first")))
    crowds = (different.groupBy("part").agg(F.count("*").alias("members")).where("members > 1")
              .select("part", F.ceil(F.col("members") / block_rows).alias("blocks")))
    wanted = (different.join(crowds, "part")
              .select("first.row", F.struct("first.start", "first.n", "part", F.expr("pmod(digest, blocks)").alias("block"),
                                            (F.col("blocks") > 1).alias("divided")).alias("stretch"))
              .groupBy("row").agg(F.collect_list("stretch").alias("stretches")))
    surroundings = rows.join(wanted, "row").select("row", "doc_id", "text", "stretches").mapInArrow(
        _cut, "part long, block long, divided boolean, doc_id long, row long, start int, bytes binary")
    compared = scratch.keep(surroundings.repartition("part", "block").sortWithinPartitions("part", "block").mapInArrow(
        _compare, "doc_id long, row long, start int, n int, repeated boolean, core long, a array<long>, b array<long>"))

    first_in_block = compared.where("NOT repeated")
    cores = first_in_block.groupBy("core").agg(F.count("*").alias("times")).where("times > 1").select("core")
    strings = (first_in_block.join(cores, "core")
               .select("doc_id", "row", "start", F.posexplode(F.arrays_zip("a", "b")).alias("place", "digest"))
               .select("doc_id", "row", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("n"), "digest.*"))

    repeats = (_later(found, ["part", "digest"])
               .unionByName(compared.where("repeated").select("row", "start", "n"))
               .unionByName(_later(strings, ["a", "b"]))
               .groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    return rows.join(repeats, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
