"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so their whole signatures would hardly ever
agree. Items are therefore partitioned by size, and for each partition a document is read as
overlapping windows twice as long as the partition's largest item: an item lies whole in one of
them, where it makes up at least a quarter of the shingles. A window that agrees with an item
in any of ``COORDINATES`` MinHash values makes the pair a candidate, and the candidate is
confirmed when the document holds enough of the item's own shingles. An item of which three
quarters are present is missed about four times in a million at worst, a whole one never in
practice.

The index of the items is broadcast in blocks of bounded size; a larger benchmark takes more
passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.shingles import distinct_per_text, mix, pieces, shingles

COORDINATES = 64
CONTAINED_PERCENT = 75
ITEMS_PER_BLOCK = 20_000

_MULTIPLIERS = (mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class ItemIndex:
    """Signatures of one block of items, by size partition, with their full shingle sets."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, bounds = [], [0]
        self.ids = []
        column = pa.array(texts, pa.string())
        for first, _, data, offsets in pieces(column):
            sets, ends = distinct_per_text(*shingles(data, offsets))
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if b > a:
                    self.ids.append(ids[first + i])
                    hashes.append(sets[a:b])
                    bounds.append(bounds[-1] + int(b - a))
        self.sets = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.bounds = np.array(bounds)
        sizes = np.diff(self.bounds)
        windows = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        self.partitions = {}
        for window in np.unique(windows).tolist():
            members = np.flatnonzero(windows == window)
            lows = self._lows(members)
            order = np.argsort(lows, axis=1, kind="stable")
            values = np.take_along_axis(lows, order, axis=1)
            slots = 1 << max(16, len(members).bit_length() + 6)
            marks = np.zeros((COORDINATES, slots), bool)
            marks[np.arange(COORDINATES)[:, None], values & np.uint32(slots - 1)] = True
            self.partitions[window] = values, members[order], marks

    def _lows(self, members: np.ndarray) -> np.ndarray:
        high = (self.sets >> np.uint64(32)).astype(np.uint32)
        return np.stack([np.minimum.reduceat(high * factor, self.bounds[:-1])[members] for factor in _MULTIPLIERS])

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs in which a window of the text agrees with the item."""
        pairs = [np.zeros((0, 2), np.int64)]
        high = (hashes >> np.uint64(32)).astype(np.uint32)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        if not len(full) or not self.partitions:
            return pairs[0]
        smallest = min(self.partitions)
        counts = -(-sizes[full] // smallest)
        owner = np.repeat(full, counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = bounds[owner] + place * smallest
        # Blocks of each wider partition are pairs of the narrower one's, counted from the text's start.
        levels, window = [(smallest, None, owner)], smallest
        while window < max(self.partitions):
            heads = np.flatnonzero(place % 2 == 0)
            owner, place, window = owner[heads], place[heads] // 2, window * 2
            levels.append((window, heads, owner))
        for j, factor in enumerate(_MULTIPLIERS):
            lows = np.minimum.reduceat(high * factor, starts)
            for window, heads, owner in levels:
                if heads is not None:
                    lows = np.minimum.reduceat(lows, heads)
                if window not in self.partitions:
                    continue
                joined = lows.copy()
                same = owner[1:] == owner[:-1]
                joined[:-1][same] = np.minimum(lows[:-1], lows[1:])[same]
                values, items, marks = self.partitions[window]
                hit = np.flatnonzero(marks[j][joined & np.uint32(marks.shape[1] - 1)])
                left = np.searchsorted(values[j], joined[hit], "left")
                count = np.searchsorted(values[j], joined[hit], "right") - left
                if count.any():
                    at = np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)
                    pairs.append(np.stack([np.repeat(owner[hit], count), items[j][at]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item id, shingles of the item, shingles found) for every item contained in a row's text."""
        for first, _, data, offsets in pieces(column):
            hashes, bounds = shingles(data, offsets)
            last, present = -1, None
            for text, item in self.candidates(hashes, bounds).tolist():
                if text != last:
                    last, present = text, np.unique(hashes[bounds[text]:bounds[text + 1]])
                wanted = self.sets[self.bounds[item]:self.bounds[item + 1]]
                at = np.minimum(np.searchsorted(present, wanted), len(present) - 1)
                found = int((present[at] == wanted).sum())
                if 100 * found >= CONTAINED_PERCENT * len(wanted):
                    yield first + text, self.ids[item], len(wanted), found


def item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over ``items (item_id, text)``, each over about ``ITEMS_PER_BLOCK`` of them."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows])


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items found in documents: ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_found``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. A pair is
    returned when the document holds at least three quarters of the item's distinct five-word
    shingles. An item of fewer than five words matches only a document that consists of it; NULL
    and wordless texts match nothing. Repeated rows are each matched by themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, n_item_shingles long, n_found long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "n_item_shingles", "n_found"]
            for batch in batches:
                found = list(index.value.search(batch.column(1)))
                if found:
                    rows, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in columns)], names)

        found = found.unionByName(docs.mapInArrow(searched, schema))
    return found


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains none of the items."""
    docs = docs.withColumn("text", F.col("text").cast("string"))
    place = docs.columns.index("text")
    for block in item_blocks(items):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in index.value.search(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
