"""Packing of tokenised documents into training sequences of one length with little padding.

Documents are packed where they are read, a few hundred thousand tokens at a time, so nothing is
shuffled. A document that is longer than a sequence fills as many as it can and is cut small for the
rest; these small pieces later even out the others. All other pieces are dealt over the windows by
multiway differencing (Karmarkar and Karp), in its balanced form: partial partitions start with one piece
a window, pieces of similar length together, and those with the largest imbalance are merged so that the
fullest window of one meets the emptiest of the other, which leaves windows of nearly equal length. While one exceeds the capacity, long pieces are halved, and when all are small, further windows
take what is too much. Sequences whose length is a power of two need no padding, so the last tokens of a
task fill windows of such lengths.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.shingles import pieces
from tidemart.llm.word_bpe import load, vocabulary_path

CAPACITY = 2048
END_OF_TEXT = 1
#: Windows that are filled together.
WINDOWS = 128
#: Length of the pieces that the rest of a long document is cut into.
SMALL_PIECE = 128
#: Tokens a window that are left free at first, as windows are only nearly equal.
MARGIN = 6
#: Sequence numbers of a task start at its partition's number times this.
_PER_PARTITION = 1 << 33

RESULT = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Parts of pieces in one sequence: piece, start in it, length.
Window = list[tuple[int, int, int]]
_NAMES = [column.split(" ")[0] for column in RESULT.split(", ")]


def differencing(sizes: list[int], windows: int, capacity: int | None = None) -> tuple[int, list[list[int]]]:
    """Deal items over ``windows`` groups of nearly equal sums.

    Returns by how much the groups exceed ``capacity`` together, and if they do not, the items of each group.
    """
    order = np.argsort(np.array(sizes, np.int64), kind="stable")
    items = np.append(np.full(-len(order) % windows, -1), order)  # -1: no item
    sums = np.append(np.array(sizes, np.int64), 0)[items].reshape(-1, windows)
    heap = [(int(row[0] - row[-1]), i, row, items[i * windows:(i + 1) * windows]) for i, row in enumerate(sums)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap), heapq.heappop(heap)
        total = first[2] + second[2][::-1]
        order = np.argsort(total, kind="stable")
        total = total[order]
        heapq.heappush(heap, (int(total[0] - total[-1]), made, total, (first, second, order)))
        made += 1
    groups: list[list[int]] = [[] for _ in range(windows)]
    over = int(np.maximum(heap[0][2] - capacity, 0).sum()) if heap and capacity is not None else 0
    if over:
        return over, []
    # Follow each merge back to the items: window i of a partition lies in group ``at[i]``.
    rest = [(heap[0], np.arange(windows))] if heap else []
    while rest:
        (*_, merged), at = rest.pop()
        if isinstance(merged, np.ndarray):
            for group, item in zip(at.tolist(), merged.tolist()):
                if item >= 0:
                    groups[group].append(item)
        else:
            first, second, order = merged
            before = np.empty(windows, np.int64)
            before[order] = at
            rest += [(first, before), (second, before[::-1])]
    return 0, groups


def fill(lengths: list[int], last: bool = True, capacity: int = CAPACITY) -> tuple[list[Window], Window]:
    """Windows of at most ``capacity`` tokens for pieces of these lengths, and what is left over.

    What the windows of full length cannot hold fills shorter ones if these are the ``last`` pieces, and is left
    over otherwise.
    """
    parts = [(length, piece, 0) for piece, length in enumerate(lengths)]
    shorter: list[Window] = []
    left: Window = []

    def take(size: int) -> Window:
        """Remove ``size`` tokens from the ends of the longest parts."""
        taken = []
        while size:
            length, piece, start = parts.pop(max(range(len(parts)), key=lambda i: parts[i][0]))
            end = min(size, length)
            taken.append((piece, start + length - end, end))
            if end < length:
                parts.append((length - end, piece, start))
            size -= end
        return taken

    def set_aside(size: int) -> None:
        if last:
            shorter.extend(take(1 << power) for power in range(size.bit_length()) if size >> power & 1)
        else:
            left.extend(take(size))

    windows = sum(lengths) // (capacity - MARGIN)
    set_aside(sum(lengths) - windows * (capacity - MARGIN))
    while windows:
        over, groups = differencing([length for length, _, _ in parts], windows, capacity)
        if not over:
            return shorter + [[(parts[i][1], parts[i][2], parts[i][0]) for i in group] for group in groups if group], left
        parts.sort(reverse=True)
        if parts[0][0] > SMALL_PIECE:
            # Long parts balance badly: halve the longest ones.
            longest = max(1, len(parts) // 4)
            parts = [half for length, piece, start in parts[:longest] for half in (
                (length - length // 2, piece, start), (length // 2, piece, start + length - length // 2)) if half[0]] + parts[longest:]
        else:
            set_aside(over)
    return shorter, left


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack the documents of ``docs (doc_id, text)`` into sequences of at most ``CAPACITY`` tokens.

    Each document's tokens are followed by ``END_OF_TEXT``. Returns a row for each piece of a document:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens`` (of the whole document),
    ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    A NULL or empty text consists of its end mark alone. Rows with a NULL or repeated doc_id are documents of their
    own. Other columns are ignored. A document's tokens are held whole by its task. Sequences depend on the order
    in which rows are read, so ``docs`` should come from stored files.
    """
    path = vocabulary or vocabulary_path()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() * _PER_PARTITION
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start and size of the document, tokens
        rows: list[tuple] = []

        def add(window: list[tuple[int | None, int, int, np.ndarray]]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, size, ids in window:
                rows.append((doc_id, start, len(ids), size, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def deal(last: bool) -> None:
            def parts_of(window: Window) -> list[tuple[int | None, int, int, np.ndarray]]:
                return [(waiting[i][0], waiting[i][1] + start, waiting[i][2], waiting[i][3][start:start + length])
                        for i, start, length in window]

            windows, left = fill([len(ids) for *_, ids in waiting], last)
            for window in windows:
                add(parts_of(window))
            waiting[:] = parts_of(left)

        def batch_of_rows() -> pa.RecordBatch:
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, _NAMES)

        tokens = 0
        for batch in batches:
            for first, last, _, _ in pieces(batch.column(1)):
                texts = batch.column(1).slice(first, last - first).fill_null("").to_pylist()
                ids, bounds = load(path).encode(texts)
                for doc_id, a, b in zip(batch.column(0).slice(first, last - first).to_pylist(), bounds[:-1], bounds[1:]):
                    document = np.append(ids[a:b], END_OF_TEXT).astype("<u4")
                    size, whole = len(document), len(document) // CAPACITY * CAPACITY
                    for start in range(0, whole, CAPACITY):
                        add([(doc_id, start, size, document[start:start + CAPACITY])])
                    step = SMALL_PIECE if whole else CAPACITY
                    waiting += [(doc_id, start, size, document[start:start + step]) for start in range(whole, size, step)]
                    tokens += size - whole
                    if tokens >= WINDOWS * CAPACITY:
                        deal(last=False)
                        tokens = sum(len(ids) for *_, ids in waiting)
                if rows:
                    yield batch_of_rows()
        deal(last=True)
        if rows:
            yield batch_of_rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, RESULT)
