"""Words and five-word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are maximal runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. They are hashed from the UTF-8
bytes of a whole batch with prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
PIECE_BYTES = 2_000_000

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_codes(fold_case: bool) -> np.ndarray:
    """One random-looking 64-bit code per byte value; A-Z may share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_FOLDED = byte_codes(fold_case=True)


class Powers:
    """Powers of an odd 64-bit base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def until(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, PIECE_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)


POWERS = Powers()


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hash sums before each byte, and after the last."""
    POWERS.until(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * POWERS.up[:len(data)], out=sums[1:])
    return sums


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL is an empty text."""
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of at most ``limit`` bytes (or one row), each with its bytes and offsets."""
    if not len(column):
        return
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses a text's end."""
    dark = np.concatenate(([False], ~_WHITE[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    inner = dark[1:-1]
    starts = np.flatnonzero(inner & (~dark[:-2] | cut[:-1]))
    ends = np.flatnonzero(inner & (~dark[2:] | cut[1:])) + 1
    return starts, ends


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles in text order, and the bounds of each text's part.

    A text of one to four words has one shingle, its whole word sequence; a text
    without words has none.
    """
    starts, ends = word_spans(data, offsets)
    POWERS.until(WORDS_PER_SHINGLE)  # texts may all be empty
    sums = prefix_sums(data, _FOLDED)
    words = mix((sums[ends] - sums[starts]) * POWERS.down[starts] + (ends - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, offsets)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    total = np.minimum(left, WORDS_PER_SHINGLE).astype(np.uint64)
    for j in range(WORDS_PER_SHINGLE):
        part = words[j:] * POWERS.up[j + 1]
        total[:len(part)] += np.where(left[:len(part)] > j, part, np.uint64(0))
    first = np.zeros(len(words) + 1, bool)
    first[bounds[:-1]] = True
    chosen = (left >= WORDS_PER_SHINGLE) | first[:-1]
    before = np.concatenate(([0], np.cumsum(chosen)))
    return mix(total[chosen]), before[bounds]


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes sorted and without repeats within each text, and the new bounds."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    before = np.concatenate(([0], np.cumsum(new)))
    return hashes[new], before[bounds]
