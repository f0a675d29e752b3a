"""Byte-pair encoding of texts by batched merge rounds over numpy arrays.

A batch of texts is cut into words as one array of code points, and words are recognised by a
64-bit hash. The words not met before lie in one flat array of symbols. Each round looks up the
ranks of all neighbouring pairs by binary search over the sorted keys of the vocabulary's
merges, and every word merges its lowest-ranked pair; words without a known pair are done.
Very long words, such as embedded base64 data, would need many rounds over all their symbols;
their ranks are kept from round to round, and a round touches only the places of one rank.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.shingles import POWERS, mix, pieces

WORD_END = "</w>"
REMEMBERED_WORDS = 2_000_000
LONG_WORD = 512
SPACE, LETTER, NUMBER, OTHER, MARK = range(5)
NO_RANK = np.iinfo(np.int64).max


def vocabulary_path(folder: str | None = None) -> str:
    """The word-based vocabulary in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _every_second(overlaps: np.ndarray) -> np.ndarray:
    """True for the pairs that merge, from the left, where True marks a pair that overlaps the one before.

    Pairs overlap in a run of one repeated symbol: every second one merges.
    """
    places = np.arange(len(overlaps))
    return (places - np.maximum.accumulate(np.where(overlaps, 0, places))) % 2 == 0


def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its kind, and its lower-case form without regard to neighbours."""
    surrogates = range(0xD800, 0xE000)
    every = "".join("\n" if i in surrogates else chr(i) for i in range(0x110000))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    kinds[surrogates.start:surrogates.stop] = MARK
    lower = np.frombuffer(every.replace("\u0130", "i").replace("Σ", "σ").lower().encode("utf-32-le"), np.uint32).copy()
    lower[surrogates.start:surrogates.stop] = surrogates
    return kinds, lower


class WordBpe:
    """Encoder and decoder for a vocabulary file with word ends and lower-cased text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as source:
            file = json.load(source)
        vocabulary = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = np.full(max(*vocabulary.values(), *self.special.values()) + 1, None, object)
        for text, number in (vocabulary | self.special).items():
            self.tokens[number] = text
        self.size = len(self.tokens)
        letters = _byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters])
        self.final = np.array([vocabulary[x + WORD_END] for x in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        order = np.argsort(keys)
        self.pairs, self.keys, self.ranks = keys, keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        # Lone surrogates cannot occur in a text, so they can stand for the vocabulary's marks.
        self.marks = {text: chr(0xD800 + i) for i, text in enumerate(self.special)}
        self.kinds, self.lower = _letter_tables()
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = self.ids = np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring symbols, NO_RANK where the vocabulary does not merge it."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge_long(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Merge words of many symbols in place; True for each place whose symbol remains.

        A heap holds the ranks that occur, with the places of their pairs. Each round merges all
        pairs of the lowest rank and looks up only the pairs beside them. Places that changed
        since they were noted are recognised by their symbols.
        """
        count = len(symbols)
        ends = np.append(owner[1:] != owner[:-1], True)
        after = np.where(ends, count, np.arange(1, count + 1))
        before = np.append(np.where(np.append(True, ends[:-1]), count, np.arange(-1, count - 1)), count)
        now = np.append(symbols, -1)
        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def note(places: np.ndarray) -> None:
            places = places[after[places] < count]
            ranks = self.rank(now[places], now[after[places]])
            order = np.argsort(ranks, kind="stable")[:np.count_nonzero(ranks != NO_RANK)]
            ranks, places = ranks[order], places[order]
            heads = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[:len(ranks)]).tolist()
            for head, end in zip(heads, [*heads[1:], len(ranks)]):
                rank = int(ranks[head])
                if rank not in waiting:
                    waiting[rank] = []
                    heapq.heappush(heap, rank)
                waiting[rank].append(places[head:end])

        note(np.arange(count))
        while heap:
            rank = heapq.heappop(heap)
            left, right = divmod(int(self.pairs[rank]), self.size)
            places = np.unique(np.concatenate(waiting.pop(rank)))
            places = places[now[places] == left]
            places = places[now[after[places]] == right]
            if left == right and len(places):
                places = places[_every_second(np.append(False, after[places[:-1]] == places[1:]))]
            second = after[places]
            following = after[second]
            now[places], now[second] = self.merged[rank], -1
            after[places], before[following] = following, places
            beside = before[places]
            note(np.concatenate((places, beside[beside < count])))
        symbols[:] = now[:-1]
        return symbols >= 0

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words given as UTF-8 bytes one after the other, and how many each word has."""
        count = len(sizes)
        symbols = self.inner[data]
        symbols[np.cumsum(sizes) - 1] = self.final[data[np.cumsum(sizes) - 1]]
        owner = np.repeat(np.arange(count), sizes)
        long = np.repeat(sizes > LONG_WORD, sizes)
        long_symbols, long_owner = symbols[long], owner[long]
        stays = self.merge_long(long_symbols, long_owner) if len(long_symbols) else slice(None)
        done_symbols, done_owner = [long_symbols[stays]], [long_owner[stays]]
        symbols, owner = symbols[~long], owner[~long]
        while len(symbols):
            ranks = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NO_RANK)
            ranks = np.append(ranks, NO_RANK)
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(heads, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(ranks, heads), sizes)
            done = lowest == NO_RANK
            done_symbols.append(symbols[done])
            done_owner.append(owner[done])
            chosen = (ranks == lowest) & ~done
            chosen &= _every_second(chosen & np.append(False, chosen[:-1]))
            symbols[chosen] = self.merged[ranks[chosen]]
            stays = ~done & ~np.append(False, chosen[:-1])
            symbols, owner = symbols[stays], owner[stays]
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=count)

    def split(self, points: np.ndarray) -> np.ndarray:
        """The place of each word's first code point, for lower-cased text.

        Words are runs of letters, single numbers, runs of other characters, and the endings
        's 't 're 've 'm 'll 'd where an apostrophe does not continue a run.
        """
        kinds = self.kinds[points]
        before = np.concatenate(([SPACE], kinds[:-1]))
        first = (kinds != SPACE) & ((kinds != before) | (kinds == NUMBER) | (kinds == MARK))
        for quote in np.flatnonzero((points == ord("'")) & (before != OTHER)).tolist():
            ending = points[quote + 1:quote + 3].tobytes().decode("utf-32-le", "surrogatepass")
            length = 1 if ending[:1] in ("s", "t", "m", "d") and ending else 2 if ending in ("re", "ve", "ll") else 0
            if length:
                first[quote + 1] = False
                if quote + 1 + length < len(points):
                    first[quote + 1 + length] |= kinds[quote + 1 + length] != SPACE
        return np.flatnonzero(first)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bounds of each text's part."""
        clean = []
        for text in texts:
            if "<|" in text:
                for mark, letter in self.marks.items():
                    text = text.replace(mark, letter)
            clean.append(unicodedata.normalize("NFC", text).replace("\u0130", "i\u0307"))
        joined = "\n".join([*clean, ""])
        points = self.lower[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = self.split(points)
        # A word ends before the next one or at white space, whichever comes first.
        blank = np.flatnonzero(self.kinds[points] == SPACE)
        ends = np.minimum(np.append(starts[1:], len(points)), blank[np.searchsorted(blank, starts)]) if len(starts) else starts
        POWERS.until(len(points))
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * POWERS.up[:len(points)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * POWERS.down[starts] + (ends - starts).astype(np.uint64))
        at = self._find(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            if len(self.hashes) > REMEMBERED_WORDS:
                self.forget()
                new = np.arange(len(hashes))
            _, one = np.unique(hashes[new], return_index=True)
            one = new[one]
            self._learn(hashes[one], points, starts[one], ends[one])
            at = self._find(hashes)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in clean)]))
        lengths = self.lengths[at]
        return self.ids[_ranges(self.starts[at], lengths)], np.concatenate(([0], np.cumsum(lengths)))[bounds]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among those remembered, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def _learn(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words given by their places in ``points`` and remember them, sorted by hash."""
        marks = self.kinds[points[starts]] == MARK
        plain, sizes = points[_ranges(starts[~marks], (ends - starts)[~marks])], (ends - starts)[~marks]
        ids, lengths = np.zeros(0, np.int64), np.ones(len(starts), np.int64)
        if len(plain):
            width = 1 + (plain >= 0x80) + (plain >= 0x800) + (plain >= 0x10000)
            data = np.frombuffer(plain.tobytes().decode("utf-32-le").encode(), np.uint8)
            ids, lengths[~marks] = self.merge(data, np.add.reduceat(width, np.cumsum(sizes) - sizes))
        places = np.empty(len(starts), np.int64)
        places[~marks] = np.cumsum(lengths[~marks]) - lengths[~marks]
        places[marks] = len(ids) + np.arange(marks.sum())
        special = np.array(list(self.special.values()), np.int64)[points[starts[marks]].astype(np.int64) - 0xD800]
        order = np.argsort(all_hashes := np.concatenate((self.hashes, hashes)), kind="stable")
        self.starts = np.concatenate((self.starts, len(self.ids) + places))[order]
        self.lengths = np.concatenate((self.lengths, lengths))[order]
        self.ids = np.concatenate((self.ids, ids, special))
        self.hashes = all_hashes[order]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` with a space between them, marks included."""
        return " ".join(self.tokens[ids])


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def _encoded(batch: pa.RecordBatch, column: int, bpe: WordBpe) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch of bounded size, each with its ids and bounds."""
    for first, last, _, _ in pieces(batch.column(column)):
        texts = batch.column(column).slice(first, last - first).fill_null("")
        yield first, last, *bpe.encode(texts.to_pylist())


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``docs``, replacing a column of that name.

    All rows and other columns stay. NULL and empty texts have no ids. Very long texts are encoded
    whole, at a cost that grows with their length also where no white space divides them.
    """
    path = vocabulary or vocabulary_path()
    docs = docs.drop("token_ids").withColumn("text", F.col("text").cast("string"))
    place = docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, bounds in _encoded(batch, place, load(path)):
                rows = batch.slice(first, last - first)
                tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, tokens], names=[*batch.schema.names, "token_ids"])

    return docs.mapInArrow(encoded, docs.withColumn("token_ids", F.lit(None).cast("array<int>")).schema)


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode ``docs (doc_id, text)``: token count and digests of ids and decoded text.

    The ids are digested as little-endian unsigned 32-bit integers, the text as UTF-8. One row
    per input row; NULL and empty texts have no tokens and decode to an empty text.
    """
    path = vocabulary or vocabulary_path()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, bounds in _encoded(batch, 1, load(path)):
                parts = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array([hashlib.sha256(p.astype("<u4").tobytes()).hexdigest() for p in parts], pa.string()),
                    pa.array([hashlib.sha256(load(path).decode(p).encode()).hexdigest() for p in parts], pa.string()),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
