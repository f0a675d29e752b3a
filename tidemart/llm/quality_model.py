"""Document quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model is one lookup table per feature plus a few
tables over pairs of features. The tables are learned by boosting: in turn, feature by feature, a
shallow tree over the bins is fitted to what the model still gets wrong and added to that
feature's table. Scoring a document adds up one table entry per feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.shingles import distinct_per_text, pieces, shingles, word_spans

#: Labelled rows that training uses at most; with more, a share of them chosen by hash.
MAX_TRAINING_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES = 150, 0.1, 4

FEATURES = ("log_words", "word_length", "symbols", "punctuation", "capitals", "digits", "beyond_ascii",
            "line_length", "long_words", "repeated_shingles", "repeated_words", "exclamations")
_CLASSES = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbols": b"#*$%&|<>@^~_=+\\/{}[]", "punctuation": b".,;:?'\"()-", "capitals": range(65, 91),
    "digits": range(48, 58), "beyond_ascii": range(0xC0, 256), "exclamations": b"!", "lines": b"\n"}.items()}


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; empty and NULL texts have zeros."""
    out = [np.zeros((0, len(FEATURES)))]
    for first, last, data, offsets in pieces(column):
        starts, ends = word_spans(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        words = np.maximum(1, np.diff(bounds))
        size = np.maximum(1, np.diff(offsets))

        def total(values: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[at])

        share = {name: total(chars[data], offsets) / size for name, chars in _CLASSES.items()}
        hashes, parts = shingles(data, offsets)
        _, kept = distinct_per_text(hashes, parts)
        same = np.zeros(len(starts), bool)
        if len(starts) > 1:
            lengths = ends - starts
            same[1:] = (lengths[1:] == lengths[:-1]) & (data[starts[1:]] == data[starts[:-1]]) & (
                data[ends[1:] - 1] == data[ends[:-1] - 1])
        out.append(np.stack([
            np.log1p(np.diff(bounds)), total(ends - starts, bounds) / words, share["symbols"], share["punctuation"],
            share["capitals"], share["digits"], share["beyond_ascii"], np.log1p(size / (1 + share["lines"] * size)),
            total(ends - starts > 12, bounds) / words, 1 - np.diff(kept) / np.maximum(1, np.diff(parts)),
            total(same, bounds) / words, share["exclamations"]], axis=1))
    return np.concatenate(out)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Value of each bin after splitting the bins, best split first, into at most ``leaves`` ranges."""
    parts = [(0, len(gradient))]
    g, h = np.concatenate(([0], np.cumsum(gradient))), np.concatenate(([0], np.cumsum(weight)))

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)

    while len(parts) < leaves:
        best = max(((gain(a, c) + gain(c, b) - gain(a, b), a, c, b) for a, b in parts for c in range(a + 1, b)),
                   default=(0,))
        if best[0] <= 1e-9:
            break
        _, a, c, b = best
        parts.remove((a, b))
        parts += [(a, c), (c, b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return out


class AdditiveModel:
    """Lookup tables per feature and per chosen pair of features, and a base score."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        n = features.shape[1]
        self.edges = [np.unique(np.quantile(features[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(features)
                      else np.zeros(0) for i in range(n)]
        self.coarse = [e[::BINS // PAIR_BINS][:PAIR_BINS - 1] for e in self.edges]
        self.tables, self.pairs, self.pair_tables = np.zeros((n, BINS)), [], []
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return
        bins, score = self._bins(features, self.edges), np.full(len(labels), self.base)

        def boost(table: np.ndarray, codes: np.ndarray, grow) -> None:
            chance = 1 / (1 + np.exp(-score))
            sums = [np.bincount(codes, x, table.size) for x in (labels - chance, chance * (1 - chance))]
            step = RATE * grow(*sums)
            table.ravel()[:] += step
            score[:] += step[codes]

        for _ in range(ROUNDS):
            for i in range(n):
                boost(self.tables[i], bins[i], lambda g, h: _tree(g, h, LEAVES))
        coarse, chance = self._bins(features, self.coarse), 1 / (1 + np.exp(-score))

        def explained(pair: tuple[int, int]) -> float:
            codes = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]]
            g, h = (np.bincount(codes, x, PAIR_BINS ** 2) for x in (labels - chance, chance * (1 - chance)))
            return float((g ** 2 / (h + 1)).sum())

        self.pairs = sorted(combinations(range(n), 2), key=explained)[-PAIRS:]
        self.pair_tables = [np.zeros(PAIR_BINS ** 2) for _ in self.pairs]
        for _ in range(ROUNDS // 3):
            for (i, j), table in zip(self.pairs, self.pair_tables):
                boost(table, coarse[i] * PAIR_BINS + coarse[j], self._quadrants)

    @staticmethod
    def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A tree of depth two over a pair's grid: one split of the rows, then one of the columns in each half."""
        g, h = gradient.reshape(PAIR_BINS, -1), weight.reshape(PAIR_BINS, -1)
        rows = np.flatnonzero(np.diff(_tree(g.sum(1), h.sum(1), 2)))
        cut = int(rows[0]) + 1 if len(rows) else PAIR_BINS // 2
        halves = [np.tile(_tree(g[part].sum(0), h[part].sum(0), 2), (size, 1))
                  for part, size in ((slice(None, cut), cut), (slice(cut, None), PAIR_BINS - cut))]
        return np.concatenate(halves).ravel()

    @staticmethod
    def _bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, i], "left") for i, e in enumerate(edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for table, codes in zip(self.tables, self._bins(features, self.edges)):
            total += table[codes]
        if self.pairs:
            coarse = self._bins(features, self.coarse)
            for (i, j), table in zip(self.pairs, self.pair_tables):
                total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def features_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` for every row of ``docs (doc_id, text)``; NULL texts count as empty."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(measure(batch.column(1))), pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measured, "doc_id long, features array<double>")


def train(labelled: DataFrame) -> AdditiveModel:
    """Fit a model to ``labelled (features, label)``; rows whose label is NULL are ignored.

    About ``MAX_TRAINING_ROWS`` rows at most are used, chosen by a hash of the features, and
    reach Spark's driver. Without rows of both labels every score is the labels' share.
    """
    rows = labelled.where("label IS NOT NULL").select("features", F.col("label").cast("double"))
    share = MAX_TRAINING_ROWS / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = rows.collect()
    return AdditiveModel(np.array([r.features for r in sample]).reshape(-1, len(FEATURES)),
                         np.array([r.label for r in sample]))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``features_of``."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(scored, "doc_id long, score double")
