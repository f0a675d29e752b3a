"""Packing of documents into sequences, on invented texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tidemart.llm import packing, word_bpe


def _padding(length):
    return 0 if length & (length - 1) == 0 else packing.CAPACITY - length


def test_windows_hold_every_token_once_with_little_padding():
    rng = random.Random(3)
    for n, most in ((0, 1), (1, 1), (1, 2047), (3, 900), (40, 2047), (300, 300), (700, 2047)):
        lengths = [rng.randint(1, most) for _ in range(n)]
        windows, left = packing.fill(lengths)
        assert not left
        parts = defaultdict(list)
        for window in windows:
            assert 0 < sum(length for _, _, length in window) <= packing.CAPACITY
            for piece, start, length in window:
                parts[piece].append((start, length))
        for piece, length in enumerate(lengths):
            end = 0
            for start, size in sorted(parts[piece]):
                assert start == end and size > 0
                end += size
            assert end == length
        padding = sum(_padding(sum(length for _, _, length in window)) for window in windows)
        assert padding <= 0.03 * sum(lengths), (n, most, padding)


def test_differencing_balances_windows():
    sizes = [(i * 7919) % 997 + 1 for i in range(400)]
    over, groups = packing.differencing(sizes, 40)
    assert over == 0 and sorted(i for group in groups for i in group) == list(range(400))
    sums = [sum(sizes[i] for i in group) for group in groups]
    assert max(sums) - min(sums) <= 0.01 * max(sums)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_sequences_give_back_the_documents(spark):
    texts = [None, "", "one", "Many words " * 3_000, "some more text. " * 40] + [f"text {i} " * (i % 90) for i in range(300)]
    rows = [(i if i != 2 else None, text, 5) for i, text in enumerate(texts)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in got:
        documents[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
        assert len(row.ids) == 4 * row.length
    bpe = word_bpe.load(word_bpe.vocabulary_path())
    assert len(documents) == len(texts)
    for doc_id, text, _ in rows:
        ids = b"".join(row.ids for row in sorted(documents[doc_id], key=lambda row: row.start))
        expected = [*bpe.encode([text or ""])[0].tolist(), packing.END_OF_TEXT]
        assert np.frombuffer(ids, "<u4").tolist() == expected and documents[doc_id][0].doc_tokens == len(expected)
    for pieces in sequences.values():
        end = 0
        for row in sorted(pieces, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= packing.CAPACITY
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
