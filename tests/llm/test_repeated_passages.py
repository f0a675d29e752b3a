"""Removal of repeated strings against a brute-force scan, on invented texts."""

from __future__ import annotations

import random

import numpy as np

from tidemart.llm.repeated_passages import remove_repeats, stretches


def _expected(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                removed[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        spans = sum(r and not (i and removed[i - 1]) for i, r in enumerate(removed))
        out.append((doc_id, len(data), sum(removed), spans, bytes(b for b, r in zip(data, removed) if not r)))
    return out


def test_every_later_copy_of_a_string_is_removed(spark):
    rng = random.Random(3)

    def text(n):
        return "".join(rng.choice("abc déf\n") for _ in range(n))

    passage = text(160)
    rows = [(9, text(50) + passage + text(30)), (2, passage[:99]), (3, passage[:100]), (4, text(70) + passage[20:150] + text(9)),
            (5, "a" * 120), (6, "ab" * 90), (7, None), (8, ""), (10, passage + text(40) + passage), (None, passage), (11, text(3000))]
    rows += [(12, rows[-1][1]), (13, rows[-1][1][:900] + "x" + rows[-1][1][900:])]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, row int").repartition(4)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0)) == _expected(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_copies_with_small_changes_in_whole_and_in_divided_groups(spark):
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(700))
    rows = []
    for doc_id in range(60):
        copy = list(passage[rng.randrange(300):])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "X"
        rows.append((doc_id, "".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for block_rows in (3, 20_000):
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, block_rows).collect()]
        assert sorted(got) == _expected(rows)


def test_blocks_of_a_very_long_text_give_each_string_one_stretch():
    data = np.random.default_rng(1).integers(0, 4, 2_500_000).astype(np.uint8)
    starts, counts = (np.concatenate(part) for part in list(zip(*stretches(data)))[2:])
    assert starts[0] == 0 and (starts[1:] == starts[:-1] + counts[:-1]).all()
    assert starts[-1] + counts[-1] == len(data) - 99 and counts.max() <= 81
