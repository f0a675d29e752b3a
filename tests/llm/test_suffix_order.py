"""Deep-shallow order of strings against Python's own sorting."""

from __future__ import annotations

import numpy as np
import pytest

from tidemart.llm.suffix_order import order_strings, trie_order


@pytest.mark.parametrize("seed", range(40))
def test_order_and_equal_neighbours(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 3, 60).astype(np.uint8)
    data = np.concatenate([np.where(rng.random(60) < 0.02, 9, base) for _ in range(rng.integers(1, 12))]).astype(np.uint8)
    starts = rng.permutation(len(data) - 29)[:rng.integers(0, len(data))]
    order, same = order_strings(data, starts, 30)
    strings = [data[at:at + 30].tobytes() for at in starts[order]]
    assert sorted(order) == list(range(len(starts)))
    assert strings == sorted(strings)
    assert same.tolist() == [i > 0 and strings[i] == strings[i - 1] for i in range(len(strings))]


def test_equal_strings_share_a_leaf():
    assert trie_order([b"bb", b"ab", b"bb", b"ba", b"ab"]) == [[1, 4], [3], [0, 2]]
