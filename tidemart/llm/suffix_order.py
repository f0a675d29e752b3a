"""Order of many equally long strings by deep-shallow suffix sorting.

Multikey quicksort orders the strings to a shallow depth, with eight bytes as one symbol and all
groups of a level at once. Groups whose members still agree there have long common prefixes; each
is ordered by a blind trie, which compares a new string with a single stored one.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 8
SHALLOW = 3 * SYMBOL


def _symbols(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, padded with zeros at the end."""
    padded = np.concatenate((data, np.zeros(SYMBOL - 1, np.uint8)))
    out = np.zeros(len(data), np.uint64)
    for i in range(SYMBOL):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def trie_order(strings: list[bytes]) -> list[list[int]]:
    """Places of equally long strings in ascending order, those of equal strings together.

    An inner node is (depth, children by the byte there), a leaf is (-1, string, places). The way
    down reads only the bytes at which stored strings branch; the leaf it ends at shows where the
    new string really parts from them.
    """
    root: tuple = (-1, strings[0], [0])
    for i in range(1, len(strings)):
        string, node = strings[i], root
        while node[0] >= 0:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[1] == string:
            node[2].append(i)
            continue
        stored = node[1]
        differing = int.from_bytes(stored, "big") ^ int.from_bytes(string, "big")
        depth = len(string) - (differing.bit_length() + 7) // 8
        above, node = None, root
        while 0 <= node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        leaf = (-1, string, [i])
        if node[0] == depth:
            node[1][string[depth]] = leaf
            continue
        branch = (depth, {stored[depth]: node, string[depth]: leaf})
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] < 0:
            ordered.append(node[2])
        else:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return ordered


def order_strings(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending order of the ``length``-byte strings at ``starts``, and which equal their predecessor.

    ``length`` must exceed ``SHALLOW``, and every string must end within ``data``.
    """
    order, same = np.arange(len(starts)), np.ones(len(starts), bool)
    same[:1] = False
    symbols = _symbols(data)
    unsettled = np.arange(len(starts))
    for depth in range(0, SHALLOW, SYMBOL):
        group = np.cumsum(~same)[unsettled]
        symbol = symbols[starts[order[unsettled]] + depth]
        moved = np.lexsort((symbol, group)) if depth else np.argsort(symbol)
        order[unsettled] = order[unsettled[moved]]
        symbol = symbol[moved]
        same[unsettled[1:]] &= symbol[1:] == symbol[:-1]
        unsettled = np.flatnonzero(same | np.append(same[1:], False))
    bounds = np.append(np.flatnonzero(~same[unsettled]), len(unsettled)).tolist()
    text, places = data.tobytes(), starts[order[unsettled]].tolist()
    moved, heads = list(range(len(unsettled))), []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        classes = trie_order([text[at + SHALLOW:at + length] for at in places[begin:end]])
        if len(classes) > 1:
            head = begin
            for members in classes:
                heads.append(head)
                moved[head:head + len(members)] = [begin + member for member in members]
                head += len(members)
    order[unsettled] = order[unsettled[np.array(moved, np.int64)]]
    same[unsettled[np.array(heads, np.int64)]] = False
    return order, same
