"""Hash trees and proofs against a plain version, on invented rows."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from tidemart.llm import merkle_manifest


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _climb(nodes):
    """Root of ``nodes``, and for each of them the digests before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // 8 * 8
            path.append((nodes[first:i], nodes[i + 1:first + 8]))
        nodes = [_hash("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def _expected(rows):
    by_lang = {}
    for doc_id, lang, leaf, received in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        by_lang.setdefault(lang, []).append((doc_id, leaf, received))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _climb([leaf for _, leaf, _ in by_lang[lang]]) for lang in langs}
    root, tops = _climb([trees[lang][0] for lang in langs])
    for lang, top in zip(langs, tops):
        for (doc_id, leaf, received), path in zip(by_lang[lang], trees[lang][1]):
            node = received
            for before, after in path + top:
                node = _hash("".join([*before, node, *after]))
            yield doc_id, leaf, trees[lang][0], root, "".join(x for b, a in path + top for x in b + a), node


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    sizes = {None: 1, "": 8, "de": 9, "en": 700, "fr": 65, "é": 2, "zz": 64, "a": 3, "b": 1, "c": 1}
    rows = [(i * 7 % 1000, lang, _hash(f"{lang}{i}"), _hash(f"{lang}{i}" if i % 3 else "changed"))
            for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", _hash("x"), _hash("x")), rows[5], rows[5]]
    entries = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, lang string, leaf string, received string, place int")
    got = Counter((*r[:4], r.proof.hex(), r.folded_root) for r in merkle_manifest.prove(entries.repartition(5), height).collect())
    assert got == Counter(_expected(rows))


def test_few_rows_and_leaf_digests(spark):
    docs = spark.createDataFrame([(7, None, "é", "")], "doc_id long, lang string, text string, source string")
    leaf = merkle_manifest.leaf_digest("doc_id", "source", "lang", "text")
    entries = docs.select("doc_id", "lang", leaf.alias("leaf"), leaf.alias("received"))
    expected = _hash("1:70:-2:é")
    assert [tuple(r) for r in merkle_manifest.prove(entries).collect()] == [(7, expected, expected, expected, b"", expected)]
    assert merkle_manifest.prove(entries.limit(0)).count() == 0
