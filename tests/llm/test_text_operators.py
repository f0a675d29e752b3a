"""Text operators against brute-force versions, on invented rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers

from tidemart.llm import decontamination, near_duplicates, quality_rules, secret_scan, shingles, token_ledger, word_bpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _shingles(text):
    words = WORD.findall(_lower(text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def _text(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, edited copies, chains of edits, a shared passage, odd rows."""
    base = _text(1, 120)
    rows = [None, "", " \n\t", "one two", "ONE  two", "one two three", base, base.upper(), base + " "]
    words = base.split()
    rows += [" ".join(words[:i] + ["edited"] + words[i + 1:]) for i in range(0, 120, 7)]
    chain = _text(2, 100).split()
    for i in range(12):
        chain[i * 8] = f"step{i}"
        rows.append(" ".join(chain))
    passage = _text(3, 40)
    rows += [f"{passage} {_text(10 + i, 60 + i)}" for i in range(25)]
    rows += [_text(99, 4000), _text(99, 4001), "x" * 20_000, "é ü\x0b中文 \x1c a b c d"]
    return [(i, text, "extra") for i, text in enumerate(rows)]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {i: _shingles(text) for i, text, _ in texts}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    docs = spark.createDataFrame(texts, "doc_id long, text string, node string").repartition(3)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_first_batch_may_hold_only_empty_texts(monkeypatch):
    monkeypatch.setattr(shingles, "POWERS", shingles.Powers())
    hashes, bounds = shingles.shingles(*shingles.utf8(pa.array(["", None])))
    assert not len(hashes) and bounds.tolist() == [0, 0, 0]


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")],
                                 "doc_id long, text string")
    got = Counter(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == Counter({(None, 2, None, True): 1, (4, 2, 4, True): 1, (7, 2, 4, False): 2})
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_quality_measures_and_verdicts(spark):
    clean = [" ".join(f"word{(i * 37 + j * j) % 977}" for j in range(60)) + "." for i in range(40)]
    noisy = [" ".join(f"item{(i + j) % 50}###" for j in range(45)) for i in range(5)]
    odd = [None, "", "a " * 40, " line\nline \nline\n\n line", _text(5, 30) + " " + _text(5, 9), "$" * 5000]
    rows = [(i, text, 1) for i, text in enumerate(clean + noisy + odd)]
    got = {r.doc_id: r for r in quality_rules.judge(
        spark.createDataFrame(rows, "doc_id long, text string, extra int")).collect()}
    for i, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)), text[:60]
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert all(got[i].kept for i in range(40)) and not any(got[i].kept for i in range(40, 45))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judge(empty).count() == 0
    clashing = spark.createDataFrame([("a b", "x", "y", "z")], "text string, base_failed string, n_words string, vote_symbols string")
    assert [(r.base_failed, r.n_words, r.kept) for r in quality_rules.judge(clashing).collect()] == [(True, 2, False)]


def test_secrets_by_pattern_and_by_token_efficiency():
    path = secret_scan.vocabulary_path()
    # All of these credentials are made up for the test.
    random = "q7Zx9LkV2mWp4RtY8uJn3BvC"
    cases = {
        "Password = 'hunter2hunter2'": [("assign", 0, 26)],
        "secret: token: abcdefghijklmn": [],
        "password=short": [],
        f"é key AKIA{'Z' * 14} AKIAZZ": [("access", 6, 24)],
        "id 0123456789abcdef0": [("hex", 3, 20)],
        f"see {random}.": [("random", 4, 28)],
        "123e4567-e89b-12d3-a456-426614174000": [],
        "internationalisation-of-documentation": [],
    }
    for text, spans in cases.items():
        assert secret_scan.find_secrets(text, path) == spans, text
    text = f"a {random} b password: abcdefabcdefabcdef"
    assert secret_scan.mask(text, secret_scan.find_secrets(text, path)) == "a [secret] b [secret]"


def test_random_strings_joined_to_words_are_found():
    path = secret_scan.vocabulary_path()
    # These credentials are made up for the test.
    random, other = "mWpLkVRtYq7uJnBvCxZsGh4d", "HdkQzPvXw5TnBsLyRmJc"
    masked = lambda text: secret_scan.mask(text, secret_scan.find_secrets(text, path))
    link = "com/documents/international/reports/download/"
    assert masked(f"see {link}{random}/index, {link}{other}") == f"see {link}[secret]/index, {link}[secret]"
    for text in [f"authorization_header_value={other}", f"objects/0123456789abcdef0/{random}", f"{random}/0123456789abcdef0",
                 f"{link}{random}/international/documents/{other}"]:
        assert random not in masked(text) and other not in masked(text), text
    for text in ["com/documents/international/reports/2024/01/05/12/30/download/information",
                 "international/documents/information/123e4567-e89b-12d3-a456-426614174000/reports/download"]:
        assert secret_scan.find_secrets(text, path) == [], text


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, None, None), (None, "", 2), (3, "token=abcdefghijkl", 3), (3, "token=abcdefghijkl", 3)]  # made up
    docs = spark.createDataFrame(rows, "secrets long, text string, start int")
    assert [tuple(r) for r in secret_scan.mask_secrets(docs).collect()] == [
        (1, None, None), (None, "", 2), (3, "[secret]", 3), (3, "[secret]", 3)]


def test_word_encoding_equals_the_tokenizer_library(spark):
    path = word_bpe.vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["", "  ", "It'LL be 'sad' !'s a's's x'", "<|endoftext|>a<|startoftext|>", "aaaaaaaaaaaaa aaaa", "ΑΣ ΣΑΣ İi",
           "été Ⅷ ½ ०१", "a\x1cb\x85c\xa0d", "中文 😀👍🏽", "-" * 300, "\x00", "ab" * 4000, None]
    ours = word_bpe.load(path)
    for text in odd:
        ids, _ = ours.encode([text or ""])
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert ours.decode(ids) == library.decode(expected, skip_special_tokens=False)
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(odd)], "text string, token_ids int")
    got = word_bpe.encode(docs).collect()
    assert [r.token_ids for r in got] == [library.encode(t or "", add_special_tokens=False).ids for t in odd]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "ab", "a", "aeé日ß", "-=_/", "ABCdef+/"])
def test_long_unbroken_words_have_the_ids_of_the_library(letters):
    path = word_bpe.vocabulary_path()
    library, ours = tokenizers.Tokenizer.from_file(path), word_bpe.load(path)
    chosen = random.Random(letters)
    words = ["".join(chosen.choices(letters, k=n)) for n in (word_bpe.LONG_WORD, word_bpe.LONG_WORD + 1, 3001, 20_000)]
    text = f"{' '.join(words)} short words {words[1]}"
    assert ours.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_very_long_word_takes_rounds_by_rank_and_not_by_length(monkeypatch):
    ours = word_bpe.WordBpe(word_bpe.vocabulary_path())
    looked_up, rank = [], ours.rank
    monkeypatch.setattr(ours, "rank", lambda left, right: looked_up.append(len(left)) or rank(left, right))
    ours.encode(["".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=160_000))])
    assert sum(looked_up) < 4 * 160_000


def test_contained_items_match_exact_containment(spark):
    items = [(i, _text(200 + i, n)) for i, n in enumerate([3, 5, 9, 12, 30, 55, 130, 0])] + [(8, None)]
    docs = [(0, None), (1, ""), (2, items[0][1]), (3, _text(1, 300))]
    for i, (_, text) in enumerate(items[1:7]):
        words = text.split()
        docs.append((10 + i, f"{_text(50 + i, 700)} {text.upper()} {_text(70 + i, 900)}"))
        docs.append((20 + i, f"{_text(50 + i, 41)} {' '.join(words[:len(words) * 9 // 10])} {_text(70 + i, 33)}"))
        docs.append((30 + i, f"{_text(50 + i, 41)} {' '.join(words[:len(words) // 2])} {_text(70 + i, 33)}"))
    expected = set()
    for d, text in docs:
        for i, item in items:
            wanted, found = _shingles(item), _shingles(item) & _shingles(text)
            if wanted and 100 * len(found) >= 75 * len(wanted):
                expected.add((d, i, len(wanted), len(found)))
    corpus = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in decontamination.contained_items(corpus, benchmark).collect()} == expected
    clean = {r.doc_id for r in decontamination.without_contaminated(corpus, benchmark).collect()}
    assert clean == {d for d, _ in docs} - {d for d, *_ in expected}
    assert decontamination.contained_items(corpus, benchmark.limit(0)).count() == 0


def test_short_items_are_found_in_every_long_document():
    for size in (5, 6, 8):
        item = _text(7, size)
        docs = pa.array([f"{item} " + " ".join(f"d{d}w{i}" for i in range(60)) for d in range(2000)])
        assert len(list(decontamination.ItemIndex([1], [item]).search(docs))) == 2000, size


def test_many_item_blocks_give_the_same_result(spark, monkeypatch):
    items = spark.createDataFrame([(i, _text(i, 20)) for i in range(9)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{_text(i + 50, 30)} {_text(i, 20)}") for i in range(9)], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 2)
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()} == {(i, i) for i in range(9)}
    assert decontamination.without_contaminated(docs, items).count() == 0


def test_ledger_counts_each_batch_once(spark, scratch):
    ledger = token_ledger.TokenLedger(spark, os.path.join(scratch, "ledger"))
    assert ledger.totals().count() == 0
    schema = "source string, lang string, text string, sign int"
    first = spark.createDataFrame([("a", "en", "hello world", 1), ("a", "en", "hello", 1), (None, None, None, 1)], schema)
    revised = spark.createDataFrame([("a", "en", "hello", -1), ("a", "en", "hello big world", 1), (None, None, None, -1)], schema)
    count = lambda changes: token_ledger.signed_counts(changes, "v1")
    assert ledger.commit("1", count(first)) and not ledger.commit("1", count(first))
    assert {tuple(r) for r in ledger.totals().collect()} == {("a", "en", "v1", 2, 3), (None, None, "v1", 1, 0)}
    assert ledger.commit("2", count(revised))
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "v1", 2, 5)]


def test_ledger_counts_batches_of_any_name(spark, scratch):
    ledger = token_ledger.TokenLedger(spark, os.path.join(scratch, "named-ledger"))
    counts = token_ledger.signed_counts(spark.createDataFrame([("a", "en", "hello", 1)], "source string, lang string, text string, sign int"), "v1")
    for name in ("_late", ".hidden", "2024/01/05"):
        assert ledger.commit(name, counts) and not ledger.commit(name, counts)
    assert [tuple(r) for r in ledger.totals().collect()] == [("a", "en", "v1", 3, 3)]
