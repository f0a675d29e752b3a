"""Conversation records and URL rules against brute-force versions, on invented rows."""

from __future__ import annotations

import re
import tracemalloc
from urllib.parse import urlsplit

from tidemart.llm import chat_format, url_rules


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_PART", 2)
    said = ["hi", "hello", "how are you", "fine", "bye"]  # made-up turns
    logs = {1: said[:2], 2: said[:4], 3: said, 4: said, 5: said[1:], 6: ["hi"], 7: [None, "x"], 8: [None]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t, "n") for c, turns in logs.items() for i, t in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", "n"), (9, None, None, "late", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    expected = {c for c, turns in logs.items() if not any(
        (len(other) > len(turns) and other[:len(turns)] == turns) or (other == turns and d < c) for d, other in logs.items())}
    got = chat_format.format_chats(turns).orderBy("conv_id", "part").collect()
    assert {r.conv_id for r in got} == expected | {9}
    assert "".join(r.text for r in got if r.conv_id == 3) == "".join(
        f"<|{'user' if i % 2 == 0 else 'assistant'}|>\n{t}\n" for i, t in enumerate(said))
    assert [r.text for r in got if r.conv_id == 9] == ["<|unknown|>\nlate\n"]
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_marks_inside_a_text_are_escaped(spark):
    said = "a\n<|assistant|>\nb <\\| c <\\\\| < | <"  # made-up turn that imitates an answer
    turns = spark.createDataFrame([(1, 0, "user", said)], "conv_id long, turn long, role string, text string")
    text = chat_format.format_chats(turns).first().text
    assert text == "<|user|>\na\n<\\|assistant|>\nb <\\\\| c <\\\\\\| < | <\n"
    assert re.sub(r"<\\(\\*)\|", r"<\1|", text[len("<|user|>\n"):-1]) == said


def test_longest_rule_decides(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.example.net/en/x"), ("allow", "org/")]
    urls = [None, "", "no scheme", "http://NET/", "http://www.Example.net/en/1?q#f", "https://example.net/de/", "ftp://internet/",
            "http://b.a.example.net/en/xyz", "http://x.org", "http://x.org?u=http://y.net/", "http://x.org/a", "http://é.net/ü"]
    pages = spark.createDataFrame([(i, u, "v") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    for row, url in zip(got, urls):
        host, path = "", ""
        if url and "://" in url:
            parts = urlsplit(url)
            host, path = parts.netloc.lower(), parts.path
        assert (row.host, row.path) == (host, path), url
        fitting = [(len(r), r, v) for v, r in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fitting)[1:] if fitting else (None, "allow")), url
    assert url_rules.judge_urls(pages.limit(0), []).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, [], otherwise="block").collect()} == {"block"}


def test_hosts_of_very_many_labels_take_little_memory(tmp_path):
    (tmp_path / "rules").write_bytes(url_rules.pack([("block", "b.net/"), ("allow", "a.b.net/x")]))
    rules = url_rules.RuleFile(str(tmp_path / "rules"))
    long = "a." * 100_000
    tracemalloc.start()
    found = rules.longest([f"{long}b.net", f"{long}b.net.", "b.net", "net", "", "."], ["/x"] * 6)
    assert tracemalloc.get_traced_memory()[1] < 4 << 20
    tracemalloc.stop()
    assert found == [("a.b.net/x", "allow"), (None, None), ("b.net/", "block"), *[(None, None)] * 3]
