"""Secrets in texts: known forms, and random strings told by their poor token efficiency.

Three forms are matched by pattern: values assigned to a name such as ``password``, access
keys, and long runs of hexadecimal digits. Beyond those, a long unbroken string is taken for
a secret when a byte-pair vocabulary needs many tokens for it: words and paths reach three or
more characters a token, random strings about two. Where words are joined to a random string, as
in the path of a download link, the stretch that needs many tokens is the secret. Strings of the
shape of known digests and identifiers are not tested that way.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
KINDS = ("assign", "access", "hex", "random")

MIN_RANDOM = 20
#: Characters of a random string left when long tokens at its ends are not counted.
SHORTEST_CORE = 8
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM)
MAX_CHARS_PER_TOKEN = 2.1
#: Hexadecimal digests of 128 to 512 bits, UUIDs, and numbers with separators.
_IDENTIFIER = (r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
               r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
KNOWN = re.compile(rf"(?:{_IDENTIFIER}|[0-9+/_=-]+)")
#: The same forms as parts of a longer string.
KNOWN_PART = re.compile(rf"(?<![A-Za-z0-9])(?:{_IDENTIFIER}|[0-9][0-9+/_=-]{{3,}})(?![A-Za-z0-9])")
SEPARATORS = "+/_=-"
WORD_START, WORD_END = re.compile(r"[A-Za-z0-9]*"), re.compile(r"[A-Za-z0-9]*$")
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MASK = "[secret]"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-pair rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def low_stretches(run: str, lengths: list[int]) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``run`` with few characters a token, given its tokens' lengths.

    A token scores by how far it stays below ``MAX_CHARS_PER_TOKEN``, and known forms score nothing.
    The stretches are those of maximal total score, found in linear time (Ruzzo and Tompa).
    """
    known = bytearray(len(run))
    for m in KNOWN_PART.finditer(run):
        known[m.start():m.end()] = b"\1" * len(m[0])
    best = []  # start, end, total before, total after, place of the last stretch with a lower total before
    at, total = 0, 0.0
    for length in lengths:
        before, end = total, at + length
        if not known[at]:
            total += MAX_CHARS_PER_TOKEN - length
        if total > before:
            start, last = at, len(best) - 1
            while True:
                while last >= 0 and best[last][2] >= before:
                    last = best[last][4]
                if last < 0 or best[last][3] >= total:
                    break
                start, _, before, _, earlier = best[last]
                del best[last:]
                last = earlier
            best.append((start, end, before, total, last))
        at = end
    return [(start, end) for start, end, *_ in best if end - start - sum(known[start:end]) >= SHORTEST_CORE]


def random_parts(run: str, path: str) -> list[tuple[int, int]]:
    """Start and end of what looks random in an unbroken string: the whole, or parts of it."""
    if KNOWN.fullmatch(run):
        return []
    codec = encoding(path)
    tokens = codec.encode_ordinary(run)
    if len(run) <= MAX_CHARS_PER_TOKEN * len(tokens):
        return [(0, len(run))]
    found = []
    for low, high in low_stretches(run, [len(token) for token in codec.decode_tokens_bytes(tokens)]):
        # The first or last token of a random string may be a long one: go on to the next separator.
        start = low - len(WORD_END.search(run, max(0, low - MIN_RANDOM), low)[0]) if run[low].isalnum() else low
        end = WORD_START.match(run, high, high + MIN_RANDOM).end() if run[high - 1].isalnum() else high
        if high - low >= MIN_RANDOM or MIN_RANDOM <= end - start <= MAX_CHARS_PER_TOKEN * len(codec.encode_ordinary(run[start:end])):
            if found and start < found[-1][1]:
                start = found.pop()[0]
            found.append((start, end))
    return [(end - len(run[start:end].lstrip(SEPARATORS)), start + len(run[start:end].rstrip(SEPARATORS))) for start, end in found]


def find_secrets(text: str, path: str) -> list[tuple[str, int, int]]:
    """All secrets as (kind, start, end), by start and then by kind; ends are exclusive."""
    lower = text.lower()
    spans = []
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if max(map(len, text.split()), default=0) >= MIN_HEX:
        spans += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
        rest, done = [], 0
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            rest += [text[done:start], " " * (end - max(start, done))]
            done = max(done, end)
        for m in UNBROKEN.finditer("".join(rest) + text[done:]):
            spans += [("random", m.start() + start, m.start() + end) for start, end in random_parts(m[0], path)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch covered by spans replaced by one mark."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Find secrets in ``docs (doc_id, text)``: one row per input row with an array ``secrets``.

    Each secret has ``kind``, ``start`` and ``end`` in code points. NULL and empty texts have
    none. Repeated rows, ties and a NULL doc_id need no care: every row is read by itself.
    """
    path = vocabulary or vocabulary_path()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "", path)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scanned, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def mask_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and other columns stay."""
    path = vocabulary or vocabulary_path()
    place = docs.columns.index("text")
    docs = docs.withColumn("text", F.col("text").cast("string"))

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and mask(text, find_secrets(text, path)) for text in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array(texts, batch.column(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(masked, docs.schema)
