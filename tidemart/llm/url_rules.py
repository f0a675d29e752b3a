"""Verdicts on URLs from a sorted array of digests that every executor maps into memory.

Rules name a host and the start of a path. Their 64-bit xxhash keys lie sorted in one file, with
the full strings behind them. For a batch of URLs the keys of all host suffixes and path starts
are probed with one vectorised binary search, and each hit is confirmed on the stored string, so
a collision of digests cannot give a wrong verdict.
"""

from __future__ import annotations

import functools
import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemart.session import checkpoint_dir

ALLOW, BLOCK = "allow", "block"


def pack(rules: Iterable[tuple[str, str]]) -> bytes:
    """The index file of ``(verdict, host/path)`` rules; a later rule replaces an equal earlier one."""
    verdicts = {rule: verdict for verdict, rule in rules}
    texts = sorted(verdicts, key=lambda rule: xxhash.xxh64_intdigest(rule))
    raw = [text.encode() for text in texts]
    lengths = sorted({len(text) - text.index("/") for text in texts})
    labels = max((text[:text.index("/")].count(".") + 1 for text in texts), default=0)
    out = io.BytesIO()
    for part in (np.array([len(texts), len(lengths), labels], np.uint64),
                 np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64),
                 np.cumsum([0, *map(len, raw)]).astype(np.uint64), np.array(lengths, np.uint64),
                 np.array([verdicts[text] == BLOCK for text in texts], np.uint8)):
        out.write(part.tobytes())
    out.write(b"".join(raw))
    return out.getvalue()


class RuleFile:
    """A packed index, mapped and not read: pages come in as keys are probed."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, m, self.labels = data[:24].view(np.uint64).tolist()
        words = data[24:24 + 8 * (2 * n + 1 + m)].view(np.uint64)
        self.keys, self.offsets, self.path_lengths = words[:n], words[n:2 * n + 1], words[2 * n + 1:].tolist()
        self.blocks = data[24 + 8 * (2 * n + 1 + m):][:n]
        self.texts = data[24 + 8 * (2 * n + 1 + m) + n:]

    def suffixes(self, host: str) -> list[str]:
        """The host and its parent domains, longest first, with no more labels than a rule's host has."""
        found, start = [], len(host)
        while start >= 0 and len(found) < self.labels:
            start = host.rfind(".", 0, start)
            found.append(host[start + 1:])
        return [suffix for suffix in reversed(found) if suffix]

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """For each URL the longest fitting rule and its verdict; the longer host wins a tie."""
        tried, owners = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            starts = [path[:n] for n in self.path_lengths if n <= len(path)]
            for suffix in self.suffixes(host) if starts else ():
                tried += [suffix + start for start in starts]
                owners += [row] * len(starts)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, tried), np.uint64, len(tried))
        best: list[tuple[str | None, str | None]] = [(None, None)] * len(hosts)
        if not len(self.keys):
            return best
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        for probe in np.flatnonzero(self.keys[at] == keys).tolist():
            place, rule, row = int(at[probe]), tried[probe], owners[probe]
            while place < len(self.keys) and self.keys[place] == keys[probe]:
                stored = self.texts[int(self.offsets[place]):int(self.offsets[place + 1])].tobytes().decode()
                if stored == rule and len(rule) > len(best[row][0] or ""):
                    best[row] = rule, BLOCK if self.blocks[place] else ALLOW
                place += 1
        return best


@functools.lru_cache(maxsize=4)
def opened(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def distribute(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the packed rules to shared storage and have Spark copy the file to every executor."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    stream = path.getFileSystem(conf).create(path)
    stream.write(pack(rules))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = ALLOW) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages (page_id, url)``.

    The host is what follows the first "://" up to "/", "?", "#" or the end, with A-Z lower-cased;
    the path goes on from there to "?", "#" or the end. Both are empty for a NULL url or one without
    "://". A rule fits its host and all subdomains when the path starts with the rule's. The longest
    fitting rule decides; without one, ``rule`` is NULL and the verdict is ``otherwise``. The rules
    are a curated list that the driver can hold. Repeated rows are judged alike.
    """
    name = distribute(pages.sparkSession, rules)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select("page_id", host.alias("host"), F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 2).alias("path"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = opened(name).longest(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict or otherwise for _, verdict in found], pa.string())],
                [*batch.schema.names, "rule", "verdict"])

    return parsed.mapInArrow(judged, StructType([*parsed.schema.fields]).add("rule", "string").add("verdict", "string"))
