"""Token totals kept up to date by signed changes, in a ledger of batches.

Every batch of changes adds one small table of signed sums by source, language and tokenizer
version; a deleted text counts against the total, and a revised one is a deletion of the old text
and an insertion of the new. A batch counts once its commit file exists. The file is created
under a digest of the batch's name, so that any name will do, and never replaced. A batch that is
sent again, or that another job commits at the same time, therefore changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.secret_scan import encoding, vocabulary_path

TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def signed_counts(changes: DataFrame, tokenizer: str, vocabulary: str | None = None) -> DataFrame:
    """Signed sums of documents and tokens of ``changes (source, lang, text, sign)``.

    ``sign`` is 1 for an inserted text and -1 for a deleted one. A NULL text has no tokens but
    counts as a document; NULL sources and languages are groups of their own. Repeated rows count
    as often as they occur.
    """
    path = vocabulary or vocabulary_path()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = encoding(path).encode_ordinary
            tokens = [len(count(text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())],
                                             ["source", "lang", "sign", "tokens"])

    rows = changes.select(F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.col("sign").cast("long"), F.col("text").cast("string"))
    return (rows.mapInArrow(counted, "source string, lang string, sign long, tokens long")
            .groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer"))
            .agg(F.sum("sign").alias("n_documents"), F.sum(F.col("sign") * F.col("tokens")).alias("n_tokens")))


class TokenLedger:
    """Committed batches of signed counts under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commit(self, batch: str, counts: DataFrame) -> bool:
        """Add a batch to the totals; False, with nothing changed, if it was committed before."""
        marker = self._path(f"{self.folder}/commits/{hashlib.sha256(batch.encode()).hexdigest()}")
        if self._files.exists(marker):
            return False
        attempt = uuid.uuid4().hex
        counts.write.parquet(f"{self.folder}/counts/{attempt}")
        # The name appears with its content: it is written aside and renamed, which fails if the name is taken.
        aside = self._path(f"{self.folder}/attempts/{attempt}")
        stream = self._files.create(aside, False)
        stream.write(attempt.encode())
        stream.close()
        self._files.mkdirs(marker.getParent())
        return not self._files.exists(marker) and self._files.rename(aside, marker)

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; groups that fell to zero are gone."""
        commits = self._path(f"{self.folder}/commits")
        if not self._files.exists(commits):
            return self.spark.createDataFrame([], TOTALS)
        names = [row.value for row in self.spark.read.text(commits.toString()).collect()]
        return (self.spark.read.schema(TOTALS).parquet(*(f"{self.folder}/counts/{name}" for name in names))
                .groupBy("source", "lang", "tokenizer")
                .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_documents <> 0 OR n_tokens <> 0"))
