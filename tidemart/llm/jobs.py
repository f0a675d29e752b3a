"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import chat_format, decontamination, packing, quality_model, secret_scan, token_ledger, url_rules, word_bpe
from tidemart.llm import near_duplicates as _near_duplicates
from tidemart.llm import quality_rules as _quality_rules
from tidemart.llm import repeated_passages as _repeated_passages
from tidemart.llm.scratch import Scratch
from tidemart.session import checkpoint_dir

#: Verdict and start of the URLs it holds for, subdomains included.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return _near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, basic failures and verdict of the quality rules for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _quality_rules.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return word_bpe.round_trip_digests(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed training sequences."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item that it contains."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, rendered as text."""
    return chat_format.format_chats(_table(spark, tables_dir, "conversations"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new ledger.

    The ledger is sent three batches, each twice. The first holds an early version of some documents
    and a second copy of others; the next ones revise the early versions and delete the copies.
    """
    ledger = token_ledger.TokenLedger(spark, f"{checkpoint_dir(spark)}/token-ledger-{uuid.uuid4().hex}")
    docs = _table(spark, tables_dir, "documents").select("source", "lang", "text")
    tenth = F.pmod(F.xxhash64("text"), F.lit(10))
    revised, copied = docs.where(tenth == 0), docs.where(tenth == 1)
    early = revised.withColumn("text", F.expr("left(text, length(text) div 2)"))

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.withColumn("sign", F.lit(sign))

    batches = {
        "documents": signed(docs.where(tenth != 0).unionByName(early).unionByName(copied), 1),
        "revisions": signed(early, -1).unionByName(signed(revised, 1)),
        "deletions": signed(copied, -1),
    }
    for name, changes in batches.items():
        counts = token_ledger.signed_counts(changes, "byte_bpe_50k")
        ledger.commit(name, counts)
        ledger.commit(name, counts)
    return ledger.totals()


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = Scratch(spark).keep(quality_model.features_of(_table(spark, tables_dir, "documents")))
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(features, quality_model.train(features.join(labels, "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that occurred earlier, and a digest of what is left."""
    cut = _repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
