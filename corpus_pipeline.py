"""Clean a text corpus in five stages, each written as a table that the next one reads.

Quality rules drop poor documents, near-duplicates are reduced to one document each, documents
that hold benchmark items go, secrets are masked, and what is left is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontamination, near_duplicates, quality_rules, secret_scan, word_bpe
from tidemart.llm.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep. NULL, empty and very short texts go; repeated rows are judged alike."""
    judged = quality_rules.judge(docs.select("text", F.struct(*docs.columns).alias("document")))
    return judged.where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, NULL last.

    Rows are told apart by a number of their own, so a doc_id may be missing or occur more than once.
    """
    scratch = Scratch(spark)
    rows = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")))
    judged = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    linked = scratch.keep(judged.where("NOT kept").select(F.col("doc_id").alias("row"), F.col("component_id").alias("component")))
    members = linked.unionByName(linked.select(F.col("component").alias("row"), "component").distinct())
    chosen = (members.join(rows.select("row", "document.doc_id"), "row").groupBy("component")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")).select("least.row"))
    dropped = members.select("row").join(chosen, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items. NULL and empty texts hold none and stay, repeated rows go or stay together."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_contaminated(docs, items)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars``, where there is one, adjusted; NULL texts stay NULL."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the token ids of their text; NULL and empty texts have none."""
    return word_bpe.encode(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_masking", mask_secrets),
    ("token_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded corpus."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    scratch, last = Scratch(spark), None
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
        if last is not None:
            scratch.drop(last)
        last = docs
    return docs
