"""Token totals of a table that reaches the ledger with revisions and deletions."""

from __future__ import annotations

from tidemart.llm import jobs, token_ledger


def test_totals_equal_the_table_after_revisions_and_deletions(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("source", "lang", "text", "1 AS sign")
    expected = {tuple(r) for r in token_ledger.signed_counts(docs, "byte_bpe_50k").collect()}
    signs, commit = [], token_ledger.TokenLedger.commit

    def noted(ledger, batch, counts):
        signs.append(min(r.n_documents for r in counts.collect()))
        return commit(ledger, batch, counts)

    monkeypatch.setattr(token_ledger.TokenLedger, "commit", noted)
    assert {tuple(r) for r in jobs.token_totals(spark, f"{data_dir}/sf0.001").collect()} == expected
    assert min(signs) < 0
