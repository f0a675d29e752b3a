"""Stages of the corpus pipeline on invented rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tidemart.llm import word_bpe


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copied, alone, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("copied", "alone", "other"))
    rows = [(7, copied), (7, alone), (3, copied), (3, copied), (None, copied), (None, other), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, copied), (7, alone), (None, other), (3, None), (3, None)], key=str)


def _sentences(seed, count):
    """Invented prose: sentences of common words, in an order that the seed decides."""
    words = ("the of and to in is that for it was on are with as they be at one have this from by some what there "
             "we can out other were all your when up use how each she which their time will way about many then").split()
    chosen = random.Random(seed)
    return " ".join(" ".join(chosen.choices(words, k=12)).capitalize() + "." for _ in range(count))


def test_all_stages_over_odd_rows(spark, tmp_path):
    good = {i: _sentences(i, 30) for i in range(12)}
    item = _sentences(100, 3)
    secret = "password = Zx81Kq0vTr55LmPa"  # made up for this test
    texts = [*good.items(), (20, good[3]), (21, good[4] + " Also."), (22, f"{good[5][:900]} {item} {_sentences(7, 20)}"),
             (23, f"{_sentences(23, 30)} {secret} {_sentences(24, 5)}"), (24, None), (25, ""), (26, "too short"), (0, good[0])]
    docs = spark.createDataFrame([(i, "web", None, None if t is None else len(t), t) for i, t in texts],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in left) == [*range(12), 23]
    bpe = word_bpe.load(word_bpe.vocabulary_path())
    for row in left:
        assert row.n_chars == len(row.text) and row.token_ids == bpe.encode([row.text])[0].tolist()
        assert row.text == good.get(row.doc_id, row.text)
    assert "Zx81Kq0vTr55LmPa" not in next(r.text for r in left if r.doc_id == 23)


def test_empty_tables_pass_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "text", "token_ids"]
