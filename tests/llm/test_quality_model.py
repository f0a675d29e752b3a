"""The additive model on invented texts: accuracy on rows kept from training, and odd input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemart.llm import quality_model


def _documents(n, seed):
    """Made-up clean and noisy texts; noise is a mark after most words."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(rng.integers(5, 80))]
        good = i % 4 != 0
        texts.append(" ".join(w if good or rng.random() < 0.2 else w + "##" for w in words))
        labels.append(int(good))
    return texts, labels


def test_scores_separate_rows_kept_from_training(spark):
    texts, labels = _documents(400, 1)
    docs = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(zip(texts, labels))], "doc_id long, text string, label int")
    features = quality_model.features_of(docs)
    model = quality_model.train(features.join(docs.select("doc_id", "label"), "doc_id"))
    new, truth = _documents(200, 2)
    scores = model.score(quality_model.measure(pa.array(new)))
    assert np.mean((scores >= 0.5) == np.array(truth)) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 50_000), (2, "")], "doc_id long, text string")
    got = quality_model.score(quality_model.features_of(odd), model).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)


def test_one_label_or_none_gives_its_share(spark):
    labelled = spark.createDataFrame([([0.0] * 12, 1), ([1.0] * 12, 1), ([2.0] * 12, None)], "features array<double>, label int")
    for rows, share in ((labelled, 0.75), (labelled.limit(0), 0.5)):
        assert np.allclose(quality_model.train(rows).score(np.zeros((2, 12))), share)
