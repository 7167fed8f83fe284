"""The quality classifier on made-up texts: its parts against plain versions, and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from orderlake.llm import quality_classifier as qc


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def poor(rng: random.Random, n: int) -> str:
    return rng.choice([prose(rng, n).upper(), prose(rng, n).replace(" ", " $$$ "), " ".join([prose(rng, 1)] * n)])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("quality"))
    quality = [int(rng.random() < 0.8) for _ in range(1500)]
    docs = [(k, prose(rng, rng.randint(5, 200)) if good else poor(rng, rng.randint(5, 200)), 1, "x") for k, good in enumerate(quality)]
    docs += [(2000, None, 1, "x"), (2001, "", 1, "x"), (2002, " \n", 1, "x"), (None, "a text", 1, "x"), docs[0]]
    spark.createDataFrame(docs, "doc_id long, text string, label int, ngrams string").write.parquet(f"{folder}/documents.parquet")
    labels = [*enumerate(quality), (2000, 1), (2003, 0), (5, None), (None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(enumerate(quality))


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder, quality = data_dir
    rows = qc.document_quality_scores(spark, folder).collect()
    assert len(rows) == 1505 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    aside = [r for r in rows if r.held_out and r.doc_id in quality]
    assert len(aside) > 200 and np.mean([r.predicted == quality[r.doc_id] for r in aside]) > 0.97


def test_ngrams_count_once_per_text():
    texts = [b"one two one two", b"", b"two one", b"ONE, x"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    codes, index = qc.text_ngrams(data, offsets)
    own = [set(codes[a:b].tolist()) for a, b in zip(index[:-1], index[1:])]
    assert [len(x) for x in own] == [2 + 2 + 3, 0, 2 + 1 + 2, 2 + 1 + 3] == [b - a for a, b in zip(index[:-1], index[1:])]
    assert len(own[0] & own[2]) == 2 + 1 + 2


def test_descent_reaches_the_least_loss():
    """The primal loss and the dual value meet, so that no other weights are better."""
    rng = np.random.default_rng(4)
    texts = [rng.choice(40, 8, replace=False) for _ in range(120)]
    labels = np.array([int((t < 18).sum() + rng.integers(0, 3) > 4) for t in texts])
    ratios = rng.normal(size=40)
    weights, constant = qc.fit_hinge(texts, labels, ratios, epochs=3000)
    margins = np.array([weights[t] @ qc._unit(ratios[t]) + constant for t in texts]) * np.where(labels == 1, 1, -1)
    each = len(labels) / (2 * np.where(labels == 1, labels.sum(), (1 - labels).sum()))
    loss = lambda w, c, m: (w @ w + c * c) / 2 + each @ np.maximum(1 - m, 0)
    least = loss(weights, constant, margins)
    for _ in range(200):
        w, c = weights + rng.normal(scale=0.02, size=40), constant + rng.normal(scale=0.02)
        assert loss(w, c, np.array([w[t] @ qc._unit(ratios[t]) + c for t in texts]) * np.where(labels == 1, 1, -1)) > least - 1e-6


def test_without_either_label(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels, score in ((none, 0.5), (spark.createDataFrame([(1, 1)], "doc_id long, quality int"), 1), (spark.createDataFrame([(1, 0)], "doc_id long, quality int"), 0)):
        model = qc.train(*qc.training_ngrams(docs, labels))
        assert [round(r.score, 6) for r in qc.quality_scores(docs, model).collect()] == [score] * 2
    assert qc.quality_scores(docs.limit(0), model).count() == 0
