"""A linear quality classifier over n-grams, scaled by how each n-gram leans to one label.

An n-gram counts once per text. Its value is the log ratio of its shares among
good and poor training texts, so that even n-grams with few examples start with
a sensible weight; a linear model with hinge loss then finds what to make of
them, by dual coordinate descent. The n-grams are of words and of word shapes
(letters' case, digits, punctuation, symbols, a repeat of the word before), as
poor texts are often poor in form.

Nulls and edge cases: a text that is null, empty or only white space has no
n-grams and gets the score of the model's constant term; repeated rows score
alike; null labels don't count, and if a doc_id has both labels the higher one does; without good or without
poor labels all scores are 1 or 0, or 0.5 without any labels; extra columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.words import mix, utf8_blocks, word_hashes, word_spans
from orderlake.sources.tables import read_table

THRESHOLD = 0.3
#: At most so many labelled documents of either kind are learned from, with so many distinct n-grams in all.
MAX_PER_LABEL, MAX_NGRAMS = 4000, 12_000_000
#: N-grams are told apart by so many bits of their hash.
BITS = 20
#: One in so many training texts only serves to choose the threshold.
CALIBRATION = 5
EPOCHS, PENALTY = 20, 1.0

_ODD = np.uint64(0x9E3779B97F4A7C15)
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, REPEAT = 1, 2, 4, 8, 16, 32
_SHAPES = np.zeros(256, np.uint8)
_SHAPES[ord("a") : ord("z") + 1] = LOWER
_SHAPES[ord("A") : ord("Z") + 1] = UPPER
_SHAPES[ord("0") : ord("9") + 1] = DIGIT
_SHAPES[list(b".,;:?!'\"()-")] = PUNCTUATION
_SHAPES[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = SYMBOL


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    constant: float
    #: The score's logit is the margin times `slope` plus `shift`.
    slope: float = 1.0
    shift: float = 0.0


def held_out():
    """A fixed fifth of the documents, whose labels are never learned; a document without a doc_id isn't among them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _runs(codes: np.ndarray, texts: np.ndarray, size: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of all runs of `size` codes that lie in one text."""
    n = max(len(codes) - size + 1, 0)
    inside = texts[:n] == texts[size - 1 : size - 1 + n]
    total = np.full(n, kind * 8 + size, np.uint64)
    for k in range(size):
        total = total * _ODD + codes[k : k + n]
    return mix(total[inside]), texts[:n][inside]


def text_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as numbers under 2 ** BITS, and each text's first index into them."""
    begins, ends, firsts = word_spans(data, offsets)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    words = word_hashes(data, begins, ends)
    shapes = np.bitwise_or.reduceat(_SHAPES[data], begins)
    shapes[1:] |= np.where((words[1:] == words[:-1]) & (texts[1:] == texts[:-1]), REPEAT, 0).astype(np.uint8)
    found = [_runs(words, texts, size, 0) for size in (1, 2)] + [_runs(shapes.astype(np.uint64), texts, size, 1) for size in (1, 2, 3)]
    keys = np.concatenate([(text << BITS) | (code >> np.uint64(64 - BITS)).astype(np.int64) for code, text in found])
    keys = np.unique(keys)
    return keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(offsets)) << BITS)


def _ngram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in utf8_blocks(batch.column(2)):
            codes, index = text_ngrams(data, offsets)
            codes = codes.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(index) - 1), batch.column(1).slice(row, len(index) - 1),
                pa.array([codes[a:b].tobytes() for a, b in zip(index[:-1], index[1:])], pa.binary()),
            ], names=["doc_id", "label", "ngrams"])


def training_ngrams(docs: DataFrame, labels: DataFrame, limit: int = MAX_PER_LABEL, max_ngrams: int = MAX_NGRAMS) -> tuple[list[np.ndarray], np.ndarray]:
    """N-grams and labels of a bounded, reproducible sample of the labelled texts that aren't held out."""
    known = labels.where("quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("label") == label).orderBy(*order).limit(limit) for label in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # 2 * limit rows at most
    rows = docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id").select("doc_id", "label", "text")
    rows = rows.mapInArrow(_ngram_rows, "doc_id long, label int, ngrams binary")
    so_far = Window.partitionBy("label").orderBy(*order, F.xxhash64("ngrams")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("n", F.sum(F.octet_length("ngrams") / 4).over(so_far)).where(F.col("n") <= max_ngrams / 2)
    found = rows.orderBy(*order, F.xxhash64("ngrams")).select("ngrams", "label").collect()
    return [np.frombuffer(r["ngrams"], "<u4").astype(np.int64) for r in found], np.array([r["label"] for r in found], np.int64)


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each n-gram, the log ratio of its smoothed shares of all n-grams in good and in poor texts."""
    counts = [1 + np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == label]), minlength=1 << BITS) for label in (0, 1)]
    seen = counts[0] + counts[1] > 3  # in two texts at least; others tell nothing about new texts
    return np.where(seen, np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum()), 0)


def fit_hinge(texts: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, epochs: int = EPOCHS, penalty: float = PENALTY, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights of the scaled indicators and the constant term, by dual coordinate descent on the hinge loss.

    Each text's vector has unit length besides its constant; both labels weigh the same in all.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    bounds = penalty * len(labels) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    values = [_unit(ratios[t]) for t in texts]
    weights, constant, alphas = np.zeros(len(ratios)), 0.0, np.zeros(len(texts))
    squares = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            gradient = signs[i] * (weights[texts[i]] @ values[i] + constant) - 1
            alpha = min(max(alphas[i] - gradient / squares[i], 0.0), bounds[i])
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[texts[i]] += step * values[i]
                constant += step
                alphas[i] = alpha
    return weights, constant


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(np.sqrt(values @ values), 1e-9)


def train(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on most of the texts and place the threshold by the others."""
    nothing = np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32)
    if not len(labels) or labels.min() == labels.max():
        return Model(np.stack(nothing), 0.0, 0.0, 0.0 if not len(labels) else 40.0 * (2 * labels[0] - 1))
    aside = np.zeros(len(labels), bool)
    for label in (0, 1):
        own = np.flatnonzero(labels == label)
        aside[own[CALIBRATION - 1 :: CALIBRATION]] = True
    learned = [t for t, a in zip(texts, aside) if not a]
    ratios = log_count_ratios(learned, labels[~aside])
    weights, constant = fit_hinge(learned, labels[~aside], ratios)
    chosen = aside if len(np.unique(labels[aside])) == 2 else ~aside
    margins = np.array([weights[t] @ _unit(ratios[t]) + constant for t, c in zip(texts, chosen) if c])
    cut = best_cut(margins, labels[chosen])
    slope = 4 / max(float(np.abs(margins - cut).mean()), 1e-9)
    table = np.stack([weights * ratios, ratios * ratios]).astype(np.float32)
    return Model(table, constant, slope, float(np.log(THRESHOLD / (1 - THRESHOLD)) - slope * cut))


def best_cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that parts the labels with the least sum of both error rates, in the middle of the gap there."""
    order = np.argsort(margins, kind="stable")
    good = labels[order] == 1
    missed = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    ends = np.concatenate([margins[order][:1], margins[order], margins[order][-1:]])
    errors = np.where(np.concatenate([[True], np.diff(margins[order]) > 0, [True]]), missed + passed, np.inf)
    k = int(np.argmin(errors))
    return float(ends[k] + ends[k + 1]) / 2


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score from 0 to 1 of every document; the threshold that parts good and poor texts best stands at `THRESHOLD`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in utf8_blocks(batch.column(1)):
                codes, index = text_ngrams(data, offsets)
                sums = np.concatenate([np.zeros((2, 1)), np.cumsum(model.weights[:, codes], axis=1, dtype=np.float64)], axis=1)[:, index]
                products, squares = np.diff(sums, axis=1)
                margins = products / np.maximum(np.sqrt(np.maximum(squares, 0)), 1e-9) + model.constant
                scores = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -40, 40)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a classifier trained on the quality labels that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train(*training_ngrams(docs, labels))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
