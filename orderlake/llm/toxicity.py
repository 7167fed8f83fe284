"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

The network is trained on labelled documents. A toxic text is toxic in some
places only, so training goes on with the windows that the network itself finds
worst: in a toxic text they should score high, in a clean one even they should
score low. A document's score is that of its worst window.

Nulls and edge cases: a text that is null, empty or without letters and digits
scores 0; repeated rows score alike; null labels don't count; without toxic or
without clean labels all scores are 0; extra columns are ignored; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.gated_network import Adam, Network, Words, sigmoid, text_windows
from orderlake.sources.tables import read_table

THRESHOLD = 0.3
#: At most so many labelled documents of either kind are used for training.
MAX_PER_LABEL = 3000
STEPS, BATCH, RATE = 360, 256, 0.02
#: One labelled text in so many isn't learned from but used to choose the threshold.
JUDGES = 4
#: Windows are chosen anew after so many steps.
RECHOOSE = 60
#: Words in fewer training documents have no vector of their own.
MIN_DOCUMENTS = 2


def held_out():
    """A fixed quarter of the documents, whose labels are never learned; a document without a doc_id isn't among them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, limit: int = MAX_PER_LABEL) -> tuple[list[str], np.ndarray]:
    """A bounded, reproducible sample of labelled texts, the same number at most of either label."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for label in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # 2 * limit rows at most
    rows = docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.float32)


def _joined(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray]:
    """All texts' distinct words, windows and window index together."""
    hashes, groups, first, windows, index = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], [np.zeros(1, np.int64)]
    words = at = 0
    for _, part, found, where in text_windows(pa.array(texts, pa.large_string())):
        first.append(part.first + at)
        hashes.append(part.hashes)
        groups.append(part.groups)
        windows.append(np.where(found > 0, found + words, 0))
        index.append(where[1:] + index[-1][-1])
        words += len(part.hashes)
        at += len(part.groups)
    return Words(np.concatenate(hashes), np.concatenate(groups), np.concatenate(first)), np.concatenate(windows), np.concatenate(index)


def _part(words: Words, windows: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words that stand in the windows, and the windows in their numbers."""
    used, windows_in = np.unique(np.append(windows.reshape(-1), 0), return_inverse=True)
    used = used[1:] - 1
    sizes = np.diff(np.append(words.first, len(words.groups)))[used]
    first = np.cumsum(sizes) - sizes
    places = np.repeat(words.first[used] - first, sizes) + np.arange(int(sizes.sum()))
    return Words(words.hashes[used], words.groups[places], first), windows_in[:-1].reshape(windows.shape)


def train(texts: list[str], labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> Network | None:
    """A network for these labelled texts; none if they don't have both labels."""
    if not len(texts) or labels.min() == labels.max():
        return None
    words, windows, index = _joined(texts)
    filled = np.flatnonzero(np.diff(index))
    judges = _every_nth(labels, filled, JUDGES)
    learned = filled[~np.isin(filled, judges)] if len(judges) < len(filled) else filled
    owner = np.repeat(np.arange(len(texts)), np.diff(index))
    in_texts = np.zeros(len(words.hashes) + 1)
    for text in learned:
        in_texts[np.unique(windows[index[text] : index[text + 1]])] += 1
    hashes, number = np.unique(words.hashes, return_inverse=True)
    counts = np.bincount(number, in_texts[1:], len(hashes))
    network = Network(hashes[counts >= MIN_DOCUMENTS], seed)
    adam, rng = Adam(network, RATE), np.random.default_rng(seed)
    by_label = [learned[labels[learned] == label] for label in (0, 1)]
    if not len(by_label[0]) or not len(by_label[1]):
        return None
    worst = None
    for step in range(steps):
        if step and step % RECHOOSE == 0:
            inputs = network.inputs(words)
            logits = np.concatenate([network.run(inputs, windows[a : a + 4096]) for a in range(0, len(windows), 4096)])
            order = np.lexsort((logits, owner))
            worst = np.zeros(len(texts), np.int64)
            worst[filled] = order[index[filled + 1] - 1]
        docs = np.concatenate([rng.choice(own, BATCH // 2) for own in by_label])
        chosen = index[docs] + (rng.random(len(docs)) * (index[docs + 1] - index[docs])).astype(np.int64)
        if worst is not None:
            anywhere = (labels[docs] == 0) & (rng.random(len(docs)) < 0.5)
            chosen = np.where(anywhere, chosen, worst[docs])
        adam.rate = RATE * (1 - step / steps) + RATE / 20
        adam.step(network.gradients(*_part(words, windows[chosen]), labels[docs]))
    network.shift = _best_threshold(network.text_scores(words, windows, index)[judges], labels[judges])
    return network


def _every_nth(labels: np.ndarray, among: np.ndarray, n: int) -> np.ndarray:
    """Every n-th text of either label; all of them if that leaves a label without one."""
    parts = [among[labels[among] == label][n - 1 :: n] for label in (0, 1)]
    return np.sort(np.concatenate(parts)) if len(parts[0]) and len(parts[1]) else among


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The logit that tells the labels apart best by F1, in the middle of the gap there."""
    order = np.argsort(-scores)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(scores) + 1) + labels.sum())
    k = int(np.argmax(f1))
    return float(scores[order[k]] + scores[order[min(k + 1, len(scores) - 1)]]) / 2


def toxicity_scores(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id and score from 0 to 1 of every document; the threshold that tells the labels of unlearned texts apart best stands at `THRESHOLD`."""
    base = np.log(THRESHOLD / (1 - THRESHOLD))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, windows, index in text_windows(batch.column(1)):
                if network is None:
                    scores = np.zeros(len(index) - 1)
                else:
                    logits = network.text_scores(words, windows, index)
                    scores = np.where(np.isfinite(logits), sigmoid(logits - network.shift + base), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a network trained on the toxicity labels that aren't held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    network = train(*training_texts(docs, labels))
    return toxicity_scores(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
