"""Document fingerprints that shrink and merge with their texts.

A fingerprint keeps every hash of a text's five-word shingles that lies below a
fixed fraction of all values. Longer texts have longer fingerprints, the union
of two fingerprints is that of both texts together, and a small document's
containment in a huge one can be told from the fingerprints alone. The smallest
hash is kept in any case, so that every text with a word has a fingerprint;
containment leaves it out where it lies above, as longer texts don't keep it.

Each document is also compared with its successor in descending doc_id, and
with an edited copy whose last third is the successor's beginning. Successors
meet in chunks of neighbouring ids; a chunk also gets the first text of the
next one, so texts are shuffled once.

Nulls and edge cases: a null or empty text has an empty fingerprint; two empty
ones are alike to 1, an empty and another to 0; rows with equal doc_id follow
each other in the order of their texts' hashes; rows without one come last; extra columns are ignored; an
empty table gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.near_copies import shingle_sets
from orderlake.sources.tables import read_table

SHINGLE_WORDS = 5
#: One hash in so many is kept: half of them, so that texts of a few sentences have several.
SCALE = 2
#: Ids of a chunk; as ids are unique, no chunk has more documents.
CHUNK_IDS = 1024
#: The last chunk: documents without an id.
NO_ID = -(1 << 62)


def sketches(column: pa.Array) -> list[np.ndarray]:
    """Kept hashes of each text, cut to 32 bits, ascending."""
    out = []
    for _, hashes, index in shingle_sets(column, SHINGLE_WORDS):
        for a, b in zip(index[:-1], index[1:]):
            low = np.searchsorted(hashes[a:b], np.uint64((1 << 64) // SCALE))
            out.append((hashes[a : a + max(low, min(1, b - a))] >> np.uint64(32)).astype("<u4"))
    return out


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated Jaccard similarity of the texts' shingles."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    shared = len(np.intersect1d(one, other))
    return shared / (len(np.union1d(one, other)))


def containment(one: np.ndarray, other: np.ndarray) -> float | None:
    """Estimated share of the first text's shingles that the second has too; None if no hash can tell."""
    if not len(one):
        return 1.0
    told = np.unique(one[one < (1 << 32) // SCALE])
    return len(np.intersect1d(told, other)) / len(told) if len(told) else None


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def edited(text: str, successor: str) -> str:
    """The text with its last third replaced by as much of the successor's beginning."""
    third = len(text) // 3
    return text[: len(text) - third] + successor[:third]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come chunk by chunk in descending doc_id; `guest` rows only serve as successors."""
    last: tuple | None = None
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        rows = list(zip(batch["chunk"].to_pylist(), batch["doc_id"].to_pylist(), batch["guest"].to_pylist(), texts, sketches(batch["text"])))
        rows = [last, *rows] if last else rows
        pairs = [(x, y) for x, y in zip(rows[:-1], rows[1:]) if x[0] == y[0] and not x[2]]
        changed = [edited(x[3], y[3]) for x, y in pairs]
        found = sketches(pa.array(changed, pa.large_string()))
        yield pa.RecordBatch.from_arrays([
            pa.array([x[1] for x, _ in pairs], pa.int64()),
            pa.array([len(x[3]) for x, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array([as_text(x[4]) for x, _ in pairs], pa.string()),
            pa.array([as_text(s) for s in found], pa.string()),
            pa.array([likeness(x[4], s) for (x, _), s in zip(pairs, found)], pa.float64()),
            pa.array([likeness(x[4], y[4]) for x, y in pairs], pa.float64()),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        last = rows[-1] if rows else None


def document_comparisons(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited copy, and how alike they and the successor's are."""
    rows = docs.select(F.coalesce(F.floor(F.col("doc_id") / CHUNK_IDS), F.lit(NO_ID)).alias("chunk"), F.col("doc_id").cast("long"), "text")
    order = F.struct("doc_id", F.xxhash64("text"))
    firsts = rows.groupBy("chunk").agg(F.max_by(F.struct("doc_id", "text"), order).alias("first"))
    chunks = rows.select("chunk").distinct()
    after = Window.orderBy(F.desc("chunk"))
    following = chunks.select("chunk", F.lead("chunk").over(after).alias("next"), F.max("chunk").over(Window.partitionBy(F.lit(0))).alias("top"))
    guests = (
        following.select("chunk", F.coalesce("next", "top").alias("next"))
        .join(firsts.withColumnRenamed("chunk", "next"), "next")
        .select("chunk", "first.doc_id", "first.text", F.lit(True).alias("guest"))
    )
    together = rows.withColumn("guest", F.lit(False)).union(guests)
    ordered = together.repartition("chunk").sortWithinPartitions("chunk", "guest", F.desc("doc_id"), F.desc(F.xxhash64("text")))
    return ordered.mapInArrow(_compare, FINGERPRINTS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and compare each with its edited copy and its successor."""
    return document_comparisons(read_table(spark, data_dir, "documents"))
