"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over each text. In every window of `WINDOW` places the one
with the smallest hash ends a chunk, so chunks are at most that long and their
ends depend on nearby characters alone: text inserted before a passage moves
its chunks but does not change them. Chunks are told apart by digest; one that
stands in several documents is repeated, and its first place, by doc_id, is the
one to keep. Neighbouring repeated chunks make up a passage.

A shared passage of 250 characters always shows at least `MIN_CHARS` of it.

Nulls and edge cases: a null or empty text has no chunks; repeated rows share a
doc_id and so don't repeat each other; rows without one are left out; texts shorter than a window are one or a
few chunks; extra columns pass through; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.words import mix, utf8_blocks, word_hashes
from orderlake.sources.tables import read_table

WINDOW = 64
MIN_CHARS = 80
#: A digest with more than one in so many chunks is frequent; there are at most so many frequent digests.
FREQUENT = 1000
#: Parts over which the chunks of a frequent digest are spread.
PARTS = 64

GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last 32 bytes' codes, each shifted by its distance."""
    total = GEAR[data]
    for span in (1, 2, 4, 8, 16):
        longer = total.copy()
        longer[span:] += total[:-span] << np.uint32(span)
        total = longer
    return total


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the chunks of a UTF-8 text end; the last is the text's end."""
    n = len(data)
    if n <= WINDOW:
        return np.array([n] if n else [], np.int64)
    # The place is in the low bits, so that of equal hashes the last place wins.
    least = (gear_hashes(data).astype(np.uint64) << np.uint64(32)) | np.arange(n, 0, -1, dtype=np.uint64)
    span = 1
    while span < WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    ends = n - (least & np.uint64(0xFFFFFFFF)).astype(np.int64) + 1
    ends = ends[np.flatnonzero(np.diff(ends, prepend=-1))]
    inside = ends < n
    while (later := inside & ((data[np.minimum(ends, n - 1)] & 0xC0) == 0x80)).any():  # not within a character
        ends = ends + later
        inside = ends < n
    return np.unique(np.append(ends, n))


CHUNKS = "doc_id long, start int, n_chars int, digest long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in utf8_blocks(batch.column(1)):
            ends = [chunk_ends(data[a:b]) + a for a, b in zip(offsets[:-1], offsets[1:])]
            counts = np.array([len(e) for e in ends])
            stops = np.concatenate(ends)
            begins = np.empty_like(stops)
            begins[1:] = stops[:-1]
            firsts = np.cumsum(counts) - counts
            begins[firsts[counts > 0]] = offsets[:-1][counts > 0]
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(row, row + len(counts)), counts))),
                pa.array((chars[begins] - np.repeat(chars[offsets[:-1]], counts)).astype(np.int32)),
                pa.array((chars[stops] - chars[begins]).astype(np.int32)),
                pa.array(word_hashes(data, begins, stops, lower=False).view(np.int64)),
            ], names=["doc_id", "start", "n_chars", "digest"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of a document that other documents share.

    Offsets are characters, `stop` exclusive. `kept_chars` of them stand here first; the rest can go, as
    the document `first_doc_id` has them already.
    """
    chunks = stored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(_chunks, CHUNKS), "chunks")
    shared = (
        chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"), F.count("*").alias("_n"))
        .where("first_doc_id < _last")
        .select("digest", "first_doc_id", F.when(F.col("_n") * FREQUENT > chunks.count(), PARTS).otherwise(1).alias("_parts"))
    )
    frequent = F.broadcast(shared.where("_parts > 1").select("digest", "_parts"))  # at most FREQUENT rows
    spread = chunks.join(frequent, "digest", "left").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("_parts", F.lit(1))).cast("int"),
    ).drop("_parts")
    shared = shared.select("digest", "first_doc_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    inside = Window.partitionBy("doc_id").orderBy("start")
    rows = (
        spread.join(shared, ["digest", "_part"]).dropDuplicates(["doc_id", "start"])
        .withColumn("_new", F.coalesce(F.col("start") != F.lag(F.col("start") + F.col("n_chars")).over(inside), F.lit(True)).cast("int"))
        .withColumn("_passage", F.sum("_new").over(inside))
    )
    return (
        rows.groupBy("doc_id", "_passage")
        .agg(
            F.min("start").alias("start"), F.max(F.col("start") + F.col("n_chars")).alias("stop"),
            F.sum(F.when(F.col("first_doc_id") == F.col("doc_id"), F.col("n_chars")).otherwise(0)).alias("kept_chars"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .where(F.col("stop") - F.col("start") >= MIN_CHARS).drop("_passage")
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that documents share, with the first document that has each."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
