"""Packing tokenised documents into training sequences of equal cost.

Attention over a document of n tokens costs about n plus a multiple of n
squared. Within a block of documents, the costliest goes first, always to the
cheapest sequence that still has room for it; a document that fits nowhere
whole is cut. The sequences of a block have exactly as many places as the block
has tokens: all are full, but for a few whose lengths are powers of two. So no
sequence needs padding.

Nulls and edge cases: a null or empty text is a document of its end token
alone; repeated rows are packed each; very long texts are cut; extra columns
are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tokens import byte_ids
from orderlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
BLOCK_SEQUENCES = 256
#: Attention work of a token pair, relative to the other work of a token.
QUADRATIC_COST = 1 / 1024

#: A text that names the end-of-text token gets that token's id there, as with the vocabulary's own tokenizer.
SPECIAL = "<|endoftext|>"

PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def cost(tokens):
    return tokens + QUADRATIC_COST * tokens * tokens


def packed_pieces(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill their sequences exactly.

    The last sequences are the powers of two that make up what full ones leave.
    """
    total = sum(lengths)
    rooms = [capacity] * (total // capacity) + [1 << k for k in range(capacity.bit_length(), -1, -1) if (total % capacity) >> k & 1]
    room, load = np.array(rooms, np.int64), np.zeros(len(rooms))
    used = np.zeros(len(rooms), np.int64)
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fits = np.flatnonzero(room >= left)
            if not len(fits):
                fits = np.flatnonzero(room == room.max())
            at = int(fits[np.argmin(load[fits])])
            n = int(min(left, room[at]))
            pieces.append((doc, start, n, at, int(used[at])))
            room[at] -= n
            used[at] += n
            load[at] += cost(n)
            start += n
    return pieces


def _pack(batches: Iterator[pa.RecordBatch], folder: str, capacity: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    made = (task.partitionId() if task else 0) << 32
    keys: list = []
    ids: list[np.ndarray] = []
    held = 0

    def block() -> pa.RecordBatch:
        nonlocal made, keys, ids, held
        pieces = packed_pieces([len(x) for x in ids], capacity)
        out = pa.RecordBatch.from_arrays([
            pa.array([keys[d] for d, *_ in pieces], pa.int64()),
            pa.array([s for _, s, *_ in pieces], pa.int64()),
            pa.array([ids[d][s : s + n].tobytes() for d, s, n, *_ in pieces], pa.binary()),
            pa.array([len(ids[d]) for d, *_ in pieces], pa.int64()),
            pa.array([made + q for *_, q, _ in pieces], pa.int64()),
            pa.array([o for *_, o in pieces], pa.int64()),
        ], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        made += 1 + max((q for *_, q, _ in pieces), default=0)
        keys, ids, held = [], [], 0
        return out

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = byte_ids(text.as_py() or "", folder, SPECIAL)
            ids.append(np.array([*found, END_TOKEN], "<u4"))
            keys.append(key)
            held += len(found) + 1
            if held >= capacity * BLOCK_SEQUENCES:
                yield block()
    if ids:
        yield block()


def packed_sequences(docs: DataFrame, folder: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their token ids (little-endian 32-bit) and their place in a sequence.

    `folder` holds the vocabulary on every executor; by default the environment variable TOKENIZER_DIR names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, folder, capacity), PACKED)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; each row is a piece with its checksum and place."""
    return packed_sequences(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
