"""Alignment of two tokenizers' tokens of the same text, and how often their tokens go together.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, the text can be cut for both; between two such cuts lies a group of
tokens that only belong together as a whole. The cuts are found by dividing: the
shared end nearest behind the middle of a stretch, or else before it, parts the
stretch in two, until a stretch has no shared end inside. One bisection tells
whether an end is shared and, if not, where to look next. All stretches of many
texts are divided at once.

Nulls and edge cases: a text that is null or empty, or that a tokenizer changes so
that its tokens don't give back a space and the text, has no tokens and no
groups; repeated rows are aligned and counted each; texts of any length are taken
whole; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.tokens import byte_ids, byte_tokens, piece_encoder, piece_tokens
from orderlake.sources.tables import read_table

#: Texts are aligned together until they have so many characters.
TOGETHER = 1 << 20

#: Token ids, and the number of tokens up to each cut, as little-endian unsigned 32-bit numbers.
ALIGNED = "doc_id long, a_ids binary, b_ids binary, a_cuts binary, b_cuts binary"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both of the ends that `a` and `b` share. Both ascend strictly and have the same last end."""
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = np.array([0]), np.array([len(a) - 1])
    cuts = [high]
    while len(low):
        middle = (low + high) // 2
        cut = middle.copy()  # the first shared end from the middle on; the stretch's own end at the latest
        open_ = np.arange(len(cut))
        while len(open_):
            ends = a[cut[open_]]
            next_b = b[np.searchsorted(b, ends)]
            open_, next_b = open_[next_b != ends], next_b[next_b != ends]
            cut[open_] = np.searchsorted(a, next_b)
        uncut = np.flatnonzero(cut == high)
        back = middle[uncut] - 1  # the last shared end before the middle, if there is one
        open_ = np.flatnonzero(back >= low[uncut])
        while len(open_):
            ends = a[back[open_]]
            at = np.searchsorted(b, ends, "right") - 1
            last_b = np.where(at >= 0, b[at], -1)
            open_, last_b = open_[last_b != ends], last_b[last_b != ends]
            back[open_] = np.searchsorted(a, last_b, "right") - 1
            open_ = open_[back[open_] >= low[uncut][open_]]
        done = np.zeros(len(low), bool)
        done[uncut] = back < low[uncut]
        cut[uncut] = back
        after = ~done
        after[uncut] = False  # nothing is shared between that end and the stretch's own
        cuts.append(cut[~done])
        low, high = np.concatenate([low[~done], cut[after] + 1]), np.concatenate([cut[~done], high[after]])
        longer = low < high
        low, high = low[longer], high[longer]
    places = np.sort(np.concatenate(cuts))
    return places, np.searchsorted(b, a[places])


def _tokens(texts: list[str | None], folder: str) -> Iterator[tuple[list[int], list[int]]]:
    """Both tokenizers' ids of each text; none if either doesn't give back a space and the text."""
    b_bytes = piece_tokens(folder)
    for text, b in zip(texts, piece_encoder(folder).encode([t or "" for t in texts], num_threads=1)):
        raw = (" " + (text or "")).encode()
        if text and b"".join(map(b_bytes.__getitem__, b)) == raw:
            yield byte_ids(" " + text, folder), b  # the byte-level tokens always keep every byte
        else:
            yield [], []


def _aligned(keys: pa.Array, texts: list[str | None], folder: str) -> pa.RecordBatch:
    lengths = [np.array([len(t) for t in tokens]) for tokens in (byte_tokens(folder), piece_tokens(folder))]
    found = [(np.array(a, np.int64), np.array(b, np.int64)) for a, b in _tokens(texts, folder)]
    ids = [np.concatenate(side) for side in zip(*found)]
    firsts = [np.concatenate([[0], np.cumsum([len(x) for x in side])]) for side in zip(*found)]
    cuts = shared_ends(*(np.cumsum(size[x]) for size, x in zip(lengths, ids)))
    of_text = np.searchsorted(cuts[0], firsts[0])
    columns = [[ids[s][a:b].astype("<u4").tobytes() for a, b in zip(firsts[s][:-1], firsts[s][1:])] for s in (0, 1)]
    columns += [[(cuts[s][a:b] + 1 - first).astype("<u4").tobytes() for a, b, first in zip(of_text[:-1], of_text[1:], firsts[s])] for s in (0, 1)]
    return pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.binary()) for c in columns)], names=["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])


def _align(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, at, held = [], 0, 0
        for text in batch.column(1):
            texts.append(text.as_py())
            held += len(texts[-1] or "") + 1
            if held >= TOGETHER:
                yield _aligned(batch.column(0).slice(at, len(texts)), texts, folder)
                texts, at, held = [], at + len(texts), 0
        if texts:
            yield _aligned(batch.column(0).slice(at, len(texts)), texts, folder)


def aligned_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Each text's ids by the byte-level (a) and the word-piece tokenizer (b), and where both can be cut.

    `folder` holds the vocabularies on every executor; by default the environment variable TOKENIZER_DIR names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _align(batches, folder), ALIGNED)


def written_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, names: list[bytes]) -> bytes:
    """The groups as `a1,a2|b1;a3|b2,b3`; `names` are those of `id_names`."""
    sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_cuts - sizes[1], sizes[0])] = 3 * a
    codes[np.arange(len(b)) + np.repeat(a_cuts, sizes[1])] = 3 * b
    codes[a_cuts + b_cuts - sizes[1] - 1] += 1
    codes[a_cuts + b_cuts - 1] += 2
    return b"".join(map(names.__getitem__, codes.tolist()))[:-1]


def id_names(n: int) -> list[bytes]:
    """Every id followed by a comma, a bar and a semicolon."""
    return [b"%d%c" % (i, mark) for i in range(n) for mark in b",|;"]


def _count(aligned: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = id_names(1 << 16)
    for batch in aligned:
        rows = []
        for values in zip(*batch.columns[1:]):
            a, b, a_cuts, b_cuts = (np.frombuffer(v.as_py(), "<u4").astype(np.int64) for v in values)
            links = a[a_cuts - 1] << 16 | b[b_cuts - 1]
            digest = hashlib.sha256(written_groups(a, b, a_cuts, b_cuts, names)).hexdigest() if len(a) else ""
            rows.append((len(a), len(b), len(a_cuts), digest, links.astype("<u4").tobytes()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])


def counted_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Each text's numbers of tokens and groups, a digest of its groups, and its links, without passing on the tokens.

    A link is a pair of tokens that end together, as the first one's id times 65,536 plus the second one's.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _count(_align(batches, folder)), COUNTED)


def link_counts(counted: DataFrame) -> DataFrame:
    """How often each link occurs in all texts.

    Of two tokens that end together, one ends with all bytes of the other. So the
    vocabularies bound the number of different links, whatever the texts: some
    hundred thousand for those used here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            data = b"".join(v.as_py() for v in batch.column(0))
            new, n = np.unique(np.frombuffer(data, "<u4"), return_counts=True)
            links, at = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    return counted.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def link_strengths(counted: DataFrame) -> DataFrame:
    """For each text, how many of its links are their second token's most frequent ones, and the sum of all their counts."""
    table = link_counts(counted).orderBy("link").toArrow()
    links, counts = table["link"].to_numpy(), table["n"].to_numpy()
    highest = np.zeros(1 << 16, np.int64)
    np.maximum.at(highest, links & 0xFFFF, counts)
    best = counts == highest[links & 0xFFFF]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(5):
                at = np.searchsorted(links, np.frombuffer(value.as_py(), "<u4"))
                found.append((int(best[at].sum()), int(counts[at].sum())))
            n_best, count_sum = (pa.array(x, pa.int64()) for x in zip(*found)) if found else (pa.array([], pa.int64()),) * 2
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], n_best, count_sum], names=[*batch.schema.names[:5], "n_best", "count_sum"])

    return counted.mapInArrow(sum_up, COUNTED.rsplit(",", 1)[0] + ", n_best long, count_sum long")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers' tokens of all documents and weigh their links by the whole corpus."""
    counted = stored(counted_groups(read_table(spark, data_dir, "documents")), "token-links")
    return link_strengths(counted).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256",
    )
