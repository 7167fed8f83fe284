"""Ranked search over texts with an inverted index whose blocks carry score bounds.

A task turns each run of documents it reads into a shard of the index: for each
term a list of documents and counts, packed in blocks, with the greatest score
that any document of a block can get from the term. A query is answered shard by
shard. Once it has enough results, the terms with the lowest bounds can't lift a
document into them on their own: only documents of the other, essential lists
are looked at, and most of those are rejected by the other lists' block bounds
before any of their blocks is unpacked. The best of all shards are merged.

A term is a longest run of ASCII letters, digits and other non-ASCII characters;
only A-Z are lower-cased. A document scores for each of a query's terms, more if
the term is rare in the corpus, frequent in the document or the document short.

Nulls and edge cases: a null or empty text has no terms, so that it is never
found and finds nothing; queries under one id are one query with the terms of all
of them; repeated rows are ranked each; equal scores rank by ascending doc_id,
those without one last; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stored import stored
from orderlake.llm.words import utf8_blocks, word_hashes, word_spans
from orderlake.sources.tables import read_table

BLOCK = 64
#: A shard is closed after so many terms or documents; a document's number in it has 16 bits.
SHARD_TERMS, SHARD_DOCS, ROWS = 4_000_000, 1 << 15, 1 << 13
#: Documents looked at before the least score that still counts is raised.
STRETCH = 1 << 10
#: Queries are answered together until they have so many different terms.
PASS_TERMS = 20_000

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWERED = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[ord("A") : ord("Z") + 1] += 32

#: One row for each term of a shard, and one without a term that lists the shard's documents.
INDEX = (
    "shard long, term string, n_docs int, firsts binary, bounds binary, gaps binary, counts binary, large_counts binary, "
    "doc_ids array<long>, lengths array<long>"
)


@dataclass(frozen=True)
class Corpus:
    """The documents with at least one term, and all their terms with repeats."""

    n_docs: int
    n_terms: int

    def length(self, terms: np.ndarray) -> np.ndarray:
        """A document's length relative to the mean, from 10 for the shortest; 100 is the mean."""
        return 10 + (90 * terms * self.n_docs) // max(self.n_terms, 1)

    def weight(self, n_docs: int) -> int:
        """The weight of a term found in so many documents."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n_docs + 1)))


def impact(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document scores for so many occurrences of a term with weight 1."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * lengths)


def corpus_size(docs: DataFrame) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in utf8_blocks(batch.column(0)):
                terms = np.diff(word_spans(data, offsets, _BREAKS)[2])
                yield pa.RecordBatch.from_pydict({"n_docs": [int((terms > 0).sum())], "n_terms": [int(terms.sum())]})

    row = docs.select("text").mapInArrow(count, "n_docs long, n_terms long").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    return Corpus(row[0] or 0, row[1] or 0)


def _binary(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of `values` that starts at the given indexes (one more at the end)."""
    return pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer((firsts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


class _Shard:
    """Documents gathered by a task until they fill a shard."""

    def __init__(self) -> None:
        self.doc_ids: list[pa.Array] = []
        self.sizes: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        self.terms: list[pa.Array] = []
        self.postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_docs = self.n_terms = self.n_hashes = 0

    def add(self, doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> None:
        begins, ends, firsts = word_spans(data, offsets, _BREAKS)
        sizes = np.diff(firsts)
        if not len(begins):
            return
        hashes, where, number = np.unique(word_hashes(data, begins, ends), return_index=True, return_inverse=True)
        docs = np.repeat(np.cumsum(sizes > 0) - 1, sizes)
        pairs, counts = np.unique(docs * len(hashes) + number, return_counts=True)
        self.postings.append((pairs % len(hashes) + self.n_hashes, pairs // len(hashes) + self.n_docs, counts))
        lengths = (ends - begins)[where]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        letters = _LOWER_BYTES[data[np.repeat(begins[where] - stops[:-1], lengths) + np.arange(stops[-1])]]
        self.terms.append(_binary(letters, stops).cast(pa.string()))
        self.hashes.append(hashes)
        self.doc_ids.append(doc_ids.filter(pa.array(sizes > 0)))
        self.sizes.append(sizes[sizes > 0])
        self.n_docs += int((sizes > 0).sum())
        self.n_terms += len(begins)
        self.n_hashes += len(hashes)

    def rows(self, corpus: Corpus) -> pa.RecordBatch:
        doc_ids = pa.concat_arrays(self.doc_ids)
        by_id = pc.sort_indices(doc_ids, null_placement="at_end").to_numpy()
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        lengths = corpus.length(np.concatenate(self.sizes)[by_id])
        _, where, number = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        terms = pa.concat_arrays(self.terms).take(pa.array(where))
        by_term = pc.sort_indices(terms).to_numpy()
        rank = np.empty(len(by_term), np.int64)
        rank[by_term] = np.arange(len(by_term))

        owners, docs, counts = (np.concatenate(x) for x in zip(*self.postings))
        owners, docs = rank[number[owners]], place[docs]
        order = np.argsort(owners << 16 | docs)
        owners, docs, counts = owners[order], docs[order], counts[order]
        lists = np.searchsorted(owners, np.arange(len(terms) + 1))
        n_docs = np.diff(lists)
        inside = np.arange(len(docs)) - np.repeat(lists[:-1], n_docs)
        starts = np.flatnonzero(inside % BLOCK == 0)
        blocks = np.searchsorted(starts, lists)
        gaps = docs - np.repeat(docs[starts], np.diff(np.append(starts, len(docs))))
        large = counts >= 255
        columns = [
            terms.take(pa.array(by_term)), pa.array(n_docs, pa.int32()), _binary(docs[starts].astype("<u2"), blocks),
            _binary(np.maximum.reduceat(impact(counts, lengths[docs]), starts).astype("<u4"), blocks),
            _binary(gaps.astype("<u2"), lists), _binary(np.minimum(counts, 255).astype(np.uint8), lists),
            _binary(counts[large].astype("<u4"), np.concatenate([[0], np.cumsum(large)])[lists]),
            pa.nulls(len(terms), pa.list_(pa.int64())), pa.nulls(len(terms), pa.list_(pa.int64())),
        ]
        own = [None, self.n_docs, None, None, None, None, None, doc_ids.take(pa.array(by_id)).to_pylist(), lengths.tolist()]
        return pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array([v], c.type), c]) for v, c in zip(own, columns)],
                                          names=["term", "n_docs", "firsts", "bounds", "gaps", "counts", "large_counts", "doc_ids", "lengths"])


def search_index(docs: DataFrame, corpus: Corpus, shard_terms: int = SHARD_TERMS, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """The inverted index of all documents, in the columns of `INDEX`. Store it before searching."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        shard = _Shard()

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal shard, number
            if shard.n_docs:
                rows = shard.rows(corpus)
                for at in range(0, len(rows), 1 << 16):
                    part = rows.slice(at, 1 << 16)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), number)), *part.columns], names=["shard", *part.schema.names])
                number += 1
            shard = _Shard()

        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                for row, data, offsets in utf8_blocks(part.column(1)):
                    shard.add(part.column(0).slice(row, len(offsets) - 1), data, offsets)
                if shard.n_terms >= shard_terms or shard.n_docs >= shard_docs:
                    yield from closed()
        yield from closed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX)


class TermList:
    """A term's documents in a shard, packed in blocks."""

    def __init__(self, n_docs: int, firsts: bytes, bounds: bytes, gaps: bytes, counts: bytes, large_counts: bytes) -> None:
        self.n_docs = n_docs
        self.firsts = np.frombuffer(firsts, "<u2").astype(np.int64)
        self.bounds = np.frombuffer(bounds, "<u4").astype(np.int64)
        self._gaps, self._counts = np.frombuffer(gaps, "<u2"), np.frombuffer(counts, np.uint8)
        self._large = np.frombuffer(large_counts, "<u4")

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents, ascending, and their counts in the given ascending blocks."""
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        at = at[: len(at) - max(int(at[-1]) + 1 - self.n_docs, 0)] if len(at) else at
        counts = self._counts[at].astype(np.int64)
        if len(self._large):
            large = np.flatnonzero(counts == 255)
            counts[large] = self._large[np.searchsorted(np.flatnonzero(self._counts == 255), at[large])]
        return self._gaps[at] + self.firsts[at // BLOCK], counts


def best_documents(lists: list[TermList], weights: list[int], lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best documents of a shard and their scores, highest first, equal ones by ascending number; none scores 0."""
    bounds = np.array([w * int(x.bounds.max()) for x, w in zip(lists, weights)], np.int64)
    order = np.argsort(bounds, kind="stable")
    lists, weights, reach = [lists[i] for i in order], [weights[i] for i in order], np.cumsum(bounds[order])
    best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for low in range(0, len(lengths), STRETCH):
        essential = int(np.searchsorted(reach, least, "right"))
        if essential == len(lists):
            break
        sums = np.zeros(min(STRETCH, len(lengths) - low), np.int64)
        for x, w in zip(lists[essential:], weights[essential:]):
            docs, counts = x.unpack(np.arange(max(np.searchsorted(x.firsts, low, "right") - 1, 0), np.searchsorted(x.firsts, low + len(sums))))
            a, b = np.searchsorted(docs, [low, low + len(sums)])
            sums[docs[a:b] - low] += w * impact(counts[a:b], lengths[docs[a:b]])
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + low
        places = np.array([np.searchsorted(x.firsts, found, "right") - 1 for x in lists[:essential]], np.int64).reshape(essential, len(found))
        hopes = np.array([np.where(at >= 0, w * x.bounds[at], 0) for x, w, at in zip(lists, weights, places)], np.int64).reshape(places.shape)
        hope = sums + hopes.sum(axis=0)
        for i in range(essential - 1, -1, -1):
            kept = hope > least
            sums, found, hope, places, hopes = sums[kept], found[kept], hope[kept], places[:, kept], hopes[:, kept]
            if not len(found):
                break
            held = places[i] >= 0
            docs, counts = lists[i].unpack(np.unique(places[i][held]))
            at = np.searchsorted(docs, found)
            held &= at < len(docs)
            held[held] = docs[at[held]] == found[held]
            gained = np.zeros(len(found), np.int64)
            gained[held] = weights[i] * impact(counts[at[held]], lengths[found[held]])
            sums = sums + gained
            hope = hope + gained - hopes[i]
        kept = sums > least
        best, scores = np.concatenate([best, found[kept]]), np.concatenate([scores, sums[kept]])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        least = int(scores[-1]) if len(scores) == k else 0
    return best, scores


def _answer(index: DataFrame, corpus: Corpus, queries: list[tuple[int | None, set[str]]], k: int) -> DataFrame:
    """The best documents of each shard for each query."""
    terms = sorted(set().union(*(found for _, found in queries)))
    lists = index.where(F.col("term").isin(terms))
    weights = {r[0]: corpus.weight(r[1]) for r in lists.groupBy("term").agg(F.sum("n_docs")).collect()}

    def search(table: pa.Table) -> pa.Table:
        shard = {}
        for row in table.select(["term", "n_docs", "firsts", "bounds", "gaps", "counts", "large_counts"]).to_pylist():
            term = row.pop("term")
            if term is not None:
                shard[term] = TermList(**row)
        own = table.filter(pc.is_null(table["term"])).combine_chunks()
        doc_ids, lengths = own["doc_ids"].chunk(0).flatten(), own["lengths"].chunk(0).flatten().to_numpy()
        found = []
        for key, wanted in queries:
            held = sorted(t for t in wanted if t in shard and weights[t])
            if held:
                best, scores = best_documents([shard[t] for t in held], [weights[t] for t in held], lengths, k)
                found.append(pa.table({"item_id": pa.array([key] * len(best), pa.int64()), "doc_id": doc_ids.take(pa.array(best)), "score": scores}))
        schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
        return pa.concat_tables([schema.empty_table(), *found])

    rows = index.where(F.col("term").isin(terms) | F.col("term").isNull())
    return rows.groupBy("shard").applyInArrow(search, "item_id long, doc_id long, score long")


def _passes(queries: Iterable, limit: int) -> Iterator[list[tuple[int | None, set[str]]]]:
    """Queries and their terms, in parts of a bounded number of different terms."""
    part, terms = [], set()
    for key, texts in queries:
        wanted = {t.translate(_LOWERED) for text in texts for t in TERM.findall(text)}
        if wanted:
            part.append((key, wanted))
            terms |= wanted
        if len(terms) >= limit:
            yield part
            part, terms = [], set()
    if part:
        yield part


def ranked_documents(index: DataFrame, corpus: Corpus, queries: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score of the k best documents of each query (`item_id`, `text`)."""
    texts = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text")).orderBy("item_id")
    found = index.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for part in _passes(texts.toLocalIterator(), pass_terms):
        found = found.union(_answer(index, corpus, part, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, data_dir, "documents")
    corpus = corpus_size(docs)
    return ranked_documents(stored(search_index(docs, corpus), "search-index"), corpus, read_table(spark, data_dir, "benchmark"))
