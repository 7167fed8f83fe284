"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import ranked_search
from orderlake.llm.ranked_search import TERM, Corpus

LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(key, Counter(terms(text))) for key, text in docs]
    counted = [(key, c) for key, c in counted if c]
    n, total, held = len(counted), sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    wanted, rows = defaultdict(set), []
    for key, text in queries:
        wanted[key] |= set(terms(text))
    for item, found in wanted.items():
        scores = []
        for key, c in counted:
            m = 10 + (90 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in found if t in c)
            if score:
                scores.append((-score, key is None, key or 0, key))
        rows += [(item, i + 1, key, -score) for i, (score, _, _, key) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.mark.parametrize("shard_docs", [1 << 15, 90])
def test_every_query_finds_the_best_documents(spark, tmp_path, monkeypatch, shard_docs):
    """Skewed words, many ties, very frequent words in one text, nulls, repeated rows and queries, over several shards."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "naïve", "東京", "a1", *(f"w{i}" for i in range(300))]
    pick = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(rng.randint(0, 1 << 40), pick(rng.choice([1, 3, 30, 200]))) for _ in range(2500)]
    docs += [(7, "the " * 70_000 + "w5"), (8, None), (9, ""), (10, "--- !"), (None, "w1 w2 w3"), docs[0], *((k, "W1, w2; w3") for k in range(20, 60))]
    queries = [(k, pick(25)) for k in range(30)] + [(50, None), (51, "nowhere"), (52, "w1 w2"), (52, "w3"), (None, "w299 w7"), (53, " ".join(vocabulary))]
    spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, term string, shard int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*q, 1) for q in queries], "item_id int, text string, rank int").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    size = ranked_search.corpus_size(table)
    index = ranked_search.search_index(table, size, shard_docs=shard_docs).persist()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    found = ranked_search.ranked_documents(index, size, spark.read.parquet(f"{tmp_path}/benchmark.parquet"), 10, pass_terms=100)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(brute(docs, queries, 10), key=key)
    if shard_docs > 90:
        assert ranked_search.benchmark_matches(spark, str(tmp_path)).exceptAll(found).count() == 0
    index.unpersist()


def test_blocks_without_a_chance_stay_packed(spark):
    """A rare term fills the result; of the frequent one, only its documents' blocks are unpacked."""
    docs = [(k, "common " * (1 + k % 3) + "filler " * 5 + ("rare " * 5 if k % 700 == 0 else "")) for k in range(7000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    size = ranked_search.corpus_size(table)
    rows = {r.term: r for r in ranked_search.search_index(table, size).collect()}
    lists = [ranked_search.TermList(*(getattr(rows[t], c) for c in ("n_docs", "firsts", "bounds", "gaps", "counts", "large_counts"))) for t in ("common", "rare")]
    unpacked = []
    for x in lists:
        x.unpack = lambda blocks, own=x, unpack=x.unpack: (unpacked.extend((own.n_docs, b) for b in blocks), unpack(blocks))[1]
    best, _ = ranked_search.best_documents(lists, [size.weight(x.n_docs) for x in lists], np.array(rows[None].lengths), 3)
    assert all(k % 700 == 0 for k in best)
    assert len({b for n, b in unpacked if n == 7000}) < 40 < len(lists[0].firsts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for docs, queries in ((none, some), (some, none), (none, none)):
        size = ranked_search.corpus_size(docs)
        index = ranked_search.search_index(docs, size)
        assert ranked_search.ranked_documents(index, size, queries.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.corpus_size(none) == Corpus(0, 0)
