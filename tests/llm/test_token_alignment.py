"""Token alignment against dictionaries of ends. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import token_alignment
from orderlake.llm.tokens import byte_tokens, piece_encoder, piece_tokens

TEXTS = [
    "Plain words, and some more of them.", "Plain words, and some more of them.", None, "", " ", "  two  spaces ", "naïve café 東京 🙂", "a\nb\tc\r\n", "<|endoftext|> x <s> </s> <0x41>",
    "x" * 3000, "word " * 5000, "​ ﻿ é", "y" + " " * 300_000 + "z", "12345 67890 3.14159",
]


def test_shared_ends_are_all_found():
    rng = random.Random(1)
    for _ in range(500):
        last = rng.randint(1, 60)
        a, b = (np.array(sorted({last, *rng.sample(range(1, last + 1), rng.randint(0, last))})) for _ in "ab")
        at_a, at_b = token_alignment.shared_ends(a, b)
        both = sorted(set(a.tolist()) & set(b.tolist()))
        assert a[at_a].tolist() == b[at_b].tolist() == both
    assert not len(token_alignment.shared_ends(np.zeros(0, int), np.zeros(0, int))[0])


def expected(texts: list[str | None], byte_tokenizer) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    sizes = [[len(t) for t in tokens] for tokens in (byte_tokens(folder), piece_tokens(folder))]
    byte_tokenizer.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        b = piece_encoder(folder).encode(text or "")
        if not text or b"".join(piece_tokens(folder)[i] for i in b) != (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        a = byte_tokenizer.encode(" " + text, add_special_tokens=False).ids
        ends = [{int(e): i + 1 for i, e in enumerate(np.cumsum([size[i] for i in ids]))} for size, ids in zip(sizes, (a, b))]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to_i, to_j = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i:to_i])) + "|" + ",".join(map(str, b[j:to_j])))
            links.append((a[to_i - 1], b[to_j - 1]))
            i, j = to_i, to_j
        counts.update(links)
        rows.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    byte_tokenizer.encode_special_tokens = False
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for a, b, links, digest in rows]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = [(k, t, "a", b"b") for k, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, a_ids string, links binary").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_registered_alignment_equals_plain_python(spark, data_dir, byte_tokenizer):
    found = token_alignment.document_alignment(spark, data_dir).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(TEXTS, byte_tokenizer)


def test_aligned_tokens_give_back_the_text(spark, data_dir):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = token_alignment.aligned_tokens(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        a, b, a_cuts, b_cuts = (np.frombuffer(v, "<u4").tolist() for v in r[1:])
        assert len(a_cuts) == len(b_cuts)
        if a:
            assert b"".join(byte_tokens(folder)[i] for i in a).decode() == " " + TEXTS[r.doc_id]
            a_ends, b_ends = np.cumsum([len(byte_tokens(folder)[x]) for x in a]), np.cumsum([len(piece_tokens(folder)[x]) for x in b])
            assert (a_ends[np.array(a_cuts) - 1] == b_ends[np.array(b_cuts) - 1]).all() and a_cuts[-1] == len(a)
    assert token_alignment.counted_groups(docs.limit(0)).count() == token_alignment.aligned_tokens(docs.limit(0)).count() == 0
    assert token_alignment.link_strengths(token_alignment.counted_groups(docs.limit(0))).count() == 0
