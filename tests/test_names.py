"""Misspelt product names against a comparison with every catalogue name."""

from __future__ import annotations

import random

import pytest

from orderlake.operators import names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_nearest_products_equal_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    # made-up names of few different letters, so that many are close or equally near
    word = lambda: "".join(rng.choice("ABÉ\U0001f600") for _ in range(rng.randrange(9)))
    products = [(f"P{i}", word()) for i in range(60)] + [("PX", None)]
    wanted = [word() for _ in range(300)] + ["", None, "A" * 5000]
    want = {}
    for name in set(wanted) - {None}:
        near = sorted((edits(name, p), i) for i, p in products if p is not None and abs(len(name) - len(p)) <= max_edits)
        if near and near[0][0] <= max_edits and (len(near) == 1 or near[1][0] > near[0][0]):
            want[name] = (near[0][1], near[0][0])
    found = names.nearest_products(
        spark.createDataFrame([(w,) for w in wanted], "name string"), spark.createDataFrame(products, "product_id string, product_name string"), max_edits
    ).collect()
    assert want and len(found) == len(want) and {r.name: (r.matched_product_id, r.edits) for r in found} == want
