"""Audit sampling: up to k eligible orders per date, reproducible."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.operators.audits import sample_orders_for_audit
from orderlake.plans import batch


def test_sample_sizes_and_reproducibility(spark, sf001):
    silver = batch.clean_orders(spark, sf001)
    sample = sample_orders_for_audit(silver, k=5, seed=3)
    eligible = silver.where(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
    per_date = {r.order_date: r["count"] for r in eligible.groupBy("order_date").count().collect()}
    got = {r.order_date: r["count"] for r in sample.groupBy("order_date").count().collect()}
    assert got == {d: min(5, c) for d, c in per_date.items()}
    rows = sample.collect()
    assert len({r.order_id for r in rows}) == len(rows)
    assert eligible.join(sample, ["order_id", "order_date"], "left_semi").count() == len(rows)
    assert sorted(rows) == sorted(sample_orders_for_audit(silver, k=5, seed=3).collect())
    assert sorted(rows) != sorted(sample_orders_for_audit(silver, k=5, seed=4).collect())
