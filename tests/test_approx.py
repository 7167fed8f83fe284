"""Approximate aggregates checked against brute-force exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.plans import batch


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = batch.approx_daily_unique_customers(spark, sf001)
    exact = batch.build_daily_sales(spark, sf001)
    keys = [F.col("a.order_date").eqNullSafe(F.col("e.order_date")), F.col("a.category").eqNullSafe(F.col("e.category"))]
    joined = approx.alias("a").join(exact.alias("e"), keys[0] & keys[1], "full_outer").collect()
    for r in joined:
        est, true = r["approx_unique_customers"], r["unique_customers"]
        assert est is not None and true is not None
        assert (true == 0 and est == 0) or abs(est - true) <= 0.05 * true
        assert r["total_orders"] is not None


def test_quantiles_are_values_with_small_rank_error(spark, sf001):
    facts = batch.build_order_facts(spark, sf001).where(F.col("total_amount").isNotNull())
    values = {}
    for r in facts.select("category", F.col("total_amount").cast("double").alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in batch.approx_order_value_quantiles(spark, sf001).collect():
        vs = values[r.category]
        n = len(vs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_heavy_hitters_meet_the_bounds(spark, sf001):
    facts = batch.build_order_facts(spark, sf001).where(F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in facts.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r.product_id: r.est_orders for r in batch.approx_top_products(spark, sf001).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
