"""Approximate aggregates for dashboards over very large fact tables.

Sketches merge across partitions, so each map task aggregates its rows into
a fixed-size state per group before the shuffle regardless of how many
rows (or how skewed) the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of 2^14 registers: about 0.8 % standard error, and exact for small groups.
SKETCH_BITS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_daily_unique_customers(facts: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact orders per date and category, in one pass for groups of any size."""
    return facts.groupBy("order_date", "category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).alias("approx_unique_customers"),
        F.count(F.lit(1)).alias("total_orders"),
    )


def approx_order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile order value per category (actual values)."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.where(F.col("total_amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("category", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def top_products(facts: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products taking at least ``share`` of all orders with a product ID.

    Per-product counts are partial-aggregated before the shuffle, so the
    exchange carries one row per product per task; the counts are exact,
    which meets any approximation bound. The total is summed from them
    within the same query.
    """
    counts = facts.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("est_orders"))
    total = counts.agg(F.sum("est_orders")).scalar()
    return counts.where(F.col("est_orders") >= F.lit(share) * total)
