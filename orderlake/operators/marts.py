"""Gold layer: order facts, product dimension, daily sales and sales reports.

Every aggregate is a plain ``groupBy``: Spark aggregates partially in each
map task before the shuffle, so heavy keys (a customer or product holding a
large share of orders) shrink to one row per task before they move.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import round_half_up_ratio
from orderlake.schemas import DAILY_SALES_COLUMNS, FACT_COLUMNS, MONEY


def build_order_facts(silver: DataFrame) -> DataFrame:
    """The twelve fact columns of each cleaned order."""
    return silver.select(*FACT_COLUMNS)


def build_product_dimension(silver: DataFrame) -> DataFrame:
    """One row per product ID (null is a group).

    Name and category are independent lexical maxima, so they may come from
    different rows; the price is the unweighted mean, rounded to 9 places.
    """
    return silver.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        round_half_up_ratio(F.sum("unit_price"), F.count("unit_price"), 9).alias("avg_unit_price"),
        F.min("event_timestamp").alias("first_seen_timestamp"),
        F.max("event_timestamp").alias("last_updated_timestamp"),
    )


def build_daily_sales(facts: DataFrame) -> DataFrame:
    """Daily KPIs per order date and category; null category is a group.

    The facts hold one row per order ID, so counting rows counts distinct
    orders; this leaves a single distinct aggregate (customers) and avoids
    the row-multiplying ``Expand`` of two distinct counts.
    """
    return facts.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        round_half_up_ratio(F.sum("total_amount"), F.count("total_amount"), 2).alias("avg_order_value"),
        round_half_up_ratio(F.sum("rating"), F.count("rating"), 2, "double").alias("avg_customer_rating"),
    ).select(*DAILY_SALES_COLUMNS)


def executive_sales_kpis(daily: DataFrame) -> DataFrame:
    """The daily sales rows plus revenue per unique customer (2 places)."""
    return daily.select(
        *DAILY_SALES_COLUMNS,
        round_half_up_ratio(F.col("total_revenue"), F.col("unique_customers"), 2).alias("revenue_per_customer"),
    )


def product_sales_summary(silver: DataFrame) -> DataFrame:
    """Name, category and sales totals per product ID (null is a group), in one aggregation."""
    return silver.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.max("category").alias("category"),
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("quantity").alias("total_units"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
    )


def top_customers_by_revenue(facts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition, never a global sort of all customers.
    """
    per_customer = (
        facts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("revenue").isNotNull())
    )
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("bigint").alias("rank"), "customer_id", "revenue", "n_orders")


def unknown_products(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ordered product IDs absent from the catalogue (exact match).

    Orders are counted per product before the anti-join, so a product that
    holds a large share of the orders reaches the join as one row per task.
    """
    per_product = (
        facts.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("total_amount").cast(MONEY).alias("revenue"))
    )
    return per_product.join(catalog.select("product_id"), "product_id", "left_anti")


def amount_consistency_check(facts: DataFrame) -> DataFrame:
    """Orders whose total differs from unit price x quantity, to the cent."""
    # decimal(24,9) x decimal(13,0) is decimal(38,9): the product is exact
    # before it is rounded, with no scale dropped by Spark's precision cap.
    product = F.col("unit_price").try_cast("decimal(24,9)") * F.col("quantity").try_cast("decimal(13,0)")
    # Beyond that range the product is taken in floating point; no order is left out.
    large = F.col("unit_price").cast("double") * F.col("quantity").cast("double")
    expected = F.coalesce(F.round(product, 2).cast(MONEY), F.round(large, 2).try_cast(MONEY))
    return (
        facts.where(
            F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
        )
        .select("order_id", "unit_price", "quantity", "total_amount", expected.alias("expected_amount"))
        .where(~F.col("total_amount").eqNullSafe(F.col("expected_amount")))
    )


def catalog_price_check(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Charged prices per catalogue product against its list price.

    Orders are first counted per (product, charged price), so the catalogue
    join sees one row per distinct price instead of one per order.
    """
    listed = catalog.select("product_id", "list_price")
    prices = facts.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    sold = prices.join(listed, "product_id", "inner")
    above = F.col("unit_price") > F.col("list_price").try_cast(MONEY)
    stats = sold.groupBy("product_id").agg(
        F.sum("n").alias("n_orders"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.sum(F.when(above, F.col("n")).otherwise(F.lit(0))).alias("n_above_list"),
    )
    out = listed.join(stats, "product_id", "left")
    return out.select(
        "product_id",
        "list_price",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        "min_unit_price",
        "max_unit_price",
        F.coalesce("n_above_list", F.lit(0)).cast("bigint").alias("n_above_list"),
    )


def catalog_category_sales(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily orders, units and revenue by the catalogue's category.

    Orders are classified by the clean catalogue category of their product
    rather than the category typed into the event; products missing from
    the catalogue (or orders without a product) form the null group. The
    catalogue side is small, and adaptive execution broadcasts it once its
    size is measured.
    """
    listed = catalog.select("product_id", F.col("category").alias("catalog_category"))
    # One row per (day, product) meets the catalogue, not every order.
    per_product = facts.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"), F.sum("total_amount").alias("r")
    )
    joined = per_product.join(listed, "product_id", "left")
    return joined.groupBy("order_date", "catalog_category").agg(
        F.sum("n").alias("n_orders"),
        F.sum("u").alias("total_units"),
        F.sum("r").cast(MONEY).alias("total_revenue"),
    )


def late_revenue_share(silver: DataFrame, after_days: int = 1) -> DataFrame:
    """Per order date: revenue of the current order versions, and the share
    that was loaded more than ``after_days`` days after the end of that date.

    A high share means the day's dashboard figures kept changing long after
    the day closed; it sizes how long daily figures stay provisional.
    """
    day_end = F.timestamp_add("DAY", F.lit(1 + after_days), F.col("order_date").cast("timestamp"))
    late = F.col("ingestion_timestamp") >= day_end
    per_day = silver.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count(F.when(late, True)).alias("n_late_orders"),
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        F.sum(F.when(late, F.col("total_amount"))).cast(MONEY).alias("late_revenue"),
    )
    share = F.when(
        F.col("total_revenue") != 0,
        F.coalesce("late_revenue", F.lit(0)).cast("double") / F.col("total_revenue").cast("double"),
    )
    return per_day.withColumn("late_revenue_share", share)


CUBE_DIMENSIONS = ("order_date", "category", "customer_city", "payment_method")


def sales_cube(facts: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue for all combinations of the four dimensions, with every subtotal.

    ``level`` names the dimensions of a row; the others are null. Facts are first
    reduced to one row per customer and combination, so the sixteen levels are
    made from far fewer rows, and no level adds up customers of another. Four
    levels are made at a time, so that a task holds four groups for a row and not
    sixteen; all read the same shuffled rows.
    """
    per_customer = facts.groupBy(*CUBE_DIMENSIONS, "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    day, category, *last = CUBE_DIMENSIONS
    levels = []
    for kept in ([day, category], [day], [category], []):
        level = F.concat_ws(",", *[F.lit(d) for d in kept], *[F.when(F.grouping(d) == 0, d) for d in last])
        levels.append(per_customer.groupingSets([[*kept, *last], *[[*kept, d] for d in last], kept], *kept, *last).agg(
            level.alias("level"), F.sum("n").alias("total_orders"), F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("amount").cast("decimal(38,9)").alias("total_revenue"),
        ))
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    return cube.select("level", *CUBE_DIMENSIONS, "total_orders", "unique_customers", "total_revenue")
